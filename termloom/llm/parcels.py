"""Varint encoding that packs many small integers into one binary value, shuffled as a single row.

Each byte holds seven bits, least significant first, and its high bit is the continuation flag.
"""

from itertools import count

import numpy as np
import pyarrow as pa

from termloom.llm import words


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each segment of ``values`` as one binary value. Values must be non-negative."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    starts = words.lengths_to_offsets(byte_lengths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) * np.uint8(
            128
        )
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, starts[offsets])


def unpack(encoded: pa.Array) -> np.ndarray:
    """Decode varint-encoded binary values into one flat integer array."""
    data = words.raw_bytes(encoded)[0]
    starts = np.flatnonzero(np.append(True, data < 128))[:-1]
    first_bytes = data[starts]
    values = (first_bytes & 127).astype(np.int64)
    pending = np.flatnonzero(first_bytes > 127)
    for byte_idx in count(1):
        if not len(pending):
            return values
        byte = data[starts[pending] + byte_idx]
        values[pending] |= (byte & 127).astype(np.int64) << 7 * byte_idx
        pending = pending[byte > 127]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap bytes as an Arrow binary array split at ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
