"""Vectorized Arrow string helpers that run on executors: batching, tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from termloom.functions.batches import list_offsets

# Intermediate arrays take tens of bytes per byte of text, and are fastest when they fit in cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of very short texts stay bounded.
ROW_BYTES = 256
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

Batches = Iterable[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finalizer, which is a bijection."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + step * np.arange(
        offsets[-1]
    )


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and the offsets of an array of non-null strings."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_bounds(
    texts: pa.Array, n_bytes: int = CHUNK_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, end)`` row ranges of about ``n_bytes``, keeping texts whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(row_bytes)
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // n_bytes).tolist())


def split_batches(
    batches: Batches, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``n_bytes``, measured on the ``text`` column."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], n_bytes):
            yield batch[start:end]
    release_memory()


def gathered(batches: Batches, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into batches of about ``n_bytes``. Requires a ``text`` column."""
    buffer = []
    for chunk in split_batches(batches):
        buffer.append(chunk)
        if sum(part.nbytes for part in buffer) >= n_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def group_batches(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. The input must be sorted by it."""
    parts = (
        (keys[start], batch[start:end])
        for batch in batches
        for keys in [batch[key].to_numpy()]
        for start, end in pairwise(run_offsets(keys).tolist())
    )
    for _, group in groupby(parts, itemgetter(0)):
        yield pa.concat_batches([part for _, part in group])
    release_memory()


def map_texts(text: Column, func: Callable[[pa.Array], pa.Array], kind: str) -> Column:
    """Apply ``func`` to bounded chunks; it must return one value of type ``kind`` per text."""

    @arrow_udf(kind)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[start:end]) for start, end in chunk_bounds(texts)]
        release_memory()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not rerun the UDF for every filter and field access.
    return apply_in_chunks.asNondeterministic()(text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), list_offsets(word_lists)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each full string, processed in 8-byte lanes."""
    if not len(strings):
        return np.zeros(0, np.uint64)
    data, offsets = raw_bytes(strings)
    n_lanes = np.diff(offsets) // 8 + 1
    lane_offsets = concat_ranges(offsets[:-1], n_lanes, step=8)
    remaining = np.repeat(offsets[1:], n_lanes) - lane_offsets
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[lane_offsets]
    lanes = (lanes & LOW_BYTES[np.minimum(remaining, 8)]) + remaining.view(
        np.uint64
    ) * GOLDEN_RATIO
    return mix64(
        np.diff(np.cumsum(mix64(lanes))[np.cumsum(n_lanes) - 1], prepend=np.uint64(0))
    )
