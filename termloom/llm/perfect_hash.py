"""A minimal perfect hash of 128-bit keys, as a cascade of bitmaps (Limasset et al., 2017).

Each level hashes the remaining keys into a bitmap with two bits per key, and sets the bits hit by
exactly one key. Colliding keys move to the next level. A key's index is its rank: the number of set
bits before its own. A lookup visits 1.6 levels on average, regardless of the number of keys.
"""

from collections.abc import Callable, Sequence

import numpy as np

from termloom.llm.words import mix64, lengths_to_offsets

# 64 bits of a level's bitmap, and the number of set bits in all preceding cells.
CELL = np.dtype([("bits", "<u8"), ("rank", "<i8")])
BITS_PER_KEY = 2


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Build the hash from distinct uint64 pairs; return the cell count per level and all cells."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("A perfect hash needs distinct keys")
    levels = []
    while len(keys):
        n_bits = -(-BITS_PER_KEY * len(keys) // 64) * 64
        positions = _bit_positions(keys, len(levels), n_bits)
        is_unique = np.bincount(positions, minlength=n_bits) == 1
        levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
        keys = keys[~is_unique[positions]]
    cells = np.zeros(sum(map(len, levels)), CELL)
    cells["bits"] = np.concatenate([cells["bits"][:0], *levels])
    cells["rank"] = lengths_to_offsets(np.bitwise_count(cells["bits"]))[:-1]
    return list(map(len, levels)), cells


def lookup_indices(
    keys: np.ndarray,
    level_sizes: Sequence[int],
    read_cells: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return each key's index. An unknown key maps to -1 or to another key's index."""
    indices = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    for level, (start, n_cells) in enumerate(
        zip(lengths_to_offsets(level_sizes), level_sizes)
    ):
        if not len(pending):
            break
        positions = _bit_positions(keys[pending], level, 64 * n_cells)
        cells = read_cells(start + positions // 64)
        bit = 1 << (positions % 64).view(np.uint64)
        is_set = cells["bits"] & bit != 0
        indices[pending[is_set]] = (
            cells["rank"] + np.bitwise_count(cells["bits"] & bit - 1)
        )[is_set]
        pending = pending[~is_set]
    return indices


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % np.uint64(n_bits)
    ).view(np.int64)
