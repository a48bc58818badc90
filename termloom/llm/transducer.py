"""Compute text statistics for quality filters in one table-driven pass over the UTF-8 bytes.

A finite-state transducer looks up each (state, byte) pair in two tables, which give the next state
and the output flags. The spans between word boundary flags are inserted into a hash table that
verifies every match against the actual bytes, so the distinct word count is exact.

The state after any three bytes is independent of earlier input. The input is therefore split into
lanes that each start with three warm-up bytes, and all lanes advance together in vectorized steps.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from termloom.llm import words

COUNTS = ("n_words", "n_distinct_words", "n_code_points", "n_capitals", "n_symbols")
SPACES = b" \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Within a word, the state is the number of UTF-8 continuation bytes still expected: 0 to 3.
BETWEEN_WORDS, N_STATES = 4, 5
WORD_EDGE = 1
CONTINUATION = 2
CAPITAL = 4
SYMBOL = 8
LANE_BYTES, RUN_UP_BYTES = 61, 3


class Transducer:
    """Transition and output tables for a given set of ASCII ``symbols``.

    In malformed UTF-8, each truncated sequence or invalid byte counts as one code point.
    """

    def __init__(self, symbols: str):
        if not symbols.isascii() or set(symbols.encode()) & set(SPACES):
            raise ValueError("Symbols must be ASCII characters other than white space")
        transitions = [
            _step(state, byte, symbols)
            for state in range(N_STATES)
            for byte in range(256)
        ]
        self._next_row = np.array([256 * state for state, _ in transitions], np.intp)
        self._signals = np.array([flags for _, flags in transitions], np.uint8)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``COUNTS`` fields for each text. Texts must be non-null."""
        data, offsets = words.raw_bytes(texts)
        # Append a space to each text to terminate its last word and reset the state.
        data, offsets = np.insert(data, offsets[1:], SPACES[0]), offsets + np.arange(
            len(offsets)
        )
        flags = self.run(data)

        def find_positions(flag: int) -> np.ndarray:
            return np.flatnonzero((flags & flag) != 0)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(positions.searchsorted(offsets))

        starts, ends = find_positions(WORD_EDGE).reshape(-1, 2).T.copy()
        n_words = count_per_text(starts)
        is_inserted = SpanTable(data, starts, ends - starts, n_words).insert_all()
        n_code_points = (
            np.diff(offsets) - 1 - count_per_text(find_positions(CONTINUATION))
        )
        char_class_counts = (
            count_per_text(find_positions(flag)) for flag in (CAPITAL, SYMBOL)
        )
        counts = (
            n_words,
            count_per_text(starts[is_inserted]),
            n_code_points,
            *char_class_counts,
        )
        return pa.StructArray.from_arrays(counts, COUNTS)

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the output flags for each byte, starting in the ``BETWEEN_WORDS`` state."""
        n_lanes = len(data) // LANE_BYTES + 1
        padding = RUN_UP_BYTES, n_lanes * LANE_BYTES - len(data)
        padded = np.pad(data, padding, constant_values=SPACES[0])
        steps = sliding_window_view(padded, RUN_UP_BYTES + LANE_BYTES)[
            ::LANE_BYTES
        ].T.copy()
        row_offsets = np.full(n_lanes, 256 * BETWEEN_WORDS)
        for step in steps:
            indices = row_offsets + step
            row_offsets, step[:] = self._next_row[indices], self._signals[indices]
        return steps[RUN_UP_BYTES:].T.ravel()[: len(data)]


class SpanTable:
    """An open-addressing hash set of byte spans, with a separate region for each text's words."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        n_words: np.ndarray,
    ):
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self._starts = starts
        self._lengths = lengths
        self._n_words = n_words
        self._heads = self._eights[starts] & words.LOW_BYTES[np.minimum(lengths, 8)]

    def insert_all(self) -> np.ndarray:
        """Insert all spans and return a mask of those stored: one per distinct word per text."""
        capacities = 2 * self._n_words
        region_starts = np.repeat(
            words.lengths_to_offsets(capacities)[:-1], self._n_words
        )
        region_sizes = np.repeat(capacities, self._n_words)
        slots = region_starts + (
            (self._hashes() >> 33).view(np.int64) * region_sizes >> 31
        )
        table = np.full(capacities.sum(), -1)
        pending = np.arange(len(slots))
        while len(pending):
            is_free = table[slots] < 0
            table[slots[is_free]] = pending[is_free]
            collisions = np.flatnonzero(~self._equal(pending, table[slots]))
            pending = pending[collisions]
            slots = slots[collisions] + 1
            slots -= region_sizes[pending] * (
                slots == region_starts[pending] + region_sizes[pending]
            )
        is_inserted = np.zeros(len(region_starts) + 1, bool)
        is_inserted[table] = True
        return is_inserted[:-1]

    def _hashes(self) -> np.ndarray:
        hashes = self._heads.copy()
        long_spans = np.flatnonzero(self._lengths > 8)
        tails, remaining_bytes, offsets = self._tails(long_spans)
        salted = words.mix64(
            tails + remaining_bytes.view(np.uint64) * words.GOLDEN_RATIO
        )
        hashes[long_spans] += np.add.reduceat(salted, offsets)
        return words.mix64(hashes)

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare spans for exact byte equality. The first eight bytes suffice for most words."""
        lengths = self._lengths[left]
        is_equal = (self._heads[left] == self._heads[right]) & (
            lengths == self._lengths[right]
        )
        candidates = np.flatnonzero(is_equal & (lengths > 8) & (left != right))
        tails, _, offsets = self._tails(left[candidates])
        is_equal[candidates] = np.logical_and.reduceat(
            tails == self._tails(right[candidates])[0], offsets
        )
        return is_equal

    def _tails(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split long spans into 8-byte blocks, skipping the first block of each.

        Returns the blocks, the bytes remaining at each block, and each span's offset in the blocks.
        """
        starts = self._starts[spans]
        lengths = self._lengths[spans]
        n_blocks = (lengths - 1) // 8
        block_starts = words.concat_ranges(starts + 8, n_blocks, step=8)
        remaining_bytes = np.repeat(starts + lengths, n_blocks) - block_starts
        tails = (
            self._eights[block_starts] & words.LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        return tails, remaining_bytes, words.lengths_to_offsets(n_blocks)[:-1]


def _step(state: int, byte: int, symbols: str) -> tuple[int, int]:
    """Return the next state and the output flags for a (state, byte) pair."""
    if byte in SPACES:
        return BETWEEN_WORDS, WORD_EDGE * (state != BETWEEN_WORDS)
    if 0x80 <= byte < 0xC0 and 0 < state < BETWEEN_WORDS:
        return state - 1, CONTINUATION
    n_continuation_bytes = (
        (byte >= 0xC2) + (byte >= 0xE0) + (byte >= 0xF0) if byte < 0xF5 else 0
    )
    char_flags = CAPITAL * (byte in CAPITALS) | SYMBOL * (chr(byte) in symbols)
    return n_continuation_bytes, WORD_EDGE * (state == BETWEEN_WORDS) | char_flags
