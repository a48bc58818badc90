"""Split texts into overlapping tiles per octave of periods and find tandem repeats in each tile.

Word ``i`` *matches* at period ``q`` if it equals word ``i + q``. A run is a long contiguous span of
matches, so for each octave of periods ``[low, 2 * low)`` there is a stride such that every run
covers the interval between two consecutive multiples of it. Those multiples are the *boundaries*.
Two Z-functions per boundary give the forward and backward match lengths for all periods in the
octave (Main and Lorentz, 1984). A tile holds a group of boundaries and the context words they need.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from termloom.functions.batches import list_offsets, to_lists
from termloom.llm import words

# ``origin`` is the word position of a tile's first boundary. Solving a tile replaces its
# ``symbols`` with ``fragments``: matching spans that may continue in other tiles.
TILE_SCHEMA = (
    "digest binary, low bigint, origin bigint, symbols array<int>,"
    " fragments array<struct<period: bigint, start: bigint, end: bigint>>"
)
FRAGMENTS = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("period", "start", "end")])
)
NO_WORD = -1


@dataclass(frozen=True)
class Tiling:
    """Tiling for runs of at least ``least_repeats`` periods and ``least_words`` words.

    ``tile_words`` is the approximate tile size.
    """

    least_repeats: int
    least_words: int
    tile_words: int

    def cut(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split ``(digest, text)`` rows into tiles per octave, dictionary-encoding the words."""
        tokens, offsets = words.split_words(batch["text"])
        symbols = tokens.dictionary_encode().indices.to_numpy()
        n_words = np.diff(offsets)
        for octave in range(
            int(n_words.max(initial=0) // self.least_repeats).bit_length()
        ):
            min_period = 1 << octave
            stride, tile_stride = self._stride_and_core(min_period)
            is_long_enough = n_words >= max(
                self.least_repeats * min_period, self.least_words
            )
            n_tiles = is_long_enough * (
                (n_words - min_period - stride) // tile_stride + 1
            )
            text_indices = np.repeat(np.arange(len(batch)), n_tiles)
            origins = words.concat_ranges(
                np.zeros_like(n_tiles), n_tiles, step=tile_stride
            )
            starts = np.maximum(origins - stride, 0)
            sizes = (
                np.minimum(
                    origins + tile_stride + stride + 2 * min_period,
                    n_words[text_indices],
                )
                - starts
            )
            tile_symbols = symbols[
                words.concat_ranges(offsets[text_indices] + starts, sizes)
            ]
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(text_indices),
                    "low": np.full(len(text_indices), min_period),
                    "origin": origins,
                    "symbols": to_lists(words.lengths_to_offsets(sizes), tile_symbols),
                    "fragments": pa.nulls(len(text_indices), FRAGMENTS),
                }
            )

    def solve(self, batches: words.Batches) -> Iterator[pa.RecordBatch]:
        """Process tiles independently, in any order, and yield those that contain fragments."""
        for batch in batches:
            min_periods = batch["low"].to_numpy()
            for start, end in pairwise(words.run_offsets(min_periods).tolist()):
                if fragments := self._fragments(
                    batch[start:end], int(min_periods[start])
                ):
                    solved = (
                        batch[start:end]
                        .select(["digest", "low", "origin"])
                        .take(list(fragments))
                    )
                    null_symbols = pa.nulls(len(fragments), batch["symbols"].type)
                    solved = solved.append_column("symbols", null_symbols)
                    yield solved.append_column(
                        "fragments", pa.array(fragments.values(), FRAGMENTS)
                    )

    def _stride_and_core(self, min_period: int) -> tuple[int, int]:
        """Return the stride between boundaries and the stride between tiles, in words."""
        min_matches = max(
            (self.least_repeats - 1) * min_period,
            self.least_words - (2 * min_period - 1),
        )
        stride = (min_matches + 1) // 2
        return stride, stride * max(self.tile_words // stride, 1)

    def _fragments(
        self, tiles: pa.RecordBatch, min_period: int
    ) -> dict[int, list[dict[str, int]]]:
        """Return fragments keyed by tile index, merged across adjacent boundaries."""
        stride, tile_stride = self._stride_and_core(min_period)
        symbols = tiles["symbols"].flatten().to_numpy()
        offsets = list_offsets(tiles["symbols"])
        origins = tiles["origin"].to_numpy()
        first_boundaries = offsets[:-1] + np.minimum(origins, stride)
        n_boundaries = (
            np.minimum(offsets[1:] - first_boundaries - min_period, tile_stride)
            // stride
        )
        boundaries = _filter_candidate_boundaries(
            symbols,
            words.concat_ranges(first_boundaries, n_boundaries, stride),
            min_period,
            stride,
        )
        tile_indices = offsets.searchsorted(boundaries, "right") - 1
        positions = boundaries - first_boundaries[tile_indices] + origins[tile_indices]
        fragments, last_fragments = {}, {}
        for tile, boundary, position in zip(
            tile_indices.tolist(), boundaries.tolist(), positions.tolist()
        ):
            before = symbols[max(boundary - stride, offsets[tile]) : boundary].tolist()
            after = symbols[
                boundary : min(
                    boundary + 2 * stride + 2 * min_period, offsets[tile + 1]
                )
            ].tolist()
            for period, n_backward, n_forward in find_boundary_matches(
                before, after, min_period, stride
            ):
                fragment = last_fragments.get((tile, period))
                if fragment and fragment["end"] >= position - n_backward:
                    fragment["end"] = position + n_forward
                else:
                    fragment = {
                        "period": period,
                        "start": position - n_backward,
                        "end": position + n_forward,
                    }
                    last_fragments[tile, period] = fragment
                    fragments.setdefault(tile, []).append(fragment)
        return fragments


def z_function(symbols: list[int], n_positions: int) -> list[int]:
    """Return the common prefix length of ``symbols`` and its first ``n_positions`` suffixes."""
    size = len(symbols)
    z = [size] + [0] * (n_positions - 1)
    left = 0
    right = 0
    for i in range(1, min(n_positions, size)):
        if symbols[i] == symbols[0]:
            n = min(z[i - left], right - i) if i < right else 0
            while i + n < size and symbols[n] == symbols[i + n]:
                n += 1
            z[i] = n
            if i + n > right:
                left, right = i, i + n
    return z


def find_boundary_matches(
    before: list[int], after: list[int], min_period: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(period, backward length, forward length)`` for the matches around a boundary.

    A period must match for a full stride after the boundary. Non-primitive periods are skipped,
    since the shorter period they repeat produces the same span.
    """
    forward = z_function(after, 2 * min_period)
    shortest_period = 1
    periods = []
    for period in range(min_period, 2 * min_period):
        if forward[period] >= stride:
            while shortest_period + forward[shortest_period] < period:
                shortest_period += 1
            if shortest_period == period or period % shortest_period:
                periods.append(period)
    if periods:
        reversed_symbols = (before + after[: periods[-1]] + [NO_WORD] + before)[::-1]
        boundary = len(reversed_symbols) - len(before)
        backward = z_function(reversed_symbols, boundary - periods[0] + 1)
        for period in periods:
            if backward[boundary - period] + forward[period] >= 2 * stride - 1:
                yield period, backward[boundary - period], forward[period]


def _filter_candidate_boundaries(
    symbols: np.ndarray, boundaries: np.ndarray, min_period: int, stride: int
) -> np.ndarray:
    """Keep boundaries where some period matches at the start, middle and end of the stride."""
    padded = np.pad(symbols, (0, min_period), constant_values=NO_WORD)
    rows, shifts = np.nonzero(
        sliding_window_view(padded, min_period)[boundaries + min_period]
        == symbols[boundaries, None]
    )
    for probe in (stride - 1, stride // 2):
        positions = boundaries[rows] + probe
        matches = padded[positions] == padded[positions + min_period + shifts]
        rows, shifts = rows[matches], shifts[matches]
    return boundaries[np.unique(rows)]
