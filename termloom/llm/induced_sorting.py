"""Build the suffix array and longest common prefix (LCP) array of one shard in bounded memory.

This is the priority-queue variant of induced sorting (Nong, Zhang and Chan, 2009), which induces
LCP values along with the suffix order (Bingmann, Fischer and Osipov, 2016). A suffix is *S-type* if
it is smaller than the next one and *L-type* otherwise. An S-type suffix preceded by an L-type one
is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, one ascending and one descending scan
through a queue sort the rest. LMS suffixes are sorted by naming the LMS substrings between them and
recursing on the string of names.

The queues, the text and each level's arrays are memory-mapped files. The process itself holds one
batch of tuples at a time, regardless of shard size.
"""

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from termloom.llm.words import run_offsets

# Number of bytes read at a time when comparing suffixes directly.
STEP = 64


class ArrayFileWriter(NamedTuple):
    """An append-only writer for a file-backed array."""

    file: BinaryIO
    kind: np.dtype

    def append(self, chunk: np.ndarray) -> None:
        """Append elements to the file."""
        self.file.write(np.ascontiguousarray(chunk, self.kind))

    def finish(self) -> np.ndarray:
        """Flush and return the full array, which stays readable after the file is closed."""
        self.file.flush()
        if not self.file.tell():
            return np.zeros(0, self.kind)
        return np.asarray(np.memmap(self.file, self.kind, "r+"))


@dataclass(frozen=True)
class SpillManager:
    """Allocates one task's arrays, spilling those over ``array_bytes`` to anonymous temp files.

    The files are in the executor's local spill directory and are deleted when their arrays are
    released. No other task reads them, so a failed task can simply be retried.
    """

    batch: int = 1 << 15
    array_bytes: int = 1 << 21

    def zeros(self, length: int, kind: np.dtype) -> np.ndarray:
        """Return a new array of zeros."""
        if length * np.dtype(kind).itemsize <= self.array_bytes:
            return np.zeros(length, kind)
        with self._file() as file:
            return np.asarray(np.memmap(file, kind, "w+", shape=length))

    def store(self, chunks: Iterable[np.ndarray], kind: np.dtype) -> np.ndarray:
        """Concatenate a stream of chunks into one file-backed array."""
        with self.writer(kind) as writer:
            for chunk in chunks:
                writer.append(chunk)
            return writer.finish()

    @contextmanager
    def writer(self, kind: np.dtype) -> Iterator[ArrayFileWriter]:
        """Open a writer for an array of unknown length."""
        with self._file() as file:
            yield ArrayFileWriter(file, kind)

    def spans(self, length: int) -> list[slice]:
        """Split ``range(length)`` into batch-sized slices."""
        return [
            slice(i, min(i + self.batch, length)) for i in range(0, length, self.batch)
        ]

    def _file(self) -> BinaryIO:
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        return tempfile.TemporaryFile(
            dir=local_dirs[os.getpid() % len(local_dirs)] or None
        )


class Suffixes(NamedTuple):
    """A sequence of suffix positions, each with its LCP length relative to the previous entry."""

    positions: np.ndarray
    common: np.ndarray


class SuffixQueue:
    """A file-backed monotone priority queue of ``(position, LCP)`` tuples.

    The number of tuples per priority is known in advance, so each priority has a contiguous bucket
    that is written and read sequentially. Popping takes all tuples up to the first empty slot,
    since nothing pushed later can precede them.
    """

    def __init__(self, spill: SpillManager, sizes: np.ndarray, lcp_dtype: np.dtype):
        self._tails = spill.zeros(len(sizes) + 1, sizes.dtype)
        np.cumsum(sizes, out=self._tails[1:], dtype=sizes.dtype)
        self._length = int(self._tails[-1])
        self._batch = spill.batch
        self._positions = spill.zeros(self._length + 1, sizes.dtype)
        self._positions[:] = -1
        self._common = spill.zeros(self._length + 1, lcp_dtype)

    def push(
        self, priorities: np.ndarray, runs: np.ndarray, suffixes: Suffixes
    ) -> None:
        """Push suffixes delimited by the offsets in ``runs``, one run per distinct priority."""
        sizes = runs[1:] - runs[:-1]
        slots = np.repeat(self._tails[priorities] - runs[:-1], sizes) + np.arange(
            runs[-1]
        )
        self._tails[priorities] += sizes
        self._positions[slots], self._common[slots] = suffixes

    def n_before(self, priority: int) -> int:
        """Return how many tuples precede the next one pushed with ``priority``."""
        return int(self._tails[priority])

    def drain(self) -> Iterator[Suffixes]:
        """Pop batches in order. The caller may keep pushing and update a batch's LCPs in place."""
        head = size = 0
        while head < self._length:
            lookahead = self._positions[head : head + min(4 * size + 1024, self._batch)]
            size = int((lookahead < 0).argmax()) or len(lookahead)
            yield Suffixes(lookahead[:size], self._common[head : head + size])
            head += size

    def turned(self) -> Suffixes:
        """Return all popped suffixes in reverse order."""
        return Suffixes(self._positions[:-1][::-1], self._common[1:][::-1])


class RangeMinima:
    """Streaming range minimum queries over the LCP values of popped tuples.

    From past batches, only values smaller than every later value are retained. This monotonic
    stack stays small because LCP values are capped.
    """

    def __init__(self, kind: np.dtype):
        self.now = 0
        self._times = np.zeros(0, np.int64)
        self._values = np.zeros(0, kind)

    def advance(
        self, batch: np.ndarray, since: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Consume a batch and return the minimum of each query range.

        Ranges run from stream offsets ``since`` through batch indices ``last``, inclusive.
        """
        n_past = len(self._times)
        start = since - (self.now - n_past)
        cross_batch = np.flatnonzero(since < self.now)
        start[cross_batch] = self._times.searchsorted(since[cross_batch])
        end = last + (n_past + 1)
        powers = np.frexp(end - start)[1] - 1
        table = np.empty((powers.max(initial=0) + 1, n_past + len(batch)), batch.dtype)
        table[0, :n_past], table[0, n_past:] = self._values, batch
        for power in range(len(table) - 1):
            half, prev_row = 1 << power, table[power]
            np.minimum(prev_row[:-half], prev_row[half:], out=table[power + 1, :-half])
        suffix_min = np.minimum.accumulate(table[0, ::-1])[::-1]
        retained = run_offsets(suffix_min)[1:] - 1
        new_times = retained[retained >= n_past] + (self.now - n_past)
        self._times = np.concatenate(
            [self._times[retained[retained < n_past]], new_times]
        )
        self._values, self.now = suffix_min[retained], self.now + len(batch)
        flat = table.ravel()
        row_offsets = powers * table.shape[1]
        return np.minimum(
            flat[row_offsets + start], flat[row_offsets + end - (1 << powers)]
        )


class Level(NamedTuple):
    """The string at one recursion level. Each priority is twice the symbol, plus 1 if S-type."""

    priorities: np.ndarray
    sizes: np.ndarray
    to_bytes: Callable[[np.ndarray], np.ndarray]


def sort_suffixes(
    chunks: Iterable[np.ndarray], max_lcp: int, spill: SpillManager
) -> Suffixes:
    """Sort the suffixes of the concatenated byte chunks, capping LCP values at ``max_lcp``."""
    padded = spill.store(_pad_with_zeros(chunks), np.uint8)
    if len(padded) == STEP:
        return Suffixes(np.zeros(0, np.int32), np.zeros(0, np.int32))
    return _SuffixSorter(padded, max_lcp, spill).sort(
        padded[:-STEP], 256, lambda pos: pos
    )


def _pad_with_zeros(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    yield from chunks
    yield np.zeros(STEP, np.uint8)


class _SuffixSorter:
    """Recursive induced sorter. At every level, LCPs are measured in bytes of the original text."""

    def __init__(self, padded: np.ndarray, max_lcp: int, spill: SpillManager):
        self.windows = sliding_window_view(padded, STEP)
        self.n_bytes = len(padded) - STEP
        self.cap, self.spill = max_lcp, spill
        self.index_kind = np.int32 if self.n_bytes < 1 << 30 else np.int64
        self.common_kind = np.min_scalar_type(max_lcp)

    def sort(self, symbols: np.ndarray, n_symbols: int, to_bytes: Callable) -> Suffixes:
        spill = self.spill
        level = Level(*self._priorities(symbols, n_symbols), to_bytes)
        positions = (
            np.arange(span.start, span.stop) for span in spill.spans(len(symbols))
        )
        lms = spill.store(
            (p[self._is_valley(level, p)] for p in positions), self.index_kind
        )
        seeds = Suffixes(lms, np.broadcast_to(self.common_kind.type(1), len(lms)))
        if len(lms) > 1:
            names, n_names = self._names(
                level, lms, self._induce(level, seeds, naming=True)
            )
            spans = spill.spans(len(lms))
            byte_offsets = spill.store(
                (to_bytes(lms[span]) for span in spans), self.index_kind
            )
            reduced = self.sort(names, n_names, byte_offsets.take)
            sorted_lms = (lms[reduced.positions[span]] for span in spans)
            seeds = Suffixes(spill.store(sorted_lms, self.index_kind), reduced.common)
        return self._induce(level, seeds, naming=False)

    def _priorities(
        self, symbols: np.ndarray, n_symbols: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Classify positions as L- or S-type, right to left; return priorities and bucket sizes."""
        priorities = self.spill.zeros(len(symbols), np.min_scalar_type(2 * n_symbols))
        sizes = self.spill.zeros(2 * n_symbols, self.index_kind)
        sentinel = -1
        for span in reversed(self.spill.spans(len(symbols))):
            # The sentinel is just above the next symbol's value if S-type, just below if L-type.
            values = np.append(2 * symbols[span].astype(np.int64), sentinel)
            runs = run_offsets(values)[:-1]
            is_s_type = np.repeat(np.diff(values[runs]) > 0, np.diff(runs))
            priorities[span] = values[:-1] + is_s_type
            np.add.at(sizes, priorities[span], sizes.dtype.type(1))
            sentinel = values[0] + (1 if is_s_type[0] else -1)
        return priorities, sizes

    def _is_valley(self, level: Level, positions: np.ndarray) -> np.ndarray:
        prev_priorities = level.priorities[np.maximum(positions - 1, 0)]
        return level.priorities[positions] & 1 > prev_priorities & 1

    def _names(
        self, level: Level, lms: np.ndarray, induced: Suffixes
    ) -> tuple[np.ndarray, int]:
        """Name the LMS substrings by rank. An LCP of 0 in ``induced`` marks each new substring."""
        names = self.spill.zeros(len(level.priorities) // 2 + 1, self.index_kind)
        n_names = n_groups = last_group = 0
        for span in self.spill.spans(len(induced.positions)):
            group_ids = n_groups + np.cumsum(induced.common[span] == 0)
            indices = self._is_valley(level, induced.positions[span]).nonzero()[0]
            if len(indices):
                ranks = n_names + np.cumsum(
                    np.diff(group_ids[indices], prepend=last_group) > 0
                )
                names[induced.positions[span][indices] // 2] = ranks - 1
                n_names = int(ranks[-1])
                last_group = group_ids[indices[-1]]
            n_groups = group_ids[-1]
        in_text_order = (names[lms[span] // 2] for span in self.spill.spans(len(lms)))
        return self.spill.store(in_text_order, self.index_kind), n_names

    def _induce(self, level: Level, lms: Suffixes, naming: bool) -> Suffixes:
        """Induce L-type suffixes in an ascending scan, then S-type suffixes in a descending one.

        With ``naming``, suffixes are compared only up to the next LMS position, and ``common`` only
        indicates whether two are equal up to that point.
        """
        sizes = self.spill.zeros(len(level.sizes), self.index_kind)
        sizes[::2] = level.sizes[::2]
        for span in self.spill.spans(len(lms.positions)):
            np.add.at(sizes, level.priorities[lms.positions[span]], sizes.dtype.type(1))
        l_suffixes = self._sweep(level, lms, sizes, 0, naming)
        return self._sweep(level, l_suffixes, level.sizes[::-1], 1, naming)

    def _sweep(
        self,
        level: Level,
        seeds: Suffixes,
        sizes: np.ndarray,
        is_s_type: int,
        naming: bool,
    ) -> Suffixes:
        """Pop suffixes in order, pushing each predecessor whose type matches ``is_s_type``."""
        queue = SuffixQueue(self.spill, sizes, self.common_kind)
        minima = RangeMinima(self.common_kind)
        pushed_at = self.spill.zeros(len(sizes), np.int64)

        def group_by_bucket(
            positions: np.ndarray, suffix_type: int
        ) -> tuple[np.ndarray, ...]:
            priorities = level.priorities[positions]
            indices = ((priorities & 1 == suffix_type) & (positions >= 0)).nonzero()[0]
            indices = indices[priorities[indices].argsort(kind="stable")]
            runs = run_offsets(priorities[indices])
            buckets = priorities[indices[runs[:-1]]].astype(np.int64)
            return indices, len(sizes) - 1 - buckets if is_s_type else buckets, runs

        for span in self.spill.spans(len(seeds.positions)):
            indices, buckets, runs = group_by_bucket(
                seeds.positions[span], 1 - is_s_type
            )
            queue.push(
                buckets, runs, Suffixes(*(field[span][indices] for field in seeds))
            )
        if not is_s_type:
            last_pos = np.array([len(level.priorities) - 1])
            queue.push(*group_by_bucket(last_pos, 0)[1:], Suffixes(last_pos, 0))
        prev_pos, n_induced = -1, 0
        for batch in queue.drain():
            positions = batch.positions.astype(np.int64)
            # A new bucket has a different first symbol or type, so no LCP was induced at its start.
            starts = run_offsets(level.priorities[positions])[:-1]
            if (
                prev_pos < 0
                or level.priorities[prev_pos] == level.priorities[positions[0]]
            ):
                starts = starts[1:]
                batch.common[0] *= prev_pos >= 0
            before = np.where(starts > 0, positions[starts - 1], prev_pos)
            batch.common[starts] = (
                0 if naming else self._compare(level, before, positions[starts])
            )
            prev_pos = positions[-1]

            # Position 0 induces nothing, so use it to mask suffixes that were already processed.
            positions[: max(n_induced - minima.now, 0)] = 0
            # The LCP of neighbors in a bucket is their first symbol plus their successors' LCP.
            indices, buckets, runs = group_by_bucket(positions - 1, is_s_type)
            times = indices + (minima.now + 1)
            since = np.empty_like(times)
            since[1:], since[runs[:-1]] = times[:-1], pushed_at[buckets]
            pushed_at[buckets] = times[runs[1:] - 1]
            lcp = minima.advance(batch.common, since, indices)
            induced = positions[indices] - 1
            width = (
                0 if naming else level.to_bytes(induced + 1) - level.to_bytes(induced)
            )
            is_single_bucket = len(indices) == len(positions) and len(buckets) == 1
            if is_single_bucket and queue.n_before(buckets[0]) == minima.now:
                # In runs of one symbol each batch induces a similar one, so induce them in bulk.
                repeats = np.arange(self._repetitions(level, positions))[:, None]
                induced = (induced - repeats).ravel()
                lcp = lcp + repeats * width
                n_induced = pushed_at[buckets] = (
                    minima.now + len(induced) - len(positions)
                )
            lcp = np.minimum(lcp + width, self.cap).ravel()
            queue.push(
                buckets, np.append(runs[:-1], len(induced)), Suffixes(induced, lcp)
            )
        return queue.turned()

    def _repetitions(self, level: Level, positions: np.ndarray) -> int:
        """Count how many steps back all positions keep the same priority.

        The result is at least 1 and is bounded by the batch size.
        """
        steps = np.arange(
            1, min(self.spill.batch // len(positions), positions.min(), 1024) + 1
        )
        matches = (
            level.priorities[positions - steps[:, None]]
            == level.priorities[positions[0]]
        )
        return max(int(np.logical_and.accumulate(matches.all(axis=1)).sum()), 1)

    def _compare(self, level: Level, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the capped LCP of each suffix pair by comparing bytes directly."""
        left = level.to_bytes(left)
        right = level.to_bytes(right)
        lcp = np.minimum(self.n_bytes - np.maximum(left, right), self.cap)
        pending, depth = np.arange(len(left)), 0
        while len(pending):
            differs = (
                self.windows[left[pending] + depth]
                != self.windows[right[pending] + depth]
            )
            first_mismatch = np.where(
                differs.any(axis=1), depth + differs.argmax(axis=1), self.cap
            )
            lcp[pending] = np.minimum(lcp[pending], first_mismatch)
            depth += STEP
            pending = pending[lcp[pending] > depth]
        return lcp
