"""Per-word bigram counts, grouped into bounded-size blocks with a single shuffle.

Word ids start at 0. A block holds a range of words with all their left and right neighbors.
A hot word that exceeds one block is split across several, each with a range of its neighbors.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termloom.llm import parcels, words

BLOCK_TOKENS = 1 << 19
# Fixed overhead per word, in tokens, so that blocks of rare words are also bounded in size.
WORD_TOKENS = 128
SIDES = ("before", "after")
PACKED_COUNTS_SCHEMA = (
    "block bigint, side int, first bigint, size bigint, steps binary, counts binary"
)
# ``far`` lists the block's word ids >= ``n_near``; their block-local id is ``n_near`` + list index.
BLOCK_SCHEMA = (
    "block bigint, last bigint, far array<bigint>, members binary, own binary"
    + "".join(
        f", {side} struct<sizes: binary, others: binary, counts: binary>"
        for side in SIDES
    )
)


@dataclass(frozen=True)
class Layout:
    """Range-partitions bigrams into blocks.

    ``weights[i]`` is the cumulative weight, in tokens, of the word ids below ``knots[i]``.
    Even-numbered blocks hold whole words; odd-numbered blocks hold splits of hot words.
    """

    knots: np.ndarray
    weights: np.ndarray
    block_tokens: int

    @classmethod
    def of(
        cls, n_words: np.ndarray, n_tokens: np.ndarray, block_tokens: int
    ) -> "Layout":
        """Build a layout from the sizes of consecutive ranges of similarly frequent words."""
        weights = words.lengths_to_offsets(n_tokens + WORD_TOKENS * n_words)
        return cls(words.lengths_to_offsets(n_words), weights, block_tokens)

    @property
    def n_words(self) -> int:
        """The total number of words."""
        return int(self.knots[-1])

    @property
    def n_blocks(self) -> int:
        """The approximate number of blocks."""
        return int(self.weights[-1] // self.block_tokens) + 1

    def cuts_any_from(self, min_word_id: int) -> bool:
        """Return whether any word with id >= ``min_word_id`` may be split across blocks."""
        word_weights = np.diff(self.weights) / np.diff(self.knots)
        return bool(
            (word_weights[self.knots[1:] > min_word_id] > self.block_tokens - 1).any()
        )

    def blocks(self, word_ids: np.ndarray, neighbor_ids: np.ndarray) -> np.ndarray:
        """Return the block id of each (word, neighbor) pair; ``word_ids`` should be sorted."""
        runs = words.run_offsets(word_ids)
        distinct_ids = word_ids[runs[:-1]]
        lengths = np.diff(runs)
        starts = self._start(distinct_ids)
        widths = self._start(distinct_ids + 1) - starts
        block_ids = np.repeat(2 * starts.astype(np.int64), lengths)
        hot = np.flatnonzero(widths > 1)
        pair_idx = words.concat_ranges(runs[hot], lengths[hot])
        run_idx = np.repeat(hot, lengths[hot])
        fractions = self._start(neighbor_ids[pair_idx]) / self._start(self.n_words)
        block_ids[pair_idx] = (
            2 * (starts[run_idx] + fractions * widths[run_idx]).astype(np.int64) + 1
        )
        return block_ids

    def _start(self, word_ids: np.ndarray | int) -> np.ndarray:
        return np.interp(word_ids, self.knots, self.weights / self.block_tokens)


class Side(NamedTuple):
    """A block's left or right adjacency lists: list sizes, neighbor ids and bigram counts."""

    sizes: np.ndarray
    others: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, serialized: pa.StructScalar) -> "Side":
        """Deserialize a side. Its counts use the smallest unsigned dtype that fits them."""
        sizes, neighbor_ids, counts = (
            serialized[name].as_buffer() for name in cls._fields
        )
        neighbor_ids = np.frombuffer(neighbor_ids, np.int32)
        itemsize = max(counts.size // max(len(neighbor_ids), 1), 1)
        return cls(
            np.frombuffer(sizes, np.int32),
            neighbor_ids,
            np.frombuffer(counts, f"u{itemsize}"),
        )

    def stored(self) -> pa.StructArray:
        """Serialize to a single-element struct array, in the format that ``read`` expects."""
        dtypes = np.int32, np.int32, np.min_scalar_type(self.counts.max(initial=0))
        fields = [
            pa.array([values.astype(dtype).tobytes()])
            for values, dtype in zip(self, dtypes)
        ]
        return pa.StructArray.from_arrays(fields, self._fields)


def build_neighbor_blocks(
    df: DataFrame,
    to_sequences: Callable[[words.Batches], Iterable[np.ndarray]],
    layout: Layout,
    n_near: int,
) -> DataFrame:
    """Count bigrams in the word id sequences that ``to_sequences`` yields for each partition."""

    def count_bigrams(batches: words.Batches) -> Iterator[pa.RecordBatch]:
        for sequence in to_sequences(batches):
            yield _pack_pair_counts(sequence[1:], sequence[:-1], 0, layout)
            yield _pack_pair_counts(sequence[:-1], sequence[1:], 1, layout)

    def merge_counts(batches: words.Batches) -> Iterator[pa.RecordBatch]:
        for packed in words.group_batches(batches, "block"):
            yield _build_block(packed, layout.n_words.bit_length(), n_near)

    partitioned = df.mapInArrow(count_bigrams, PACKED_COUNTS_SCHEMA).repartition(
        "block"
    )
    return partitioned.sortWithinPartitions("block", "side").mapInArrow(
        merge_counts, BLOCK_SCHEMA
    )


def _pack_pair_counts(
    word_ids: np.ndarray, neighbor_ids: np.ndarray, side: int, layout: Layout
) -> pa.RecordBatch:
    """Count each distinct pair and pack the results by block, delta-encoding the sorted keys."""
    id_bits = layout.n_words.bit_length()
    keys = np.sort(word_ids << id_bits | neighbor_ids)
    runs = words.run_offsets(keys)
    keys = keys[runs[:-1]]
    block_ids = layout.blocks(keys >> id_bits, keys & (1 << id_bits) - 1)
    offsets = words.run_offsets(block_ids)
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = 0
    return pa.record_batch(
        {
            "block": block_ids[offsets[:-1]],
            "side": np.full(len(offsets) - 1, side, np.int32),
            "first": keys[offsets[:-1]],
            "size": np.diff(offsets),
            "steps": parcels.pack(deltas, offsets),
            "counts": parcels.pack(np.diff(runs), offsets),
        }
    )


def _merge_pair_counts(packed: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Merge packed partial counts into sorted distinct keys and their total counts."""
    sizes = packed["size"].to_numpy()
    keys = np.cumsum(parcels.unpack(packed["steps"]))
    keys += np.repeat(
        packed["first"].to_numpy() - keys[words.lengths_to_offsets(sizes)[:-1]], sizes
    )
    order = keys.argsort()
    keys = keys[order]
    runs = words.run_offsets(keys)
    cumulative_counts = words.lengths_to_offsets(
        parcels.unpack(packed["counts"])[order]
    )
    return keys[runs[:-1]], np.diff(cumulative_counts[runs])


def _build_block(packed: pa.RecordBatch, id_bits: int, n_near: int) -> pa.RecordBatch:
    n_before = packed["side"].to_numpy().searchsorted(1)
    merged = _merge_pair_counts(packed[:n_before]), _merge_pair_counts(
        packed[n_before:]
    )
    sides = [
        (keys >> id_bits, keys & (1 << id_bits) - 1, counts) for keys, counts in merged
    ]
    members = np.union1d(
        *(word_ids[words.run_offsets(word_ids)[:-1]] for word_ids, _, _ in sides)
    )
    referenced_ids = [members, *(neighbor_ids for _, neighbor_ids, _ in sides)]
    far_ids = np.unique(np.concatenate([ids[ids >= n_near] for ids in referenced_ids]))

    def to_local_ids(ids: np.ndarray) -> np.ndarray:
        return (
            np.minimum(ids, n_near) + far_ids.searchsorted(ids) if len(far_ids) else ids
        )

    word_ids, neighbor_ids, counts = sides[1]
    self_counts = np.zeros(len(members), np.int64)
    self_pairs = np.flatnonzero(word_ids == neighbor_ids)
    self_counts[members.searchsorted(word_ids[self_pairs])] = counts[self_pairs]
    row = {
        "block": packed["block"][:1],
        "last": members[-1:],
        "far": pa.array([far_ids]),
        "members": [to_local_ids(members).tobytes()],
        "own": [self_counts.tobytes()],
    }
    for name, (word_ids, neighbor_ids, counts) in zip(SIDES, sides):
        sizes = np.diff(word_ids.searchsorted(members), append=len(word_ids))
        row[name] = Side(sizes, to_local_ids(neighbor_ids), counts).stored()
    return pa.record_batch(row)
