"""Corpus word counts, and the mapping from words to the units used for clustering.

Each frequent word is its own unit. Rare words have too few contexts for that, so they share units
by suffix bucket, which also covers out-of-vocabulary words. The most common words are broadcast, up
to the broadcast limit. The rest stay in a distributed table and are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2, when

from termloom.functions.batches import to_lists
from termloom.llm import words
from termloom.llm.exchange import N_TOP_WORDS
from termloom.llm.tallies import sum_partition_arrays
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import add_row_number
from termloom.scaling.workspace import get_broadcast_limit, materialize_as_table

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""
ENDING_BYTES, N_ENDINGS = 3, 2048
# Each task pre-aggregates word counts over this much text before emitting them to the shuffle.
COUNT_CHUNK_BYTES = 16 << 20
# Memory per broadcast word: its hash, its count and a class reassignment.
WORD_BYTES = 40
# Word counts are binned on a log scale, with this many bins per doubling.
LEVELS_PER_OCTAVE = 64


class Tokens(NamedTuple):
    """A tokenized batch of texts, with ``END`` after each text's words."""

    offsets: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    other_words: pa.Array


class Lexicon(NamedTuple):
    """Broadcast hashes and counts of the most common words, sorted by descending count.

    Unit 0 is ``END``, followed by the ``n_single`` frequent words in that order. The suffix buckets
    come after the first ``n_leading`` words, because tasks must always have their classes in memory.
    """

    common: Broadcast
    n_single: int
    n_texts: int

    @property
    def n_leading(self) -> int:
        """The number of word units before the suffix buckets."""
        return min(self.n_single, N_TOP_WORDS - 1)

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count, or its suffix unit and 0 if it was not broadcast."""
        index, counts = self.common.value
        ranks = index.get_indexer(words.hash_strings(tokens))
        units = 1 + ranks + N_ENDINGS * (ranks >= self.n_leading)
        fallback_indices = np.flatnonzero((ranks < 0) | (ranks >= self.n_single))
        units[fallback_indices] = (
            1 + self.n_leading + _endings(tokens, fallback_indices)
        )
        return units, counts.take(ranks)

    def tokens(
        self, chunk: pa.RecordBatch, classes: np.ndarray | None = None
    ) -> Tokens:
        """Tokenize column ``text``, labelling tokens with their units or those units' ``classes``.

        Labels joined by ``with_far_labels`` override the suffix bucket labels.
        """
        tokens, offsets = words.split_words(pc.ascii_lower(chunk["text"]))
        units, counts = self.look_up(tokens)
        labels = units if classes is None else classes[units].astype(np.int64)
        missing_indices = np.flatnonzero(counts == 0)
        if "far" in chunk.schema.names:
            labels[missing_indices] = pc.coalesce(
                chunk["far"].flatten(), labels[missing_indices]
            ).to_numpy()
        return Tokens(
            offsets + np.arange(len(offsets)),
            np.insert(labels, offsets[1:], 0),
            np.insert(counts, offsets[1:], self.n_texts),
            to_lists(
                missing_indices.searchsorted(offsets), tokens.take(missing_indices)
            ),
        )

    def with_far_labels(
        self, texts: DataFrame, label_lookup: Lookup | None
    ) -> DataFrame:
        """Join in the ``label`` of any frequent words that were not broadcast, as ``far``."""
        if label_lookup is None:
            return texts

        def find_missing_words(chunk: pa.Array) -> pa.Array:
            return self.tokens(pa.record_batch({"text": chunk})).other_words

        missing_words = words.map_texts(
            col("text"), find_missing_words, "array<string>"
        )
        with_missing_words = texts.withColumn("others", missing_words)
        return label_lookup.translate(
            with_missing_words, "others", "label", "far", keep_misses=True
        ).drop("others")


@dataclass(frozen=True)
class Vocabulary:
    """A corpus vocabulary; ``table`` holds each distinct token as ``word`` with its ``count``.

    ``far`` maps each frequent word missing from the lexicon to its unit, as ``label``; those units
    start at ``n_near``. ``n_units`` and ``n_tokens`` hold the size and token count of each
    consecutive range of units.
    """

    table: DataFrame
    lexicon: Lexicon
    far: Lookup | None
    n_near: int
    n_units: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(
        cls, texts: DataFrame, min_count: int, max_broadcast_words: int | None
    ) -> "Vocabulary":
        """Count the words in column ``text``. Frequent words occur at least ``min_count`` times."""
        spark = texts.sparkSession
        # Counts are already pre-aggregated per task, so skip a second map-side aggregation.
        partial_counts = texts.mapInArrow(
            _count_words, "word string, count bigint"
        ).repartition("word")
        table = materialize_as_table(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        word_counts = table.where(col("word") != END)
        is_frequent = col("count") >= min_count
        histogram = word_counts.groupBy(
            is_frequent, floor(LEVELS_PER_OCTAVE * log2("count"))
        )
        histogram = histogram.agg(F.max("count"), count("*"), F.sum("count")).collect()
        histogram = np.array(
            sorted((row[2:] for row in histogram), reverse=True), np.int64
        )
        max_counts, bin_sizes, bin_totals = histogram.reshape(-1, 3).T
        capacity = (
            get_broadcast_limit(spark) // WORD_BYTES
            if max_broadcast_words is None
            else max_broadcast_words
        )
        is_broadcast = col("count") > int(
            max_counts[np.cumsum(bin_sizes) > capacity].max(initial=0)
        )
        bin_sizes = bin_sizes[max_counts >= min_count]
        bin_totals = bin_totals[max_counts >= min_count]

        broadcast_words = (
            word_counts.where(is_broadcast).select("count", _word_hash_key()).toArrow()
        )
        broadcast_words = broadcast_words.sort_by(
            [("count", "descending"), ("key", "ascending")]
        )
        counts = broadcast_words["count"].to_numpy()
        index = pd.Index(broadcast_words["key"].to_numpy().view(np.uint64))
        n_texts = table.where(col("word") == END).agg(F.sum("count")).first()[0] or 0
        # Words missing from the index get position -1, which selects the appended zero count.
        broadcast_counts = spark.sparkContext.broadcast((index, np.append(counts, 0)))
        lexicon = Lexicon(broadcast_counts, int(bin_sizes.sum()), n_texts)
        distributed_lookup = None
        if len(broadcast_words) < lexicon.n_single:
            distributed_lookup = _build_distributed_lookup(
                word_counts.where(is_frequent & ~is_broadcast),
                len(broadcast_words),
                lexicon.n_leading,
            )

        def count_suffix_tokens(batches: words.Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                yield np.bincount(
                    _endings(batch["word"]), batch["count"].to_numpy(), N_ENDINGS
                )

        suffix_counts = sum_partition_arrays(
            word_counts.where(~is_frequent), count_suffix_tokens, N_ENDINGS
        )
        n_local_units = (
            1
            + N_ENDINGS
            + max(min(len(broadcast_words), lexicon.n_single), lexicon.n_leading)
        )
        return cls(
            table,
            lexicon,
            distributed_lookup,
            n_local_units,
            *_compute_unit_ranges(bin_sizes, bin_totals, suffix_counts, lexicon)
        )


def _count_words(batches: words.Batches) -> Iterator[pa.RecordBatch]:
    for chunk in words.gathered(batches, COUNT_CHUNK_BYTES):
        parts = (pc.ascii_lower(part["text"]) for part in words.split_batches([chunk]))
        word_counts = pa.chunked_array(
            words.split_words(part)[0] for part in parts
        ).value_counts()
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])
        yield pa.record_batch({"word": [END], "count": [len(chunk)]})


def _endings(tokens: pa.Array, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hash the words at ``indices`` into suffix buckets by their last bytes."""
    data, offsets = words.raw_bytes(tokens)
    # Pad the buffer: the end token is empty, so its start offset is out of bounds if it comes last.
    data = np.append(data, np.uint8(0))
    starts = offsets[:-1][indices]
    ends = offsets[1:][indices]
    suffixes = 0
    for i in range(1, ENDING_BYTES + 1):
        suffixes = suffixes << 8 | data.take(np.maximum(ends - i, starts)).astype(
            np.int64
        )
    return (words.mix64(suffixes) % N_ENDINGS).view(np.int64)


def _word_hash_key() -> Column:
    def hash_words(tokens: pa.Array) -> pa.Array:
        return pa.array(words.hash_strings(tokens).view(np.int64))

    return words.map_texts(col("word"), hash_words, "long").alias("key")


def _build_distributed_lookup(
    word_counts: DataFrame, n_broadcast: int, n_leading: int
) -> Lookup:
    """Build a distributed word-to-unit lookup, with ranks starting after the broadcast words."""
    ranked = add_row_number(
        word_counts.select("*", _word_hash_key()),
        [desc("count"), "key", "word"],
        "rank",
    )
    rank = col("rank") + n_broadcast
    unit = 1 + rank + when(rank >= n_leading, N_ENDINGS).otherwise(0)
    return Lookup(ranked.select("word", unit.alias("label")), "word")


def _compute_unit_ranges(
    bin_sizes: np.ndarray,
    bin_totals: np.ndarray,
    suffix_counts: np.ndarray,
    lexicon: Lexicon,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert frequent-word histogram bins to unit ranges, inserting ``END`` and suffix buckets."""
    bounds = words.lengths_to_offsets(bin_sizes)
    knots = np.union1d(bounds, [lexicon.n_leading])
    n_tokens = np.diff(np.interp(knots, bounds, words.lengths_to_offsets(bin_totals)))
    insert_positions = [0, *[knots.searchsorted(lexicon.n_leading)] * N_ENDINGS]
    n_tokens = np.insert(n_tokens, insert_positions, [lexicon.n_texts, *suffix_counts])
    return np.insert(np.diff(knots), insert_positions, 1), n_tokens.astype(np.int64)
