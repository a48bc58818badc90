"""Distributed exchange clustering of words (Kneser and Ney, 1993).

The objective is the likelihood of a class bigram model, and each pass considers every word. The
most frequent words interact too strongly to move in parallel, so they move sequentially using a
fixed-size count matrix. For each remaining word, a task finds the best class while holding all
other words fixed (Uszkoreit and Brants, 2008). Spark then recomputes the exact counts. If the
parallel moves achieve too little of their estimated gain, only the better half is retried, so the
likelihood never decreases.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    log2,
    sort_array,
    struct,
)

from termloom.functions.batches import list_offsets
from termloom.llm import moves, words
from termloom.llm.bigrams import SIDES, Layout, Side
from termloom.llm.rows import hash_uniform
from termloom.llm.tallies import sum_partition_arrays
from termloom.scaling.workspace import (
    materialize,
    materialize_as_table,
    materialize_bucketed,
)

N_TOP_WORDS = 512
# Parallel moves are accepted if they achieve this fraction of the sum of their individual gains.
MIN_GAIN_RATIO = 0.1
# Moves are ranked by gain per token on a log scale, with this many levels per doubling.
LEVELS_PER_OCTAVE = 8
BLOCKS_PER_TASK = 64
MOVE_SCHEMA = "word bigint, target bigint, gain bigint, n_tokens double"


@dataclass(frozen=True)
class Classes:
    """Class assignments: an array for the lowest word IDs, a ``(word, class)`` table for others."""

    near: np.ndarray
    far: DataFrame | None

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with ``word`` and ``class`` for all words."""
        near = pa.table(
            {"word": np.arange(len(self.near)), "class": self.near.astype(np.int64)}
        )
        near_df = spark.createDataFrame(near)
        return near_df if self.far is None else near_df.unionByName(self.far)

    def after(self, moves_df: DataFrame) -> "Classes":
        """Return new assignments with each ``word`` in ``moves_df`` moved to its ``target``."""
        updates = moves_df.filter(col("word") < len(self.near)).toArrow()
        near = self.near.copy()
        near[updates["word"].to_numpy()] = updates["target"].to_numpy()
        if self.far is None:
            return Classes(near, None)
        joined_df = self.far.join(moves_df.hint("merge"), "word", "left")
        far_df = joined_df.select("word", coalesce("target", "class").alias("class"))
        return Classes(near, materialize_as_table(far_df))

    def beside(self, blocks: DataFrame) -> DataFrame:
        """Add ``far_classes`` for each block's ``far`` words without shuffling the blocks."""
        if self.far is None:
            return blocks.withColumn("far_classes", col("far"))
        far_words_df = blocks.select("block", explode("far").alias("word"))
        ordered_classes = sort_array(collect_list(struct("word", "class")))["class"]
        by_block = far_words_df.join(self.far.hint("merge"), "word").groupBy("block")
        by_block = materialize_as_table(
            by_block.agg(ordered_classes.alias("far_classes"))
        )
        return blocks.join(by_block.hint("merge"), "block", "left")


def cluster_words(
    blocks: DataFrame, layout: Layout, n_near: int, n_classes: int, tolerance: float
) -> Classes:
    """Assign a class to each word in the output of ``bigrams.build_neighbor_blocks``.

    Words should be numbered by descending frequency. Word 0 marks text boundaries and is the only
    member of class 0. Iteration stops when a pass gains less than ``tolerance`` nats per token.
    Only the classes of the first ``n_near`` words, which must include the top ``N_TOP_WORDS``, are
    collected to the driver. The choice of ``n_near`` does not affect the assignments.
    """
    near = np.minimum(np.arange(n_near), n_classes - 1).astype(np.int16)
    far_df = None
    spark = blocks.sparkSession
    n_cores = min(spark.sparkContext.defaultParallelism, layout.n_blocks)
    n_tasks = max(layout.n_blocks // BLOCKS_PER_TASK, n_cores)
    if n_near < layout.n_words:
        word_ids_df = spark.range(n_near, layout.n_words).toDF("word")
        far_df = word_ids_df.withColumn("class", least("word", lit(n_classes - 1)))
        blocks = materialize_bucketed(blocks, "block", n_tasks)
    else:
        blocks = materialize_as_table(blocks).coalesce(n_tasks)
    state = _Counted.of(blocks, Classes(near, far_df), n_classes)
    fraction = 1.0
    for iteration in count():
        baseline = moves.class_log_likelihood(state.counts)
        state = state.with_leaders_moved()
        # Jitter breaks ties between equally good moves, which could otherwise oscillate.
        score = (
            col("gain") / col("n_tokens") * (1 + hash_uniform("word", lit(iteration)))
        )
        proposals = state.proposals(has_parts=layout.cuts_any_from(N_TOP_WORDS))
        proposals = proposals.withColumn(
            "level", floor(LEVELS_PER_OCTAVE * log2(score))
        )
        state, fraction = _apply_best_moves(
            state, blocks, materialize(proposals), fraction
        )
        if (
            moves.class_log_likelihood(state.counts) - baseline
            <= tolerance * state.counts.sum()
        ):
            return state.classes


def _apply_best_moves(
    state: "_Counted", blocks: DataFrame, proposals: DataFrame, fraction: float
) -> tuple["_Counted", float]:
    """Apply the best moves that make up ``fraction`` of the estimated gain, backing off if needed.

    Return the new state and the fraction to use in the next pass.
    """
    level_gains = sorted(proposals.groupBy("level").sum("gain").collect(), reverse=True)
    cum_gains = moves.MIN_GAIN * np.cumsum([gain for _, gain in level_gains])
    cutoff = len(level_gains)
    while cutoff:
        cutoff = min(cutoff - 1, cum_gains.searchsorted(fraction * cum_gains[-1]))
        selected_df = proposals.filter(col("level") >= level_gains[cutoff].level)
        trial = _Counted.of(blocks, state.classes.after(selected_df), len(state.counts))
        gain = moves.class_log_likelihood(trial.counts) - moves.class_log_likelihood(
            state.counts
        )
        if gain >= MIN_GAIN_RATIO * cum_gains[cutoff]:
            return trial, (
                min(2 * fraction, 1.0) if 2 * gain > cum_gains[cutoff] else fraction
            )
        fraction /= 2
    return state, fraction


@dataclass(frozen=True)
class _Counted:
    """Class assignments with their exact class bigram ``counts``.

    In ``bigrams``, each top word has its own row and column, separate from its class.
    """

    blocks: DataFrame
    classes: Classes
    bigrams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame, classes: Classes, n_classes: int) -> "_Counted":
        top_classes = classes.near[:N_TOP_WORDS]
        size = len(top_classes) + n_classes
        labels = classes.near + len(top_classes)
        labels[:N_TOP_WORDS] = np.arange(len(top_classes))

        def count_bigrams(batches: words.Batches) -> Iterator[np.ndarray]:
            for block in _rows(batches):
                all_labels = _append_far_values(
                    labels, block["far_classes"], len(top_classes)
                )
                members = _unpack_int64(block["members"])
                after = Side.read(block["after"])
                offsets = np.repeat(
                    size * all_labels[members].astype(np.intp), after.sizes
                )
                yield np.bincount(
                    offsets + all_labels.take(after.others), after.counts, size**2
                )

        blocks = classes.beside(blocks)
        input_df = blocks.select("far_classes", "members", "after")
        bigrams = sum_partition_arrays(input_df, count_bigrams, size**2).reshape(
            size, size
        )
        return cls(
            blocks, classes, bigrams, moves.aggregate_by_class(bigrams, top_classes)
        )

    def with_leaders_moved(self) -> "_Counted":
        near = self.classes.near.copy()
        near[:N_TOP_WORDS], counts = moves.exchange_sequentially(
            self.bigrams, near[:N_TOP_WORDS]
        )
        return replace(self, classes=replace(self.classes, near=near), counts=counts)

    def proposals(self, has_parts: bool) -> DataFrame:
        """Find the best move for all but the top words, with gains in units of ``MIN_GAIN``.

        Words split across blocks are first aggregated by class, which leaves few values per word.
        """
        near = self.classes.near
        counts = self.counts
        n_classes = len(self.counts)

        def propose_for_whole_words(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                yield _propose_moves(*_count_contexts(block, near, n_classes), counts)

        def count_partial_contexts(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                word_ids, class_ids, contexts = _count_contexts(block, near, n_classes)
                rows, cells = contexts.nonzero()
                columns = [
                    word_ids[rows],
                    class_ids[rows],
                    cells,
                    contexts[rows, cells],
                ]
                yield pa.record_batch(columns, names=["word", "home", "cell", "n"])

        def propose_for_split_words(batches: words.Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells, totals = (
                    field.to_numpy() for field in batch["cells"].flatten().flatten()
                )
                contexts = np.zeros((len(batch), 2 * n_classes + 1))
                contexts[words.segment_ids(list_offsets(batch["cells"])), cells] = (
                    totals
                )
                word_ids = batch["word"].to_numpy()
                class_ids = batch["home"].to_numpy()
                yield _propose_moves(word_ids, class_ids, contexts, counts)

        blocks = self.blocks.filter(col("last") >= N_TOP_WORDS)
        is_whole = col("block") % 2 == 0
        split_df = (
            blocks.filter(~is_whole)
            .mapInArrow(
                count_partial_contexts,
                "word bigint, home bigint, cell bigint, n double",
            )
            .groupBy("word", "home", "cell")
            .agg(F.sum("n").alias("n"))
            .groupBy("word", "home")
            .agg(collect_list(struct("cell", "n")).alias("cells"))
            .mapInArrow(propose_for_split_words, MOVE_SCHEMA)
        )
        whole_df = blocks.filter(is_whole).mapInArrow(
            propose_for_whole_words, MOVE_SCHEMA
        )
        return whole_df.union(split_df) if has_parts else whole_df


def _rows(batches: words.Batches) -> Iterator[pa.StructScalar]:
    return (block for batch in batches for block in batch.to_struct_array())


def _unpack_int64(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.int64)


def _append_far_values(
    near: np.ndarray, far: pa.ListScalar, offset: int = 0
) -> np.ndarray:
    """Append a block's ``far`` values, if any, to ``near`` after adding ``offset`` to them."""
    if not far.values:
        return near
    return np.append(near, (far.values.to_numpy() + offset).astype(near.dtype))


def _count_contexts(
    block: pa.StructScalar, near: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return a block's word IDs, their classes, and their context counts.

    Each context row holds neighbor counts by side and class, followed by the self-bigram count.
    """
    classes = _append_far_values(near, block["far_classes"])
    members = _unpack_int64(block["members"])
    offsets = n_classes * np.arange(len(members))
    columns = []
    for side in (Side.read(block[name]) for name in SIDES):
        cells = np.repeat(offsets, side.sizes) + classes.take(side.others)
        totals = np.bincount(cells, side.counts, n_classes * len(members))
        columns.append(totals.reshape(-1, n_classes))
    word_ids = members.copy()
    is_far = members >= len(near)
    word_ids[is_far] = block["far"].values.to_numpy()[members[is_far] - len(near)]
    contexts = np.column_stack([*columns, _unpack_int64(block["own"])]).astype(
        float, copy=False
    )
    return word_ids, classes[members].astype(np.int64), contexts


def _propose_moves(
    word_ids: np.ndarray,
    class_ids: np.ndarray,
    contexts: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    before, after = (side.copy() for side in np.hsplit(contexts[:, :-1], 2))
    for side in before, after:
        side[np.arange(len(class_ids)), class_ids] -= contexts[:, -1]
    profiles = moves.Profiles(class_ids, before, after, contexts[:, -1])
    rows, targets, gains = moves.find_best_moves(counts, profiles)
    proposals = {
        "word": word_ids[rows],
        "target": targets,
        # Use integers so that sums do not depend on aggregation order.
        "gain": np.ceil(gains / moves.MIN_GAIN).astype(np.int64),
        "n_tokens": contexts[rows, : len(counts)].sum(axis=1),
    }
    return pa.record_batch(proposals).filter(word_ids[rows] >= N_TOP_WORDS)
