"""Exact top-k inner product search, pruned using segment means and standard deviations.

Split two vectors into segments of ``w`` components. With each segment's mean ``m`` and standard
deviation ``s``, their squared distance is at least ``w * sum((m1 - m2)**2 + (s1 - s2)**2)`` (Hwang,
Han and Ahn, 2012), and shorter segments give a tighter bound. Since
``score = (|q|**2 + |x|**2 - distance**2) / 2``, a vector that is too far from a query cannot beat
its k-th best score. Bounds are applied from coarse to fine, and only unpruned pairs are scored.

Queries are broadcast in blocks based on their measured size, so candidates need no shuffle. Large
candidate tables are searched in randomly assigned stages (column ``wave``) that grow geometrically.
Each stage prunes with the score thresholds from earlier stages, so it emits few rows per query.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
    xxhash64,
)

from termloom.functions.batches import list_offsets
from termloom.llm import words
from termloom.llm.rows import hash_uniform
from termloom.scaling.ranking import top_n_per_group
from termloom.scaling.workspace import (
    get_broadcast_limit,
    materialize_as_table,
    measure,
    make_temp_path,
    repartition_small_scan,
)

SEGMENT_WIDTHS = (16, 4, 2)
# Maximum number of tasks in the first stage, and the growth factor between stages.
STAGE_GROWTH_FACTOR = 16
MATCH_SCHEMA = "query long, query_id long, vec_id long, score long"
# Per-task batch sizes: pairs per pruning step and vector components per scoring step.
STEP_PAIRS, STEP_COMPONENTS = 1 << 19, 1 << 18
QUERY_BATCH_SIZE = 512
# Bounds are computed in floating point, so relax them by more than the worst-case rounding error.
ROUNDING_TOLERANCE = 1e-9
LONG = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all are finite."""
    components = transform(vector, lambda x: x.cast("double"))
    is_finite = forall(
        components, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(is_finite, transform(components, lambda x: floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    wave_growth: int = STAGE_GROWTH_FACTOR,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Both inputs have ``vec_id`` and ``vector``, an integer array. Ties go to the smaller id, and a
    query never matches its own id. Rows with a null id, vector or component are ignored. Shorter
    vectors are zero-padded. Queries are deduplicated, but duplicate candidates can each be
    returned. Scores are clamped to the int64 range.
    """
    if k < 1 or wave_growth < 2:
        raise ValueError("k must be positive, and waves must grow")
    distinct_queries = _filter_valid_vectors(queries).distinct()
    measured_queries = measure(
        distinct_queries.withColumn("query", monotonically_increasing_id())
    )
    # Hash partitioning can be uneven, so size blocks at half the broadcast limit.
    n_blocks = (
        2 * measured_queries.n_bytes // get_broadcast_limit(queries.sparkSession) + 1
    )
    n_blocks, stages = min(
        n_blocks, max(measured_queries.n_rows, 1)
    ), _split_into_stages(candidates, wave_growth)
    block_id = pmod(xxhash64("query"), lit(n_blocks))
    results = [
        _search_query_block(
            measured_queries.table.filter(block_id == i).toArrow(), stages, k
        )
        for i in range(n_blocks)
    ]
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "vec_id", "score"
    )


class Vectors:
    """Integer vectors with precomputed squared norms and segment statistics."""

    def __init__(self, matrix: np.ndarray):
        self.exact = matrix
        values = matrix.astype(np.float64)
        self.squares = (values**2).sum(axis=1)
        self.levels = []
        for width in SEGMENT_WIDTHS:
            segments = values.reshape(len(values), -1, width)
            statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            self.levels.append(np.sqrt(width) * statistics)

    @classmethod
    def of(cls, vectors: pa.Array, length: int) -> "Vectors":
        """Truncate vectors to ``length`` and zero-pad them to a multiple of the widest segment."""
        vectors = pc.list_slice(vectors, 0, max(length, 1))
        max_width = SEGMENT_WIDTHS[0]
        matrix = np.zeros(
            (len(vectors), max(ceil(length / max_width), 1) * max_width), np.int64
        )
        has_value = np.arange(matrix.shape[1]) < np.diff(list_offsets(vectors))[:, None]
        matrix[has_value] = vectors.flatten().to_numpy()
        return cls(matrix)


class TopKMatches:
    """Running top ``k`` matches per query. ``best`` holds query indices, vector ids and scores.

    ``bars`` holds each query's threshold: the id and score that a new match must tie or outrank.
    """

    def __init__(
        self, query_ids: np.ndarray, k: int, thresholds: np.ndarray | None = None
    ):
        self.query_ids = query_ids
        self.k = k
        self.best = np.zeros((3, 0), np.int64)
        self.bars = (
            _initial_thresholds(len(query_ids))
            if thresholds is None
            else thresholds.copy()
        )

    def offer(self, queries: Vectors, others: Vectors, ids: np.ndarray) -> None:
        """Update the top ``k`` with new candidates. Batches start small to set thresholds early."""
        start, step = 0, 2 * self.k
        while start < len(ids):
            self._step(
                queries, others, ids, np.arange(start, min(start + step, len(ids)))
            )
            start = start + step
            step = min(2 * step, max(STEP_PAIRS // len(self.query_ids), 1))

    def _step(
        self, queries: Vectors, others: Vectors, ids: np.ndarray, columns: np.ndarray
    ) -> None:
        rows, (threshold_ids, threshold_scores) = (
            np.arange(len(self.query_ids)),
            self.bars,
        )
        min_scores = np.where(threshold_scores == LONG.min, -np.inf, threshold_scores)
        is_candidate = self.query_ids[:, None] != ids[columns]
        for level in range(len(SEGMENT_WIDTHS)):
            max_sq_distance = (queries.squares[rows] - 2 * min_scores[rows])[
                :, None
            ] + others.squares[columns]
            is_candidate &= (
                distance_lower_bounds(queries, rows, others, columns, level)
                <= max_sq_distance
            )
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            is_candidate = is_candidate[row_mask][:, column_mask]
        pairs = is_candidate.nonzero()
        rows, columns = rows[pairs[0]], columns[pairs[1]]
        scores = _inner_products(queries, rows, others, columns)
        wins_tie = (scores == threshold_scores[rows]) & (
            ids[columns] <= threshold_ids[rows]
        )
        new_matches = np.array([rows, ids[columns], scores])[
            :, (scores > threshold_scores[rows]) | wins_tie
        ]
        matches = np.hstack([self.best, new_matches])
        matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
        ranks = np.arange(matches.shape[1]) - matches[0].searchsorted(matches[0])
        self.bars[:, matches[0, ranks == self.k - 1]] = matches[1:, ranks == self.k - 1]
        self.best = matches[:, ranks < self.k]


def distance_lower_bounds(
    queries: Vectors, rows: np.ndarray, others: Vectors, columns: np.ndarray, level: int
) -> np.ndarray:
    """Return lower bounds on squared distances. Segment statistics preserve a vector's norm."""
    sq_norm_sums = (1 - ROUNDING_TOLERANCE) * (
        queries.squares[rows, None] + others.squares[columns]
    )
    return (
        sq_norm_sums - 2 * queries.levels[level][rows] @ others.levels[level][columns].T
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    return rows.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _split_into_stages(candidates: DataFrame, growth_factor: int) -> list[DataFrame]:
    """Write valid candidates into random stages of increasing size, without a shuffle."""
    spark = candidates.sparkSession
    rows = _filter_valid_vectors(repartition_small_scan(candidates))
    last_stage = max(
        ceil(log(max(rows.rdd.getNumPartitions(), 1), growth_factor)) - 1, 0
    )
    # Salt the hash with a unique row id so that duplicate rows also spread across stages.
    stages_before_last = floor(
        -F.log(
            float(growth_factor),
            1 - hash_uniform("vec_id", monotonically_increasing_id()),
        )
    )
    rows = rows.withColumn("wave", greatest(last_stage - stages_before_last, lit(0)))
    rows.write.partitionBy("wave").parquet(temp_path := make_temp_path(spark, "waves"))
    materialized = spark.read.schema(rows.schema).parquet(temp_path)
    first, *rest = (
        materialized.filter(col("wave") == stage).drop("wave")
        for stage in range(last_stage + 1)
    )
    return [first.coalesce(growth_factor), *rest]


def _search_query_block(
    query_block: pa.Table, stages: list[DataFrame], k: int
) -> DataFrame:
    """Find and materialize the top ``k`` matches for one block of queries."""
    sc = stages[0].sparkSession.sparkContext
    query_block = query_block.sort_by("query").combine_chunks()
    thresholds = _initial_thresholds(len(query_block))
    previous_matches = []
    for stage in stages:
        query_broadcast = sc.broadcast((query_block, thresholds))
        matches = stage.mapInArrow(
            partial(_search_partition, query_broadcast, k), MATCH_SCHEMA
        )
        matches = reduce(DataFrame.union, previous_matches, matches)
        top_k = top_n_per_group(matches, "query", [desc("score"), "vec_id"], k, "rank")
        top_k = materialize_as_table(top_k)
        query_broadcast.unpersist()
        previous_matches = [top_k.drop("rank")]
        kth_matches = top_k.filter(col("rank") == k).toArrow()
        indices = (
            query_block["query"]
            .to_numpy()
            .searchsorted(kth_matches["query"].to_numpy())
        )
        thresholds[:, indices] = (
            kth_matches["vec_id"].to_numpy(),
            kth_matches["score"].to_numpy(),
        )
    return top_k


def _search_partition(
    shared: Broadcast, k: int, batches: words.Batches
) -> Iterator[pa.RecordBatch]:
    query_block, thresholds = shared.value
    batch_states, start = [], 0
    for query_batch in filter(len, query_block.to_batches(QUERY_BATCH_SIZE)):
        batch_thresholds = thresholds[:, start : start + len(query_batch)]
        start = start + len(query_batch)
        batch_states.append(
            (
                query_batch,
                TopKMatches(query_batch["vec_id"].to_numpy(), k, batch_thresholds),
            )
        )
    for batch in batches:
        offsets = list_offsets(batch["vector"])
        for first, end in pairwise(
            words.run_offsets(offsets[:-1] // STEP_COMPONENTS).tolist()
        ):
            length = int(np.diff(offsets[first : end + 1]).max())
            chunk = batch[first:end]
            candidates = Vectors.of(chunk["vector"], length)
            ids = chunk["vec_id"].to_numpy()
            for query_batch, top_k in batch_states:
                top_k.offer(Vectors.of(query_batch["vector"], length), candidates, ids)
    for query_batch, top_k in batch_states:
        rows, ids, scores = top_k.best
        columns = [
            query_batch["query"].take(rows),
            query_batch["vec_id"].take(rows),
            ids,
            scores,
        ]
        yield pa.record_batch(columns, names=["query", "query_id", "vec_id", "score"])


def _initial_thresholds(n_queries: int) -> np.ndarray:
    return np.repeat([[LONG.max], [LONG.min]], n_queries, axis=1)


def _inner_products(
    queries: Vectors, rows: np.ndarray, others: Vectors, columns: np.ndarray
) -> np.ndarray:
    """Score pairs in int64, falling back to arbitrary precision where that might overflow."""
    scores = np.zeros(len(rows), np.int64)
    step = STEP_COMPONENTS // queries.exact.shape[1] + 1
    for start in range(0, len(rows), step):
        chunk = slice(start, start + step)
        scores[chunk] = np.einsum(
            "ij,ij->i", queries.exact[rows[chunk]], others.exact[columns[chunk]]
        )
    for pair in np.flatnonzero(
        queries.squares[rows] * others.squares[columns] > 2.0**124
    ):
        query = queries.exact[rows[pair]]
        candidate = others.exact[columns[pair]]
        scores[pair] = min(
            max(query.astype(object) @ candidate.astype(object), LONG.min), LONG.max
        )
    return scores
