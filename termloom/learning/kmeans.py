"""Euclidean k-means that fits several values of k at once, sharing each pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from termloom.learning.progress import ConvergenceMonitor
from termloom.learning.sparse import (
    argmax_with_tolerance,
    one_hot,
    take_per_row,
    safe_reciprocal,
)
from termloom.learning.term_matrix import TermMatrix
from termloom.learning.vectors import Batch, SparseVectors, Sums, hstack_sums
from termloom.scaling.workspace import materialize

DISTANCE_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Means:
    """Cluster centers as matrix columns. The nearest center maximizes inner product plus offset."""

    matrix: TermMatrix
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sums: TermMatrix, sizes: np.ndarray) -> "Means":
        """Compute means from the leading columns of ``sums``. Empty clusters are never assigned."""
        matrix = sums.map_rows(
            lambda values: values[:, : len(sizes)] * safe_reciprocal(sizes)
        )
        return cls(
            matrix, np.where(sizes > 0, -matrix.squared_lengths() / 2, -np.inf), sizes
        )

    def costs(self) -> np.ndarray:
        """Return each cluster's sum of squared distances minus its members' squared norms."""
        return 2 * self.sizes * np.where(self.sizes > 0, self.offsets, 0)

    def only(self, columns: np.ndarray) -> "Means":
        """Select the centers at the given column indices."""
        matrix = self.matrix.map_rows(lambda values: values[:, columns])
        return Means(matrix, self.offsets[columns], self.sizes[columns])


@dataclass(frozen=True)
class Clustering:
    """Centers used for assignment (``dividers``) and the resulting means, for each k in ``ks``."""

    ks: tuple[int, ...]
    dividers: Means
    means: Means

    def assign(self, vectors: SparseVectors) -> DataFrame:
        """Return ``(k, doc_id, cluster_id)`` and the squared ``distance`` to the cluster mean."""
        ks = self.ks
        center_offsets = self.dividers.offsets
        mean_offsets = self.means.offsets

        def assign_batch(batch: Batch) -> dict:
            scores = _score_centers(batch, ks, center_offsets, mean_offsets)
            labels = [
                argmax_with_tolerance(s, DISTANCE_TIE_TOLERANCE)
                for s in scores[: len(ks)]
            ]
            assigned_scores = np.concatenate(
                [take_per_row(s, label) for s, label in zip(scores[len(ks) :], labels)]
            )
            return {
                "k": np.repeat(np.int32(ks), len(batch.rows)),
                "doc_id": np.tile(batch.columns["doc_id"].to_numpy(), len(ks)),
                "cluster_id": np.concatenate(labels).astype(np.int32),
                "distance": np.maximum(
                    np.tile(batch.rows.squared_lengths(), len(ks))
                    - 2 * assigned_scores,
                    0,
                ),
            }

        model = self.dividers.matrix.beside(self.means.matrix)
        return vectors.apply(
            model, assign_batch, "k int, doc_id bigint, cluster_id int, distance double"
        )

    def centroids(self, keep_zeros: bool = False) -> DataFrame:
        """Return the means of non-empty clusters as ``(k, cluster_id, term_id, weight)`` rows."""
        clusters = pa.table(
            {
                "column": np.arange(sum(self.ks), dtype=np.int32),
                "k": np.repeat(np.int32(self.ks), self.ks),
                "cluster_id": np.concatenate(
                    [np.arange(k, dtype=np.int32) for k in self.ks]
                ),
            }
        ).filter(np.isfinite(self.means.offsets))
        cells_df = self.means.matrix.cells().filter(
            (col("value") != 0) | lit(keep_zeros)
        )
        joined_df = cells_df.join(
            broadcast(cells_df.sparkSession.createDataFrame(clusters)), "column"
        )
        return joined_df.select(
            "k", "cluster_id", "term_id", col("value").alias("weight")
        )


def fit_kmeans(
    vectors: SparseVectors, ks: Sequence[int], tolerance: float = 0.015, seed: int = 0
) -> Clustering:
    """Run Lloyd's algorithm until at most a ``tolerance`` fraction of vectors would be reassigned.

    Both initializations from ``select_seed_rows`` are evaluated in the first pass, and each k
    continues with the lower-cost one.
    """
    ks, width = tuple(ks), sum(ks)
    centers = _init_centers(vectors, ks, seed)
    means, _ = _lloyd_step(vectors, ks * 2, [centers])
    ordered_costs, random_costs = np.add.reduceat(
        means.costs(), np.cumsum([0, *ks * 2])[:-1]
    ).reshape(2, -1)
    columns = np.arange(width) + width * np.repeat(
        (random_costs < ordered_costs) & ~np.isclose(random_costs, ordered_costs), ks
    )
    centers = centers.only(columns)
    means = means.only(columns)
    monitor = ConvergenceMonitor("k-means")
    while True:
        next_means, reassignment_rates = _lloyd_step(vectors, ks, [centers, means])
        if reassignment_rates.max() <= tolerance:
            return Clustering(ks, centers, means)
        monitor.note(next_means.costs().sum())
        centers, means = means, next_means


def select_seed_rows(distinct_df: DataFrame, k: int, seed: int) -> list[list[Row]]:
    """Select two sets of ``k`` seed rows: the first by ``doc_id``, and a pseudorandom sample."""
    materialized_df = materialize(distinct_df)
    sort_keys = ["doc_id", xxhash64("doc_id", lit(seed))]
    return [
        materialized_df.orderBy(sort_key).limit(k).collect() for sort_key in sort_keys
    ]


def _init_centers(vectors: SparseVectors, ks: tuple[int, ...], seed: int) -> Means:
    grouped_by_hash = vectors.table.groupBy(xxhash64("term_ids", "weights"))
    seed_sets = select_seed_rows(
        grouped_by_hash.agg(F.min("doc_id").alias("doc_id")), max(ks), seed
    )
    label_maps = [
        {row["doc_id"]: index for index, row in enumerate(rows)} for rows in seed_sets
    ]

    def aggregate_batch(batch: Batch) -> Sums:
        ids = batch.columns["doc_id"].to_pylist()
        labels = [
            np.array([label_map.get(doc_id, -1) for doc_id in ids])
            for label_map in label_maps
        ]
        return batch.weighted_sums(
            np.hstack([one_hot(label, k) for label in labels for k in ks])
        )

    seeds_df = vectors.table.filter(
        col("doc_id").isin([*label_maps[0], *label_maps[1]])
    )
    return Means.of(
        *vectors.with_table(seeds_df).sum_by_term(None, aggregate_batch, 2 * sum(ks))
    )


def _lloyd_step(
    vectors: SparseVectors, ks: tuple[int, ...], history: list[Means]
) -> tuple[Means, np.ndarray]:
    """Assign vectors to the latest centers and return the new means and reassignment rate per k.

    Previous assignments are recomputed from the previous centers, so no per-document state is kept.
    """
    offsets = [means.offsets for means in history]
    width = sum(ks)

    def aggregate_batch(batch: Batch) -> Sums:
        labels = [
            argmax_with_tolerance(s, DISTANCE_TIE_TOLERANCE)
            for s in _score_centers(batch, ks, *offsets)
        ]
        prev_labels = labels[: len(ks)]
        new_labels = labels[-len(ks) :]
        reassignment_counts = batch.counts_only(
            np.not_equal(prev_labels, new_labels).sum(axis=1)
        )
        return hstack_sums(*map(batch.group_sums, new_labels, ks), reassignment_counts)

    model = (
        history[0].matrix
        if len(history) == 1
        else history[0].matrix.beside(history[1].matrix)
    )
    sums, totals = vectors.sum_by_term(model, aggregate_batch, width + len(ks))
    return Means.of(sums, totals[:width]), totals[width:] / max(
        totals[: ks[0]].sum(), 1
    )


def _score_centers(
    batch: Batch, ks: tuple[int, ...], *offsets: np.ndarray
) -> list[np.ndarray]:
    """Score a batch against sets of centers, returning one score matrix per set and k."""
    scores = batch.scores() + np.concatenate(offsets)
    return np.split(scores, np.cumsum(ks * len(offsets))[:-1], axis=1)
