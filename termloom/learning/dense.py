"""Euclidean k-means for dense vectors.

Distances are computed from squared differences rather than inner products, which avoids
catastrophic cancellation far from the origin or in the presence of large outliers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from termloom.learning.kmeans import select_seed_rows
from termloom.learning.progress import ConvergenceMonitor


@dataclass(frozen=True)
class DenseClustering:
    """Centers used for assignment (``dividers``) and the resulting cluster means and sizes."""

    dividers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def place(self, vec: Column) -> Column:
        """Return ``cluster_id`` and the squared ``distance`` to its mean, or null for null input."""
        centers, means = self.dividers, self.means

        @arrow_udf("cluster_id int, distance double")
        def find_nearest(vectors: pa.Array) -> pa.Array:
            points = vectors.flatten().to_numpy().reshape(-1, means.shape[1])
            labels = _find_nearest_centers(points, centers)
            is_null = np.asarray(vectors.is_null())
            fields = labels.astype(np.int32), _squared_norms(points - means[labels])
            assignments = pa.StructArray.from_arrays(fields, ["cluster_id", "distance"])
            return assignments.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

        return find_nearest.asNondeterministic()(vec)

    def centroids(self) -> list[tuple[int, list[float]]]:
        """Return the id and mean of each non-empty cluster."""
        return [
            (i, self.means[i].tolist()) for i in np.flatnonzero(self.sizes).tolist()
        ]


def fit_dense_kmeans(
    df: DataFrame, dimensions: int, k: int, tolerance: float = 0.015, seed: int = 0
) -> DenseClustering:
    """Run Lloyd's algorithm on ``(vec_id, vec)`` rows with finite values.

    Uses the lower-cost of the two initializations from ``select_seed_rows``, and stops when at most
    a ``tolerance`` fraction of the vectors would be reassigned.
    """
    points_df = df.select("vec")
    initializations = (
        np.array([row["vec"] for row in rows]).reshape(-1, dimensions)
        for rows in select_seed_rows(
            df.groupBy("vec").agg(F.min("vec_id").alias("doc_id")), k, seed
        )
    )
    current, _, _ = min(
        (_lloyd_step(points_df, init, init) for init in initializations),
        key=lambda r: r[1],
    )
    monitor = ConvergenceMonitor("k-means")
    while True:
        centers = np.where(current.sizes[:, None] > 0, current.means, current.dividers)
        updated, cost, n_reassigned = _lloyd_step(points_df, centers, current.dividers)
        if n_reassigned <= tolerance * current.sizes.sum():
            return current
        monitor.note(cost)
        current = updated


def _lloyd_step(
    points_df: DataFrame, centers: np.ndarray, prev_centers: np.ndarray
) -> tuple[DenseClustering, float, float]:
    """Assign points to ``centers`` and return the clustering, its cost and the reassignment count.

    Reassignments are counted relative to ``prev_centers``.
    """
    k, dimensions = centers.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dimensions + 3, k))
        for batch in batches:
            vectors = batch["vec"].flatten().to_numpy().reshape(-1, dimensions)
            labels = _find_nearest_centers(vectors, centers)
            residuals = vectors - centers[labels]
            reassigned = labels != _find_nearest_centers(vectors, prev_centers)
            stats = [
                np.ones(len(labels)),
                _squared_norms(residuals),
                reassigned,
                *residuals.T,
            ]
            sums += [np.bincount(labels, stat, k) for stat in stats]
        yield pa.record_batch({"slot": np.arange(sums.size), "number": sums.ravel()})

    totals = np.zeros((dimensions + 3, k))
    partial_sums_df = points_df.mapInArrow(
        aggregate_partition, "slot bigint, number double"
    )
    for flat_index, total in partial_sums_df.groupBy("slot").sum("number").collect():
        totals.flat[flat_index] = total
    (sizes, squared_errors, n_reassigned), shifts = (
        totals[:3],
        (totals[3:] / totals[0].clip(1)).T,
    )
    cost = (squared_errors - sizes * _squared_norms(shifts)).sum()
    return DenseClustering(centers, centers + shifts, sizes), cost, n_reassigned.sum()


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    min_distances = np.full(len(points), np.inf)
    for label, center in enumerate(centers):
        distances = _squared_norms(points - center)
        labels[distances < min_distances], min_distances = label, np.minimum(
            min_distances, distances
        )
    return labels
