"""Centroid-based clustering with cosine similarity: cluster assignment and spherical k-means."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from termloom.functions.arrays import scatter
from termloom.learning.labels import Labels
from termloom.learning.sparse import (
    argmax_with_tolerance,
    one_hot,
    take_per_row,
    safe_reciprocal,
)
from termloom.learning.term_matrix import TermMatrix
from termloom.learning.vectors import Batch, SparseVectors, Sums

log = logging.getLogger(__name__)

# Term ids that can be stored in a dense vector. This range caps each row at 128 MB.
DENSE_IDS = range(1 << 24)
# Similarities within this tolerance of the maximum are ties, broken by lowest cluster id.
COSINE_TIE_TOLERANCE = 1e-12
UNASSIGNED = -1
# A squared centroid shift below this is floating-point noise caused by summation order.
CONVERGENCE_TOLERANCE = 1e-26

Assigner = Callable[[Batch, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Centroids:
    """Cluster ids with one ``matrix`` column per centroid. Columns need not be normalized."""

    clusters: Labels
    matrix: TermMatrix

    @classmethod
    def of_vectors(cls, df: DataFrame) -> "Centroids":
        """Load ``(cluster_id, vec)`` rows, where ``vec[i]`` is the weight of term id i."""
        vec = coalesce(
            "vec", raise_error("A centroid has no vec; is this a table of cells?")
        )
        cells_df = df.select("cluster_id", posexplode(vec).alias("term_id", "weight"))
        clusters = Labels.of(df, "cluster_id")
        return cls(clusters, clusters.to_matrix(cells_df))

    @classmethod
    def of_cells(cls, cells_df: DataFrame) -> "Centroids":
        """Load centroids from the sparse format returned by ``cells()``."""
        clusters = Labels.of(cells_df, "cluster_id")
        return cls(clusters, clusters.to_matrix(cells_df))

    def cells(self) -> DataFrame:
        """Return non-zero ``(cluster_id, term_id, weight)`` rows and a null-term row per cluster."""
        weights_df = self.clusters.to_cells(self.matrix)
        return weights_df.unionByName(self.clusters.table(), allowMissingColumns=True)

    def vectors(self) -> DataFrame:
        """Return ``(cluster_id, vec)`` rows, dropping terms outside ``DENSE_IDS`` with a warning."""
        in_dense_range = col("term_id").between(DENSE_IDS[0], DENSE_IDS[-1])
        if n_dropped := self.matrix.rows().filter(~in_dense_range).count():
            log.warning(
                "%d term ids have no place in a dense vec; use the cells", n_dropped
            )
        entry = when(in_dense_range, struct("term_id", "weight"))
        return (
            self.cells()
            .groupBy("cluster_id")
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .select(
                "cluster_id", scatter(col("entries"), "term_id", "weight").alias("vec")
            )
        )

    def assigner(self) -> Assigner:
        """Return an executor-side function that finds each document's nearest centroid.

        The function maps inner products to the centroid's column index and cosine similarity.
        """
        inverse_norms = safe_reciprocal(self.matrix.lengths())

        def find_nearest(
            batch: Batch, products: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            if not len(inverse_norms):
                return np.full(len(batch.rows), UNASSIGNED), np.zeros(len(batch.rows))
            doc_norms = np.sqrt(batch.rows.squared_lengths())
            similarities = (
                products * inverse_norms * safe_reciprocal(doc_norms)[:, None]
            )
            labels = argmax_with_tolerance(similarities, COSINE_TIE_TOLERANCE)
            return np.where(doc_norms > 0, labels, UNASSIGNED), take_per_row(
                similarities, labels
            )

        return find_nearest


def assign(vectors: SparseVectors, centroids: Centroids) -> DataFrame:
    """Replace each vector with its nearest ``cluster_id`` and the cosine ``similarity``.

    Both are null for a zero vector.
    """
    find_nearest = centroids.assigner()
    cluster_ids = centroids.clusters.values.cast(pa.int64())

    def assign_batch(batch: Batch) -> dict:
        labels, similarity = find_nearest(batch, batch.scores())
        return {
            "cluster_id": cluster_ids.take(pa.array(labels, mask=labels == UNASSIGNED)),
            "similarity": pa.array(similarity, mask=labels == UNASSIGNED),
        }

    return vectors.describe(
        centroids.matrix, assign_batch, "cluster_id bigint, similarity double"
    )


def sum_by_cluster(
    vectors: SparseVectors, centroids: Centroids
) -> tuple[TermMatrix, np.ndarray]:
    """Return the vector sum and member count for each cluster."""
    find_nearest = centroids.assigner()
    k = centroids.matrix.width
    if not k:
        return centroids.matrix, np.zeros(0)

    def aggregate_batch(batch: Batch) -> Sums:
        return batch.group_sums(find_nearest(batch, batch.scores())[0], k)

    return vectors.sum_by_term(centroids.matrix, aggregate_batch, k)


def spherical_kmeans(
    vectors: SparseVectors, initial: Centroids, iterations: int = 10
) -> Centroids:
    """Iteratively update each centroid to its cluster mean. Empty clusters keep their centroid."""
    centroids = initial
    for _ in range(iterations):
        sums, sizes = sum_by_cluster(vectors, centroids)
        means = sums.mixed(safe_reciprocal(sizes), centroids.matrix, sizes == 0)
        squared_shift = means.mixed(1.0, centroids.matrix, -1.0).squared_lengths().sum()
        centroids = Centroids(initial.clusters, means)
        if squared_shift < CONVERGENCE_TOLERANCE:
            break
    return centroids


def update_centroids(
    changes: SparseVectors, centroids: Centroids, masses: np.ndarray
) -> tuple[Centroids, np.ndarray]:
    """Apply an incremental update and return the new centroids and masses.

    ``masses`` is the number of documents averaged into each centroid. Each change has a
    ``cluster_id`` and a ``mass`` to add to that cluster; a negative mass retracts a contribution
    (Sculley, "Web-scale k-means clustering", 2010).
    """
    ids = centroids.clusters.values.to_numpy()

    def aggregate_batch(batch: Batch) -> Sums:
        membership = one_hot(
            ids.searchsorted(batch.columns["cluster_id"].to_numpy()), len(ids)
        )
        return batch.weighted_sums(
            membership * batch.columns["mass"].to_numpy()[:, None]
        )

    sums, mass_deltas = changes.sum_by_term(None, aggregate_batch, len(ids))
    learning_rates = safe_reciprocal(masses + mass_deltas)
    updated = sums.mixed(
        learning_rates, centroids.matrix, 1 - mass_deltas * learning_rates
    )
    pruned = updated.map_rows(
        lambda values: values * (values**2 > CONVERGENCE_TOLERANCE)
    )
    return Centroids(centroids.clusters, pruned), masses + mass_deltas
