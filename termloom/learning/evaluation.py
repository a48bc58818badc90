"""Summaries and evaluation metrics for centroid-based clustering of unit-length vectors."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from termloom.learning.centroids import UNASSIGNED, Centroids, sum_by_cluster
from termloom.learning.sparse import one_hot, take_per_row, safe_reciprocal
from termloom.learning.vectors import Batch, SparseVectors
from termloom.operators.weighting import TIE_DECIMALS
from termloom.scaling.ranking import round_score, top_n_per_group

# Mean distances below this are floating-point noise between duplicate vectors.
DISTANCE_EPSILON = 1e-12


def top_terms(vectors: SparseVectors, centroids: Centroids, n: int = 10) -> DataFrame:
    """Return each cluster's size and its top ``n`` terms by ``mean_weight``."""
    sums, sizes = sum_by_cluster(vectors, centroids)
    means_df = centroids.clusters.to_cells(sums.scaled(safe_reciprocal(sizes))).filter(
        col("weight") > 0
    )
    order = [round_score("weight", TIE_DECIMALS).desc(), col("term_id")]
    return (
        top_n_per_group(means_df, "cluster_id", order, n, "term_rank")
        .withColumnRenamed("weight", "mean_weight")
        .join(
            centroids.clusters.side_table(n_docs=sizes.astype(np.int64)), "cluster_id"
        )
    )


def find_exemplars(
    vectors: SparseVectors, centroids: Centroids, n: int = 5
) -> DataFrame:
    """Return each cluster's top ``n`` documents by similarity to the cluster mean."""
    order = [round_score("similarity", TIE_DECIMALS).desc(), col("doc_id")]
    top_df = top_n_per_group(
        score_members(vectors, centroids), "cluster_id", order, n, "doc_rank"
    )
    return top_df.select("cluster_id", "doc_rank", "doc_id", "similarity")


def compute_silhouettes(vectors: SparseVectors, centroids: Centroids) -> DataFrame:
    """Return the size and exact mean silhouette score of each non-empty cluster."""
    return (
        score_members(vectors, centroids)
        .groupBy("cluster_id")
        .agg(count("*").alias("n_docs"), avg("silhouette").alias("silhouette"))
    )


def score_members(vectors: SparseVectors, centroids: Centroids) -> DataFrame:
    """Return each assigned document's silhouette score and cosine similarity to its cluster mean.

    A unit vector's mean cosine similarity to a cluster is its inner product with the cluster sum,
    divided by the cluster size. This gives exact silhouettes in two passes, without pairwise
    document comparisons.
    """
    sums, sizes = sum_by_cluster(vectors, centroids)
    inverse_norms = safe_reciprocal(np.sqrt(sums.squared_lengths()))
    find_nearest = centroids.assigner()
    ids = centroids.clusters.values.to_numpy().astype(np.int64)

    def score_batch(batch: Batch) -> dict:
        centroid_products, sum_products = np.split(batch.scores(), 2, axis=1)
        labels = find_nearest(batch, centroid_products)[0]
        is_assigned = labels != UNASSIGNED
        labels = labels[is_assigned]
        sum_products = sum_products[is_assigned]
        return {
            "doc_id": batch.columns["doc_id"].to_numpy()[is_assigned],
            "cluster_id": ids[labels],
            "similarity": take_per_row(sum_products, labels) * inverse_norms[labels],
            "silhouette": _silhouette(sum_products, labels, sizes),
        }

    schema = "doc_id bigint, cluster_id bigint, similarity double, silhouette double"
    return vectors.apply(centroids.matrix.beside(sums), score_batch, schema)


def compute_purity_and_nmi(observations_df: DataFrame) -> DataFrame:
    """Compute purity and normalized mutual information from ``(cluster_id, category)`` rows.

    Rows with a null in either column are ignored. Both scores are null if no rows remain.
    """
    keys = ["cluster_id", "category"]
    contingency_df = observations_df.select(keys).dropna().groupBy(keys).count()
    counts_df = contingency_df.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        F.sum("count").alias("n"), F.max("count").alias("commonest")
    )
    is_cluster = col("category").isNull()
    is_category = col("cluster_id").isNull()
    total = F.sum(when(is_cluster, col("n")))

    def entropy(condition: Column) -> Column:
        raw_entropy = log(total) - F.sum(when(condition, col("n") * log("n"))) / total
        return when(count_if(condition) > 1, raw_entropy).otherwise(0.0)

    entropy_sum = entropy(is_cluster) + entropy(is_category)
    nmi = try_divide(
        2 * (entropy_sum - entropy(~is_cluster & ~is_category)), entropy_sum
    )
    return counts_df.agg(
        coalesce(total, lit(0)).alias("n_observations"),
        count_if(is_cluster).alias("n_clusters"),
        count_if(is_category).alias("n_categories"),
        (F.sum(when(is_cluster, col("commonest"))) / total).alias("purity"),
        when(total > 0, least(greatest(nmi, lit(0.0)), lit(1.0))).alias("nmi"),
    )


def _silhouette(
    sum_products: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    intra_dist = (
        1
        - (take_per_row(sum_products, labels) - 1) * safe_reciprocal(sizes - 1)[labels]
    )
    is_other = (sizes > 0) & (one_hot(labels, len(sizes)) == 0)
    inter_dist = np.min(
        1 - sum_products * safe_reciprocal(sizes),
        axis=1,
        where=is_other,
        initial=np.inf,
    )
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (
        (sizes[labels] > 1) & np.isfinite(inter_dist) & (max_dist >= DISTANCE_EPSILON)
    )
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(labels)), where=is_defined
    ).clip(-1, 1)
