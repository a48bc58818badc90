"""Jobs that cluster stored bags, dump files or dense vectors and write the results."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size, when

from termloom.functions.arrays import length
from termloom.functions.bags import to_cells
from termloom.learning.centroids import Centroids, assign, spherical_kmeans
from termloom.learning.dense import fit_dense_kmeans
from termloom.learning.evaluation import compute_purity_and_nmi
from termloom.learning.kmeans import Clustering, fit_kmeans
from termloom.learning.vectors import SparseVectors
from termloom.operators import encoding
from termloom.operators.analyzers import (
    STEM_STOP,
    VARIANTS,
    AnalyzerVariant,
    for_each_variant,
    store_analyzed,
    tokenize,
)
from termloom.operators.categories import top_categories
from termloom.operators.vocabulary import (
    MIN_DF,
    assign_ids,
    document_frequencies,
    prune,
)
from termloom.plans.dumps import dump_to_matrix
from termloom.scaling.workspace import run_concurrently, materialize
from termloom.sources.stores import write_table

log = logging.getLogger(__name__)


def refine_centroids(
    vectors: SparseVectors,
    initial_centroids: Centroids,
    output: str,
    iterations: int = 10,
) -> DataFrame:
    """Run spherical k-means, and write ``OUTPUT/assignments`` and the centroids in two formats.

    ``OUTPUT/centroids`` has ``(cluster_id, vec)``, the usual schema for initial centroids.
    ``OUTPUT/centroid-cells`` has ``(cluster_id, term_id, weight)``, so it also supports negative
    and very large term ids.
    """
    centroids = spherical_kmeans(vectors, initial_centroids, iterations)
    return run_concurrently(
        vectors.spark,
        lambda: write_table(assign(vectors, centroids), f"{output}/assignments"),
        lambda: write_table(centroids.vectors(), f"{output}/centroids"),
        lambda: write_table(centroids.cells(), f"{output}/centroid-cells"),
    )[0]


def cluster_matrix(
    matrix: DataFrame, output: str, k_values: Sequence[int] = (5, 10, 20, 40)
) -> DataFrame:
    """Cluster the non-zero TF-IDF vectors for each candidate k, for model selection.

    Writes ``centroids``, ``assignments`` and ``costs``, the sum of squared distances for each k.
    """
    vectors = SparseVectors.tfidf(matrix).stored().nonzero()
    model = fit_kmeans(vectors, k_values)
    assignments = _save_clustering(model.centroids(), model.assign(vectors), output)
    costs = assignments.groupBy("k").agg(F.sum("distance").alias("summed_distance"))
    for k, cost in sorted(write_table(costs, f"{output}/costs").collect()):
        log.info("k = %d leaves a summed squared distance of %.6g", k, cost)
    return assignments


def cluster_dump(
    spark: SparkSession,
    dump_path: str,
    output: str,
    k: int = 20,
    variant: AnalyzerVariant = STEM_STOP,
    min_df: int = MIN_DF,
) -> DataFrame:
    """Featurize dump files and cluster their pages; pages with a zero vector are left unassigned.

    Writes the variant's feature directory, ``centroids`` and ``assignments``.
    """
    matrix = dump_to_matrix(spark, dump_path, output, variant, min_df)
    model, assignments = _cluster_all(matrix.withColumn("n_terms", length("cells")), k)
    return _save_clustering(model.centroids().drop("k"), assignments, output)


def cluster_dense_vectors(
    vectors: DataFrame, output: str, dimensions: int, k: int = 10
) -> DataFrame:
    """Cluster the ``usable`` rows of ``(vec_id, vec)``: those with ``dimensions`` finite elements.

    Writes ``centroids`` as ``(cluster_id, vec)``, and ``assignments`` for all rows.
    """
    is_finite = forall("vec", lambda element: F.abs(element) < float("inf"))
    is_usable = coalesce((size("vec") == dimensions) & is_finite, lit(False))
    cleaned = materialize(
        vectors.select("vec_id", when(is_usable, col("vec")).alias("vec"))
    )
    model = fit_dense_kmeans(cleaned.dropna(subset="vec"), dimensions, k)
    predictions = cleaned.withColumn("place", model.place(col("vec")))
    assignments = predictions.select(
        "vec_id", col("vec").isNotNull().alias("usable"), "place.*"
    )
    centroids = vectors.sparkSession.createDataFrame(
        model.centroids(), "cluster_id int, vec array<double>"
    )
    return _save_clustering(centroids, assignments, output)


def compare_analyzer_clusters(
    pages: DataFrame,
    k: int = 20,
    variants: Sequence[AnalyzerVariant] = VARIANTS,
    min_df: int = MIN_DF,
) -> DataFrame:
    """Cluster parsed records with each variant and score ``purity`` against top categories."""

    def cluster_variant(
        variant: AnalyzerVariant, tokenized: DataFrame, frequencies: DataFrame
    ) -> DataFrame:
        ids = encoding.ids_by_term(assign_ids(frequencies))
        bags = encoding.to_bags(encoding.encode(tokenized, ids))
        _, assignments = _cluster_all(
            bags.select("doc_id", to_cells("pairs").alias("cells")), k
        )
        return materialize(
            assignments.select(col("doc_id").alias("record_id"), "cluster_id")
        )

    def cluster_all_variants() -> list[DataFrame]:
        documents = pages.select(col("record_id").alias("doc_id"), "record")
        analyzed = store_analyzed(tokenize(documents), variants)
        return for_each_variant(
            analyzed,
            variants,
            lambda tokens: prune(document_frequencies(tokens), min_df),
            cluster_variant,
        )

    variant_assignments, labels = run_concurrently(
        pages.sparkSession,
        cluster_all_variants,
        lambda: materialize(top_categories(pages).select("record_id", "top_category")),
    )

    def score_variant(variant: AnalyzerVariant, assignments: DataFrame) -> DataFrame:
        labeled = labels.join(assignments, "record_id")
        purity = compute_purity_and_nmi(
            labeled.withColumnRenamed("top_category", "category")
        ).select("purity")
        variant_name = lit(variant.name).alias("variant")
        return labeled.select(variant_name, "*", purity.scalar().alias("purity"))

    return reduce(
        DataFrame.unionByName, map(score_variant, variants, variant_assignments)
    )


def _cluster_all(matrix: DataFrame, k: int) -> tuple[Clustering, DataFrame]:
    """Fit k-means and add each document's ``cluster_id`` and ``distance``, null for zero vectors."""
    all_vectors = SparseVectors.tfidf(matrix).stored()
    nonzero_vectors = all_vectors.nonzero()
    model = fit_kmeans(nonzero_vectors, [k])
    assignments = model.assign(nonzero_vectors).drop("k")
    return model, all_vectors.table.drop("term_ids", "weights").join(
        assignments, "doc_id", "left"
    )


def _save_clustering(
    centroids: DataFrame, assignments: DataFrame, output: str
) -> DataFrame:
    return run_concurrently(
        assignments.sparkSession,
        lambda: write_table(assignments, f"{output}/assignments"),
        lambda: write_table(centroids, f"{output}/centroids"),
    )[0]
