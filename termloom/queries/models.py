"""Jobs for document clustering, classification and other modelling tasks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, posexplode, when

from termloom.learning import embeddings, evaluation
from termloom.learning.centroids import Centroids, assign
from termloom.learning.hierarchy import fit_tree
from termloom.learning.neighbors import nearest_documents
from termloom.learning.reduction import random_projection
from termloom.learning.vectors import SparseVectors
from termloom.operators.encoding import terms_by_id
from termloom.plans import clustering, modelling
from termloom.queries import inputs
from termloom.scaling.ranking import add_group_row_number
from termloom.scaling.workspace import (
    run_concurrently,
    make_temp_path,
    repartition_small_scan,
)
from termloom.sources.stores import write_table
from termloom.sources.tables import read_table


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stored document to the most similar supplied centroid.

    ``similarity`` is the TF-IDF cosine similarity. Zero vectors are not assigned a cluster.
    """
    return assign(*_load_vectors_and_centroids(spark, data_dir))


def kmeans_from_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ten iterations of spherical k-means from the supplied centroids and assign clusters.

    The refined centroids are saved in the input format so a later run can resume from them, and
    also as a long-format table that supports arbitrary term ids.
    """
    vectors, initial_centroids = _load_vectors_and_centroids(spark, data_dir)
    output = output or make_temp_path(spark, "clusters")
    return clustering.refine_centroids(vectors.stored(), initial_centroids, output)


def cluster_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the stored documents with k = 5, 10, 20 and 40.

    Returns one row per ``k`` and non-zero vector, with its squared ``distance`` to the cluster
    mean. The total distance for each k is logged and saved to help choose k.
    """
    output = output or make_temp_path(spark, "clusters")
    return clustering.cluster_matrix(inputs.stored_matrix(spark, data_dir), output)


def cluster_dump_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the dump files and group their pages into 20 clusters.

    Stemming and stop word removal are applied first. Pages left with a zero vector are not
    assigned a cluster.
    """
    output = output or make_temp_path(spark, "clusters")
    return clustering.cluster_dump(spark, inputs.dump_folder(spark, data_dir), output)


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored documents hierarchically into a four-level binary tree.

    ``path`` encodes the branches from the root as 0s and 1s; a shorter prefix is a broader topic.
    """
    vectors = _load_vectors(spark, data_dir).stored().nonzero()
    return fit_tree(vectors).assign(vectors)


def kmeans_dense_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run k-means with k = 10 on the dense vectors that have eight finite elements.

    All other vectors are returned with ``usable`` set to false and no cluster.
    """
    dense_vectors = read_table(spark, data_dir, "dense_vectors")
    output = output or make_temp_path(spark, "clusters")
    return clustering.cluster_dense_vectors(dense_vectors, output, dimensions=8)


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and the ten highest-weighted terms of each supplied cluster.

    ``mean_weight`` is the term's mean TF-IDF weight over the cluster's members.
    """
    top_terms, terms = run_concurrently(
        spark,
        lambda: evaluation.top_terms(*_load_vectors_and_centroids(spark, data_dir)),
        lambda: terms_by_id(inputs.saved_vocabulary(spark, data_dir)),
    )
    columns = ["cluster_id", "term_rank", "term_id", "term", "mean_weight", "n_docs"]
    return terms.join(top_terms, "left").select(columns)


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most representative documents of each supplied cluster.

    Ranking is by similarity to the mean of the cluster's members, not to the supplied centroid.
    """
    vectors, centroids = _load_vectors_and_centroids(spark, data_dir)
    return evaluation.find_exemplars(vectors.stored(), centroids)


def cluster_category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the supplied clusters against the documents' category labels.

    ``purity`` and ``nmi`` (normalized mutual information) both range from 0 to 1. A document
    with two categories counts as two observations.
    """
    labels = read_table(spark, data_dir, "doc_categories").distinct()
    return evaluation.compute_purity_and_nmi(
        assign_clusters(spark, data_dir).join(labels, "doc_id")
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each supplied cluster using cosine distance.

    ``silhouette`` is near 1 for a well-separated cluster and negative for one whose members are
    closer to another cluster.
    """
    vectors, centroids = _load_vectors_and_centroids(spark, data_dir)
    return evaluation.compute_silhouettes(vectors.stored(), centroids)


def compare_analyzer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the page records with each analyzer and evaluate against top-level categories.

    Returns one row per ``variant`` and record. The variant with the highest ``purity`` produces
    the clusters that best match the page categories.
    """
    return clustering.compare_analyzer_clusters(inputs.pages(spark, data_dir))


def approx_nearest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate ten nearest neighbors of each stored document.

    ``similarity`` is the exact cosine similarity; only neighbor selection is approximate.
    """
    return nearest_documents(_load_vectors(spark, data_dir).stored())


def project_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the stored documents to 128-dimensional dense vectors by random projection.

    The projection is deterministic and approximately preserves distances. Dense vectors suit tools
    that cannot handle one column per term.
    """
    return random_projection(_load_vectors(spark, data_dir))


def latent_semantic_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run latent semantic analysis (LSA) on the weighted matrix.

    Returns each term's loadings on the top ten components and saves each document's coordinates.
    """
    output = output or make_temp_path(spark, "latent")
    latent_space = modelling.find_latent_space(
        inputs.stored_matrix(spark, data_dir), output
    )
    return latent_space.term_loadings()


def naive_bayes_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each stored document's category with multinomial naive Bayes.

    The model is trained on the ``labelled`` documents and saved. ``log_score`` is the log prior
    plus log likelihood of the predicted category.
    """
    predictions = modelling.classify_by_naive_bayes(
        inputs.stored_matrix(spark, data_dir),
        read_table(spark, data_dir, "doc_categories"),
        output or make_temp_path(spark, "classifier"),
    )
    return predictions.select(
        "doc_id", "category", col("score").alias("log_score"), "labelled"
    )


def held_out_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possibly mislabelled documents using leave-one-out prediction.

    ``agrees`` is false when the predicted ``category`` matches none of the document's labels.
    """
    labels = read_table(spark, data_dir, "doc_categories")
    return modelling.check_labels(inputs.stored_matrix(spark, data_dir), labels)


def linear_category_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each stored document's category and its probability with logistic regression.

    The model is trained on the TF-IDF vectors of the ``labelled`` documents and saved.
    """
    predictions = modelling.classify_by_logistic_model(
        inputs.stored_matrix(spark, data_dir),
        read_table(spark, data_dir, "doc_categories"),
        output or make_temp_path(spark, "classifier"),
    )
    return predictions.select("doc_id", "category", "probability", "labelled")


def topic_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a topic model with 20 topics on the stored bags.

    Rows of ``kind`` "term" rank all terms within each topic, with their probability as ``weight``.
    Rows of ``kind`` "document" hold each document's topic proportions.
    """
    terms = terms_by_id(inputs.saved_vocabulary(spark, data_dir))
    topics, mixtures = modelling.learn_topics(
        inputs.stored_matrix(spark, data_dir),
        terms.table,
        output or make_temp_path(spark, "topics"),
    )
    sort_cols = [desc("weight"), col("term_id")]
    topic_terms = terms.join(
        add_group_row_number(topics, "topic_id", sort_cols, "place", "n_terms")
    )
    topic_terms = topic_terms.withColumn("term_rank", (col("place") + 1).cast("int"))
    doc_topics = mixtures.select(
        "doc_id", posexplode("mixture").alias("topic_id", "weight")
    )
    kind = when(col("doc_id").isNull(), "term").otherwise("document").alias("kind")
    combined = topic_terms.unionByName(doc_topics, allowMissingColumns=True)
    return combined.select(
        kind, "topic_id", "term_rank", "term_id", "term", "doc_id", "weight"
    )


def term_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store unit-length term embeddings from co-occurrences in the encoded documents.

    The dot product of two embeddings measures the similarity of their terms.
    """
    vectors, terms = run_concurrently(
        spark,
        lambda: embeddings.fit_term_embeddings(
            repartition_small_scan(read_table(spark, data_dir, "encoded_docs"))
        ),
        lambda: terms_by_id(inputs.saved_vocabulary(spark, data_dir)),
    )
    term_embeddings = terms.join(vectors, "left").select("term_id", "term", "vec")
    return write_table(
        term_embeddings, f"{output or make_temp_path(spark, 'terms')}/vectors"
    )


def term_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 30
) -> DataFrame:
    """Cluster terms that occur in similar contexts by running k-means on their embeddings."""
    output = output or make_temp_path(spark, "terms")
    vectors = term_vectors(spark, data_dir, output).withColumn(
        "vec_id", expr("bigint(term_id)")
    )
    assignments = clustering.cluster_dense_vectors(
        vectors, output, embeddings.DIMENSIONS, k
    )
    return vectors.join(assignments, "vec_id").select(
        "term_id", "term", "cluster_id", "distance"
    )


def _load_vectors(spark: SparkSession, data_dir: str) -> SparseVectors:
    return SparseVectors.tfidf(inputs.stored_matrix(spark, data_dir))


def _load_vectors_and_centroids(
    spark: SparkSession, data_dir: str
) -> tuple[SparseVectors, Centroids]:
    vectors, centroids = run_concurrently(
        spark,
        lambda: _load_vectors(spark, data_dir),
        lambda: inputs.start_centroids(spark, data_dir),
    )
    return vectors, centroids
