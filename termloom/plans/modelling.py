"""Jobs that train a model on a document-term matrix, save it and apply it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termloom.functions.text import is_stop_word
from termloom.learning.bayes import NaiveBayes
from termloom.learning.classifiers import LinearModel, fit_logistic
from termloom.learning.reduction import LatentSpace, fit_latent_space
from termloom.learning.topics import fit_topics
from termloom.learning.vectors import SparseVectors
from termloom.operators.association import label_sets
from termloom.operators.matrix import positive, remap_term_ids
from termloom.scaling.workspace import (
    run_concurrently,
    materialize,
    measure,
    repartition_small_scan,
)
from termloom.sources.stores import write_table


def find_latent_space(
    matrix: DataFrame, output: str, n_components: int = 10
) -> LatentSpace:
    """Factorize the TF-IDF matrix and write each document's ``OUTPUT/coordinates``."""
    vectors = SparseVectors.tfidf(matrix).stored()
    latent_space = fit_latent_space(vectors, n_components)
    write_table(latent_space.coordinates(vectors), f"{output}/coordinates")
    return latent_space


def classify_by_naive_bayes(
    matrix: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Fit naive Bayes on term counts, save ``OUTPUT/model`` and classify every document."""
    counts = _with_labels(SparseVectors.counts(positive(matrix)), labels)
    return _save_and_predict(NaiveBayes.fit(counts), counts, output)


def check_labels(matrix: DataFrame, labels: DataFrame) -> DataFrame:
    """Return leave-one-out predictions for labelled documents, to find likely label errors."""
    counts = _with_labels(SparseVectors.counts(positive(matrix)), labels)
    return NaiveBayes.fit(counts).held_out(counts)


def classify_by_logistic_model(
    matrix: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Fit logistic regression on TF-IDF, save ``OUTPUT/model`` and classify every document."""
    vectors = _with_labels(SparseVectors.tfidf(matrix), labels)
    return _save_and_predict(fit_logistic(vectors), vectors, output)


def learn_topics(
    matrix: DataFrame, vocabulary: DataFrame, output: str, n_topics: int = 20
) -> tuple[DataFrame, DataFrame]:
    """Fit a topic model; write and return ``OUTPUT/topics`` and per-document ``OUTPUT/mixtures``.

    Stop words are excluded from the vocabulary because they would dominate every topic.
    """
    content_terms = measure(
        vocabulary.filter(~is_stop_word(col("term"))).select("term_id")
    )
    identity_mapping = content_terms.table.withColumn("old_id", col("term_id"))
    filtered_matrix = remap_term_ids(
        positive(repartition_small_scan(materialize(matrix))), identity_mapping
    )
    counts = SparseVectors.counts(filtered_matrix, content_terms.n_rows).stored()
    model = fit_topics(counts, n_topics)
    topics, mixtures = run_concurrently(
        matrix.sparkSession,
        lambda: write_table(model.term_weights(), f"{output}/topics"),
        lambda: write_table(model.mixtures(counts), f"{output}/mixtures"),
    )
    return topics, mixtures


def _with_labels(vectors: SparseVectors, labels: DataFrame) -> SparseVectors:
    return vectors.with_table(
        vectors.table.join(label_sets(labels), "doc_id", "left")
    ).stored()


def _save_and_predict(
    model: LinearModel | NaiveBayes, vectors: SparseVectors, output: str
) -> DataFrame:
    model.save(f"{output}/model")
    with_label_flag = vectors.table.withColumn(
        "labelled", col("categories").isNotNull()
    )
    return model.predict(vectors.with_table(with_label_flag.drop("categories")))
