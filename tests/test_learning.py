"""Models recover the known structure of a small synthetic corpus."""

import random

import numpy as np
import pytest

from termloom.learning import embeddings
from termloom.learning.bayes import NaiveBayes
from termloom.learning.centroids import Centroids, assign
from termloom.learning.classifiers import LinearModel
from termloom.learning.descent import Point, minimize
from termloom.learning.hierarchy import fit_tree
from termloom.learning.kmeans import fit_kmeans
from termloom.learning.reduction import random_projection
from termloom.learning.sparse import TermBlock
from termloom.learning.term_matrix import LargeTermMatrix, SmallTermMatrix, TermMatrix
from termloom.learning.topics import (
    MIXTURE_TOLERANCE,
    TOPIC_SMOOTHING,
    TopicModel,
    fit_topics,
)
from termloom.learning.vectors import SparseVectors
from termloom.operators import encoding, matrix
from termloom.operators.association import term_cooccurrence
from termloom.plans import clustering, modelling
from termloom.scaling.workspace import materialize
from tests.helpers import (
    simulate_large_data,
    make_df,
    count_shuffled_rows,
    collect_sorted,
)

N_SUBJECTS = 4
N_DOCUMENTS = 160
TERMS_PER_SUBJECT = 15
COMMON_TERMS = range(1000, 1005)
VECTOR_SCHEMA = "doc_id bigint, term_ids array<int>, weights array<double>"


def get_topic(doc_id):
    return doc_id % N_SUBJECTS


@pytest.fixture(scope="module")
def encoded(spark):
    """Build encoded documents by sampling from topic-specific terms and a few shared by all topics."""
    rng, rows = random.Random(9), []
    for doc_id in range(N_DOCUMENTS):
        topic_terms = range(
            100 * get_topic(doc_id), 100 * get_topic(doc_id) + TERMS_PER_SUBJECT
        )
        rows.append(
            (doc_id, "f", doc_id, rng.choices([*topic_terms, *COMMON_TERMS], k=30))
        )
    return make_df(
        spark,
        rows,
        "doc_id bigint, file_name string, row_no bigint, term_ids array<int>",
    )


@pytest.fixture(scope="module")
def counts(encoded):
    return materialize(matrix.from_bags(encoding.to_bags(encoded)).repartition(3))


@pytest.fixture(scope="module")
def vectors(counts):
    return SparseVectors.tfidf(counts).stored()


def assert_groups_match_topics(assignments):
    assert len(assignments) == N_DOCUMENTS
    assert len({group for _, group in assignments}) == N_SUBJECTS
    assert (
        len({(get_topic(doc_id), group) for doc_id, group in assignments}) == N_SUBJECTS
    )


def test_kmeans_recovers_topics(vectors):
    assignments_df = fit_kmeans(vectors, [N_SUBJECTS]).assign(vectors)
    assert_groups_match_topics(collect_sorted(assignments_df, "doc_id", "cluster_id"))


@pytest.mark.parametrize("n_common", [0, 20, 1000], ids=["none", "some", "all"])
def test_large_model_scores_do_not_depend_on_broadcast_limit(spark, vectors, n_common):
    documents = collect_sorted(vectors.table, "doc_id", "term_ids", "weights")
    model_df = spark.range(1, 1003).selectExpr(
        "id AS term_id", "array(double(id), 1D) AS values"
    )
    with simulate_large_data(spark, broadcast_bytes=24 * n_common):
        scored_df = vectors.with_table(vectors.table).describe(
            LargeTermMatrix(model_df, 2),
            lambda batch: {"score": batch.scores()[:, 0]},
            "score double",
        )
        actual = collect_sorted(scored_df, "doc_id", "score")
    assert actual == [
        (
            doc_id,
            pytest.approx(
                sum(i * weight for i, weight in zip(term_ids, weights) if i < 1003)
            ),
        )
        for doc_id, term_ids, weights in documents
    ]


def test_kmeans_separates_dense_vectors_far_from_origin(spark, tmp_path):
    rows = [(i, [1e9 + 10 * (i % 2), 1e9 + i // 2 % 2]) for i in range(40)]
    df = make_df(spark, rows, "dense_vectors")
    assignments_df = clustering.cluster_dense_vectors(
        df, str(tmp_path), dimensions=2, k=2
    )
    centroids_df = spark.read.parquet(str(tmp_path / "centroids"))
    assert collect_sorted(assignments_df) == [
        (i, True, i % 2, pytest.approx(0.25)) for i in range(40)
    ]
    assert collect_sorted(centroids_df) == [
        (0, [1e9, 1e9 + 0.5]),
        (1, [1e9 + 10, 1e9 + 0.5]),
    ]


def test_each_tree_leaf_contains_single_topic(vectors):
    leaves = collect_sorted(
        fit_tree(vectors, depth=3).assign(vectors), "doc_id", "path"
    )
    assert len({(get_topic(i), path) for i, path in leaves}) == len(
        {path for _, path in leaves}
    )


def test_topic_model_recovers_topics(counts):
    count_vectors = SparseVectors.counts(counts)
    mixtures_df = fit_topics(count_vectors, N_SUBJECTS).mixtures(count_vectors)
    assert_groups_match_topics(
        [(i, np.argmax(mixture)) for i, mixture in collect_sorted(mixtures_df)]
    )


def test_mixtures_converge_for_similar_topics(spark):
    topics = np.array([[0.6, 0.4], [0.4, 0.6]])
    counts = np.array([580.0, 420.0])
    model = TopicModel(SmallTermMatrix(spark, TermBlock(np.arange(2), topics)))
    df = make_df(
        spark, [([0, 1], counts)], "term_ids array<int>, weights array<double>"
    )
    mixture = np.array(model.mixtures(SparseVectors(df)).first()["mixture"])
    updated_weights = mixture * (counts / (topics @ mixture) @ topics) + TOPIC_SMOOTHING
    assert (
        np.abs(updated_weights / updated_weights.sum() - mixture).max()
        <= MIXTURE_TOLERANCE
    )
    assert mixture[0] > 0.8


def test_context_chunk_size_is_bounded_for_skewed_term(spark):
    encoded_df = make_df(
        spark, [(i, i, [0, i]) for i in range(1, 2001)], "encoded_docs"
    )
    chunks = embeddings.build_context_chunks(
        encoded_df, reach=1, piece_contexts=100
    ).table.collect()
    skewed_term_chunks = [chunk for chunk in chunks if chunk["term_ids"][0] == 0]
    assert max(len(ids) for ids, _ in chunks) < 150
    assert sorted(
        context for ids, _ in skewed_term_chunks for context in ids[1:]
    ) == list(range(1, 2001))
    assert sum(
        np.square(weights).sum() for _, weights in skewed_term_chunks
    ) == pytest.approx(1)


def test_chunked_embeddings_match_full_matrix_svd(encoded):
    pairs = (
        term_cooccurrence(encoded, reach=4, min_occurrences=1)
        .where("pmi > 0")
        .toPandas()
    )
    term_ids, indices = np.unique(pairs[["term_a", "term_b"]], return_inverse=True)
    ppmi = np.zeros((len(term_ids), len(term_ids)))
    ppmi[indices[:, 0], indices[:, 1]] = ppmi[indices[:, 1], indices[:, 0]] = pairs[
        "pmi"
    ]
    left_vectors, singular_values, _ = np.linalg.svd(
        ppmi / np.linalg.norm(ppmi, axis=1, keepdims=True)
    )
    expected = (left_vectors * singular_values)[:, :N_SUBJECTS]
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    embeddings_df = embeddings.fit_term_embeddings(
        encoded, N_SUBJECTS, piece_contexts=3
    )
    term_vectors = np.array([vec for _, vec in collect_sorted(embeddings_df)])
    np.testing.assert_allclose(
        term_vectors @ term_vectors.T, expected @ expected.T, atol=0.01
    )


def test_related_terms_have_similar_embeddings(encoded):
    embeddings_df = embeddings.fit_term_embeddings(encoded, dimensions=8).where(
        f"term_id < {COMMON_TERMS[0]}"
    )
    term_ids, term_vectors = map(np.array, zip(*collect_sorted(embeddings_df)))
    nearest_indices = (
        term_vectors @ term_vectors.T - 2 * np.eye(len(term_ids))
    ).argmax(axis=1)
    assert len(term_ids) == N_SUBJECTS * TERMS_PER_SUBJECT
    assert (term_ids[nearest_indices] // 100 == term_ids // 100).all()


@pytest.mark.parametrize(
    ("classify", "featurize", "model"),
    [
        (modelling.classify_by_naive_bayes, SparseVectors.counts, NaiveBayes),
        (modelling.classify_by_logistic_model, SparseVectors.tfidf, LinearModel),
    ],
)
def test_saved_classifiers_label_held_out_documents(
    spark, counts, tmp_path, classify, featurize, model
):
    true_labels = [
        (doc_id, f"subject {get_topic(doc_id)}") for doc_id in range(N_DOCUMENTS)
    ]
    predictions_df = classify(
        counts, make_df(spark, true_labels[:60], "doc_categories"), str(tmp_path)
    )
    reloaded_predictions_df = model.load(spark, str(tmp_path / "model")).predict(
        featurize(counts)
    )
    assert (
        collect_sorted(predictions_df.where("NOT labelled"), "doc_id", "category")
        == true_labels[60:]
    )
    assert collect_sorted(reloaded_predictions_df, "doc_id", "category") == true_labels


def test_saved_centroids_reproduce_assignments(spark, vectors, tmp_path):
    centroid_rows = [
        (10 * topic, [0.0] * (100 * topic) + [1.0] * 5) for topic in range(N_SUBJECTS)
    ] + [(99, [-1.0])]
    initial_centroids = Centroids.of_vectors(
        make_df(spark, centroid_rows, "start_centroids")
    )
    assignments_df = clustering.refine_centroids(
        vectors, initial_centroids, str(tmp_path)
    )
    centroids_df = spark.read.parquet(str(tmp_path / "centroids"))
    reassigned_df = assign(vectors, Centroids.of_vectors(centroids_df))
    assert_groups_match_topics(collect_sorted(assignments_df, "doc_id", "cluster_id"))
    np.testing.assert_allclose(
        collect_sorted(reassigned_df), collect_sorted(assignments_df)
    )
    assert collect_sorted(centroids_df)[-1] == (99, [-1.0])


def test_scoring_with_large_model_does_not_shuffle_documents(spark):
    documents_df = spark.range(0, 5000, 1, 2).selectExpr(
        "id AS doc_id", "array(int(id % 7)) AS term_ids", "array(1d) AS weights"
    )
    model_df = spark.range(7).selectExpr("id AS term_id", "array(double(id)) AS values")
    with simulate_large_data(spark, broadcast_bytes=1):
        scored_df = SparseVectors(documents_df).describe(
            TermMatrix.of_rows(model_df, 1),
            lambda batch: {"score": batch.scores()[:, 0]},
            "score double",
        )
        assert collect_sorted(scored_df) == [(i, i % 7) for i in range(5000)]
        assert count_shuffled_rows(scored_df) < 100


def test_projection_does_not_depend_on_partitioning(vectors):
    repartitioned = vectors.with_table(vectors.table.repartition(5))
    expected, actual = (
        [vec for _, vec in collect_sorted(random_projection(x))]
        for x in (vectors, repartitioned)
    )
    np.testing.assert_allclose(expected, actual, atol=1e-15)


@pytest.mark.parametrize(
    ("broadcast_bytes", "kind"),
    [(1_000_000, SmallTermMatrix), (3000, SmallTermMatrix), (100, LargeTermMatrix)],
    ids=["gathered", "shuffled", "stored"],
)
def test_sum_by_term_does_not_depend_on_aggregation_strategy(
    spark, vectors, broadcast_bytes, kind
):
    expected = np.zeros((COMMON_TERMS.stop, 2))
    for doc_id, term_ids, weights in collect_sorted(vectors.table):
        expected[term_ids, doc_id % 2] += weights
    with simulate_large_data(spark, broadcast_bytes):
        sums, group_sizes = vectors.sum_by_term(
            None,
            lambda batch: batch.group_sums(batch.columns["doc_id"].to_numpy() % 2, 2),
            2,
        )
    terms, values = zip(*collect_sorted(sums.rows()))
    assert isinstance(sums, kind)
    assert group_sizes.tolist() == [N_DOCUMENTS / 2] * 2
    assert len(terms) == vectors.n_terms
    np.testing.assert_allclose(values, expected[list(terms)])


def test_minimize_converges_on_ill_conditioned_quadratic(spark):
    rng = np.random.default_rng(0)
    term_ids = np.arange(4)
    curvatures = np.geomspace(0.01, 10, 9)
    optimum = rng.normal(size=9)

    def to_point(params):
        block = TermBlock(term_ids, params[:8].reshape(4, 2))
        return Point(TermMatrix.of_block(spark, block), params[8:])

    def to_array(point):
        return np.append(point.matrix.block.values, point.extras)

    def loss_and_gradient(point):
        offset = to_array(point) - optimum
        return curvatures @ offset**2 / 2, to_point(curvatures * offset)

    solution = minimize(loss_and_gradient, to_point(np.zeros(9)), 50.0, 1e-7)
    np.testing.assert_allclose(to_array(solution), optimum, atol=1e-5)
