"""Models handle high-cardinality labels, unusual ids and extreme values correctly."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from termloom.learning import embeddings
from termloom.learning.bayes import NaiveBayes
from termloom.learning.centroids import Centroids, assign
from termloom.learning.descent import Point, minimize
from termloom.learning.kmeans import fit_kmeans
from termloom.learning.progress import ConvergenceError
from termloom.learning.sparse import TermBlock
from termloom.learning.term_matrix import LargeTermMatrix, TermMatrix
from termloom.learning.vectors import MAX_BATCH_ELEMENTS, SparseVectors
from termloom.queries import inputs, models
from tests import brute_force
from tests.awkward import write_tables
from tests.helpers import simulate_large_data, make_df, collect_sorted

VECTOR_SCHEMA = "doc_id bigint, term_ids array<int>, weights array<double>"
LARGE_COUNT = 10_001


def bags(*pair_lists):
    return [(doc_id, "f", doc_id, pairs) for doc_id, pairs in enumerate(pair_lists)]


@pytest.fixture(scope="module")
def many_labels(spark, tmp_path_factory):
    """Write a dataset where documents 0 to 2 share one label and document 3 has all the others."""
    labels = [
        (0, "main"),
        (1, "main"),
        (2, "main"),
        *((3, f"rare {i}") for i in range(1, LARGE_COUNT)),
    ]
    tables = {
        "stored_bags": bags([0, 5], [0, 4], [0, 3], [1, 9], [0, 1]),
        "doc_categories": labels,
        "start_centroids": [
            (i, [i, LARGE_COUNT - 1.0 - i]) for i in range(LARGE_COUNT)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("labels"), tables)


def test_models_support_high_cardinality_labels(spark, many_labels, tmp_path):
    predictions_df = models.naive_bayes_categories(spark, many_labels, str(tmp_path))
    assert [
        category for _, category in collect_sorted(predictions_df, "doc_id", "category")
    ] == [*["main"] * 3, "rare 1", "main"]
    model_dfs = [
        spark.read.parquet(f"{tmp_path}/model/{name}")
        for name in ("counts", "categories")
    ]
    assert [df.count() for df in model_dfs] == [LARGE_COUNT, LARGE_COUNT]
    held_out = collect_sorted(models.held_out_categories(spark, many_labels))
    assert held_out == [(doc_id, "main", doc_id < 3) for doc_id in range(4)]
    assert collect_sorted(models.linear_category_model(spark, many_labels))[4][:2] == (
        4,
        "main",
    )
    assignments = collect_sorted(
        models.assign_clusters(spark, many_labels), "doc_id", "cluster_id"
    )
    assert assignments == [
        (doc_id, 0 if doc_id == 3 else LARGE_COUNT - 1) for doc_id in range(5)
    ]


def test_batch_size_is_bounded_for_wide_models(spark):
    vectors = SparseVectors(
        make_df(spark, [(i, [i], [1.0]) for i in range(5000)], VECTOR_SCHEMA)
    )
    batch_sizes_df = vectors.apply(
        TermMatrix.zeros(spark, LARGE_COUNT),
        lambda batch: {"n": [len(batch.rows)]},
        "n bigint",
    )
    total_rows, max_batch_size = batch_sizes_df.selectExpr("sum(n)", "max(n)").first()
    assert total_rows == 5000 and 2 * max_batch_size * LARGE_COUNT <= MAX_BATCH_ELEMENTS


def test_concatenated_matrix_is_distributed_above_broadcast_limit(spark):
    values = np.random.default_rng(0).normal(size=(20, 3))
    with simulate_large_data(spark, broadcast_bytes=700):
        small = TermMatrix.of_block(spark, TermBlock(np.arange(20), values))
        concatenated = small.beside(small.scaled(2))
    assert isinstance(concatenated, LargeTermMatrix) and not isinstance(
        small, LargeTermMatrix
    )
    expected = np.linalg.svdvals(np.hstack([values, 2 * values]))
    np.testing.assert_allclose(
        np.linalg.svdvals(concatenated.triangular_factor()), expected, atol=1e-12
    )


def test_leave_one_out_predictions_match_refitted_models(spark):
    rng = random.Random(3)
    rows = [
        (
            i,
            [0, 1 + i % 2, 3 + i],
            rng.choices([1.0, 2.0, 5.0], k=3),
            rng.sample("xyz", 1 + i % 2),
        )
        for i in range(4)
    ]

    def make_vectors(held_out_id=None):
        masked_rows = [
            (*row[:3], None) if row[0] == held_out_id else row for row in rows
        ]
        return SparseVectors(
            make_df(spark, masked_rows, f"{VECTOR_SCHEMA}, categories array<string>")
        )

    prediction_dfs = (
        NaiveBayes.fit(make_vectors(i)).predict(make_vectors())
        for i in range(len(rows))
    )
    expected = [
        collect_sorted(df, "doc_id", "category")[i]
        for i, df in enumerate(prediction_dfs)
    ]
    assert (
        collect_sorted(
            NaiveBayes.fit(make_vectors()).held_out(make_vectors()),
            "doc_id",
            "category",
        )
        == expected
    )


def test_saved_centroid_cells_reproduce_assignments_with_extreme_term_ids(
    spark, tmp_path, caplog
):
    pair_lists = [[i % 2, 1, (-7, 1 << 24, 2)[i % 3], 5] for i in range(30)]
    tables = {
        "stored_bags": bags(*pair_lists),
        "start_centroids": [(0, [1.0]), (1, [0.0, 1.0, 1.0])],
    }
    data_dir = write_tables(tmp_path, tables)
    assignments_df = models.kmeans_from_start(spark, data_dir, f"{tmp_path}/out")
    dense_df, cells_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("centroids", "centroid-cells")
    )
    vectors = SparseVectors.tfidf(inputs.stored_matrix(spark, data_dir))
    np.testing.assert_allclose(
        collect_sorted(assign(vectors, Centroids.of_cells(cells_df))),
        collect_sorted(assignments_df),
    )
    assert {(-7,), (1 << 24,)} < set(collect_sorted(cells_df, "term_id"))
    assert (
        dense_df.columns == ["cluster_id", "vec"]
        and "2 term ids have no place" in caplog.text
    )
    with pytest.raises(PySparkException, match="has no vec"):
        Centroids.of_vectors(make_df(spark, [(0, None)], "start_centroids"))


@pytest.mark.parametrize("scale", [1e-170, 1e170])
def test_assignment_is_invariant_to_centroid_scale(spark, scale):
    centroids_df = make_df(
        spark, [(0, [scale, 0.0]), (1, [3 * scale, 4 * scale])], "start_centroids"
    )
    vectors = SparseVectors(make_df(spark, [(7, [1], [1.0])], VECTOR_SCHEMA))
    assert collect_sorted(assign(vectors, Centroids.of_vectors(centroids_df))) == [
        (7, 1, pytest.approx(0.8))
    ]


@pytest.mark.parametrize("outlier", [1e9, 1e12])
def test_outlier_does_not_degrade_dense_distance_precision(
    spark, sample_dir, tmp_path, outlier
):
    rows = collect_sorted(spark.read.parquet(f"{sample_dir}/dense_vectors.parquet"))
    data_dir = write_tables(
        tmp_path, {"dense_vectors": [*rows, (2**40, [outlier] * 8)]}
    )
    actual = models.kmeans_dense_vectors(spark, data_dir).toArrow().to_pandas()
    brute_force.check_kmeans_dense_vectors(actual, data_dir)


def test_small_singular_values_count_towards_rank(spark, tmp_path):
    pair_lists = [[1, 20_000, 2 + i % 3, 1] for i in range(9)] + [[]] * 9
    data_dir = write_tables(tmp_path, {"stored_bags": bags(*pair_lists)})
    actual = models.latent_semantic_terms(spark, data_dir).toPandas()
    assert actual["component"].max() == 3
    brute_force.check_latent_semantic_terms(actual, data_dir)


def test_hierarchy_splits_nearly_identical_vectors(spark, tmp_path):
    pair_lists = [[1, 10**8, 2, 10**8, 3, 1 + i % 2] for i in range(40)] + [[]]
    data_dir = write_tables(tmp_path, {"stored_bags": bags(*pair_lists)})
    leaves = collect_sorted(models.cluster_hierarchy(spark, data_dir), "doc_id", "path")
    assert {(i % 2, path) for i, path in leaves} in (
        {(0, "0"), (1, "1")},
        {(0, "1"), (1, "0")},
    )


def test_kmeans_initialization_samples_beyond_first_rows(spark):
    isolated_rows = [(i, [100 + i], [1.0]) for i in range(8)]
    clustered_rows = [(i, [i % 2, i], [0.99, 0.14]) for i in range(1000, 1300)]
    vectors = SparseVectors(
        make_df(spark, isolated_rows + clustered_rows, VECTOR_SCHEMA)
    )
    assignments_df = (
        fit_kmeans(vectors, [8], tolerance=1).assign(vectors).where("doc_id >= 1000")
    )
    assert (
        max(distance for (distance,) in collect_sorted(assignments_df, "distance"))
        < 0.1
    )


def test_embeddings_distinguish_widely_spaced_context_ids(spark):
    rows = [(i, i, [i + 1, (i + 1) << 14]) for i in range(6)]
    embeddings_df = embeddings.fit_term_embeddings(
        make_df(spark, rows, "encoded_docs"), dimensions=12
    )
    term_vectors = np.array([vec for _, vec in collect_sorted(embeddings_df)])
    np.testing.assert_allclose(term_vectors @ term_vectors.T, np.eye(12), atol=1e-9)


def test_minimize_raises_when_it_cannot_converge(spark):
    def make_point(value):
        return Point(TermMatrix.zeros(spark, 1), np.array([value]))

    def constant_loss_with_nonzero_gradient(point):
        return 1e30, make_point(float(np.exp(point.extras[0])))

    with pytest.raises(ConvergenceError):
        minimize(constant_loss_with_nonzero_gradient, make_point(0.0), 1.0, 1e-30)
