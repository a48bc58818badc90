"""Tests that pruned search matches brute-force scoring of all pairs."""

import numpy as np
from pyspark.sql.functions import array, lit, xxhash64

from termloom.llm import queries, queries_sql, search
from termloom.llm.search import TopKMatches, Vectors, quantize, top_inner_products
from tests.helpers import (
    simulate_large_data,
    assert_same_rows,
    make_df,
    count_shuffled_rows,
    settings,
    collect_sorted,
)
from tests.llm.corpora import run_reference_sql

VECTOR_SCHEMA = (
    "vec_id bigint, vector array<bigint>, query string, score string, tile string"
)


def brute_force_top_k(query_rows, rows, k):
    for query_id, query in sorted(query_rows):
        products = [
            (sum(a * b for a, b in zip(query, row)), i)
            for i, row in rows
            if i != query_id
        ]
        scores = sorted(
            (-min(max(product, -(2**63)), 2**63 - 1), i) for product, i in products
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        )


def test_lower_bounds_tighten_per_level_and_never_exceed_exact_distance():
    vectors = Vectors(np.random.default_rng(0).integers(-99, 99, (30, 32)))
    indices = np.arange(30)
    bounds = [
        search.distance_lower_bounds(vectors, indices, vectors, indices, level)
        for level in range(3)
    ]
    exact = ((vectors.exact[:, None] - vectors.exact) ** 2).sum(axis=2)
    assert (np.diff([*bounds, exact], axis=0) >= -1e-6).all()


def test_prunes_most_smooth_vectors_before_scoring(monkeypatch):
    random_walks = np.random.default_rng(0).integers(-9, 10, (3000, 64)).cumsum(axis=1)
    scored_counts = []
    original_inner_products = search._inner_products
    monkeypatch.setattr(
        search,
        "_inner_products",
        lambda *args: scored_counts.append(len(args[1]))
        or original_inner_products(*args),
    )
    top_k = TopKMatches(np.arange(20) - 99, 5)
    top_k.offer(Vectors(random_walks[:20]), Vectors(random_walks), np.arange(3000))
    _, match_ids, _ = top_k.best
    assert (
        match_ids.reshape(20, 5)
        == np.argsort(-random_walks[:20] @ random_walks.T, kind="stable")[:, :5]
    ).all()
    assert sum(scored_counts) < 0.05 * 20 * 3000


def test_handles_ties_mixed_lengths_and_overflow_across_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (200, 7)).tolist()))
    rows += [(i, [2] * 7) for i in range(200, 300)] + [
        (-10, []),
        (310, [0] * 7),
        (320, [1] * 40),
    ]
    rows += [(330, [2**40, 1]), (331, [2**41, -(2**62)]), rows[10], rows[11]]
    invalid_rows = [(None, [9] * 7), (400, None), (410, [9, None])]
    vectors_df = make_df(spark, rows + invalid_rows, VECTOR_SCHEMA)
    with simulate_large_data(spark, 4000):
        matches_df = top_inner_products(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, 3, wave_growth=2
        )
    query_rows = {(i, tuple(vector)) for i, vector in rows if i % 10 == 0}
    assert collect_sorted(matches_df) == list(brute_force_top_k(query_rows, rows, 3))


def test_shuffled_row_count_scales_linearly_with_table_size(spark, monkeypatch):
    def count_and_materialize(df):
        n_shuffled[-1] += count_shuffled_rows(df)
        return original_materialize(df)

    n_shuffled = []
    original_materialize = search.materialize_as_table
    monkeypatch.setattr(search, "materialize_as_table", count_and_materialize)
    for n_tasks in 9, 36:
        n_shuffled.append(0)
        vector = array(*(xxhash64("id", lit(i)) % 100 for i in range(4)))
        vectors_df = spark.range(0, 100 * n_tasks, 1, n_tasks).select("id", vector)
        vectors_df = vectors_df.toDF("vec_id", "vector")
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 1 << 20}):
            top_inner_products(
                vectors_df.filter("vec_id % 10 = 0"), vectors_df, 2, wave_growth=6
            )
    assert n_shuffled[1] < 5 * n_shuffled[0]


def test_too_few_candidates_and_empty_tables(spark):
    vectors_df = make_df(spark, [(0, [1]), (1, [-2])], VECTOR_SCHEMA)
    assert collect_sorted(top_inner_products(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, -2),
        (1, 1, 0, -2),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.001], [], None, [None], [1.0, float("nan")], [float("-inf")]]
    df = make_df(spark, list(enumerate(rows)), "i int, x array<float>")
    assert [row[1] for row in collect_sorted(df, "i", quantize("x"))] == [
        [128, -1],
        [],
        *[None] * 4,
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    actual = queries.find_nearest_embeddings(spark, sample_dir).toArrow()
    assert_same_rows(
        actual, run_reference_sql(sample_dir, queries_sql.NEAREST_EMBEDDINGS)
    )
