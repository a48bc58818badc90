"""Lookups and ranking return exact results on skewed data where one key has a third of the rows."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, desc, spark_partition_id

from termloom.functions.bags import parse_pairs
from termloom.scaling import ranking, workspace
from termloom.scaling.lookup import Lookup
from termloom.scaling.sieve import Sieve
from tests.helpers import (
    simulate_large_data,
    make_df,
    count_shuffled_rows,
    get_physical_plan,
    settings,
    collect_sorted,
)

N_ROWS = 9000


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 700 END AS key"
    return spark.range(N_ROWS).selectExpr("id", key_expr)


@pytest.fixture
def side(spark):
    return spark.range(0, 700, 2).selectExpr("id AS key", "id * 10 AS value")


def max_partition_fraction(df):
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_dataframe_join(spark, skewed, side, how):
    with simulate_large_data(spark, broadcast_bytes=1000):
        lookup = Lookup(side, "key")
        assert not lookup.size.fits
        assert collect_sorted(lookup.join(skewed, how)) == collect_sorted(
            skewed.join(side, "key", how)
        )


def test_large_lookup_does_not_shuffle_hot_key(spark, skewed, side):
    with simulate_large_data(spark, broadcast_bytes=1000):
        joined_df = workspace.materialize(Lookup(side, "key").join(skewed))
        assert max_partition_fraction(joined_df.filter("key = 0")) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_shuffles_few_unmatched_rows(spark, how):
    df = spark.range(N_ROWS).selectExpr("unhex(md5(string(id))) AS key", "id")
    lookup_df = df.filter("id % 20 = 0").withColumnRenamed("id", "value")
    with simulate_large_data(spark, broadcast_bytes=3000):
        lookup = Lookup(lookup_df, "key")
        joined_df = lookup.join(df, how)
        assert not lookup.size.fits
        assert collect_sorted(joined_df) == collect_sorted(
            df.join(lookup_df, "key", how)
        )
        assert 0 < count_shuffled_rows(joined_df) < 0.12 * N_ROWS


def test_large_lookup_joins_int_and_bigint_keys(spark, skewed, side):
    int_key_df = skewed.withColumn("key", col("key").cast("int"))
    with simulate_large_data(spark, broadcast_bytes=1000):
        assert collect_sorted(Lookup(side, "key").join(int_key_df)) == collect_sorted(
            int_key_df.join(side, "key")
        )


@pytest.mark.parametrize(
    "broadcast_bytes, most_passing", [(400, 0.7), (3000, 0.06), (10**6, 0.01)]
)
def test_bloom_filter_fits_broadcast_limit_without_false_negatives(
    spark, broadcast_bytes, most_passing
):
    with simulate_large_data(spark, broadcast_bytes):
        bloom_filter = Sieve.of(workspace.measure(spark.range(1000)), "id")
        assert workspace.measure(bloom_filter.words).fits
    candidates_df = bloom_filter.mark(spark.range(21_000), "id", "passes").filter(
        "passes"
    )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert candidates_df.filter("id >= 1000").count() < most_passing * 20_000


def test_materialize_bucketed_avoids_groupby_shuffle_and_leaves_catalog_unchanged(
    spark, skewed
):
    tables_before = spark.catalog.listTables()
    bucketed_df = workspace.materialize_bucketed(skewed, "key", 3)
    assert spark.catalog.listTables() == tables_before
    assert collect_sorted(bucketed_df) == collect_sorted(skewed)
    assert count_shuffled_rows(bucketed_df.groupBy("key").count()) == 0


@pytest.mark.parametrize("keep_misses", [False, True])
@pytest.mark.parametrize(
    "broadcast_bytes", [1, 1000, 1_000_000], ids=["none", "hot", "all"]
)
def test_translate_preserves_order_duplicates_and_rows(
    spark, side, broadcast_bytes, keep_misses
):
    rng = random.Random(10)
    keys = [*range(700), *[0, 1, None] * 300]
    key_arrays = [None] + [rng.choices(keys, k=rng.randrange(9)) for _ in range(2000)]
    df = make_df(spark, list(enumerate(key_arrays)) * 2, "id int, keys array<bigint>")
    with simulate_large_data(spark, broadcast_bytes):
        translated_df = Lookup(side, "key").translate(
            df, "keys", "value", "values", keep_misses
        )
        actual = [values for _, values in collect_sorted(translated_df, "id", "values")]
    value_by_key = dict(collect_sorted(side))
    expected = [
        [
            value_by_key.get(key)
            for key in row or []
            if keep_misses or key in value_by_key
        ]
        for row in key_arrays
    ]
    assert actual[::2] == actual[1::2] == expected


def test_translate_supports_keys_computed_by_nested_lambdas(spark, side):
    pairs_df = spark.range(2, 3).select(array("id", "id").alias("pairs"))
    keys_df = pairs_df.select(parse_pairs("pairs")["term_id"].alias("keys"))
    assert collect_sorted(
        Lookup(side, "key").translate(keys_df, "keys", "value", "v"), "v"
    ) == [([20],)]


def test_measure_counts_bytes_of_variable_length_values(spark):
    df = make_df(
        spark, [("é" * 500, ["x" * 2000]), (None, None)], "a string, b array<string>"
    )
    size = workspace.measure(df)
    assert size.n_rows == 2
    assert 3000 < size.n_bytes < 3200


def test_row_numbers_and_running_totals_span_partitions(spark):
    values = random.Random(8).sample(range(1000), 500)
    with simulate_large_data(spark), settings(
        spark, {"spark.sql.shuffle.partitions": 7}
    ):
        numbered_df = ranking.add_row_number(
            make_df(spark, zip(values), "v int"), [desc("v")], "n"
        )
        totals_df = ranking.add_running_total(
            numbered_df, "n", "v", "total", block_rows=64
        )
        assert max_partition_fraction(numbered_df) < 0.3
        descending = sorted(values, reverse=True)
        assert collect_sorted(totals_df, "n", "v", "total") == [
            *zip(range(500), descending, accumulate(descending))
        ]


def test_group_row_number_distributes_hot_key_across_tasks(spark, skewed):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 12}
    ):
        hot_key_df = ranking.add_group_row_number(
            skewed.dropna(), "key", ["id"], "n", "size"
        ).filter("key = 0")
        assert max_partition_fraction(hot_key_df) < 0.5
        ids = [i for i in range(N_ROWS) if i % 3 == 0 or i % 700 == 0]
        assert collect_sorted(hot_key_df, "n", "id", "size") == [
            (n, i, len(ids)) for n, i in enumerate(ids)
        ]


def test_top_n_and_latest_per_key_reduce_rows_before_shuffle(skewed):
    top_n_df = ranking.top_n_per_group(skewed, "key", ["id"], 3, "rank")
    latest_df = ranking.get_latest_per_key(skewed, "key", ["id"])
    assert "Partial" in get_physical_plan(top_n_df).split("Exchange")[1]
    assert "partial_max_by" in get_physical_plan(latest_df).split("Exchange")[1]


def test_only_small_skewed_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(0, 1000, 1, cores)
    large_df = spark.range(0, 1000, 1, 3 * cores)
    assert workspace.repartition_small_scan(balanced_df) is balanced_df
    assert workspace.repartition_small_scan(large_df, uneven=True) is large_df
    assert (
        max_partition_fraction(
            workspace.repartition_small_scan(balanced_df.filter("id < 100"))
        )
        < 2 / cores
    )


def test_materialize_writes_to_checkpoint_dir_and_truncates_lineage(spark):
    workspace.get_shared_dir(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    paths_before = set(checkpoint_dir.iterdir())
    materialized_df = workspace.materialize(spark.range(5))
    assert set(checkpoint_dir.iterdir()) - paths_before
    assert "Range" not in get_physical_plan(materialized_df)


def test_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
