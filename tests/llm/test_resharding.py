"""Tests that resharding preserves all rows, meets shard capacities and minimizes data movement."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count_distinct, crc32, octet_length

from termloom.llm import queries
from termloom.llm.flow import Arc, min_cost_max_flow
from termloom.llm.resharding import document_size, reshard
from termloom.llm.shards import Shards
from tests.helpers import simulate_large_data, collect_sorted
from tests.llm.corpora import BLANK_TEXTS, documents, generate_text

NODES = st.integers(0, 3)
ARCS = st.lists(
    st.builds(Arc, NODES, NODES, st.integers(0, 2), st.integers(0, 5)), max_size=7
)


def evaluate_flow(arcs, flows):
    """Return (value, -cost) for a flow from node 0 to node 3, or (-1, 0) if it is not conserved."""
    excess = Counter()
    for arc, units in zip(arcs, flows):
        excess[arc.head] += units
        excess[arc.tail] -= units
    cost = sum(arc.cost * units for arc, units in zip(arcs, flows))
    return (-1, 0) if excess[1] or excess[2] else (excess[3], -cost)


def get_shard_sizes(shards):
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    totals_df = (
        shards.read().groupBy("shard").agg(F.sum(document_size()), collect_list("slot"))
    )
    rows = collect_sorted(totals_df)
    assert all(sorted(slots) == list(range(len(slots))) for _, _, slots in rows)
    return [size for _, size, _ in rows]


@settings(deadline=None, max_examples=200)
@given(ARCS)
def test_min_cost_max_flow_matches_brute_force(arcs):
    all_flows = product(*(range(arc.capacity + 1) for arc in arcs))
    assert evaluate_flow(arcs, min_cost_max_flow(arcs, 0, 3)) == max(
        evaluate_flow(arcs, flows) for flows in all_flows
    )


def test_min_cost_max_flow_reroutes_greedy_path():
    arcs = [Arc(0, 1, 1), Arc(1, 2, 1), Arc(2, 3, 1), Arc(0, 2, 1, 5), Arc(1, 3, 1, 5)]
    assert min_cost_max_flow(arcs, 0, 3) == [1, 0, 1, 1, 1]


def test_reshard_moves_only_surplus_and_reuses_unchanged_files(spark, tmp_path):
    docs = documents(spark, [(i, generate_text(i, 10 + i % 20)) for i in range(1200)])
    docs.repartition(6).write.parquet(f"{tmp_path}/old files")
    old_shards = Shards.adopt(spark.read.parquet(f"{tmp_path}/old files"), 3)
    initial_sizes = np.array([*get_shard_sizes(old_shards), 0])
    result = reshard(old_shards, [4, 3, 1, 2], f"{tmp_path}/new 100%")
    target_sizes = initial_sizes.sum() * np.array([0.4, 0.3, 0.1, 0.2])
    assert (
        get_shard_sizes(result.shards)
        == result.sizes
        == pytest.approx(target_sizes, abs=200)
    )
    assert result.moved_bytes == pytest.approx(
        np.maximum(initial_sizes - target_sizes, 0).sum(), abs=400
    )
    assert {file for file in old_shards.files if file.shard == 0} < set(
        result.shards.files
    )
    assert all("old%20files" in file.path for file in old_shards.files)

    reopened = Shards.open(spark, f"{tmp_path}/new 100%")
    merged = reshard(reopened, [1, 1], f"{tmp_path}/merged")
    assert merged.moved_bytes == sum(result.sizes[2:])
    assert collect_sorted(merged.shards.rows().select("row.*")) == collect_sorted(docs)
    with pytest.raises(FileExistsError):
        reshard(old_shards, [1], f"{tmp_path}/merged")


def test_reshard_colocates_duplicates_except_hot_keys(spark, tmp_path):
    hot_row = (7, generate_text(7, 20))
    long_row = (None, generate_text(8, 1500))
    rows = [(i, generate_text(i if i > 100 else i % 10 - 10, 20)) for i in range(600)]
    docs = documents(
        spark, [*rows, *[hot_row] * 300, long_row, *enumerate(BLANK_TEXTS)]
    ).repartition(3)
    with simulate_large_data(spark):
        new_shards = reshard(
            Shards.adopt(docs, 8), [1] * 8, str(tmp_path / "new")
        ).shards
    assert np.ptp(get_shard_sizes(new_shards)) <= 2 * (len(hot_row[1]) + 8)
    assert collect_sorted(new_shards.rows().select("row.*")) == collect_sorted(docs)
    shard_counts_df = (
        new_shards.read().groupBy("text").agg(count_distinct("shard").alias("n"))
    )
    assert collect_sorted(shard_counts_df.where("n > 1"), "text") == [(hot_row[1],)]


@pytest.mark.parametrize(
    ("lengths", "n_shards", "n_divided"),
    [([40] * 240, 24, 0), (range(200, 440), 24, 0), ([40] * 7, 2, 1)],
    ids=["equal", "uneven", "one too many"],
)
def test_reshard_balances_duplicate_groups_with_minimal_splits(
    spark, tmp_path, lengths, n_shards, n_divided
):
    texts = [f"{i:0{length}}" for i, length in enumerate(lengths)]
    docs = documents(spark, list(enumerate(texts * 10)))
    new_shards = reshard(
        Shards.adopt(docs, n_shards), [1] * n_shards, str(tmp_path / "new")
    ).shards
    sizes = get_shard_sizes(new_shards)
    assert len(sizes) == n_shards and np.ptp(sizes) <= min(lengths) + 8
    assert (
        new_shards.read().select("text", "shard").distinct().count()
        == len(texts) + n_divided
    )


def test_moved_bytes_match_brute_force_minimum(spark, tmp_path):
    files = ["aaaabbbcccd", "bcdddeeef", "efff"]
    for i, texts in enumerate(files):
        pq.write_table(pa.table({"text": list(texts)}), tmp_path / f"{i}.parquet")
    assignments = (
        dict(zip("abcdef", shards)) for shards in product(range(3), repeat=6)
    )
    min_moved_bytes = min(
        sum(
            9 * (assignment[text] != shard)
            for shard, texts in enumerate(files)
            for text in texts
        )
        for assignment in assignments
        if set(Counter(assignment.values()).values()) == {2}
    )
    old_shards = Shards.adopt(spark.read.parquet(str(tmp_path)), 3)
    result = reshard(old_shards, [1, 1, 1], str(tmp_path / "new"))
    assert (result.sizes, result.moved_bytes) == ([72] * 3, min_moved_bytes)


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 100_000)), (2, None)]], ids=["empty", "two"]
)
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    new_shards = reshard(
        Shards.adopt(documents(spark, rows), 4), [1] * 4, str(tmp_path / "new")
    ).shards
    assert collect_sorted(new_shards.read(), "doc_id", "text", "slot") == [
        (*row, 0) for row in rows
    ]


def test_job_fills_all_shards_evenly(spark, sample_dir):
    actual = queries.build_balanced_shards(spark, sample_dir).toPandas()
    docs = queries.read(spark, sample_dir, "documents")
    expected = collect_sorted(docs, "doc_id", octet_length("text") + 8, crc32("text"))
    assert sorted(zip(actual.doc_id, actual["size"], actual.text_crc32)) == expected
    sizes = actual.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24))
    assert np.ptp(sizes) < 0.01 * sizes.mean()
    assert actual.groupby("text_crc32").shard.nunique().max() == 1
