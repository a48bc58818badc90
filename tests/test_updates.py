"""Updates and streaming jobs produce the same result regardless of order, batching and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termloom.learning.centroids import Centroids
from termloom.plans.updates import CurrentBags, CurrentFrequencies, CurrentPages
from termloom.queries.features import body_words
from termloom.sources.tables import SCHEMAS
from termloom.sources.versioned import AppendOnlyTable, UpsertTable
from termloom.streaming import features
from termloom.streaming.clusters import ClusterTracker
from termloom.streaming.inbox import LandingZone
from tests.helpers import (
    make_arrow_table,
    make_df,
    count_files_read,
    page,
    collect_sorted,
)

OLD = "2011-01-01T00:00:00Z"
NEW = "2012-02-01T00:00:00Z"
RECORDS = [
    (0, "f", page(1, "cat", timestamp=OLD)),
    (1, "f", page(2, "cat dog", timestamp=NEW)),
]
UPDATES = [
    (10, None, page(1, "newt", timestamp=NEW)),
    (11, None, page(1, "dog dog", timestamp=NEW)),
    (12, None, page(2, "too old", timestamp=OLD)),
    (13, None, page(3, "cat", timestamp="unknown")),
    (14, None, None),
]


@pytest.fixture
def vocabulary(spark):
    return make_df(spark, [(0, "cat"), (1, "dog")], "term_id int, term string")


@pytest.fixture
def run_stream(spark, tmp_path, monkeypatch):
    """Feed a job one batch at a time, fail it between the last write and its commit, and restart it."""
    landing_zone = LandingZone(spark, str(tmp_path / "inbox"))
    original_write = AppendOnlyTable.write

    def write_then_fail(table, df, batch):
        original_write(table, df, batch)
        raise OSError("Lost before the batch was committed")

    def run(job, schema_name, *batches):
        (tmp_path / "inbox").mkdir()
        for i, rows in enumerate(batches, 1):
            pq.write_table(
                make_arrow_table(rows, SCHEMAS[schema_name]),
                tmp_path / "inbox" / f"{i}.parquet",
            )
            if i == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(AppendOnlyTable, "write", write_then_fail)
                    job.start(landing_zone).awaitTermination()
            job.start(landing_zone).awaitTermination()
        return job

    return run


@pytest.mark.parametrize(
    "batches", [[UPDATES], [UPDATES[:1], UPDATES[::-1], UPDATES[::2]]]
)
def test_derived_tables_stay_in_sync_with_merged_pages(
    spark, tmp_path, vocabulary, batches
):
    pages = CurrentPages(spark, str(tmp_path))
    frequencies = CurrentFrequencies(spark, str(tmp_path), body_words)
    bags = CurrentBags(str(tmp_path), vocabulary, body_words)
    pages.load(make_df(spark, RECORDS, "page_records"))
    for batch in batches:
        pages.merge(make_df(spark, batch, "page_updates"))
        frequencies.catch_up(pages)
    frequencies.catch_up(pages)
    bags.catch_up(pages)

    merged_rows = collect_sorted(pages.table.read(), "doc_id", "update_id", "action")
    assert merged_rows == [(1, 11, "updated"), (2, None, "kept"), (3, 13, "inserted")]
    assert collect_sorted(pages.quarantine.read()) == [(14, None)]
    assert collect_sorted(frequencies.table.read().filter("df <> 0")) == [
        ("cat", 2),
        ("dog", 2),
    ]
    assert collect_sorted(bags.table.read()) == [
        (1, [1, 2]),
        (2, [0, 1, 1, 1]),
        (3, [0, 1]),
    ]
    assert (2,) not in collect_sorted(
        bags.table.read_batches(bags.table.batches()[1:]), "doc_id"
    )


def test_upsert_table_ignores_incomplete_and_replayed_batches(spark, tmp_path):
    schema = "key int, value string"
    table = UpsertTable(spark, str(tmp_path / "table"), schema, "key")
    table.create(make_df(spark, [(1, "a"), (2, "a"), (3, "a")], schema))
    (tmp_path / "table" / "batch=1").mkdir()
    # Simulate a truncated Parquet file left by a crashed writer.
    (tmp_path / "table" / "batch=1" / "part-0.parquet").write_bytes(b"PAR1")
    assert table.read().count() == 3

    table.add(make_df(spark, [(2, "b"), (3, "b")], schema))
    table.add(make_df(spark, [(3, None)], schema))
    table.write(make_df(spark, [(1, "again")], schema), batch=2)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, None)]
    with pytest.raises(FileExistsError):
        table.create(table.read())


def test_upsert_table_reads_latest_snapshot_and_subsequent_batches(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(
        spark, str(tmp_path / "t"), schema, "key", snapshot_every=2, n_parts=1
    )
    for batch_id in range(6):
        table.add(make_df(spark, [(batch_id % 4, batch_id)], table.schema))
    scanned_dirs = {
        "/".join(path.split("/")[-4:-2]) for path in table.read().inputFiles()
    }
    assert scanned_dirs == {"t-snapshots/batch=4", "t/batch=5"}
    assert collect_sorted(table.read()) == [(0, 4), (1, 5), (2, 2), (3, 3)]
    assert collect_sorted(table.read(before=4)) == [(0, 0), (1, 1), (2, 2), (3, 3)]


def test_small_upsert_reads_and_compacts_only_affected_partitions(spark, tmp_path):
    schema = "key int, value int"
    expected = dict.fromkeys(range(200), 0)
    UpsertTable(spark, f"{tmp_path}/t", schema, "key", n_parts=20).create(
        make_df(spark, expected.items(), schema)
    )
    table = UpsertTable(spark, f"{tmp_path}/t", schema, "key", snapshot_every=2)
    for batch_id, key in enumerate([7, 7, 8, 8, 9], 1):
        expected[key] = batch_id
        table.add(make_df(spark, [(key, batch_id)], schema))
    pruned_df = table.read(near=make_df(spark, [(7,)], "key bigint"))
    assert collect_sorted(table.read()) == sorted(expected.items())
    assert (7, 2) in collect_sorted(pruned_df) and count_files_read(
        pruned_df
    ) == 1 < 20 <= count_files_read(table.read())
    assert len(list(tmp_path.glob("t-snapshots/*/part=*"))) == 2


def test_replaced_versions_uses_partition_pruning(spark, tmp_path):
    pages = CurrentPages(spark, str(tmp_path))
    pages.load(
        make_df(
            spark, [(i, "f", page(i, timestamp=OLD)) for i in range(99)], "page_records"
        )
    )
    pages.merge(make_df(spark, UPDATES[:1], "page_updates"))
    replaced_df = pages.replaced_versions(1)
    assert (
        collect_sorted(replaced_df) == [(1, page(1, timestamp=OLD))]
        and count_files_read(replaced_df) == 1
    )


def test_streaming_vocabulary_retains_counts_from_before_term_reaches_min_df(
    spark, tmp_path, run_stream
):
    job = features.StreamingVocabulary(spark, str(tmp_path), min_df=2)
    run_stream(
        job,
        "page_records",
        [(0, "f", "cat cat dog")],
        [(1, "f", "cat"), (2, "f", None)],
    )
    assert collect_sorted(job.table.read(before=1)) == []
    assert collect_sorted(job.table.read()) == [("cat", 2, 3)]


def test_bag_encoder_deduplicates_redelivered_updates(tmp_path, vocabulary, run_stream):
    job = features.BagEncoder(vocabulary, str(tmp_path), body_words)
    run_stream(job, "page_updates", UPDATES[:2], UPDATES[1:] * 2)
    assert collect_sorted(job.table.read()) == [
        (10, 1, [], 1),
        (11, 1, [1, 2], 0),
        (12, 2, [], 2),
        (13, 3, [0, 1], 0),
    ]


def test_redelivered_updates_are_deduplicated_before_shuffle(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    arrow_table = make_arrow_table(
        UPDATES + UPDATES[:1] * 5000, SCHEMAS["page_updates"]
    )
    pq.write_table(arrow_table, tmp_path / "inbox" / "1.parquet")
    landing_zone = LandingZone(spark, str(tmp_path / "inbox"))
    batch_sizes = []
    stream_df = features.read_deduplicated_updates(landing_zone)
    query = landing_zone.start_batches(
        stream_df, lambda df, _: batch_sizes.append(df.count()), str(tmp_path)
    )
    query.awaitTermination()
    assert batch_sizes == [len(UPDATES)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_late_arriving_edit_updates_daily_totals(tmp_path, vocabulary, run_stream):
    job = features.DailyCoverage(vocabulary, str(tmp_path), body_words)
    run_stream(job, "page_updates", UPDATES[1:], UPDATES[:2])
    columns = ["edit_day", "n_updates", "n_tokens", "n_unknown"]
    assert collect_sorted(job.table.read(before=1), *columns)[1] == (
        "2012-02-01",
        1,
        2,
        0,
    )
    assert collect_sorted(job.table.read(), *columns) == [
        ("2011-01-01", 1, 2, 2),
        ("2012-02-01", 2, 3, 1),
    ]


def test_late_arriving_bag_does_not_overwrite_newer_version(
    spark, tmp_path, run_stream
):
    first_batch = [(1, "b", 0, []), (2, "a", 0, [1, 1, 2, 1])]
    second_batch = [(1, "a", 9, [5, 5]), (2, "a", 1, [2, 3])]
    job = run_stream(
        features.StreamingMatrix(spark, str(tmp_path)),
        "stored_bags",
        first_batch,
        second_batch,
    )
    assert collect_sorted(job.table.read()) == [(1, "b", 0, []), (2, "a", 1, [(2, 3)])]


def test_centroids_are_running_means_updated_exactly_once_per_batch(
    spark, tmp_path, run_stream
):
    initial_centroids = Centroids.of_vectors(
        make_df(spark, [(0, [2.0]), (1, [0.0, 5.0])], "start_centroids")
    )
    first_batch = [(1, "a", 0, [0, 3, 2, 4]), (2, "a", 1, [1, 1])]
    second_batch = [(3, "b", 0, [1, 7])]
    job = run_stream(
        ClusterTracker(initial_centroids, str(tmp_path)),
        "stored_bags",
        first_batch,
        second_batch,
    )
    centroids, cluster_weights = job.current()
    assert cluster_weights.tolist() == [2, 3]
    assert collect_sorted(centroids.cells().dropna()) == [
        (0, 0, pytest.approx(0.8)),
        (0, 2, pytest.approx(0.4)),
        (1, 1, pytest.approx(1.0)),
    ]


def test_replaced_bag_is_retracted_from_centroid_and_frequencies(
    spark, tmp_path, run_stream
):
    initial_centroids = Centroids.of_vectors(
        make_df(spark, [(0, [2.0]), (1, [0.0, 5.0])], "start_centroids")
    )
    first_batch = [(1, "a", 0, [0, 3, 2, 4]), (2, "b", 0, [0, 1]), (3, "b", 1, [])]
    second_batch = [(1, "c", 0, [1, 7]), (2, "a", 1, [1, 1])]
    job = run_stream(
        ClusterTracker(initial_centroids, str(tmp_path)),
        "stored_bags",
        first_batch,
        second_batch,
    )
    centroids, cluster_weights = job.current()
    assert cluster_weights.tolist() == [2, 2]
    assert collect_sorted(job.frequencies.read_last()) == [(None, 3), (0, 1), (1, 1)]
    assert collect_sorted(centroids.cells().dropna()) == [
        (0, 0, pytest.approx(1)),
        (1, 1, pytest.approx(1)),
    ]
