"""Incremental jobs that update stored results through batch upserts or streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from termloom.functions.arrays import join_with_spaces
from termloom.functions.bags import format_cells
from termloom.operators.encoding import ids_by_term
from termloom.operators.vocabulary import frequency_changes
from termloom.operators.weighting import fit_transform_tfidf
from termloom.plans.updates import (
    CurrentBags,
    CurrentFrequencies,
    CurrentPages,
    DerivedTable,
)
from termloom.queries import inputs
from termloom.scaling.workspace import (
    run_concurrently,
    make_temp_path,
    repartition_small_scan,
)
from termloom.sources.tables import read_table
from termloom.streaming import clusters, features
from termloom.streaming.backfill import backfill_files, backfill_table


def merge_page_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the current pages, upsert the page updates, and return each page's merge result.

    The latest edit takes precedence regardless of arrival time. ``action`` is kept, updated or
    inserted, and ``update_id`` identifies the applied update.
    """
    pages = _load_and_merge_pages(
        spark, data_dir, output or make_temp_path(spark, "current")
    )
    return pages.table.read().drop("record")


def update_document_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored document frequencies from the changed pages and report vocabulary changes.

    A term's ``status`` is entered, left, stayed or outside, depending on whether it occurs in more
    than 50 current pages before and after the updates.
    """
    output = output or make_temp_path(spark, "current")
    before_df, after_df = _snapshot_around_merge(
        spark, data_dir, output, CurrentFrequencies(spark, output)
    )
    return frequency_changes(before_df, after_df)


def refresh_bags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute bags of words for new and updated pages only, and flag the bags that changed.

    All bags use the saved dictionary's term ids, and the result matches a full rebuild.
    """
    output = output or make_temp_path(spark, "current")
    bags = CurrentBags(output, inputs.saved_vocabulary(spark, data_dir))
    before_df, after_df = _snapshot_around_merge(spark, data_dir, output, bags)
    is_changed = ~col("pairs").eqNullSafe(col("old_pairs"))
    joined_df = after_df.join(
        before_df.withColumnRenamed("pairs", "old_pairs"), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id", join_with_spaces("pairs").alias("pairs"), is_changed.alias("changed")
    )


def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the dump files through a watched directory and return the appended pages.

    Each file is ingested exactly once, even across restarts. ``n_bytes`` is the size of the stored
    raw record.
    """
    job = features.PageIngest(spark, output or make_temp_path(spark, "stream"))
    backfill_files(read_table(spark, data_dir, "dump_chunks"), job.start, job.output)
    n_bytes = octet_length("record").cast("long").alias("n_bytes")
    return job.read().select(
        "file_name", "doc_id", "title", "timestamp", "author", n_bytes
    )


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page records and return the latest published vocabulary.

    A term is published once it occurs in more than 50 records. Its counts are cumulative from the
    start of the stream.
    """
    job = features.StreamingVocabulary(spark, output or make_temp_path(spark, "stream"))
    backfill_table(read_table(spark, data_dir, "page_records"), job.start, job.output)
    return job.table.read()


def stream_encode_bags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page updates and return one bag of words per update.

    Redelivered updates are deduplicated. ``n_unknown`` counts the tokens missing from the saved
    dictionary.
    """
    output = output or make_temp_path(spark, "stream")
    job = features.BagEncoder(inputs.saved_vocabulary(spark, data_dir), output)
    backfill_table(read_table(spark, data_dir, "page_updates"), job.start, output)
    return job.table.read().withColumn("pairs", join_with_spaces("pairs"))


def stream_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the stored bags and return a document-term matrix of each document's last bag.

    Bags are ordered by file name and row, not arrival time, so the result matches the batch matrix.
    """
    job = features.StreamingMatrix(spark, output or make_temp_path(spark, "stream"))
    backfill_table(read_table(spark, data_dir, "stored_bags"), job.start, job.output)
    return job.table.read().withColumn("cells", format_cells("cells"))


def stream_daily_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page updates and return the saved dictionary's token coverage per edit day.

    A rising out-of-vocabulary rate (``n_unknown / n_tokens``) means the dictionary needs
    rebuilding. ``n_late`` counts the updates received more than an hour after their edit time.
    """
    output = output or make_temp_path(spark, "stream")
    job = features.DailyCoverage(inputs.saved_vocabulary(spark, data_dir), output)
    backfill_table(read_table(spark, data_dir, "page_updates"), job.start, output)
    return job.table.read()


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the page updates and assign each one to the nearest supplied centroid.

    Updates are TF-IDF weighted using the document frequencies of the stored bags. The frequencies
    and centroids stay fixed.
    """
    term_id_lookup, (tfidf_model, _), centroids = run_concurrently(
        spark,
        lambda: ids_by_term(inputs.saved_vocabulary(spark, data_dir)),
        lambda: fit_transform_tfidf(inputs.stored_matrix(spark, data_dir)),
        lambda: inputs.start_centroids(spark, data_dir),
    )
    job = clusters.ClusterAssigner(
        term_id_lookup,
        tfidf_model,
        centroids,
        output or make_temp_path(spark, "stream"),
    )
    backfill_table(read_table(spark, data_dir, "page_updates"), job.start, job.output)
    return job.table.read()


def stream_cluster_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the supplied centroids from streamed bags and return the latest saved centroids.

    Returns one row per cluster and term with its ``weight``. ``n_docs`` is the cluster size.
    """
    output = output or make_temp_path(spark, "stream")
    job = clusters.ClusterTracker(inputs.start_centroids(spark, data_dir), output)
    backfill_table(read_table(spark, data_dir, "stored_bags"), job.start, output)
    centroids_df = job.history.read_last().dropna(subset="term_id")
    n_docs = (col("mass") - 1).cast("long").alias("n_docs")
    return centroids_df.select("cluster_id", n_docs, "term_id", "weight")


def _snapshot_around_merge(
    spark: SparkSession, data_dir: str, output: str, derived: DerivedTable
) -> tuple[DataFrame, DataFrame]:
    """Load the pages, merge the updates, and return a derived table before and after the merge."""
    derived.catch_up(_load_and_merge_pages(spark, data_dir, output))
    return derived.table.read(before=1), derived.table.read()


def _load_and_merge_pages(
    spark: SparkSession, data_dir: str, output: str
) -> CurrentPages:
    pages = CurrentPages(spark, output)
    pages.load(repartition_small_scan(read_table(spark, data_dir, "page_records")))
    pages.merge(read_table(spark, data_dir, "page_updates"))
    return pages
