"""Streaming jobs that incrementally update pages, vocabularies, bags of words and matrices."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_dt_interval, struct
from pyspark.sql.streaming import StreamingQuery

from termloom.functions import markup
from termloom.functions.bags import CELLS_TYPE, to_cells
from termloom.operators import encoding
from termloom.operators.analyzers import DEFAULT, Analyzer, tokenize
from termloom.operators.matrix import deduplicate_bags
from termloom.operators.pages import parse_pages
from termloom.operators.vocabulary import MIN_DF, prune, term_frequencies
from termloom.scaling.lookup import Lookup
from termloom.sources.dump import extract_records
from termloom.sources.versioned import AppendOnlyTable, UpsertTable
from termloom.streaming.inbox import LandingZone

PAGE_SCHEMA = (
    "file_name string, row_no bigint, record string, doc_id bigint, title string, "
    "timestamp string, author string, categories array<string>"
)
MATRIX_SCHEMA = f"doc_id bigint, file_name string, row_no bigint, cells {CELLS_TYPE}"
COVERAGE_METRICS = ("n_updates", "n_late", "n_tokens", "n_unknown")


class PageIngest:
    """Append the pages of incoming dump files to ``OUTPUT/pages``, exactly once."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start streaming XML files from the landing zone."""
        records = extract_records(
            landing_zone.text(markup.PAGE_START), markup.PAGE_START, markup.PAGE_END
        )
        writer = parse_pages(records).writeStream.format("parquet")
        return landing_zone.start(
            writer.option("path", f"{self.output}/pages"), self.output
        )

    def read(self) -> DataFrame:
        """Read the parsed pages, with their raw records."""
        return self.spark.read.schema(PAGE_SCHEMA).parquet(f"{self.output}/pages")


class StreamingVocabulary:
    """Count all terms in a stateful aggregation, and publish the frequent ones after each batch.

    Counts never decrease, so a batch upserts only the frequent terms whose counts changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        analyzer: Analyzer = DEFAULT,
        min_df: int = MIN_DF,
    ):
        schema = "term string, df bigint, n_occurrences bigint"
        self.table = UpsertTable(spark, f"{output}/vocabulary", schema, "term")
        self.output = output
        self.analyzer = analyzer
        self.min_df = min_df

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start streaming page records from the landing zone."""
        counts = term_frequencies(
            tokenize(landing_zone.rows("page_records"), self.analyzer)
        )
        return landing_zone.start_batches(
            prune(counts, self.min_df), self.table.write, self.output
        )


class BagEncoder:
    """Append one bag of words per page update, using the term IDs of a fixed vocabulary."""

    def __init__(
        self, vocabulary: DataFrame, output: str, analyzer: Analyzer = DEFAULT
    ):
        schema = "update_id bigint, doc_id bigint, pairs array<int>, n_unknown bigint"
        self.table = AppendOnlyTable(vocabulary.sparkSession, f"{output}/bags", schema)
        self.output, self.analyzer = output, analyzer
        self._ids = encoding.ids_by_term(vocabulary)

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start streaming page updates from the landing zone."""

        def append_batch(updates: DataFrame, batch: int) -> None:
            self.table.write(
                encode_updates_as_bags(updates, self._ids, self.analyzer), batch
            )

        return landing_zone.start_batches(
            read_deduplicated_updates(landing_zone), append_batch, self.output
        )


class StreamingMatrix:
    """Upsert each document's latest bag, by file name and row number, as a row of matrix cells."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = UpsertTable(spark, f"{output}/matrix", MATRIX_SCHEMA, "doc_id")
        self.output = output

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start streaming stored bags from the landing zone; they may arrive out of order."""
        return landing_zone.start_batches(
            landing_zone.rows("stored_bags"), self._upsert, self.output
        )

    def _upsert(self, bags: DataFrame, batch: int) -> None:
        """Upsert new or newer bags, reading only the key and ordering columns of existing rows."""
        existing = self.table.read(
            before=batch, columns=["file_name", "row_no"], near=bags
        )
        latest = get_latest_bags(bags, existing)
        cells = to_cells("pairs").alias("cells")
        self.table.write(latest.select("doc_id", "file_name", "row_no", cells), batch)


class DailyCoverage:
    """Aggregate the out-of-vocabulary token counts of incoming pages by UTC edit date.

    There is no watermark: an edit updates its day's totals however late it arrives. It counts as
    late if it was received more than ``late_after`` after it was made.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        output: str,
        analyzer: Analyzer = DEFAULT,
        late_after: timedelta = timedelta(hours=1),
    ):
        schema = ", ".join(
            ["edit_day string", *(f"{name} bigint" for name in COVERAGE_METRICS)]
        )
        spark = vocabulary.sparkSession
        self.table = UpsertTable(
            spark, f"{output}/coverage", schema, "edit_day", n_parts=1
        )
        self.output = output
        self.analyzer = analyzer
        self.late_after = late_after
        self._ids = encoding.ids_by_term(vocabulary)

    def start(self, landing_zone: LandingZone) -> StreamingQuery:
        """Start streaming page updates from the landing zone."""
        return landing_zone.start_batches(
            read_deduplicated_updates(landing_zone), self._revise, self.output
        )

    def _revise(self, updates: DataFrame, batch: int) -> None:
        edited_at = col("edited_at")
        deadline = edited_at + make_dt_interval(
            secs=lit(self.late_after.total_seconds())
        )
        edits = updates.withColumn(
            "edited_at", markup.edit_time(markup.page_timestamp("record"))
        )
        tokenized = tokenize(edits.where(edited_at.isNotNull()), self.analyzer)
        new_metrics = encoding.encode_with_coverage(tokenized, self._ids).select(
            edited_at.cast("date").cast("string").alias("edit_day"),
            lit(1).alias("n_updates"),
            (col("received_at") > deadline).cast("int").alias("n_late"),
            "n_tokens",
            "n_unknown",
            lit(True).alias("is_new"),
        )
        totals = (
            new_metrics.unionByName(
                self.table.read(before=batch), allowMissingColumns=True
            )
            .groupBy("edit_day")
            .agg(
                *(F.sum(n).alias(n) for n in COVERAGE_METRICS),
                F.max("is_new").alias("is_new"),
            )
        )
        self.table.write(totals.where("is_new").drop("is_new"), batch)


def get_latest_bags(bags: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each document's latest bag, unless ``existing`` has the same or a newer version.

    Versions are ordered by ``file_name``, then ``row_no``.
    """
    version = struct("file_name", "row_no")
    existing_versions = existing.select("doc_id", version.alias("held"))
    joined = deduplicate_bags(bags).join(existing_versions, "doc_id", "left")
    return joined.where(col("held").isNull() | (version > col("held"))).drop(
        "held", "n_replaced"
    )


def read_deduplicated_updates(landing_zone: LandingZone) -> DataFrame:
    """Stream page updates deduplicated by ``update_id``. The state store holds IDs, not text.

    Streaming deduplication happens only after the shuffle, so tasks deduplicate locally first.
    Otherwise all copies of a frequently redelivered update would go to one task, causing skew.
    """
    updates = landing_zone.rows("page_updates")
    return updates.where(_is_first_in_batch("update_id")).dropDuplicates(["update_id"])


def encode_updates_as_bags(
    updates: DataFrame, ids: Lookup, analyzer: Analyzer = DEFAULT
) -> DataFrame:
    """Return ``(update_id, doc_id, pairs, n_unknown)`` for each update that has a page ID."""
    pages = (
        parse_pages(updates)
        .select("update_id", "doc_id", "record")
        .dropna(subset="doc_id")
    )
    bags = encoding.to_bags(
        encoding.encode_with_coverage(tokenize(pages, analyzer), ids)
    )
    return bags.select("update_id", "doc_id", "pairs", "n_unknown")


def _is_first_in_batch(key: str) -> Column:
    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.to_pandas().duplicated())

    return is_first.asNondeterministic()(key)
