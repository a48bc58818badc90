"""Incrementally update pages, document frequencies and bags as new page versions arrive.

Each merge appends one batch to the pages table, and derived tables apply the batches in order.
Only changed pages are tokenized or written, and an interrupted job can safely be rerun.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, coalesce, col, lit, struct, when

from termloom.functions.arrays import empty_if_null
from termloom.operators import encoding
from termloom.operators.analyzers import DEFAULT, Analyzer, tokenize
from termloom.operators.pages import latest_versions, parse_pages, version_order
from termloom.operators.vocabulary import count_in_both, document_frequencies
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import run_concurrently, repartition_small_scan
from termloom.sources.versioned import UpsertTable

PAGE_FIELDS = ("doc_id", "title", "author", "timestamp", "record")
PAGE_SCHEMA = (
    "doc_id bigint, title string, author string, timestamp string, record string, "
    "update_id bigint, action string"
)
QUARANTINE_SCHEMA = "update_id bigint, record string"


class CurrentPages:
    """The latest version of every page, stored in ``FOLDER/pages``.

    ``action`` records a page's status since the initial load: kept, updated or inserted.
    Updates without a page id are written to ``FOLDER/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(spark, f"{folder}/pages", PAGE_SCHEMA, "doc_id")
        self.quarantine = UpsertTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, "update_id"
        )

    def load(self, records: DataFrame) -> None:
        """Create and populate the table from ``(record_id, record)`` rows."""
        latest = latest_versions(parse_pages(records).select("record_id", *PAGE_FIELDS))
        audit_columns = [
            lit(None).cast("long").alias("update_id"),
            lit("kept").alias("action"),
        ]
        self.table.create(latest.select(*PAGE_FIELDS, *audit_columns))

    def merge(self, updates: DataFrame) -> None:
        """Upsert ``(update_id, record)`` rows, without reading the text of the stored pages.

        The latest edit is kept. Ties prefer updates over the initial load, then the highest
        ``update_id``, so the merge is idempotent and independent of order and batching.
        """
        parsed = parse_pages(updates).select("update_id", *PAGE_FIELDS)
        version = struct(*version_order("update_id"))
        existing = self.table.read(
            columns=["timestamp", "update_id", "action"], near=parsed
        )
        existing_versions = existing.select(
            "doc_id", "action", version.alias("held_version")
        )
        action = when(col("action") != "inserted", "updated").otherwise("inserted")
        upserts = (
            latest_versions(parsed, "update_id")
            .join(existing_versions, "doc_id", "left")
            .filter(col("held_version").isNull() | (version > col("held_version")))
            .select(*PAGE_FIELDS, "update_id", action.alias("action"))
        )
        rejected = parsed.filter(col("doc_id").isNull()).select("update_id", "record")
        run_concurrently(
            updates.sparkSession,
            lambda: self.table.add(upserts),
            lambda: self.quarantine.add(rejected.distinct()),
        )

    def new_versions(self, batch_id: int) -> DataFrame:
        """Return ``(doc_id, record)`` for the pages that a batch loaded, inserted or updated."""
        return repartition_small_scan(
            self.table.read_batches([batch_id]).select("doc_id", "record")
        )

    def replaced_versions(self, batch_id: int) -> DataFrame:
        """Return ``(doc_id, record)`` for the versions that a batch replaced."""
        changed_ids = Lookup(
            self.table.read_batches([batch_id]).select("doc_id"), "doc_id"
        )
        candidates = self.table.read(
            before=batch_id, columns=["record"], near=changed_ids.table
        )
        return changed_ids.join(candidates, "left_semi")


class DerivedTable(ABC):
    """A table derived from the current pages, with one batch per source batch."""

    table: UpsertTable

    def catch_up(self, pages: CurrentPages) -> None:
        """Apply the batches of ``pages`` that this table has not processed yet."""
        for batch_id in pages.table.batches(after=self.table.last_batch()):
            self.table.write(self._upserts(pages, batch_id), batch_id)

    @abstractmethod
    def _upserts(self, pages: CurrentPages, batch_id: int) -> DataFrame:
        """Return the rows to upsert for one batch of pages."""


class CurrentFrequencies(DerivedTable):
    """The unpruned document frequency of every term in the current pages."""

    def __init__(self, spark: SparkSession, folder: str, analyzer: Analyzer = DEFAULT):
        self.table = UpsertTable(
            spark, f"{folder}/frequencies", "term string, df bigint", "term"
        )
        self.analyzer = analyzer

    def _upserts(self, pages: CurrentPages, batch_id: int) -> DataFrame:
        """Increment ``df`` for terms in new versions and decrement it for replaced versions."""
        if not self.table.batches():
            return document_frequencies(
                tokenize(pages.new_versions(batch_id), self.analyzer)
            )
        replaced = pages.replaced_versions(batch_id).withColumnRenamed(
            "record", "replaced"
        )
        versions = pages.new_versions(batch_id).unionByName(
            replaced, allowMissingColumns=True
        )
        updated_frequency = coalesce("df", lit(0)) + col("gained") - col("lost")
        return (
            count_in_both(
                versions, gained=self._terms("record"), lost=self._terms("replaced")
            )
            .filter(col("gained") != col("lost"))
            .join(self.table.read(), "term", "left")
            .select("term", updated_frequency.alias("df"))
        )

    def _terms(self, text_column: str) -> Column:
        return array_distinct(empty_if_null(self.analyzer(col(text_column))))


class CurrentBags(DerivedTable):
    """One bag of words per current page, encoded with a fixed vocabulary."""

    def __init__(
        self, folder: str, vocabulary: DataFrame, analyzer: Analyzer = DEFAULT
    ):
        schema = "doc_id bigint, pairs array<int>"
        self.table = UpsertTable(
            vocabulary.sparkSession, f"{folder}/bags", schema, "doc_id"
        )
        self.analyzer = analyzer
        self._ids = encoding.ids_by_term(vocabulary)

    def _upserts(self, pages: CurrentPages, batch_id: int) -> DataFrame:
        tokenized = tokenize(pages.new_versions(batch_id), self.analyzer)
        return encoding.to_bags(encoding.encode(tokenized, self._ids))
