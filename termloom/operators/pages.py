"""Parse, validate and deduplicate raw page records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_count,
    size,
    substring,
    when,
)

from termloom.functions import markup
from termloom.functions.text import markup_tokens
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import get_latest_per_key


def parse_pages(records: DataFrame) -> DataFrame:
    """Add ``doc_id``, ``title``, ``timestamp``, ``author`` and ``categories`` from ``record``.

    Column pruning means Spark evaluates only the patterns for fields that are used downstream.
    """
    return records.withColumns(
        {
            "doc_id": markup.page_id("record"),
            "title": markup.page_title("record"),
            "timestamp": markup.page_timestamp("record"),
            "author": markup.page_author("record"),
            "categories": markup.category_links("record"),
        }
    )


def extract_fields(
    records: DataFrame, patterns: Mapping[str, str], text_col: str = "record"
) -> DataFrame:
    """Add a column per pattern with its first match's capture group in ``text_col``, or ``""``."""
    return records.withColumns(
        {
            name: markup.first_match(text_col, pattern)
            for name, pattern in patterns.items()
        }
    )


def count_repeating(records: DataFrame, pattern: str, output_col: str) -> DataFrame:
    """Count all pages (``n_pages``) and those with multiple regex matches (``output_col``)."""
    has_multiple_matches = regexp_count("record", lit(pattern)) > 1
    return records.agg(
        count("*").alias("n_pages"), count_if(has_multiple_matches).alias(output_col)
    )


def with_status(records: DataFrame) -> DataFrame:
    """Add ``doc_id`` and ``status``: the first validation check that a record fails, or ``ok``."""
    record = col("record")
    has_page_tags = record.startswith(markup.PAGE_START) & record.endswith(
        markup.PAGE_END
    )
    status = (
        when(record.isNull() | (record == ""), "missing")
        .when(~has_page_tags, "unframed")
        .when(col("doc_id").isNull(), "no_id")
        .when(markup.count_literal(record, markup.REVISION_START) > 1, "multi_revision")
        .otherwise("ok")
    )
    return records.withColumn("doc_id", markup.page_id(record)).withColumn(
        "status", status
    )


def with_id_counts(pages: DataFrame) -> DataFrame:
    """Add ``n_same_id``: the number of rows with this ``doc_id``, or 0 if the id is null."""
    has_id = col("doc_id").isNotNull()
    duplicate_ids = (
        pages.filter(has_id).groupBy("doc_id").count().filter(col("count") > 1)
    )
    return (
        Lookup(duplicate_ids, "doc_id")
        .join(pages, "left")
        .withColumn("n_same_id", coalesce("count", has_id.cast("long")))
        .drop("count")
    )


def version_order(sequence_col: str) -> list[Column]:
    """Return the sort keys for page versions: edit time (nulls lowest), then ``sequence_col``."""
    return [markup.edit_time("timestamp").alias("edit_time"), col(sequence_col)]


def latest_versions(pages: DataFrame, sequence_col: str = "record_id") -> DataFrame:
    """Return the latest version of each ``doc_id``, with its input row count as ``n_records``.

    All columns of ``pages`` are carried through, so select only the required ones first.
    """
    pages_with_id = pages.filter(col("doc_id").isNotNull())
    return get_latest_per_key(
        pages_with_id, "doc_id", version_order(sequence_col), count="n_records"
    )


def author_activity(pages: DataFrame) -> DataFrame:
    """Count records, pages, tokens and distinct terms by author and edit month.

    Each record is exploded into one row per distinct term plus a null sentinel row for the record
    itself. Both distinct counts then share a shuffle whose keys include the term or page, which
    avoids skew from high-volume authors such as bots.
    """
    month = when(
        markup.edit_time("timestamp").isNotNull(), substring("timestamp", 1, 7)
    )
    group_cols = ["author", "edit_month"]
    records = pages.select(
        "author",
        month.otherwise("").alias("edit_month"),
        "doc_id",
        markup_tokens("record").alias("tokens"),
    )
    terms_with_sentinel = array_append(
        array_distinct("tokens"), lit(None).cast("string")
    )
    exploded = records.select(
        *group_cols, "doc_id", size("tokens").alias("n_tokens"), "tokens"
    ).select(
        *group_cols, "doc_id", "n_tokens", explode(terms_with_sentinel).alias("term")
    )
    is_record = col("term").isNull()
    subtotals = exploded.groupBy(
        *group_cols, "term", when(is_record, col("doc_id")).alias("page")
    ).agg(
        count_if(is_record).alias("n_records"),
        F.sum(when(is_record, col("n_tokens"))).alias("n_tokens"),
    )
    return subtotals.groupBy(*group_cols).agg(
        F.sum("n_records").alias("n_records"),
        count("page").alias("n_pages"),
        F.sum("n_tokens").alias("n_tokens"),
        count("term").alias("n_terms"),
    )
