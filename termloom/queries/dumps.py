"""Jobs that process XML dump files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from termloom.functions import markup
from termloom.functions.arrays import join_with_spaces
from termloom.operators import framing
from termloom.operators.pages import count_repeating
from termloom.plans import dumps, splitting
from termloom.queries import inputs
from termloom.queries.matrices import summarize_cells
from termloom.scaling.workspace import run_concurrently, make_temp_path, get_shared_dir
from termloom.sources import dump
from termloom.sources.files import Files
from termloom.sources.offsets import read_records_with_offsets, read_skipped_text
from termloom.sources.tables import read_table


def scan_tagged_records(
    spark: SparkSession, data_dir: str, tags: tuple[str, ...] = ("page", "revision")
) -> DataFrame:
    """Scan the dump once per tag and return every record with its end byte offset.

    Tags are matched literally, and truncated or unclosed records are skipped. The offset locates
    each record in its source file.
    """
    # If large files must be restored in parts, the split points depend on the tag.
    supports_parallel_writes = Files(spark).allows_many_writers(get_shared_dir(spark))
    shared_dump_dir = (
        inputs.dump_folder(spark, data_dir) if supports_parallel_writes else None
    )

    def scan_tag(tag: str) -> DataFrame:
        dump_dir = shared_dump_dir or inputs.dump_folder(spark, data_dir, f"<{tag}>")
        records_df = read_records_with_offsets(spark, dump_dir, f"<{tag}>", f"</{tag}>")
        return records_df.select(
            lit(tag).alias("tag"), "file_name", "end_offset", "record"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(scan_tag, t) for t in tags)),
    )


def skipped_dump_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank text segments that a page scan skips, with their location and reason.

    ``unclosed`` and ``unopened`` mark truncated, malformed or differently tagged pages, which
    produce no features. ``between`` marks headers and comments.
    """
    dump_dir = inputs.dump_folder(spark, data_dir)
    skipped_df = read_skipped_text(spark, dump_dir, markup.PAGE_START, markup.PAGE_END)
    return skipped_df.filter(col("text").rlike(r"[^ \t\r\n]")).drop("folder")


def scan_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract complete, unparsed page records from the dump files."""
    records_df = dump.read_records(spark, inputs.dump_folder(spark, data_dir))
    return records_df.select("file_name", "record")


def scan_page_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dump as a table of pages with newline-separated category links.

    Duplicate pages and pages without an id are retained. ``text`` is the full raw record.
    """
    return dumps.read_pages(spark, inputs.dump_folder(spark, data_dir)).select(
        "file_name",
        "doc_id",
        "title",
        "timestamp",
        "author",
        array_join("categories", "\n").alias("categories"),
        col("record").alias("text"),
    )


def multi_revision_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all pages and those with multiple revisions, whose tokens would be double-counted."""
    records_df = dump.read_records(spark, inputs.dump_folder(spark, data_dir))
    return count_repeating(records_df, markup.REVISION_START, "n_multi_revision")


def audit_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dump file's readable page count and whether it is truncated mid-page.

    Run this before featurizing: tag counts above ``n_pages`` indicate pages that a scan will skip.
    ``cut_head`` and ``cut_tail`` flag files that begin or end inside a page.
    """
    return framing.audit_files(read_table(spark, data_dir, "dump_chunks"))


def recover_cut_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble pages that span file boundaries in a split export.

    Part files are identified by the suffixes ``-xaa``, ``-xab`` and so on. Only pages that span
    parts are returned, so a union with a scan of the parts yields exactly the full export's pages.
    """
    recovered_df = framing.recover_cut_pages(read_table(spark, data_dir, "dump_chunks"))
    doc_id = markup.page_id("record").alias("doc_id")
    return recovered_df.select("first_file", "last_file", doc_id, "record")


def split_dump(
    spark: SparkSession, data_dir: str, output: str | None = None, n_files: int = 20
) -> DataFrame:
    """Split the dump into evenly sized files at page boundaries and read the pages back.

    Pages that spanned input files are reassembled, so each output file can be featurized
    independently.
    """
    output = output or make_temp_path(spark, "pieces")
    splitting.split_dump(spark, inputs.dump_folder(spark, data_dir), output, n_files)
    written_df = read_records_with_offsets(
        spark, output, markup.PAGE_START, markup.PAGE_END
    )
    doc_id = markup.page_id("record").alias("doc_id")
    return written_df.select("file_name", "end_offset", doc_id, "record")


def featurize_all_variants(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Featurize the dump with all four analyzers and return the stored features.

    Returns one row per ``variant`` and page with an id, containing its ``term_ids`` in token order,
    its bag of words as ``pairs``, and the variant's vocabulary size.
    """
    output = output or make_temp_path(spark, "features")
    dumps.featurize_dump(spark, inputs.dump_folder(spark, data_dir), output)
    features_df = dumps.read_features(spark, output).drop(
        "folder", "file_name", "row_no"
    )
    return features_df.withColumns(
        {"term_ids": join_with_spaces("term_ids"), "pairs": join_with_spaces("pairs")}
    )


def dump_to_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Featurize the dump with the default analyzer and load the bags as a document-term matrix.

    Pages are deduplicated by id, keeping the last occurrence in the dump. ``cells`` lists
    ``term_id:count`` entries sorted by id; ``n_terms`` counts them and ``total`` sums the counts.
    """
    output = output or make_temp_path(spark, "features")
    return summarize_cells(
        dumps.dump_to_matrix(spark, inputs.dump_folder(spark, data_dir), output)
    )
