"""Detect page boundaries in archived dump files from their chunks.

A chunk is ``(file_name, chunk_no, body)`` and contains whole lines, so no tag spans two chunks.
Each chunk is first reduced to an outline of its page tags; text is shuffled only for pages split
across files. An optional ``folder`` column becomes part of the file key and the output, so files
with the same name in different folders stay separate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    collect_list,
    concat,
    first,
    inline,
    last,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from termloom.functions.markup import PAGE_END, PAGE_START, count_literal
from termloom.scaling.lookup import Lookup

OPEN, CLOSE = "(", ")"
# Matches the part file suffixes produced by split(1): -xaa, -xab and so on, up to 676 parts.
PIECE_NAME = r"(?s)\A(.*)-x[a-z]{2}\z"
BLOCK_BITS = 16


def audit_files(chunks: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Count each file's bytes, tags and complete pages, and flag if it starts or ends mid-page.

    Uses a tree aggregation that merges adjacent chunks into progressively larger blocks, ending
    with the whole file. With four levels of 16 bits, no group exceeds 65,536 rows regardless of
    how the chunks are numbered.
    """
    outline = F.col("outline")
    runs = chunks.withColumn("outline", _page_tag_brackets()).select(
        *_file_key(chunks),
        F.col("chunk_no").alias("place"),
        (octet_length("body") + 1).alias("n_bytes"),
        count_literal(outline, OPEN).alias("n_start_tags"),
        count_literal(outline, CLOSE).alias("n_end_tags"),
        count_literal(outline, OPEN + CLOSE).alias("n_pages"),
        _boundary_brackets(outline).alias("ends"),
    )
    block_id = shiftright("place", block_bits)
    for group_key in (block_id, block_id, block_id, lit("file")):
        runs = _merge_runs(runs, group_key)
    return runs.select(
        *_file_key(chunks),
        "n_bytes",
        "n_start_tags",
        "n_end_tags",
        "n_pages",
        F.col("ends").startswith(CLOSE).alias("cut_head"),
        F.col("ends").endswith(OPEN).alias("cut_tail"),
    )


def recover_cut_pages(chunks: DataFrame) -> DataFrame:
    """Reassemble pages split across an export's parts as ``(first_file, last_file, record)``."""
    part_chunks = chunks.filter(F.col("file_name").rlike(PIECE_NAME))
    *folder_cols, _ = key_cols = _file_key(chunks)
    spans = Lookup(_cut_spans(part_chunks), "file")
    chunk_no, body = F.col("chunk_no"), F.col("body")
    page_head = concat(
        lit(PAGE_START), substring_index(body, PAGE_START, -1), lit("\n")
    )
    page_tail = concat(substring_index(body, PAGE_END, 1), lit(PAGE_END))
    text = (
        when(chunk_no == F.col("opens_at"), page_head)
        .when(chunk_no == F.col("closes_at"), page_tail)
        .otherwise(concat(body, lit("\n")))
    )
    fragments = sort_array(
        collect_list(struct("file_name", "chunk_no", text.alias("text")))
    )
    return (
        spans.join(part_chunks.withColumn("file", struct(*key_cols)))
        .filter(
            chunk_no.between(
                coalesce("opens_at", chunk_no), coalesce("closes_at", chunk_no)
            )
        )
        .groupBy(*folder_cols, "first_file", "last_file")
        .agg(array_join(fragments["text"], "").alias("record"))
    )


def export_name() -> Column:
    """Derive the export name from ``file_name``. An unsplit file is treated as its own export."""
    return regexp_replace("file_name", PIECE_NAME, "$1/")


def _file_key(df: DataFrame) -> list[str]:
    return [name for name in ("folder", "file_name") if name in df.columns]


def _page_tag_brackets() -> Column:
    """Encode a chunk's page tags, in order, as a string of brackets."""
    tags = regexp_extract_all("body", lit(f"{PAGE_START}|{PAGE_END}"), 0)
    brackets = transform(
        tags, lambda tag: when(tag == PAGE_START, OPEN).otherwise(CLOSE)
    )
    return array_join(brackets, "")


def _boundary_brackets(outline: Column) -> Column:
    """Return an outline's first and last bracket, separated so they are not recounted as a page."""
    boundaries = concat(substring(outline, 1, 1), lit(".."), substring(outline, -1, 1))
    return when(outline == "", "").otherwise(boundaries)


def _merge_runs(runs: DataFrame, group_key: Column) -> DataFrame:
    """Merge each file's runs by ``group_key``, also counting pages that span run boundaries."""
    boundaries = sort_array(collect_list(struct("place", "ends")))["ends"]
    count_cols = ["n_bytes", "n_start_tags", "n_end_tags", "n_pages"]
    merged = runs.groupBy(*_file_key(runs), group_key.alias("place")).agg(
        *(F.sum(col).alias(col) for col in count_cols),
        array_join(boundaries, "").alias("ends"),
    )
    total_pages = F.col("n_pages") + count_literal("ends", OPEN + CLOSE)
    return merged.withColumns(
        {"n_pages": total_pages, "ends": _boundary_brackets(F.col("ends"))}
    )


def _cut_spans(part_chunks: DataFrame) -> DataFrame:
    """Return the range of chunks that each part file contributes to each split page."""
    outline = F.col("outline")
    key_cols = _file_key(part_chunks)

    def get_tag_at(position: int) -> Column:
        kind = substring(outline, position, 1).alias("kind")
        return when(outline != "", struct("chunk_no", kind, "file_name"))

    boundary_tags = (
        part_chunks.withColumn("outline", _page_tag_brackets())
        .groupBy(*key_cols)
        .agg(
            F.min(get_tag_at(1)).alias("first_tag"),
            F.max(get_tag_at(-1)).alias("last_tag"),
        )
    )
    export_window = Window.partitionBy(*key_cols[:-1], export_name()).orderBy(
        "file_name"
    )
    preceding = export_window.rowsBetween(Window.unboundedPreceding, -1)
    following = export_window.rowsBetween(1, Window.unboundedFollowing)
    boundary_tags = boundary_tags.withColumns(
        {
            "tag_before": last("last_tag", ignorenulls=True).over(preceding),
            "tag_after": first("first_tag", ignorenulls=True).over(following),
        }
    )

    def build_span(start_tag: Column, end_tag: Column) -> Column:
        def get_chunk_no_in_file(tag: Column) -> Column:
            return when(tag["file_name"] == F.col("file_name"), tag["chunk_no"])

        return when(
            (start_tag["kind"] == OPEN) & (end_tag["kind"] == CLOSE),
            struct(
                start_tag["file_name"].alias("first_file"),
                end_tag["file_name"].alias("last_file"),
                get_chunk_no_in_file(start_tag).alias("opens_at"),
                get_chunk_no_in_file(end_tag).alias("closes_at"),
            ),
        )

    head_span = build_span(F.col("tag_before"), coalesce("first_tag", "tag_after"))
    tail_span = build_span(F.col("last_tag"), F.col("tag_after"))
    spans = inline(array_compact(array(head_span, tail_span)))
    return boundary_tags.select(struct(*key_cols).alias("file"), spans)
