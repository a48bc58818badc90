"""Split a dump into evenly sized files of complete pages that can be featurized independently.

The first scan collects only page sizes, which determine each page's output file and offset. The
second scan writes the text to those locations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, char, col, concat, expr, floor, lit

from termloom.operators.framing import export_name
from termloom.scaling.lookup import Lookup
from termloom.scaling.ranking import add_row_number, add_running_total
from termloom.scaling.workspace import materialize, materialize_with_aggregates
from termloom.sources.archive import write_lines_at_offsets
from termloom.sources.names import Paths
from termloom.sources.outline import SegmentIndex

N_LETTERS = 26


def split_dump(
    spark: SparkSession, dump_path: Paths, output: str, n_files: int
) -> None:
    """Write all pages, one per line, to files ``xaa``, ``xab`` and so on.

    Pages stay ordered by folder, file and offset. Pages that span files of an export within one
    folder are reassembled. Each file covers an equal byte range and receives the pages that start
    in it. A range in which no page starts produces no file.
    """
    if n_files < 1:
        raise ValueError("The dump needs at least one file")
    write_lines_at_offsets(
        assign_pages_to_files(SegmentIndex(spark, dump_path), n_files), output
    )


def assign_pages_to_files(segment_index: SegmentIndex, n_files: int) -> DataFrame:
    """Return each page as ``body``, with its output ``file_name``, ``offset`` and ``progress``."""
    spanning_records = materialize(segment_index.cut_records(export_name()))
    byte_ranges, total_bytes = _compute_output_positions(
        segment_index, spanning_records
    )
    split_positions = Lookup(
        byte_ranges.dropna(subset="split").select("split", "position"), "split"
    )
    reassembled = spanning_records.join(
        byte_ranges, ["folder", "first_file", "start_offset"]
    )
    page_position = (col("position") + col("lines_before")).alias("position")
    file_index = expr(
        f"(CAST(position AS DECIMAL(19)) * {n_files:d}) div {total_bytes}"
    ).alias("number")

    positions = (
        split_positions.join(segment_index.sizes())
        .select(page_position)
        .union(reassembled.select("position"))
    )
    file_starts = Lookup(
        positions.groupBy(file_index).agg(F.min("position").alias("first")), "number"
    )
    whole_records = segment_index.reread(split_positions).select(
        page_position, "record"
    )
    return file_starts.join(
        whole_records.union(reassembled.select(whole_records.columns)).select(
            "*", file_index
        )
    ).select(
        _piece_name(col("number"), n_files).alias("file_name"),
        (col("position") - col("first")).alias("offset"),
        (col("position") / total_bytes).alias("progress"),
        col("record").alias("body"),
    )


def _compute_output_positions(
    segment_index: SegmentIndex, spanning_records: DataFrame
) -> tuple[DataFrame, int]:
    """Return the output ``position`` of each split and spanning page, and the total output size."""
    line_bytes = col("n_bytes") + 1
    split_sizes = (
        segment_index.sizes()
        .groupBy("folder", col("file_name").alias("first_file"), "base", "split")
        .agg(F.sum(line_bytes).alias("size"))
    )
    page_sizes = spanning_records.select(
        "folder", "first_file", "start_offset", line_bytes.alias("size")
    )
    sort_keys = [
        "folder",
        "first_file",
        asc_nulls_first("start_offset"),
        "base",
        "split",
    ]
    numbered = add_row_number(
        split_sizes.unionByName(page_sizes, allowMissingColumns=True), sort_keys, "turn"
    )
    running_totals = add_running_total(numbered, "turn", "size", "through")
    positions = running_totals.withColumn("position", col("through") - col("size"))
    materialized, totals = materialize_with_aggregates(positions, size=F.max("through"))
    return materialized, totals["size"] or 1


def _piece_name(file_index: Column, n_files: int) -> Column:
    """Return ``x`` plus the index in base-26 letters, padded to fit all files (at least two)."""
    powers = [N_LETTERS, 1]
    while powers[0] * N_LETTERS < n_files:
        powers.insert(0, powers[0] * N_LETTERS)
    letters = (
        char(ord("a") + floor(file_index / power) % N_LETTERS) for power in powers
    )
    return concat(lit("x"), *letters)
