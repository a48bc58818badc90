"""Read large text files in parallel as records delimited by a start tag and an end tag.

Spark's text reader divides files into segments at every start tag, including across input splits
and in compressed files. A segment is a record if it contains an end tag and is not the first in its
file, since no start tag precedes that one. Records truncated at either end of a file, unclosed
records and text between records therefore produce no rows.

Every reader accepts a file, directory or glob, or several as a list or comma-separated string.
A file is identified by the composite key ``(folder, file_name)``.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    lit,
    octet_length,
    pandas_udf,
    shiftleft,
    struct,
    substring_index,
    when,
    xxhash64,
)

from termloom.functions.batches import to_lists
from termloom.functions.markup import PAGE_END, PAGE_START
from termloom.sources.names import (
    Paths,
    parse_paths,
    source_file_name,
    source_folder,
    source_offset,
)

# Low-order row number bits reserved for the bytes that one compressed byte may expand to.
EXPANSION_BITS = 16
LINES_PER_CHUNK = 256


def read_records(
    spark: SparkSession,
    path: Paths,
    start_tag: str = PAGE_START,
    end_tag: str = PAGE_END,
) -> DataFrame:
    """Read ``(folder, file_name, row_no, record)`` in one pass without a shuffle.

    ``record`` includes both tags. ``row_no`` increases within each file but is not consecutive.
    """
    validate_tags(start_tag, end_tag)
    return extract_records(
        spark.read.text(parse_paths(path), lineSep=start_tag), start_tag, end_tag
    )


def extract_records(segments: DataFrame, start_tag: str, end_tag: str) -> DataFrame:
    """Extract ``read_records`` rows from a batch or streaming text scan split on ``start_tag``."""
    split_base = shiftleft(col("base") + col("split.start"), EXPANSION_BITS)
    row_no = (split_base + col("bytes_before")).alias("row_no")
    records = parse_segments(segments, start_tag, end_tag).where("is_record")
    return records.select("folder", "file_name", row_no, "record")


def parse_segments(segments: DataFrame, start_tag: str, end_tag: str) -> DataFrame:
    """Add each scanned segment's position and, where ``is_record`` is true, its ``record``.

    Within a ``split``, ``bytes_before`` is the byte size of the preceding segments, each with a
    start tag, and ``lines_before`` is the byte size of the preceding records, each with a newline.
    """
    # The UDF receives only a few numbers per segment; the text stays in the JVM. It must see every
    # segment, so the record column depends on its result to prevent predicate pushdown past it.
    return_type = "bytes_before bigint, lines_before bigint, is_record boolean"
    offsets_udf = pandas_udf(_compute_segment_offsets, return_type).asNondeterministic()
    record = extract_record("value", start_tag, end_tag)
    line_bytes = when(
        col("value").contains(end_tag), octet_length(record) + 1
    ).otherwise(0)
    segment_stats = struct(
        xxhash64(_split()).alias("split"),
        (col("_metadata.file_block_start") == 0).alias("in_first_split"),
        (octet_length("value").cast("long") + len(start_tag.encode())).alias("n_bytes"),
        line_bytes.cast("long").alias("line_bytes"),
    )
    return segments.select(
        "_metadata", "value", offsets_udf(segment_stats).alias("place")
    ).select(
        _split(),
        source_folder().alias("folder"),
        source_file_name().alias("file_name"),
        source_offset().alias("base"),
        "_metadata.file_size",
        "value",
        "place.*",
        when(col("place.is_record"), record).alias("record"),
    )


def read_chunks(spark: SparkSession, path: Paths) -> DataFrame:
    """Read files into the dump archive schema, ``(folder, file_name, chunk_no, body)``.

    ``body`` contains whole lines without the final newline. ``chunk_no`` increases within each file
    but is not consecutive. A file without a trailing newline is read as if it had one.
    """
    lines = spark.read.text(parse_paths(path), lineSep="\n").select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("_metadata"),
        "value",
    )
    schema = f"_metadata {dict(lines.dtypes)['_metadata']}, line_no bigint, body string"
    split_start = source_offset() + col("_metadata.file_block_start")
    return lines.mapInArrow(_join_lines, schema).select(
        source_folder().alias("folder"),
        source_file_name().alias("file_name"),
        (shiftleft(split_start, EXPANSION_BITS) + col("line_no")).alias("chunk_no"),
        "body",
    )


def fingerprint_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Return a one-row fingerprint to detect added, moved or resized files without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(parse_paths(path))
        .agg(
            count("*").alias("n_files"),
            F.sum("length").alias("n_bytes"),
            bit_xor(xxhash64("path", "length")).alias("listing_hash"),
        )
    )


def validate_tags(start_tag: str, end_tag: str) -> None:
    """Raise ``ValueError`` if the tags cannot delimit a record."""
    if not start_tag or not end_tag or start_tag in end_tag:
        raise ValueError(
            "A tag must not be empty, and the end tag must not hold the start tag"
        )


def extract_record(segment_col: str, start_tag: str, end_tag: str) -> Column:
    """Extract the record, including both tags, from a segment that contains an end tag."""
    return concat(
        lit(start_tag), substring_index(segment_col, end_tag, 1), lit(end_tag)
    )


def _split() -> Column:
    return struct(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("start"),
    ).alias("split")


def _compute_segment_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute a task's segment offsets in read order. A file's first segment is never a record."""
    last_split, running_totals = None, Counter()

    def exclusive_cumsum(splits: pd.Series, sizes: pd.Series) -> pd.Series:
        cumulative = (
            sizes.groupby(splits).cumsum()
            + (splits == last_split) * running_totals[sizes.name]
        )
        running_totals[sizes.name] = cumulative.iloc[-1]
        return cumulative - sizes

    for batch in batches:
        result = {"bytes_before": exclusive_cumsum(batch["split"], batch["n_bytes"])}
        is_first = batch["in_first_split"] & (result["bytes_before"] == 0)
        line_bytes = batch["line_bytes"].mask(is_first, 0)
        result |= {
            "lines_before": exclusive_cumsum(batch["split"], line_bytes),
            "is_record": line_bytes > 0,
        }
        last_split = batch["split"].iloc[-1]
        yield pd.DataFrame(result)


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines into chunks, numbered by their first line within the split."""
    lines_read: Counter[tuple[str, int]] = Counter()
    for batch in batches:
        (paths, starts), lines = batch["_metadata"].flatten(), batch["value"]
        split_changed = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(starts[1:], starts[:-1])
        )
        for begin, end in pairwise(
            [0, *(np.flatnonzero(split_changed) + 1), len(batch)]
        ):
            split = paths[begin].as_py(), starts[begin].as_py()
            chunk_starts = np.arange(begin, end, LINES_PER_CHUNK)
            grouped = to_lists(np.append(chunk_starts, end), lines)
            yield pa.record_batch(
                {
                    "_metadata": batch["_metadata"].take(chunk_starts),
                    "line_no": lines_read[split] + chunk_starts - begin,
                    "body": pc.binary_join(grouped, pa.scalar("\n", lines.type)),
                }
            )
            lines_read[split] += end - begin
