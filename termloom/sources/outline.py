"""An index of record locations and sizes that does not store the record text.

A single scan stores a few numbers for each segment between start tags. Aggregated by input split,
they give exact byte offsets, even in compressed or malformed files. Text is retained only where a
record may cross a file boundary, so that such records can be reassembled wherever the boundary
falls: at a line ending, inside a tag or inside a multibyte character.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    endswith,
    lit,
    octet_length,
    raise_error,
    sort_array,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.functions.markup import PAGE_END, PAGE_START
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table
from termloom.sources.dump import validate_tags, parse_segments
from termloom.sources.names import RESERVED_SUFFIX_PATTERN, Paths, parse_paths

BYTE_ORDER_MARK_BYTES = 3
MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"
# A record may span multiple files. Its extents are its byte ranges in each file.
RECORD_LOCATION_SCHEMA = (
    "folder string, first_file string, start_offset bigint, last_file string, end_offset bigint,"
    " n_bytes bigint, extents array<struct<uri: string, offset: bigint, length: bigint>>"
)


class SegmentIndex:
    """Index of file segments. ``fields`` are expressions over ``record``, stored per record."""

    def __init__(
        self,
        spark: SparkSession,
        path: Paths,
        start_tag: str = PAGE_START,
        end_tag: str = PAGE_END,
        **fields: Column,
    ):
        validate_tags(start_tag, end_tag)
        self._tags = (start_tag.encode(), end_tag.encode())
        self._fields = fields
        # Pin this setting: its default varies with the executor count, so a rescan could get
        # different input splits.
        if spark.conf.get(MIN_PARTITIONS_CONFIG_KEY, None) is None:
            spark.conf.set(
                MIN_PARTITIONS_CONFIG_KEY, spark.sparkContext.defaultParallelism
            )
        scan = spark.read.text(parse_paths(path), lineSep=start_tag)
        self._scan = parse_segments(scan, start_tag, end_tag)
        index_cols = {
            "piece_bytes": octet_length("value"),
            "n_bytes": octet_length("record").cast("long"),
            "loose": self._loose_bytes(),
        }
        index_df = self._scan.withColumns(index_cols | fields).drop("value", "record")
        self._pieces = materialize_as_table(index_df)
        self._origins = Lookup(self._split_origins(), "split")

    def sizes(self) -> DataFrame:
        """Return complete records with their ``split``, file, ``lines_before`` and ``n_bytes``."""
        return self._pieces.where("is_record")

    def whole_records(self) -> DataFrame:
        """Return the location and fields of each record contained in a single file."""
        start = self._start()
        offset = col("base") + self._start()
        uri = col("split.path").alias("uri")
        length = col("n_bytes").alias("length")
        extent = struct(uri, start.alias("offset"), length)
        return self._origins.join(self.sizes()).select(
            "folder",
            col("file_name").alias("first_file"),
            offset.alias("start_offset"),
            col("file_name").alias("last_file"),
            (offset + col("n_bytes")).alias("end_offset"),
            "n_bytes",
            array(extent).alias("extents"),
            *self._fields,
        )

    def cut_records(self, export_key: Column | None = None) -> DataFrame:
        """Return the location, ``record`` and fields of each record that spans multiple files.

        Files in a directory form one sequence, ordered by name. ``export_key``, an optional
        expression over ``file_name``, partitions them into separate sequences.
        """
        fragments = materialize_as_table(self._edges())
        window = Window.partitionBy(
            "folder", *([] if export_key is None else [export_key])
        )
        n_opened = count_if("opens").over(window.orderBy("file_name", "base", "end"))
        # The window processes only two small rows per file, without their text.
        boundary_key = struct(F.min("uri").over(window), n_opened).alias("seam")
        parts = sort_array(
            collect_list(struct("file_name", "base", "end", "uri", "loose"))
        )
        keyed_fragments = fragments.join(
            fragments.select("uri", "end", boundary_key), ["uri", "end"]
        )
        schema = StructType.fromDDL(f"{RECORD_LOCATION_SCHEMA}, record binary")
        tags = self._tags
        arrow_schema = to_arrow_schema(schema)

        def reassemble_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    row
                    for group in batch.to_pylist()
                    for row in _extract_boundary_records(*tags, **group)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        records = (
            keyed_fragments.groupBy("folder", "seam")
            .agg(parts.alias("parts"))
            .drop("seam")
        )
        records = records.mapInArrow(reassemble_records, schema)
        return records.withColumn("record", col("record").cast("string")).withColumns(
            self._fields
        )

    def reread(self, split_lookup: Lookup) -> DataFrame:
        """Rescan the complete records and join them to ``split_lookup`` on ``split``."""
        return self._scan_beside(split_lookup).where("is_record").drop("value")

    def reread_pieces(self) -> DataFrame:
        """Rescan the files, returning each segment as ``piece`` with its ``offset`` in the file."""
        return self._scan_beside(self._origins).select(
            "folder",
            "file_name",
            (col("base") + col("origin") + col("bytes_before")).alias("offset"),
            _is_first_segment().alias("is_head"),
            col("value").alias("piece"),
        )

    def _scan_beside(self, split_lookup: Lookup) -> DataFrame:
        error = raise_error("The files, or the settings that split them, have changed")
        checked_cols = {
            name: coalesce(name, error)
            for name in split_lookup.table.drop("split").columns
        }
        return split_lookup.join(self._scan, "left").withColumns(checked_cols)

    def _start(self) -> Column:
        """Return the byte offset of a segment's start tag in the physical file."""
        return col("origin") + col("bytes_before") - len(self._tags[0])

    def _loose_bytes(self) -> Column:
        """Return a segment's trailing bytes that could belong to a record spanning files."""
        start_tag = self._tags[0]
        content = col("value").cast("binary")
        remainder = substr(content, octet_length("record") - len(start_tag) + 1)
        prefixes = (lit(start_tag[:n]) for n in reversed(range(len(start_tag))))
        partial_tag = coalesce(
            *(when(endswith(remainder, prefix), prefix) for prefix in prefixes)
        )
        return when(col("is_record"), partial_tag).otherwise(content)

    def _split_origins(self) -> DataFrame:
        """Compute the offset of each split's first segment, windowing over one row per split."""
        tag_bytes = len(self._tags[0])
        split_bytes = (F.sum("piece_bytes") + count("*") * tag_bytes).alias("total")
        file_window = Window.partitionBy("split.path")
        preceding_bytes = F.sum("total").over(file_window.orderBy("split.start")) - col(
            "total"
        )
        # The reader drops a leading byte order mark and a start tag at the very end of the file.
        read_bytes = F.sum("total").over(file_window) - tag_bytes
        dropped_bytes = when(
            ~col("split.path").rlike(RESERVED_SUFFIX_PATTERN),
            col("file_size") - read_bytes,
        )
        has_bom = dropped_bytes.isin(
            BYTE_ORDER_MARK_BYTES, BYTE_ORDER_MARK_BYTES + tag_bytes
        )
        bom_bytes = when(has_bom, BYTE_ORDER_MARK_BYTES).otherwise(0)
        return (
            self._pieces.groupBy("split", "file_size")
            .agg(split_bytes)
            .select(
                "split",
                coalesce(dropped_bytes > bom_bytes, lit(False)).alias("ends_in_tag"),
                (read_bytes + bom_bytes).alias("last_end"),
                (preceding_bytes + bom_bytes).alias("origin"),
            )
        )

    def _edges(self) -> DataFrame:
        """Return the ``loose`` bytes and ``end`` offsets of each file's first and last segments."""
        tag, empty = lit(self._tags[0]), lit(b"")
        end = self._start() + octet_length(tag) + col("piece_bytes")
        is_first = _is_first_segment()
        is_last = end == col("last_end")
        prefix = when(is_first | col("is_record"), empty).otherwise(tag)
        suffix = when(is_last & col("ends_in_tag"), tag).otherwise(empty)
        return (
            self._origins.join(self._pieces)
            .where(is_first | is_last)
            .select(
                "folder",
                "file_name",
                "base",
                col("split.path").alias("uri"),
                (end + octet_length(suffix)).alias("end"),
                concat(prefix, "loose", suffix).alias("loose"),
                (~is_first).alias("opens"),
            )
        )


def _is_first_segment() -> Column:
    """Return whether a segment is the first in its physical file, with no preceding start tag."""
    return (col("split.start") == 0) & (col("bytes_before") == 0)


def _extract_boundary_records(
    start_tag: bytes, end_tag: bytes, folder: str, parts: list[dict]
) -> Iterator[dict]:
    """Extract records between a file's last start tag and the next one not split across files."""
    bounds = list(accumulate((len(part["loose"]) for part in parts), initial=0))
    prefix, *segments = b"".join(part["loose"] for part in parts).split(start_tag)
    starts = accumulate(
        (len(start_tag) + len(segment) for segment in segments), initial=len(prefix)
    )
    for start, segment in zip(starts, segments):
        content, is_closed, _ = segment.partition(end_tag)
        if not is_closed:
            continue
        record = start_tag + content + end_tag
        extents = [
            part
            | {
                "offset": part["end"] - (part_end - extent_start),
                "length": extent_end - extent_start,
            }
            for part, part_start, part_end in zip(parts, bounds, bounds[1:])
            if (extent_start := max(part_start, start))
            < (extent_end := min(part_end, start + len(record)))
        ]
        yield {
            "folder": folder,
            "first_file": extents[0]["file_name"],
            "start_offset": extents[0]["base"] + extents[0]["offset"],
            "last_file": extents[-1]["file_name"],
            "end_offset": extents[-1]["base"]
            + extents[-1]["offset"]
            + extents[-1]["length"],
            "n_bytes": len(record),
            "extents": extents,
            "record": record,
        }
