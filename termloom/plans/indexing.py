"""An index from page ids to byte ranges in dump files, for fetching pages without a full scan."""

import bz2
import gzip
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, shiftright

from termloom.functions import markup
from termloom.sources.names import Paths
from termloom.sources.outline import RECORD_LOCATION_SCHEMA, SegmentIndex

INDEX_SCHEMA = f"{RECORD_LOCATION_SCHEMA}, doc_id bigint, title string, checksum bigint"
LOCATION_COLUMNS = ("folder", "first_file", "start_offset")
# Requested pages whose offsets differ only in this many low-order bits are read by the same task.
NEIGHBORHOOD_BITS = 27
DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}


@dataclass(frozen=True)
class PageIndex:
    """A Parquet table in ``folder`` with one row per record, sorted by page id."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        dump_path: Paths,
        output: str,
        start_tag: str = markup.PAGE_START,
        end_tag: str = markup.PAGE_END,
    ) -> "PageIndex":
        """Index all records in one scan, including duplicates and records without an id.

        The files in a folder, concatenated in name order, form one export, so a record may span
        files but never folders. Only index rows and the text of boundary-spanning records are
        shuffled.
        """
        fields = {
            "doc_id": markup.page_id("record"),
            "title": markup.page_title("record"),
            "checksum": crc32("record"),
        }
        segment_index = SegmentIndex(spark, dump_path, start_tag, end_tag, **fields)
        entries = segment_index.whole_records().unionByName(
            segment_index.cut_records().drop("record")
        )
        # Include the location in the partition key to avoid skew from duplicate or null ids.
        sort_keys = ["doc_id", *LOCATION_COLUMNS]
        entries.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        ).write.parquet(output)
        return cls(spark, output)

    def entries(self) -> DataFrame:
        """Read the index.

        ``start_offset`` is a record's byte offset in ``first_file``, and ``end_offset`` is its
        exclusive end offset in ``last_file``. ``extents`` lists its byte ranges by file.
        """
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.folder)

    def fetch(self, ids: Iterable[int] | DataFrame) -> DataFrame:
        """Return the entry and ``record`` of every page with the given ids, ignoring unknown ids.

        Pass a few ids as integers to read only the parts of the index that can contain them. For
        any number of ids, pass a DataFrame with a ``doc_id`` column.
        """
        if isinstance(ids, DataFrame):
            requested_ids = ids.select("doc_id").distinct()
            return with_records(
                self.entries().join(requested_ids, "doc_id", "left_semi")
            )
        return with_records(self.entries().filter(col("doc_id").isin(list(ids))))


def with_records(entries: DataFrame) -> DataFrame:
    """Add a ``record`` column by reading only the byte ranges that the index entries reference.

    The files must be accessible to PyArrow. Compressed files are decompressed up to the record.
    If a file has changed since it was indexed, the job fails instead of returning the wrong text.
    """

    @arrow_udf("binary")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        with closing(_ExtentReader()) as reader:
            for extents, checksums in batches:
                batch_entries = zip(extents.to_pylist(), checksums.to_pylist())
                yield pa.array(
                    [reader.record(*entry) for entry in batch_entries], pa.binary()
                )

    offset_bucket = shiftright("start_offset", NEIGHBORHOOD_BITS)
    sorted_entries = entries.repartition(
        *LOCATION_COLUMNS[:-1], offset_bucket
    ).sortWithinPartitions(*LOCATION_COLUMNS)
    record = read.asNondeterministic()("extents", "checksum").cast("string")
    return sorted_entries.withColumn("record", record).drop("extents", "checksum")


class _ExtentReader:
    """Reads byte ranges, keeping the most recently used file open."""

    def __init__(self) -> None:
        self._uri = None
        self._file = None
        self._opened = ExitStack()

    def record(self, extents: list[dict], checksum: int) -> bytes:
        content = b"".join(self._read(**extent) for extent in extents)
        if zlib.crc32(content) != checksum:
            raise OSError(f"{extents[0]['uri']} has changed since it was indexed")
        return content

    def close(self) -> None:
        self._opened.close()

    def _read(self, uri: str, offset: int, length: int) -> bytes:
        if uri != self._uri:
            self.close()
            filesystem, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            self._uri, self._file = uri, self._opened.enter_context(
                filesystem.open_input_file(path)
            )
            if decompressor := DECOMPRESSORS.get(PurePosixPath(path).suffix):
                self._file = self._opened.enter_context(decompressor(self._file))
        self._file.seek(offset)
        return self._file.read(length)
