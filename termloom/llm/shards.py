"""A corpus stored as numbered shards, each a list of Parquet files tracked in a manifest."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from termloom.llm.rows import pack_row
from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize_as_table

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")
MANIFEST = pa.schema(
    {
        "path": pa.string(),
        "shard": pa.int32(),
        "n_rows": pa.int64(),
        "first_slot": pa.int64(),
    }
)


class ShardFile(NamedTuple):
    """One data file in a shard. Instances sort in read order."""

    shard: int
    path: str
    n_rows: int


@dataclass(frozen=True)
class Shards:
    """The data files of all shards. Files can be in any location, so new layouts can reuse them."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def adopt(cls, docs: DataFrame, n_shards: int) -> "Shards":
        """Assign the files of a Parquet table to ``n_shards`` shards in round-robin order.

        Files are referenced in place. ``docs`` is materialized only if it is not a plain table.
        """
        table = docs if _is_plain_table(docs) else materialize_as_table(docs)
        row_counts = count_rows(docs.sparkSession, table.schema, table.inputFiles())
        files = (ShardFile(i % n_shards, *entry) for i, entry in enumerate(row_counts))
        return cls(docs.sparkSession, table.schema, tuple(sorted(files)))

    @classmethod
    def open(cls, spark: SparkSession, layout_dir: str) -> "Shards":
        """Load the layout that ``save`` wrote to ``layout_dir``."""
        entries = (
            spark.read.parquet(f"{layout_dir}/manifest")
            .select(*ShardFile._fields)
            .collect()
        )
        schema = spark.read.parquet(f"{layout_dir}/schema").schema
        return cls(spark, schema, tuple(sorted(map(ShardFile._make, entries))))

    def save(self, layout_dir: str) -> None:
        """Write the schema, then the manifest. A layout without a manifest is incomplete."""
        scan_files(self.spark, self.schema, []).write.parquet(f"{layout_dir}/schema")
        self.manifest().write.parquet(f"{layout_dir}/manifest")

    def manifest(self) -> DataFrame:
        """Return each file's ``path``, ``shard``, ``n_rows`` and ``first_slot``."""
        next_slot, entries = Counter(), []
        for file in self.files:
            entries.append({**file._asdict(), "first_slot": next_slot[file.shard]})
            next_slot[file.shard] += file.n_rows
        return self.spark.createDataFrame(pa.Table.from_pylist(entries, MANIFEST))

    def rows(self, files: Sequence[ShardFile] | None = None) -> DataFrame:
        """Read ``files`` (default: all) as ``(row, shard, slot)``; slots are 0-based per shard."""
        paths = (file.path for file in (self.files if files is None else files))
        scan = scan_files(self.spark, self.schema, paths)
        metadata = scan.metadataColumn("_metadata")
        rows = pack_row(scan, path=metadata.file_path, index=metadata.row_index)
        slot = (col("first_slot") + col("index")).alias("slot")
        return Lookup(self.manifest(), "path").join(rows).select("row", "shard", slot)

    def read(self) -> DataFrame:
        """Return the documents with ``shard`` and ``slot``, replacing columns with those names."""
        data_cols = [
            name for name in self.schema.names if name.lower() not in ("shard", "slot")
        ]
        return self.rows().select(
            *(col("row")[c].alias(c) for c in data_cols), "shard", "slot"
        )


def scan_files(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> DataFrame:
    """Read Parquet files from URIs as reported by Spark, escaping any glob characters."""
    paths = (GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def count_rows(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> list[tuple[str, int]]:
    """Return ``(path, row count)`` for each non-empty file, sorted by path."""
    scan = scan_files(spark, schema, uris)
    return sorted(
        map(
            tuple,
            scan.groupBy(scan.metadataColumn("_metadata").file_path).count().collect(),
        )
    )


def _is_plain_table(docs: DataFrame) -> bool:
    """Return whether ``docs`` is an untransformed Parquet scan with the schema of its files."""
    files = docs.inputFiles()
    return (
        docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
        and bool(files)
        and all(file.endswith(".parquet") for file in files)
        and docs.sparkSession.read.parquet(
            GLOB_CHARACTER.sub(r"\\\g<0>", unquote(files[0]))
        ).schema
        == docs.schema
    )
