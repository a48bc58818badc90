"""Versioned Parquet tables, stored as one subdirectory per batch.

A batch is committed only once its write has finished. Writes are idempotent per batch ID, so a
job is safe to retry after a failure. Committed batches are never rewritten or deleted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from termloom.scaling.ranking import get_latest_per_key
from termloom.sources.files import Files


class AppendOnlyTable:
    """A table that grows by appending batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._files = Files(spark)

    def batches(self, before: int | None = None, after: int = -1) -> list[int]:
        """List committed batch IDs, optionally between ``after`` and ``before`` (exclusive)."""
        return [
            batch
            for batch in self._started(before)
            if batch > after and self.has(batch)
        ]

    def last_batch(self, before: int | None = None) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return next(filter(self.has, reversed(self._started(before))), -1)

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return self._files.is_complete(self._path(batch))

    def create(self, df: DataFrame) -> None:
        """Write the first batch of a new table."""
        if self.last_batch() >= 0:
            raise FileExistsError(f"{self.folder} already holds a table")
        self.write(df, 0)

    def add(self, df: DataFrame) -> None:
        """Write ``df`` as the next batch."""
        self.write(df, self.last_batch() + 1)

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if self.has(batch):
            # A streaming query commits its state only after every row of the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        self._files.set_aside(self._path(batch))
        self._store(df, self._path(batch))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version of the table, or the version before a given batch."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch, if there is one."""
        latest = self.last_batch(before)
        return self.read_batches([latest] if latest >= 0 else []).drop("batch")

    def read_batches(self, batches: list[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in column ``batch``."""
        return self._scan(batches, f"{self.schema}, batch bigint")

    def _store(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _scan(self, batches: list[int], schema: str) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batches))

    def _started(self, before: int | None) -> list[int]:
        batches = (
            int(name.removeprefix("batch=")) for name in self._files.names(self.folder)
        )
        return sorted(batch for batch in batches if before is None or batch < before)

    def _path(self, batch: int) -> str:
        return f"{self.folder}/batch={batch}"


class HashPartitionedTable(AppendOnlyTable):
    """A table whose batches are each hash-partitioned by key into ``n_parts`` directories."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: str, n_parts: int
    ):
        super().__init__(spark, folder, schema)
        self.key, self.n_parts = key, n_parts

    def parts(self, batch: int) -> set[int]:
        """Return the non-empty partitions of a batch."""
        return {
            int(name.removeprefix("part="))
            for name in self._files.names(self._path(batch))
        }

    def parts_of(self, keys_df: DataFrame) -> set[int]:
        """Return the partitions that the keys in ``keys_df`` hash to."""
        return {
            partition
            for (partition,) in keys_df.select(self._part()).distinct().collect()
        }

    def read_batches(
        self, batches: list[int], partitions: set[int] | None = None
    ) -> DataFrame:
        """Read the given batches, optionally pruning the scan to ``partitions``."""
        df = self._scan(batches, f"{self.schema}, batch bigint, part int")
        if partitions is not None and len(partitions) < self.n_parts:
            df = df.filter(f"part IN ({', '.join(map(str, [-1, *partitions]))})")
        return df.drop("part")

    def _store(self, df: DataFrame, path: str) -> None:
        partitioned = df.withColumn("part", self._part()).hint("rebalance", "part")
        partitioned.write.partitionBy("part").parquet(path)

    def _part(self) -> Column:
        return pmod(F.hash(col(self.key).cast("string")), lit(self.n_parts))


class UpsertTable(HashPartitionedTable):
    """A merge-on-read table in which each batch's rows, one per key, replace earlier versions.

    An upsert writes only the changed rows, and a read by key scans only the matching partitions.
    To bound the number of batches a read must merge, the modified partitions are compacted into a
    snapshot every ``snapshot_every`` batches. ``n_parts`` is fixed when the table is first written
    and defaults to two per cluster core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        snapshot_every: int = 100,
        n_parts: int | None = None,
    ):
        self._layout = f"{folder}-layout"
        stored = [
            name.removeprefix("parts=") for name in Files(spark).names(self._layout)
        ]
        n_parts = (
            int(stored[0])
            if stored
            else n_parts or 2 * spark.sparkContext.defaultParallelism
        )
        super().__init__(spark, folder, schema, key, n_parts)
        self.snapshot_every = snapshot_every
        self._snapshots = HashPartitionedTable(
            spark, f"{folder}-snapshots", schema, key, n_parts
        )

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as the given batch, then write a snapshot if one is due."""
        if not self._files.names(self._layout):
            self._files.mark_complete(f"{self._layout}/parts={self.n_parts}")
        super().write(df, batch)
        if (
            batch
            and batch % self.snapshot_every == 0
            and not self._snapshots.has(batch)
        ):
            modified_partitions = set().union(
                *map(self.parts, self._layers(batch + 1)[1])
            )
            self._snapshots.write(
                self._read_parts(modified_partitions, batch + 1, None), batch
            )

    def read(
        self,
        before: int | None = None,
        columns: Sequence[str] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest row per key, optionally selecting only the key and ``columns``.

        If ``near`` is given, only the partitions that its keys hash to are read.
        """
        partitions = set(range(self.n_parts)) if near is None else self.parts_of(near)
        return self._read_parts(partitions, before, columns)

    def _layers(
        self, before: int | None
    ) -> tuple[list[tuple[HashPartitionedTable, int]], list[int]]:
        """Return the base versions, newest first, and the delta batches written after them."""
        snapshots = self._snapshots.batches(before)
        batches = self.batches(before)
        bases = [(self._snapshots, n) for n in reversed(snapshots)] + [
            (self, n) for n in batches[:1]
        ]
        return bases, [batch for batch in batches if batch > bases[0][1]]

    def _read_parts(
        self, partitions: set[int], before: int | None, columns: Sequence[str] | None
    ) -> DataFrame:
        """Merge deltas into each partition's latest base; only the deltas need deduplication."""
        (bases, batches), base_df, pending = (
            self._layers(before),
            self.read_batches([]),
            set(partitions),
        )
        for table, batch in bases:
            if found := pending & table.parts(batch):
                base_df = base_df.union(table.read_batches([batch], found))
                pending = pending - found
        base_df = (
            base_df.drop("batch")
            if columns is None
            else base_df.select(self.key, *columns)
        )
        if not batches:
            return base_df
        deltas = self.read_batches(batches, partitions).select(
            *base_df.columns, "batch"
        )
        latest = (
            get_latest_per_key(deltas, self.key, ["batch"])
            if len(batches) > 1
            else deltas
        )
        unchanged = base_df.join(deltas.select(self.key), self.key, "left_anti")
        return unchanged.unionByName(latest.drop("batch")).select(base_df.columns)
