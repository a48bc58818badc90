"""Materialize intermediate results in shared storage so that they survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    count,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_CONFIG_KEY = "spark.termloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Building a hash table takes several times the data size, so a small heap lowers the default limit.
HEAP_TO_BROADCAST_RATIO = 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
# Tables up to this size are copied to each Python worker instead of being memory-mapped.
WORKER_COPY_BYTES = 2 << 20
STREAM_ID_PROPERTY = "sql.streaming.queryId"
WORD_BYTES = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory; only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder shared by the cluster"
            )
        shared_dir = tempfile.mkdtemp(prefix="termloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that may be collected to the driver and broadcast."""
    if configured_limit := spark.conf.get(BROADCAST_LIMIT_CONFIG_KEY, None):
        return int(configured_limit)
    max_heap_bytes = spark.sparkContext._jvm.Runtime.getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_LIMIT, max_heap_bytes // HEAP_TO_BROADCAST_RATIO)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    Spark's default suits short rows. With whole documents, the copies of one batch in the JVM and
    in Python use hundreds of megabytes per core, all of it off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def broadcast_arrow_table(spark: SparkSession, table: pa.Table) -> Broadcast:
    """Broadcast an Arrow table for ``read_broadcast_table``; it must fit the broadcast limit.

    Each Python worker unpickles its own copy of a broadcast, so larger tables are distributed as
    an Arrow file that an executor fetches once and its workers memory-map. Spark retains these
    files until the session ends, so streaming queries, which may run indefinitely, never use them.
    """
    sc = spark.sparkContext
    if table.nbytes <= WORKER_COPY_BYTES or sc.getLocalProperty(STREAM_ID_PROPERTY):
        return sc.broadcast(table)
    file_name = f"termloom-{uuid.uuid4().hex}.arrow"
    path = os.path.join(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), file_name)
    with pa.OSFile(path, "wb") as file, pa.ipc.new_file(file, table.schema) as writer:
        writer.write_table(table)
    sc.addFile(path)
    return sc.broadcast(file_name)


def read_broadcast_table(broadcast: Broadcast) -> pa.Table:
    """Read a table sent by ``broadcast_arrow_table`` from within a task, without copying it."""
    if isinstance(broadcast.value, pa.Table):
        return broadcast.value
    with pa.memory_map(SparkFiles.get(broadcast.value)) as file:
        return pa.ipc.open_file(file).read_all()


def materialize(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as a reliable checkpoint, truncating its lineage."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def materialize_as_table(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as Parquet files in the shared directory.

    Prefer this to a checkpoint for tokens: Parquet uses about a quarter of the space and supports
    column pruning. Also prefer it for iterative self-joins, where a checkpoint's inherited size
    estimate compounds until planning stalls. Reading from files resets the estimate.
    """
    path = make_temp_path(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_bucketed(table: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Write ``table`` bucketed by ``key``, so joins and aggregations on that key avoid a shuffle.

    Spark only reads bucketing metadata from the catalog, so an external table is registered and
    immediately dropped, which leaves the files in place.
    """
    spark = table.sparkSession
    table_name = f"termloom_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        table.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=make_temp_path(spark, "buckets")
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_aggregates(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``table`` and compute global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return materialize(table.observe(observation, *agg_exprs)), observation.get


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with its measured (not estimated) size and aggregates in ``totals``."""

    table: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]

    @property
    def fits(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= get_broadcast_limit(self.table.sparkSession)


def measure(table: DataFrame, **aggregates: Column) -> MaterializedTable:
    """Materialize ``table``, computing its row count, byte size and ``aggregates`` in one pass."""
    n_bytes = F.sum(WORD_BYTES + _size_in_bytes(struct("*"), table.schema))
    checkpointed_df, metrics = materialize_with_aggregates(
        table, n_rows=count("*"), n_bytes=n_bytes, **aggregates
    )
    return MaterializedTable(
        checkpointed_df, metrics["n_rows"], metrics["n_bytes"] or 0, metrics
    )


def _size_in_bytes(value: Column, kind: DataType) -> Column:
    word_bytes = lit(WORD_BYTES).cast("long")
    if isinstance(kind, StructType):
        return sum(_size_in_bytes(value[field.name], field.dataType) for field in kind)
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = array_size(value) * word_bytes
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, item: acc + _size_in_bytes(item, kind.elementType),
        )
    else:
        return word_bytes
    return word_bytes + coalesce(payload_bytes, lit(0))


def repartition_small_scan(df: DataFrame, uneven: bool = False) -> DataFrame:
    """Repartition a small scan across all cores before expensive work; leave large scans as is.

    Even with one partition per core, a few large files or row groups can leave most tasks idle.
    Unless ``uneven`` is set, skew is detected by counting rows per partition, reading no columns.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions > 2 * n_cores:
        return df
    if 2 * n_partitions > n_cores and not uneven:
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
        if max(partition_sizes, default=0) * n_cores < 2 * sum(partition_sizes):
            return df
    return df.repartition(n_cores)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
