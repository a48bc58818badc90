"""SparkSession setup and default configuration for termloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"
SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A larger cache lets related analyzers and later iterations reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid a sort when a single write splits its rows between two tables.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # Recording a Python call site for each column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def open_session(
    master: str | None = None, config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; if ``master`` is omitted, ``spark-submit`` determines it.

    In local mode, shuffle partitions default to one per core unless configured. Streaming queries
    would otherwise maintain 200 state stores, which adaptive query execution cannot coalesce.
    """
    builder = SparkSession.builder.appName("termloom").config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not spark.conf.get(
        SHUFFLE_PARTITIONS_CONFIG_KEY, None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS_CONFIG_KEY, sc.defaultParallelism)
    return spark
