"""Backfill a streaming job by replaying stored data in a few batches.

The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
Afterwards it can be started on ``OUTPUT/inbox`` to continue with live data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from termloom.functions.markup import PAGE_START
from termloom.sources.archive import restore_text_files
from termloom.sources.files import Files
from termloom.streaming.inbox import LandingZone

DEFAULT_N_BATCHES = 3

Job = Callable[[LandingZone], StreamingQuery]


def backfill_table(
    df: DataFrame, job: Job, output: str, n_batches: int = DEFAULT_N_BATCHES
) -> None:
    """Replay all rows of ``df`` as batches of Parquet files, split randomly without a shuffle."""
    staging_dir = f"{output}/waiting"
    batch = floor(rand(seed=0) * n_batches)
    df.withColumn("delivery", batch).write.partitionBy("delivery").parquet(staging_dir)
    _replay_in_batches(df.sparkSession, staging_dir, job, output, n_batches)


def backfill_files(
    chunks: DataFrame, job: Job, output: str, n_batches: int = DEFAULT_N_BATCHES
) -> None:
    """Replay archived dump files without splitting any page across files."""
    staging_dir = restore_text_files(chunks, f"{output}/waiting", cut_before=PAGE_START)
    _replay_in_batches(chunks.sparkSession, staging_dir, job, output, n_batches)


def _replay_in_batches(
    spark: SparkSession, staging_dir: str, job: Job, output: str, n_batches: int
) -> None:
    files = Files(spark)
    landing_zone = LandingZone(spark, f"{output}/inbox")
    files.make_folder(landing_zone.folder)
    names = files.names(staging_dir)
    for batch in range(n_batches):
        for name in names[batch::n_batches]:
            files.move(f"{staging_dir}/{name}", f"{landing_zone.folder}/{name}")
        job(landing_zone).awaitTermination()
