"""A streaming file source with its trigger and rate limit settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from termloom.sources.tables import SCHEMAS

# By default Spark skips files last modified over a week before the newest file it has seen.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """An input directory into which fully written files, or directories of them, are moved.

    With a trigger ``interval`` such as ``"1 minute"``, a query keeps polling for files. Without
    one, it processes the available files and stops, which suits a scheduled job.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def rows(self, table_name: str) -> DataFrame:
        """Stream Parquet files using the declared schema of ``table_name``."""
        return self._reader().schema(SCHEMAS[table_name]).parquet(self.folder)

    def text(self, separator: str) -> DataFrame:
        """Stream text files, split into rows on ``separator``."""
        return self._reader().text(self.folder, lineSep=separator)

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        """Start a query with this landing zone's trigger, checkpointing under ``output``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def start_batches(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None], output: str
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each batch's new or changed rows and its ID."""
        return self.start(
            stream.writeStream.outputMode("update").foreachBatch(handler), output
        )

    def _reader(self) -> DataStreamReader:
        limits = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return self.spark.readStream.options(
            maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True, **limits
        )
