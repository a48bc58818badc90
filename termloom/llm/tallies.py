"""Element-wise sums of fixed-size arrays across a DataFrame."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.words import Batches


def sum_partition_arrays(
    df: DataFrame, partition_fn: Callable[[Batches], Iterable[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the arrays of length ``size`` that ``partition_fn`` yields for each partition's batches.

    Each task emits only its non-zero partial sums, which Spark then aggregates, so the driver
    collects at most ``size`` values regardless of the number of tasks.
    """

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for partial_sum in partition_fn(batches):
            total += partial_sum
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "total": total[indices]})

    grouped = df.mapInArrow(sum_partition, "cell bigint, total double").groupBy("cell")
    totals = grouped.agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(size)
    result[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return result
