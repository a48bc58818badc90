"""Ranks and running totals that never put a whole table or skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from termloom.scaling.lookup import Lookup
from termloom.scaling.workspace import materialize

# Low bits of monotonically_increasing_id() that hold the row index; the rest are the partition id.
ROW_BITS = 33
RUNNING_TOTAL_BLOCK_ROWS = 1_000_000

SortOrder = Sequence[Column | str]


def add_row_number(df: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Sort by ``order_by`` and add a consecutive, zero-based row number as column ``name``.

    Each range partition numbers its own rows, offset by the row count of preceding partitions.
    The local row numbers are checkpointed, so they are stable across task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    checkpointed_df = materialize(
        sorted_df.withColumn(name, monotonically_increasing_id())
    )
    if checkpointed_df.rdd.getNumPartitions() <= 1:
        return checkpointed_df
    partition_id = shiftright(name, ROW_BITS)
    local_index = col(name).bitwiseAND((1 << ROW_BITS) - 1)
    return checkpointed_df.withColumn(
        name,
        _sum_preceding_partitions(checkpointed_df, partition_id, lit(1)) + local_index,
    )


def add_group_row_number(
    df: DataFrame, group_col: str, order_by: SortOrder, name: str, size: str
) -> DataFrame:
    """Add a zero-based row number within each group as ``name`` and the group size as ``size``.

    Unlike a window function, this lets one group span many partitions.
    """
    numbered_df = add_row_number(df, [group_col, *order_by], name)
    group_stats = numbered_df.groupBy(group_col).agg(
        F.min(name).alias("_first"), F.count("*").alias(size)
    )
    joined_df = Lookup(group_stats, group_col).join(numbered_df)
    return joined_df.withColumn(name, col(name) - col("_first")).drop("_first")


def add_running_total(
    numbered_df: DataFrame,
    row_number_col: str,
    value_col: str,
    name: str,
    block_rows: int = RUNNING_TOTAL_BLOCK_ROWS,
) -> DataFrame:
    """Add the running total of integer column ``value_col`` to an ``add_row_number`` result."""
    block_id = floor(col(row_number_col) / block_rows)
    running_window = (
        Window.partitionBy(block_id)
        .orderBy(row_number_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_offset = _sum_preceding_partitions(numbered_df, block_id, col(value_col))
    return numbered_df.withColumn(
        name, block_offset + F.sum(value_col).over(running_window)
    )


def round_score(score: Column | str, decimals: int) -> Column:
    """Return a sort key that ties scores that are equal when rounded to ``decimals`` places."""
    value = col(score) if isinstance(score, str) else score
    return floor(value * 10.0**decimals + 0.5)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int, name: str
) -> DataFrame:
    """Keep each group's first ``n`` rows, ranked from 1 in column ``name``.

    Spark also applies the limit map-side, so a skewed group shuffles only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(name, rank).filter(col(name) <= n)


def get_latest_per_key(
    df: DataFrame, key: str, order_by: SortOrder, count: str | None = None
) -> DataFrame:
    """Return the row with the highest ``order_by`` value per key, with nulls sorting lowest.

    If ``count`` is given, a column of that name holds each key's input row count. Partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [column for column in df.columns if column != key]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    grouped_df = df.groupBy(key).agg(latest_row, F.count("*").alias("_n_rows"))
    count_cols = [col("_n_rows").alias(count)] if count else []
    return grouped_df.select(key, "_winner.*", *count_cols)


def _sum_preceding_partitions(
    df: DataFrame, partition_id: Column, value: Column
) -> Column:
    """Sum ``value`` over each row's preceding partitions, collecting one total per partition."""
    totals = dict(df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id.cast("int")
    ]
