"""A dense matrix with one row per term: centroids, coefficients, loadings or topics.

These models grow with the vocabulary. A matrix is held in memory while its measured size is within
the broadcast limit, and as a checkpointed table otherwise. Both forms share the same interface.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from termloom.functions.arrays import scatter
from termloom.functions.batches import matrix_to_lists
from termloom.learning.sparse import TermBlock, union_terms
from termloom.scaling.workspace import WORD_BYTES, get_broadcast_limit, measure

ROW_SCHEMA = "term_id bigint, values array<double>"

ArrayFunction = Callable[[np.ndarray], np.ndarray]


class TermMatrix(ABC):
    """Rows of ``width`` values keyed by term id; missing terms are treated as 0."""

    spark: SparkSession
    width: int

    @staticmethod
    def of_rows(rows: DataFrame, width: int) -> "TermMatrix":
        """Build a matrix from ``(term_id, values)`` rows."""
        measured = measure(rows.select(col("term_id").cast("long"), "values"))
        if measured.fits:
            return SmallTermMatrix(
                rows.sparkSession, TermBlock.of(measured.table.toArrow(), width)
            )
        return LargeTermMatrix(measured.table, width)

    @staticmethod
    def of_cells(cells: DataFrame, width: int) -> "TermMatrix":
        """Build a matrix from distinct ``(term_id, column, value)`` rows."""
        entries = sort_array(collect_list(struct("column", "value")))
        rows = cells.groupBy("term_id").agg(entries.alias("entries"))
        dense = scatter(col("entries"), "column", "value")
        values = F.slice(concat(dense, array_repeat(lit(0.0), width)), 1, width)
        return TermMatrix.of_rows(rows.withColumn("values", values), width)

    @staticmethod
    def of_block(spark: SparkSession, block: TermBlock) -> "TermMatrix":
        """Wrap an in-memory block, distributing it if it exceeds the broadcast limit."""
        local_matrix = SmallTermMatrix(spark, block)
        if block.terms.nbytes + block.values.nbytes <= get_broadcast_limit(spark):
            return local_matrix
        return TermMatrix.of_rows(local_matrix.rows(), local_matrix.width)

    @staticmethod
    def zeros(spark: SparkSession, width: int) -> "TermMatrix":
        """Return a zero matrix, which stores no rows."""
        return SmallTermMatrix(spark, TermBlock.empty(width))

    @staticmethod
    def joined(*matrices: "TermMatrix") -> "TermMatrix":
        """Concatenate matrices column-wise. Above the broadcast limit, each use reruns the join."""
        spark = matrices[0].spark
        width = sum(matrix.width for matrix in matrices)
        if all(isinstance(matrix, SmallTermMatrix) for matrix in matrices):
            blocks = [matrix.block for matrix in matrices]
            terms = union_terms(blocks)
            if len(terms) * (width + 1) * WORD_BYTES <= get_broadcast_limit(spark):
                values = np.hstack([block.rows_for(terms) for block in blocks])
                return SmallTermMatrix(spark, TermBlock(terms, values))
        tagged_dfs = [
            m.rows().withColumn("side", lit(i)) for i, m in enumerate(matrices)
        ]
        value_exprs = (
            f"coalesce(first(if(side = {i}, values, null), true), array_repeat(0D, {m.width}))"
            for i, m in enumerate(matrices)
        )
        values = concat(*map(expr, value_exprs)).alias("values")
        rows = reduce(DataFrame.unionByName, tagged_dfs).groupBy("term_id").agg(values)
        return LargeTermMatrix(rows, width)

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the matrix as ``(term_id, values)`` rows."""

    @abstractmethod
    def map_blocks(self, func: Callable[[TermBlock], np.ndarray]) -> "TermMatrix":
        """Apply ``func`` to each block; an output row may depend only on its term and input row."""

    @abstractmethod
    def total(self, agg_func: ArrayFunction) -> np.ndarray:
        """Apply ``agg_func`` to arbitrary batches of rows and sum the small arrays it returns."""

    @abstractmethod
    def triangular_factor(self) -> np.ndarray:
        """Return the small R factor of a QR factorization, which has the same singular values."""

    def beside(self, other: "TermMatrix") -> "TermMatrix":
        """Append the columns of ``other``."""
        return TermMatrix.joined(self, other)

    def map_rows(self, func: ArrayFunction) -> "TermMatrix":
        """Apply ``func`` to batches of rows; an output row may depend only on its input row."""
        return self.map_blocks(lambda block: func(block.values))

    def scaled(self, factors: np.ndarray | float) -> "TermMatrix":
        """Multiply each column by a factor."""
        return self.map_rows(lambda values: values * factors)

    def mixed(
        self, alpha: np.ndarray | float, other: "TermMatrix", beta: np.ndarray | float
    ) -> "TermMatrix":
        """Return ``self * alpha + other * beta``, with scalar or per-column coefficients."""
        width = self.width
        joined = TermMatrix.joined(self, other)
        return joined.map_rows(
            lambda values: values[:, :width] * alpha + values[:, width:] * beta
        )

    def squared_lengths(self) -> np.ndarray:
        """Return each column's squared L2 norm."""
        return self.total(lambda values: np.einsum("ij,ij->j", values, values))

    def lengths(self) -> np.ndarray:
        """Return each column's L2 norm, rescaling first to avoid overflow and underflow."""
        scales = self.total(lambda values: np.abs(values).sum(axis=0))
        scales[scales == 0] = 1
        return scales * np.sqrt(
            self.total(lambda values: ((values / scales) ** 2).sum(axis=0))
        )

    def inner_products(self, other: "TermMatrix") -> np.ndarray:
        """Return the inner product of each column with each column of ``other``."""
        width = self.width
        joined = TermMatrix.joined(self, other)
        return joined.total(lambda values: values[:, :width].T @ values[:, width:])

    def cells(self) -> DataFrame:
        """Return the matrix as ``(term_id, column, value)`` rows."""
        columns = posexplode("values").alias("column", "value")
        return self.rows().select(col("term_id").cast("int"), columns)


class SmallTermMatrix(TermMatrix):
    """A matrix within the broadcast limit, held on the driver as a single block."""

    def __init__(self, spark: SparkSession, block: TermBlock):
        self.spark = spark
        self.width = block.values.shape[1]
        self.block = block

    def rows(self) -> DataFrame:
        rows = pa.table(self.block.to_arrow()) if len(self.block.terms) else []
        return self.spark.createDataFrame(rows, ROW_SCHEMA)

    def map_blocks(self, func: Callable[[TermBlock], np.ndarray]) -> TermMatrix:
        return TermMatrix.of_block(
            self.spark, TermBlock(self.block.terms, func(self.block))
        )

    def total(self, agg_func: ArrayFunction) -> np.ndarray:
        return agg_func(self.block.values)

    def triangular_factor(self) -> np.ndarray:
        return np.linalg.qr(self.block.values, mode="r")


class LargeTermMatrix(TermMatrix):
    """A distributed matrix backed by a DataFrame."""

    def __init__(self, rows: DataFrame, width: int):
        self.spark = rows.sparkSession
        self.width = width
        self._rows = rows

    def rows(self) -> DataFrame:
        return self._rows

    def map_blocks(self, func: Callable[[TermBlock], np.ndarray]) -> TermMatrix:
        mapped = self._per_block(
            lambda b: TermBlock(b.terms, func(b)).to_arrow(), ROW_SCHEMA
        )
        width = func(TermBlock.empty(self.width)).shape[1]
        return TermMatrix.of_rows(mapped, width)

    def total(self, agg_func: ArrayFunction) -> np.ndarray:
        def aggregate_block(block: TermBlock) -> pa.RecordBatch:
            partial_sum = agg_func(block.values).ravel()
            return pa.record_batch(
                {"slot": np.arange(len(partial_sum)), "number": partial_sum}
            )

        result = agg_func(np.empty((0, self.width)))
        partial_sums = self._per_block(aggregate_block, "slot bigint, number double")
        for index, value in partial_sums.groupBy("slot").sum("number").collect():
            result.flat[index] = value
        return result

    def triangular_factor(self) -> np.ndarray:
        width = self.width

        def compute_r(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            result = np.empty((0, width))
            for batch in batches:
                rows = batch["values"].flatten().to_numpy().reshape(len(batch), width)
                result = np.linalg.qr(np.vstack([result, rows]), mode="r")
            return result

        def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch({"values": matrix_to_lists(compute_r(batches))})

        # Tall-and-skinny QR (TSQR): stack the per-partition R factors and factorize again.
        factors = self._rows.mapInArrow(factorize, "values array<double>").hint(
            "rebalance"
        )
        return compute_r(
            factors.mapInArrow(factorize, factors.schema).toArrow().to_batches()
        )

    def _per_block(
        self, func: Callable[[TermBlock], pa.RecordBatch], schema: str
    ) -> DataFrame:
        width = self.width

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (func(TermBlock.of(batch, width)) for batch in batches)

        return self._rows.mapInArrow(process_partition, schema)
