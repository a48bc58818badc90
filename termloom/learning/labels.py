"""Mapping between labels (cluster ids or categories) and a model's column indices."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from termloom.learning.term_matrix import TermMatrix
from termloom.scaling.workspace import get_broadcast_limit


@dataclass(frozen=True)
class Labels:
    """The distinct non-null values of column ``name`` in ascending order, one per model column."""

    spark: SparkSession
    name: str
    values: pa.Array

    @classmethod
    def of(cls, df: DataFrame, name: str) -> "Labels":
        """Collect a column's distinct non-null values to the driver."""
        distinct_labels = df.select(name).dropna().distinct().toArrow().sort_by(name)
        return cls(df.sparkSession, name, distinct_labels[name].combine_chunks())

    def __len__(self) -> int:
        return len(self.values)

    def table(self, **columns: np.ndarray) -> DataFrame:
        """Return one row per label, with a column for each array in ``columns``."""
        return self.spark.createDataFrame(pa.table({self.name: self.values, **columns}))

    def figures(self, df: DataFrame, column: str) -> np.ndarray:
        """Collect a column of a DataFrame built by ``table`` as floats, in label order."""
        collected = df.select(self.name, column).toArrow().sort_by(self.name)
        return collected[column].to_numpy().astype(float)

    def side_table(self, **columns: np.ndarray) -> DataFrame:
        """Return ``table`` with a join hint: broadcast if small enough, otherwise sort-merge."""
        n_bytes = self.values.nbytes + sum(array.nbytes for array in columns.values())
        can_broadcast = n_bytes <= get_broadcast_limit(self.spark)
        return self.table(**columns).hint("broadcast" if can_broadcast else "merge")

    def numbered(self) -> DataFrame:
        """Return a lookup table from label to model ``column`` index, with a join hint."""
        return self.side_table(column=np.arange(len(self), dtype=np.int32))

    def to_matrix(self, cells: DataFrame) -> TermMatrix:
        """Convert ``(label, term_id, weight)`` rows to a matrix."""
        indexed = cells.filter(col("weight") != 0).join(self.numbered(), self.name)
        return TermMatrix.of_cells(
            indexed.withColumnRenamed("weight", "value"), len(self)
        )

    def to_cells(self, matrix: TermMatrix) -> DataFrame:
        """Convert a matrix's non-zero entries to ``(label, term_id, weight)`` rows."""
        labeled = (
            matrix.cells().filter(col("value") != 0).join(self.numbered(), "column")
        )
        return labeled.select(self.name, "term_id", col("value").alias("weight"))
