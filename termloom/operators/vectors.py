"""Sort and deduplicate dense vectors, given as ``(vec_id, vec)``.

A null vector is treated as empty, -0.0 equals 0.0, and NaN equals itself and exceeds every number.
Unequal lengths usually indicate an upstream bug, so they raise ``ValueError`` unless allowed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from termloom.functions.arrays import empty_if_null
from termloom.scaling.ranking import add_row_number


def sort_vectors(vectors: DataFrame, allow_unequal_lengths: bool = False) -> DataFrame:
    """Add a zero-based ``sort_rank``: by length, then lexicographically, then by ``vec_id``."""
    order = ["n_elements", "vec", "vec_id"]
    return add_row_number(
        _prepare_for_comparison(vectors, allow_unequal_lengths), order, "sort_rank"
    )


def distinct_vectors(
    vectors: DataFrame, allow_unequal_lengths: bool = False
) -> DataFrame:
    """Return each distinct vector with its minimum ``vec_id`` and row count (``n_vectors``)."""
    return (
        _prepare_for_comparison(vectors, allow_unequal_lengths)
        .groupBy("vec", "n_elements")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("n_vectors"))
    )


def _prepare_for_comparison(
    vectors: DataFrame, allow_unequal_lengths: bool
) -> DataFrame:
    with_lengths = vectors.withColumn("vec", empty_if_null("vec")).withColumn(
        "n_elements", size("vec")
    )
    if not allow_unequal_lengths:
        min_length, max_length = with_lengths.agg(
            F.min("n_elements"), F.max("n_elements")
        ).first()
        if min_length != max_length:
            raise ValueError(
                f"Vectors have unequal lengths, from {min_length} to {max_length}"
            )
    return with_lengths
