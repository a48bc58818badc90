"""Deterministic column expressions for identifying, splitting and sampling documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

N_FOLDS = 5
MANTISSA_BITS = 53


def text_or_empty() -> Column:
    """Return column ``text``, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return column ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return a 16-byte content hash of column ``text``.

    This is the join key for per-text results, since ids may be null or duplicated.
    """
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def pack_row(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into struct ``row`` and add ``columns``, avoiding name collisions."""
    extra_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(struct("*").alias("row"), *extra_cols)


def assign_fold() -> Column:
    """Assign each document to one of five folds by its id string's CRC-32; null ids get fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % N_FOLDS


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*columns), 64 - MANTISSA_BITS) / 2.0**MANTISSA_BITS
    )


def long_array(values: Iterable[int]) -> Column:
    """Return an array literal of longs, built in a single call regardless of its length."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})")
