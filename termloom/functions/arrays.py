"""Small array expressions shared by the other modules."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    transform,
)

ColumnOrName = Column | str


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression used inside an array lambda for every element, which makes the
    cost quadratic in document length.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def empty_if_null(array: ColumnOrName) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(array, F.array())


def length(array: ColumnOrName) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return coalesce(array_size(array), lit(0)).cast("long")


def join_with_spaces(array: ColumnOrName) -> Column:
    """Join an array's elements with single spaces; return ``""`` for a null array."""
    return concat_ws(" ", empty_if_null(array).cast("array<string>"))


def scatter(entries: Column, index_field: str, value_field: str) -> Column:
    """Convert sparse entries, sorted by ascending ``index_field``, to a zero-filled dense array."""

    def pad_with_zeros(entry: Column, i: Column) -> Column:
        gap = entry[index_field] - coalesce(
            get(entries, i - 1)[index_field] + 1, lit(0)
        )
        return concat(array_repeat(lit(0.0), gap), F.array(entry[value_field]))

    return empty_if_null(flatten(transform(entries, pad_with_zeros)))
