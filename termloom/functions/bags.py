"""Row-wise conversions between two bag-of-words representations, requiring no shuffle.

``pairs`` is the storage format: a flat list of alternating term ids and counts. ``cells`` is the
processing format: a list of ``(term_id, tf)`` structs with distinct, ascending ids.

Spark cannot group the elements of an array, and emulating that with interpreted array lambdas is
several times slower than NumPy on an Arrow batch. Conversions that aggregate or reindex therefore
use vectorized UDFs, and the rest run in the JVM.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    arrow_udf,
    concat,
    lit,
    shiftright,
    size,
    struct,
    transform,
)

from termloom.functions.arrays import ColumnOrName, let, empty_if_null
from termloom.functions.batches import (
    list_offsets,
    map_elements,
    to_lists,
    drop_null_elements,
)

CELLS_TYPE = "array<struct<term_id: int, tf: bigint>>"
MAX_STORED_COUNT = 2**31 - 1


def count_ids(term_ids: ColumnOrName) -> Column:
    """Count each term id and return pairs sorted by id. A null array is treated as empty."""

    @arrow_udf("array<int>")
    def count_ids_udf(lists: pa.Array) -> pa.Array:
        lists = drop_null_elements(lists)
        keys = _pack_sort_keys(
            np.diff(list_offsets(lists)), pc.list_flatten(lists).to_numpy()
        )
        keys, counts = np.unique(keys, return_counts=True)
        offsets, ids = _unpack_sort_keys(keys, len(lists))
        return to_lists(
            2 * offsets, np.column_stack([ids, counts.astype(np.int32)]).ravel()
        )

    return count_ids_udf(term_ids)


def remove_and_reindex_ids(term_ids: ColumnOrName, removed: Sequence[int]) -> Column:
    """Remove a small set of ids from an array and shift higher ids down to close the gaps."""
    removed_ids = np.unique(np.array(removed, np.int32))

    def reindex(elements: pa.Array) -> pa.Array:
        ids = elements.to_numpy()
        return pa.array(
            ids - removed_ids.searchsorted(ids).astype(np.int32),
            mask=np.isin(ids, removed_ids),
        )

    @arrow_udf("array<int>")
    def remove_and_reindex_udf(lists: pa.Array) -> pa.Array:
        return drop_null_elements(map_elements(lists, reindex))

    return remove_and_reindex_udf(term_ids)


def to_cells(pairs: ColumnOrName) -> Column:
    """Convert pairs in any order to cells.

    An unpaired trailing element is ignored, and counts for duplicate ids are summed.
    """

    @arrow_udf(CELLS_TYPE)
    def to_cells_udf(lists: pa.Array) -> pa.Array:
        offsets = list_offsets(lists)
        n_pairs, is_odd = np.divmod(np.diff(offsets), 2)
        flat_pairs = np.delete(
            pc.list_flatten(lists).to_numpy(), offsets[1:][is_odd == 1] - 1
        )
        return _aggregate_cells(n_pairs, flat_pairs[::2], flat_pairs[1::2])

    return to_cells_udf(pairs)


def zip_cells(term_ids: ColumnOrName, tfs: ColumnOrName) -> Column:
    """Zip parallel id and count arrays into cells, skipping null ids and summing counts per id."""

    @arrow_udf(CELLS_TYPE)
    def zip_cells_udf(id_lists: pa.Array, count_lists: pa.Array) -> pa.Array:
        non_null_ids = drop_null_elements(id_lists)
        counts = pc.list_flatten(count_lists).filter(
            pc.list_flatten(id_lists).is_valid()
        )
        sizes = np.diff(list_offsets(non_null_ids))
        return _aggregate_cells(
            sizes, pc.list_flatten(non_null_ids).to_numpy(), counts.to_numpy()
        )

    return zip_cells_udf(term_ids, tfs)


def parse_pairs(pairs: ColumnOrName) -> Column:
    """Parse pairs as ``(term_id, tf)`` structs in stored order, ignoring an unpaired last element."""

    def to_structs(flat_pairs: Column) -> Column:
        return transform(
            array_repeat(lit(0), shiftright(size(flat_pairs), 1)),
            lambda _, i: cell(flat_pairs[2 * i], flat_pairs[2 * i + 1]),
        )

    return let(empty_if_null(pairs), to_structs)


def to_pairs(cells: ColumnOrName) -> Column:
    """Convert cells to pairs. A count that overflows int32 is split across pairs, summed on read."""

    @arrow_udf("array<int>")
    def to_pairs_udf(lists: pa.Array) -> pa.Array:
        ids, tfs = (field.to_numpy() for field in pc.list_flatten(lists).flatten())
        n_pairs = np.abs(tfs) // MAX_STORED_COUNT + 1
        ends = np.cumsum(n_pairs)
        counts = np.repeat(np.sign(tfs) * MAX_STORED_COUNT, n_pairs)
        counts[ends - 1] = np.fmod(tfs, MAX_STORED_COUNT)
        pairs = np.column_stack([np.repeat(ids, n_pairs), counts.astype(np.int32)])
        return to_lists(2 * np.append(0, ends)[list_offsets(lists)], pairs.ravel())

    return to_pairs_udf(cells)


def cell(term_id: Column, tf: Column) -> Column:
    """Build a ``(term_id, tf)`` struct."""
    return struct(term_id.alias("term_id"), tf.cast("long").alias("tf"))


def filter_positive_cells(cells: ColumnOrName) -> Column:
    """Keep the cells with a positive count."""
    return F.filter(cells, lambda entry: entry["tf"] > 0)


def total_count(cells: ColumnOrName) -> Column:
    """Sum the counts of all cells."""
    return aggregate(
        cells, lit(0).cast("long"), lambda total, entry: total + entry["tf"]
    )


def format_cells(cells: ColumnOrName, separator: str = ":") -> Column:
    """Format cells as text, such as ``0:3 7:1``."""
    formatted = transform(
        cells, lambda entry: concat(entry["term_id"], lit(separator), entry["tf"])
    )
    return array_join(formatted, " ")


def _aggregate_cells(
    sizes: np.ndarray, ids: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Sum flattened counts by row and id into cells. ``sizes`` is the number of entries per row."""
    keys = _pack_sort_keys(sizes, ids)
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    offsets, distinct_ids = _unpack_sort_keys(keys[order[group_starts]], len(sizes))
    sums = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    return to_lists(
        offsets, pa.StructArray.from_arrays([distinct_ids, sums], ["term_id", "tf"])
    )


def _pack_sort_keys(sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Pack row index (high bits) and id into a non-negative key, so one sort orders the batch."""
    return (np.repeat(np.arange(len(sizes)), sizes) << 32) + ids + 2**31


def _unpack_sort_keys(keys: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack sorted keys into row offsets and term ids."""
    rows, shifted_ids = np.divmod(keys, 2**32)
    return rows.searchsorted(np.arange(n_rows + 1)), (shifted_ids - 2**31).astype(
        np.int32
    )
