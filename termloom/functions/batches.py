"""Helpers for the Arrow list columns passed to vectorized UDFs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the final end offset."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_lists(offsets: np.ndarray, elements: pa.Array | np.ndarray) -> pa.Array:
    """Split ``elements`` into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a dense matrix to a list."""
    return to_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def map_elements(lists: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to the elements of all lists in one call; null lists become empty."""
    return to_lists(list_offsets(lists), func(pc.list_flatten(lists)))


def drop_null_elements(lists: pa.Array) -> pa.Array:
    """Remove the null elements of every list."""
    elements = pc.list_flatten(lists)
    is_valid = elements.is_valid().to_numpy(zero_copy_only=False)
    n_valid_before = np.concatenate([[0], np.cumsum(is_valid)])
    return to_lists(n_valid_before[list_offsets(lists)], elements.drop_null())


def indices_where(lists: pa.Array, mask: np.ndarray) -> pa.Array:
    """Return the per-list indices of the flattened elements selected by ``mask``."""
    offsets = list_offsets(lists)
    flat_indices = np.flatnonzero(mask)
    new_offsets = flat_indices.searchsorted(offsets)
    return to_lists(
        new_offsets,
        (flat_indices - np.repeat(offsets[:-1], np.diff(new_offsets))).astype(np.int32),
    )


def replace_elements(lists: pa.Array, updates: pa.Array) -> pa.Array:
    """Replace elements in each list using the corresponding list of ``(index, value)`` structs."""
    offsets, (indices, values) = list_offsets(lists), pc.list_flatten(updates).flatten()
    target_indices = (
        np.repeat(offsets[:-1], np.diff(list_offsets(updates))) + indices.to_numpy()
    )
    source_indices = np.arange(offsets[-1])
    source_indices[target_indices] = offsets[-1] + np.arange(len(target_indices))
    return to_lists(
        offsets, pa.concat_arrays([pc.list_flatten(lists), values]).take(source_indices)
    )
