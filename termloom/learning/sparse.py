"""NumPy matrix operations on a single batch of documents within a Spark task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.functions.batches import list_offsets, matrix_to_lists

# Dense operations run in chunks of about this many elements so that they fit in the CPU cache.
CACHE_BLOCK_ELEMENTS = 1 << 17
PACKED_SCHEMA = "shard int, terms binary, values binary"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format; ``columns`` index into the sorted, distinct ``terms``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, documents: pa.RecordBatch | pa.Table) -> "SparseRows":
        """Build a matrix from the ``term_ids`` and ``weights`` columns of a batch."""
        terms, columns = unique_with_inverse(
            pc.list_flatten(documents["term_ids"]).to_numpy()
        )
        values = pc.list_flatten(documents["weights"]).to_numpy()
        return cls(list_offsets(documents["term_ids"]), columns, values, terms)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of_cells(self) -> np.ndarray:
        """Return the row index of each stored cell."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def squared_lengths(self) -> np.ndarray:
        """Return each row's squared L2 norm."""
        return np.bincount(self.row_of_cells(), self.values**2, len(self))

    def rectangles(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row and cell indices for chunks of equal-length rows, for dense operations."""
        lengths = np.diff(self.offsets)
        order = np.argsort(lengths)
        unique_lengths, starts = np.unique(lengths[order], return_index=True)
        for length, group in zip(unique_lengths, np.split(order, starts[1:])):
            chunk_size = 1 + CACHE_BLOCK_ELEMENTS // (1 + length * width)
            for rows in np.split(group, range(chunk_size, len(group), chunk_size)):
                yield rows, self.offsets[rows, None] + np.arange(length)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per term."""
        product = np.zeros((len(self), dense.shape[1]))
        for rows, cells in self.rectangles(dense.shape[1]):
            gathered = dense.take(self.columns[cells], axis=0)
            product[rows] = (self.values[cells][:, None] @ gathered)[:, 0]
        return product

    def sums_by_label(self, labels: np.ndarray, width: int) -> np.ndarray:
        """Sum rows by label into one column per label, skipping negative labels."""
        bins = self.columns * (width + 1) + np.repeat(
            labels.clip(-1) + 1, np.diff(self.offsets)
        )
        sums = np.bincount(bins, self.values, len(self.terms) * (width + 1))
        return sums.reshape(-1, width + 1)[:, 1:]

    def transposed(self) -> "SparseRows":
        """Return the transpose, which has one row per term."""
        order = np.argsort(self.columns)
        offsets = np.searchsorted(self.columns[order], np.arange(len(self.terms) + 1))
        rows = self.row_of_cells()[order]
        return SparseRows(offsets, rows, self.values[order], np.arange(len(self)))


@dataclass(frozen=True)
class TermBlock:
    """Dense rows of ``values`` for sorted, distinct ``terms``; missing terms are treated as 0."""

    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, width: int) -> "TermBlock":
        """Build a block from ``(term_id, values)`` rows with distinct ids."""
        terms = rows["term_id"].to_numpy()
        values = pc.list_flatten(rows["values"]).to_numpy().reshape(len(terms), width)
        order = np.argsort(terms)
        return cls(terms[order], values[order])

    @classmethod
    def empty(cls, width: int) -> "TermBlock":
        """Return a block with no terms."""
        return cls(np.empty(0, np.int64), np.empty((0, width)))

    @classmethod
    def sum_of(cls, blocks: Iterable["TermBlock"], width: int) -> "TermBlock":
        """Sum blocks that may cover different terms, consuming one at a time to limit memory."""
        total = cls.empty(width)
        for block in blocks:
            total = total.plus(block)
        return total

    def plus(self, other: "TermBlock") -> "TermBlock":
        """Return the sum of two blocks."""
        if not len(self.terms):
            return other
        terms = union_terms([self, other])
        values = np.zeros((len(terms), self.values.shape[1]))
        values[terms.searchsorted(self.terms)] = self.values
        # Fancy indexing copies the selected rows, so add them in small chunks.
        indices = terms.searchsorted(other.terms)
        step = 1 + CACHE_BLOCK_ELEMENTS // (1 + values.shape[1])
        for start in range(0, len(indices), step):
            values[indices[start : start + step]] += other.values[start : start + step]
        return TermBlock(terms, values)

    def rows_for(self, terms: np.ndarray) -> np.ndarray:
        """Look up the rows for the given terms. The caller must not mutate the result."""
        if np.array_equal(self.terms, terms):
            return self.values
        if not len(self.terms):
            return np.zeros((len(terms), self.values.shape[1]))
        indices = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        rows = self.values.take(indices, axis=0)
        rows[self.terms[indices] != terms] = 0
        return rows

    def pack(self, n_shards: int = 1) -> pa.RecordBatch:
        """Shard by term id, serializing each shard to a binary row that Spark need not decode."""
        shard_ids = self.terms % n_shards
        order = np.argsort(shard_ids, kind="stable")
        shards = np.split(order, shard_ids[order].searchsorted(np.arange(1, n_shards)))
        return pa.record_batch(
            {
                "shard": np.arange(n_shards, dtype=np.int32),
                "terms": [
                    self.terms[rows].astype(np.int64).tobytes() for rows in shards
                ],
                "values": [self.values.take(rows, axis=0).tobytes() for rows in shards],
            }
        )

    @classmethod
    def unpack(
        cls, batches: Iterable[pa.RecordBatch], width: int
    ) -> Iterator["TermBlock"]:
        """Deserialize the shards produced by ``pack``."""
        for batch in batches:
            for terms, values in zip(batch["terms"], batch["values"]):
                ids = np.frombuffer(terms.as_buffer(), np.int64)
                yield cls(
                    ids, np.frombuffer(values.as_buffer()).reshape(len(ids), width)
                )

    def to_arrow(self) -> pa.RecordBatch:
        """Return the block as ``(term_id, values)`` rows."""
        ids = pa.array(self.terms, pa.int64())
        return pa.record_batch({"term_id": ids, "values": matrix_to_lists(self.values)})


def union_terms(blocks: Sequence[TermBlock]) -> np.ndarray:
    """Return the sorted union of the blocks' terms."""
    if all(np.array_equal(block.terms, blocks[0].terms) for block in blocks[1:]):
        return blocks[0].terms
    return unique_with_inverse(np.concatenate([block.terms for block in blocks]))[0]


def unique_with_inverse(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the inverse indices, deduplicating before sorting."""
    encoded = pa.array(ids).dictionary_encode()
    unique_ids, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_ids, inverse[encoded.indices.to_numpy()]


def random_rows(terms: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Hash each term id to uniform values with mean 0 and variance 1, identical across tasks."""
    state = (terms.astype(np.uint64)[:, None] << 32) + np.arange(width, dtype=np.uint64)
    # The increment, shifts and multipliers of the SplitMix64 generator.
    state += (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state ^ (state >> 31)) / 2.0**63 - 1) * np.sqrt(3)


def argmax_with_tolerance(scores: np.ndarray, tolerance: float) -> np.ndarray:
    """Return, per row, the first column index within ``tolerance`` of the maximum score."""
    return (scores >= scores.max(axis=1, keepdims=True) - tolerance).argmax(axis=1)


def take_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix[i, columns[i]]`` for each row ``i``."""
    return matrix[np.arange(len(matrix)), columns]


def one_hot(labels: np.ndarray, width: int) -> np.ndarray:
    """One-hot encode the labels; a negative label produces a row of zeros."""
    return (labels[:, None] == np.arange(width)).astype(float)


def safe_reciprocal(values: np.ndarray) -> np.ndarray:
    """Return ``1 / values``, or 0 where a value is 0."""
    return np.divide(1.0, values, out=np.zeros(np.shape(values)), where=values != 0)
