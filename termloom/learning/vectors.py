"""Sparse document vectors, and the map and aggregation passes that models run over them."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
)

from termloom.learning.sparse import PACKED_SCHEMA, SparseRows, TermBlock
from termloom.learning.term_matrix import (
    ROW_SCHEMA,
    LargeTermMatrix,
    SmallTermMatrix,
    TermMatrix,
)
from termloom.operators.weighting import fit_transform_tfidf
from termloom.scaling.ranking import add_row_number
from termloom.scaling.workspace import (
    WORD_BYTES,
    MaterializedTable,
    limit_arrow_batch_size,
    get_broadcast_limit,
    materialize,
    materialize_as_table,
    materialize_bucketed,
)

# Documents per block, reduced proportionally once the model's width reaches USUAL_WIDTH.
DOCUMENTS_PER_BLOCK, USUAL_WIDTH = 4096, 256
# A batch is split in half until (documents + terms) * model width is within this limit.
MAX_BATCH_ELEMENTS = 1 << 23
# A task flushes its partial sums whenever they reach this size.
PARTIAL_SUM_BYTES = 128 * 1024 * 1024
# Above this size, merging partial sums on the cluster is faster than in a single process.
MAX_COLLECT_BYTES = 16 * 1024 * 1024
# Sentinel id for the totals row stored with the term sums; outside the 32-bit term id range.
TOTALS_ID = 2**32

Sums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Batch:
    """A batch of documents within a task, with only the model rows for their terms."""

    columns: pa.RecordBatch
    rows: SparseRows
    model: np.ndarray | None

    @classmethod
    def cut(
        cls, columns: pa.RecordBatch, width: int, *blocks: TermBlock
    ) -> Iterator["Batch"]:
        """Split an Arrow batch by size and attach model rows; ``blocks`` must not share terms."""
        rows = SparseRows.of(columns)
        if len(rows) > 1 and (len(rows) + len(rows.terms)) * width > MAX_BATCH_ELEMENTS:
            yield from cls.cut(columns[: len(rows) // 2], width, *blocks)
            yield from cls.cut(columns[len(rows) // 2 :], width, *blocks)
        else:
            model_rows = [block.rows_for(rows.terms) for block in blocks]
            yield cls(columns, rows, reduce(np.add, model_rows) if model_rows else None)

    def scores(self) -> np.ndarray:
        """Return the inner product of each document with each column of the model."""
        return self.rows.times(self.model)

    def weighted_sums(self, coefficients: np.ndarray) -> Sums:
        """Return a weighted sum of the documents per coefficient column, and the column totals."""
        return self.rows.transposed().times(coefficients), coefficients.sum(axis=0)

    def group_sums(self, labels: np.ndarray, width: int) -> Sums:
        """Sum and count the documents for each label below ``width``, skipping negative labels."""
        counts = np.bincount(labels[labels >= 0], minlength=width)
        return self.rows.sums_by_label(labels, width), counts.astype(float)

    def counts_only(self, totals: np.ndarray) -> Sums:
        """Return ``totals`` with all-zero per-term sums."""
        return np.zeros((len(self.rows.terms), len(totals))), totals


PartitionFunction = Callable[[Iterable[Batch]], Iterator[pa.RecordBatch]]
SparseBatchFunction = Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[Mapping]]


class SparseVectors:
    """A table of documents with aligned ``term_ids`` and ``weights`` arrays.

    A small model is broadcast in full. For a large model, only the rows of the most frequent terms
    are broadcast. The rest are joined to blocks of documents, so each block receives a row once
    and the join has no hot key. ``n_terms``, if given, is an upper bound on the vocabulary size.
    """

    def __init__(self, table: DataFrame, n_terms: int | None = None):
        self.table, self.n_terms = table, n_terms
        self.spark = table.sparkSession
        self._blocks = cache(self._cut_into_blocks)

    @classmethod
    def tfidf(cls, matrix: DataFrame) -> "SparseVectors":
        """Build TF-IDF vectors from a document-term matrix, preserving its other columns."""
        tfidf_model, weighted = fit_transform_tfidf(matrix)
        return cls(weighted.drop("tfs", "dfs"), tfidf_model.frequencies.size.n_rows)

    @classmethod
    def counts(cls, matrix: DataFrame, n_terms: int | None = None) -> "SparseVectors":
        """Build raw term count vectors from a document-term matrix."""
        arrays = {"term_ids": col("cells.term_id"), "weights": col("cells.tf")}
        table = matrix.withColumns(arrays).drop("cells")
        return cls(
            table.withColumn("weights", col("weights").cast("array<double>")), n_terms
        )

    def with_table(self, table: DataFrame) -> "SparseVectors":
        """Return vectors backed by another table with the same vocabulary."""
        return SparseVectors(table, self.n_terms)

    def stored(self) -> "SparseVectors":
        """Materialize the vectors for an algorithm that makes several passes."""
        return self.with_table(materialize(self.table))

    def nonzero(self) -> "SparseVectors":
        """Filter out zero vectors."""
        return self.with_table(self.table.filter(is_nonzero()))

    def apply(
        self, model: TermMatrix | None, func: Callable[[Batch], Mapping], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each batch to produce the output columns in ``schema``."""
        return self._run(
            model, lambda batches: (pa.record_batch(func(b)) for b in batches), schema
        )

    def describe(
        self, model: TermMatrix | None, func: Callable[[Batch], Mapping], schema: str
    ) -> DataFrame:
        """Replace each document's vector with the columns in ``schema``, keeping other columns."""
        passthrough_cols = self.table.drop("term_ids", "weights").columns

        def process_batch(batch: Batch) -> dict:
            return {
                **{name: batch.columns[name] for name in passthrough_cols},
                **func(batch),
            }

        return self.apply(model, process_batch, self.schema_with(schema))

    def schema_with(self, schema: str) -> str:
        """Return a DDL schema of the non-vector columns followed by those in ``schema``."""
        passthrough_dtypes = self.table.drop("term_ids", "weights").dtypes
        return ", ".join(
            [*(f"`{name}` {dtype}" for name, dtype in passthrough_dtypes), schema]
        )

    def apply_sparse(
        self, model: MaterializedTable, func: SparseBatchFunction, schema: str
    ) -> DataFrame:
        """Like ``apply``, but the model can be any table with one row per ``term_id``.

        ``func`` receives documents and model rows, sorted by term id, covering at least their terms.
        """

        def sort_by_term(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.sort_by("term_id")
            return pa.record_batch(
                [column.combine_chunks() for column in rows], rows.column_names
            )

        def process(
            batches: Iterable[pa.RecordBatch], model_rows: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(part)
                for batch in batches
                for part in func(batch, model_rows)
            )

        def process_block(block_docs: pa.Table, model_rows: pa.Table) -> pa.Table:
            batches = block_docs.drop_columns("block").to_batches()
            return pa.Table.from_batches(process(batches, sort_by_term(model_rows)))

        if model.fits:
            bc_model = self.spark.sparkContext.broadcast(
                sort_by_term(model.table.toArrow())
            )
            return self.table.mapInArrow(
                lambda batches: process(batches, bc_model.value), schema
            )
        documents, block_terms, _ = self._blocks_for(
            model.n_bytes // model.n_rows // WORD_BYTES
        )
        block_model_rows = block_terms.join(model.table.hint("merge"), "term_id")
        return apply_to_cogroups(
            documents, block_model_rows, "block", process_block, schema
        )

    def sum_by_term(
        self, model: TermMatrix | None, func: Callable[[Batch], Sums], width: int
    ) -> tuple[TermMatrix, np.ndarray]:
        """Sum ``func`` over all batches into a row of ``width`` values per term and a totals row.

        Each task pre-aggregates its own batches. Unless the combined partial sums are guaranteed
        to be small, they are then sharded by term, shuffled and merged on the executors.
        """
        limit = min(get_broadcast_limit(self.spark), PARTIAL_SUM_BYTES)
        n_bytes = (self._term_bound + 1) * (width + 1) * WORD_BYTES
        duplicate_bytes = max(self._n_partitions - 1, 0) * n_bytes
        needs_shuffle = duplicate_bytes > min(limit - n_bytes, MAX_COLLECT_BYTES)
        n_shards = (
            _choose_shard_count(n_bytes, self._n_partitions) if needs_shuffle else 1
        )

        def sum_partition(batches: Iterable[Batch]) -> Iterator[pa.RecordBatch]:
            acc = TermBlock.empty(width)
            for batch in batches:
                if acc.values.nbytes >= PARTIAL_SUM_BYTES:
                    yield acc.pack(n_shards)
                    acc = TermBlock.empty(width)
                terms = np.append(batch.rows.terms, TOTALS_ID)
                acc = acc.plus(TermBlock(terms, np.vstack(func(batch), dtype=float)))
            yield acc.pack(n_shards)

        def sum_shard(
            partial_sums: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield TermBlock.sum_of(TermBlock.unpack(partial_sums, width), width).pack()

        with ExitStack() as cleanup:
            sums = self._run(model, sum_partition, PACKED_SCHEMA, cleanup, width)
            if needs_shuffle:
                # The sums compress so well that Spark would otherwise use too few partitions.
                shards = sums.repartitionById(n_shards, "shard").groupBy("shard")
                sums = shards.applyInArrow(sum_shard, PACKED_SCHEMA)
            return (
                _collect_sums(sums, width) if n_bytes <= limit else _store(sums, width)
            )

    def _run(
        self,
        model: TermMatrix | None,
        func: PartitionFunction,
        schema: str,
        cleanup: ExitStack | None = None,
        output_width: int = 1,
    ) -> DataFrame:
        """Build the plan for one pass. A broadcast model is destroyed when ``cleanup`` closes."""
        limit_arrow_batch_size(self.spark)
        max_width = max(model.width if model else 0, output_width)
        if model is not None and not isinstance(model, SmallTermMatrix):
            return self._run_joined(model, func, schema, cleanup, max_width)
        bc_model = self._share([model.block] if model else [], cleanup)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _get_broadcast_blocks(bc_model)
            return func(
                part
                for batch in batches
                for part in Batch.cut(batch, max_width, *blocks)
            )

        return self.table.mapInArrow(process_partition, schema)

    def _run_joined(
        self,
        model: TermMatrix,
        func: PartitionFunction,
        schema: str,
        cleanup: ExitStack | None,
        max_width: int,
    ) -> DataFrame:
        """Broadcast the most frequent terms' rows, up to the broadcast limit, and join the rest."""
        width = model.width
        documents, block_terms, ranks = self._blocks_for(width)
        n_hot = get_broadcast_limit(self.spark) // ((width + 1) * WORD_BYTES)
        hot_terms = broadcast(ranks.filter(col("term_rank") < n_hot).select("term_id"))
        hot_rows = model.rows().join(hot_terms, "term_id", "left_semi")
        hot_blocks = [TermBlock.of(hot_rows.toArrow(), width)] if n_hot else []
        bc_model = self._share(hot_blocks, cleanup)

        def process_block(block_docs: pa.Table, rare_rows: pa.Table) -> pa.Table:
            blocks = [*_get_broadcast_blocks(bc_model), TermBlock.of(rare_rows, width)]
            batches = block_docs.combine_chunks().to_batches()
            parts = (
                part
                for batch in batches
                for part in Batch.cut(batch, max_width, *blocks)
            )
            return pa.Table.from_batches(func(parts))

        rare_terms = (
            block_terms.join(hot_terms, "term_id", "left_anti")
            if n_hot
            else block_terms
        )
        block_model_rows = rare_terms.join(model.rows().hint("merge"), "term_id")
        return apply_to_cogroups(
            documents, block_model_rows, "block", process_block, schema
        )

    def _share(self, blocks: list[TermBlock], cleanup: ExitStack | None) -> Broadcast:
        """Broadcast blocks as plain arrays, which executors can read without this package."""
        bc_model = self.spark.sparkContext.broadcast(
            [(b.terms, b.values) for b in blocks]
        )
        if cleanup:
            cleanup.callback(bc_model.destroy)
        return bc_model

    @cached_property
    def _term_bound(self) -> int:
        if self.n_terms is not None:
            return self.n_terms
        return self.table.select(explode("term_ids")).distinct().count()

    @cached_property
    def _n_partitions(self) -> int:
        return self.table.rdd.getNumPartitions()

    def _blocks_for(self, width: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self._blocks(
            max(DOCUMENTS_PER_BLOCK >> (width // USUAL_WIDTH).bit_length(), 1)
        )

    def _cut_into_blocks(
        self, block_size: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Split the documents into blocks, list each block's terms, and rank terms by block count.

        Documents are bucketed by block, so a pass shuffles only the model's rows. Block ids are
        checkpointed first because a retried task could otherwise assign different ones.
        """
        block_id = expr(f"monotonically_increasing_id() div {block_size}")
        with_block_ids = materialize(self.table.withColumn("block", block_id))
        n_buckets = max(with_block_ids.rdd.getNumPartitions(), 1)
        documents = materialize_bucketed(with_block_ids, "block", n_buckets)
        terms = documents.select("block", explode("term_ids").alias("term_id"))
        block_terms = materialize(terms.distinct())
        counts = block_terms.groupBy("term_id").count()
        return (
            documents,
            block_terms,
            add_row_number(counts, [desc("count"), "term_id"], "term_rank"),
        )


def hstack_sums(*sums: Sums) -> Sums:
    """Concatenate several sums column-wise so that a single pass can return them all."""
    term_sums, totals = zip(*sums)
    return np.hstack(term_sums), np.concatenate(totals)


def apply_to_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` per group; they may share lineage."""
    # Re-alias every column on the right to avoid ambiguous self-join references.
    renamed = right.toDF(
        *(f"right_{key}" if name == key else name for name in right.columns)
    )
    right_grouped = renamed.groupBy(f"right_{key}")
    return left.groupBy(key).cogroup(right_grouped).applyInArrow(func, schema)


def is_nonzero() -> Column:
    """Return a predicate that is true for documents with any non-zero weight."""
    return coalesce((array_max("weights") > 0) | (array_min("weights") < 0), lit(False))


def _get_broadcast_blocks(bc_model: Broadcast) -> list[TermBlock]:
    return [TermBlock(terms, values) for terms, values in bc_model.value]


def _choose_shard_count(n_bytes: int, n_tasks: int) -> int:
    """Choose enough shards to fit each shard's sum in one task and to parallelize the merge."""
    return math.ceil(max(n_bytes / MAX_COLLECT_BYTES, 2 * math.sqrt(n_tasks), 1))


def _collect_sums(packed: DataFrame, width: int) -> tuple[TermMatrix, np.ndarray]:
    """Collect and merge sums on the driver; they must fit within the broadcast limit."""
    partial_sums = TermBlock.unpack(packed.toArrow().to_batches(), width)
    summed = TermBlock.sum_of(partial_sums, width)
    n_terms = summed.terms.searchsorted(TOTALS_ID)
    term_sums = TermBlock(summed.terms[:n_terms], summed.values[:n_terms])
    return SmallTermMatrix(packed.sparkSession, term_sums), summed.values[n_terms:].sum(
        axis=0
    )


def _store(packed: DataFrame, width: int) -> tuple[TermMatrix, np.ndarray]:
    """Materialize sums as a distributed table, collecting only the totals."""

    def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.to_arrow() for block in TermBlock.unpack(batches, width))

    rows = materialize_as_table(packed.mapInArrow(unpack_rows, ROW_SCHEMA))
    is_totals = col("term_id") == TOTALS_ID
    totals = [row["values"] for row in rows.filter(is_totals).collect()]
    return LargeTermMatrix(rows.filter(~is_totals), width), sum(totals, np.zeros(width))
