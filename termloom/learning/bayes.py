"""Sparse multinomial naive Bayes that stores and reads only nonzero counts.

Each distinct pair of document and non-null category is one training example. A term unseen in a
category gets that category's smoothed default probability, so model size scales with the observed
term-category pairs rather than with terms times categories.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    collect_list,
    explode,
    inline,
    lit,
    struct,
)

from termloom.learning.classifiers import (
    PREDICTION_SCHEMA,
    SCORE_TIE_TOLERANCE,
    get_distinct_categories,
    build_label_matrix,
    filter_labelled,
    scores_to_predictions,
)
from termloom.learning.labels import Labels
from termloom.learning.sparse import SparseRows, argmax_with_tolerance, take_per_row
from termloom.learning.vectors import SparseVectors
from termloom.scaling.workspace import (
    MaterializedTable,
    run_concurrently,
    materialize,
    measure,
)

# Documents are scored in chunks of about this many scores and matching counts.
MAX_CHUNK_ELEMENTS = 1 << 20


class TermMatches(NamedTuple):
    """A chunk of documents, with one entry per (document, term, category) match in the model."""

    documents: pa.RecordBatch
    lengths: np.ndarray
    places: np.ndarray
    tf: np.ndarray
    counts: np.ndarray

    def summed(self, values: np.ndarray, n_categories: int) -> np.ndarray:
        """Sum per-entry values by document and category."""
        n_rows = len(self.documents)
        return np.bincount(self.places, values, n_rows * n_categories).reshape(
            n_rows, n_categories
        )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted multinomial naive Bayes model.

    ``counts`` has columns ``(category, term_id, count)``; ``masses`` holds the smoothed total term
    count of each category.
    """

    categories: Labels
    counts: DataFrame
    n_examples: np.ndarray
    masses: np.ndarray
    smoothing: float

    @classmethod
    def fit(cls, vectors: SparseVectors, smoothing: float = 1.0) -> "NaiveBayes":
        """Fit the model on term count vectors with a nullable ``categories`` array column.

        Terms from unlabelled documents count toward the vocabulary size used for smoothing.
        """
        examples = vectors.table.withColumn("category", explode("categories"))
        cells = inline(arrays_zip("term_ids", "weights")).alias("term_id", "count")
        counts = examples.select("category", cells).groupBy("category", "term_id")
        doc_length = aggregate("weights", lit(0.0), lambda total, count: total + count)
        category_stats = examples.groupBy("category").agg(
            F.count("*").alias("n"), F.sum(doc_length).alias("sum")
        )
        categories, counts, category_stats, n_terms = run_concurrently(
            vectors.spark,
            lambda: get_distinct_categories(vectors),
            lambda: materialize(counts.agg(F.sum("count").alias("count"))),
            lambda: materialize(category_stats),
            vectors.table.select(explode("term_ids")).distinct().count,
        )
        smoothed_totals = categories.figures(category_stats, "sum") + smoothing * max(
            n_terms, 1
        )
        return cls(
            categories,
            counts,
            categories.figures(category_stats, "n"),
            smoothed_totals,
            smoothing,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayes":
        """Load a saved model."""
        table = spark.read.parquet(f"{path}/categories")
        categories = Labels.of(table, "category")
        counts = spark.read.parquet(f"{path}/counts")
        category_stats = (
            categories.figures(table, name) for name in ("n_examples", "mass")
        )
        return cls(
            categories,
            counts,
            *category_stats,
            table.agg(F.max("smoothing")).first()[0] or 1.0,
        )

    def save(self, path: str) -> None:
        """Write the Parquet tables ``counts`` and ``categories``."""
        table = self.categories.table(n_examples=self.n_examples, mass=self.masses)
        table = table.withColumn("smoothing", lit(self.smoothing))
        run_concurrently(
            table.sparkSession,
            lambda: self.counts.write.parquet(f"{path}/counts"),
            lambda: table.write.parquet(f"{path}/categories"),
        )

    def predict(self, vectors: SparseVectors) -> DataFrame:
        """Replace each vector with its predicted ``category``, ``score`` and ``probability``.

        All three are null if the model had no training examples.
        """
        category_names = self.categories.values
        smoothing = self.smoothing
        log_priors = np.log(self.n_examples / self.n_examples.sum())
        unseen_probs = smoothing / self.masses

        def predict_batch(
            documents: pa.RecordBatch, model: pa.RecordBatch
        ) -> Iterator[dict]:
            for matches in _iter_term_matches(documents, model, len(category_names)):
                seen_scores = matches.summed(
                    matches.tf * np.log1p(matches.counts / smoothing),
                    len(category_names),
                )
                scores = (
                    log_priors + matches.lengths * np.log(unseen_probs) + seen_scores
                )
                passthrough = matches.documents.drop_columns(["term_ids", "weights"])
                yield {
                    **dict(zip(passthrough.column_names, passthrough)),
                    **scores_to_predictions(scores, category_names),
                }

        return vectors.apply_sparse(
            self._by_term(), predict_batch, vectors.schema_with(PREDICTION_SCHEMA)
        )

    def held_out(self, training: SparseVectors) -> DataFrame:
        """Return the leave-one-out ``category`` prediction for each labelled training document.

        ``agrees`` is true if the prediction is one of the document's labels. Subtracting a
        document's counts from the totals gives exactly the model fitted without it, so this takes
        one pass rather than one fit per document.
        """
        category_names = self.categories.values
        smoothing = self.smoothing
        n_examples = self.n_examples
        smoothed_totals = self.masses

        def predict_batch(
            documents: pa.RecordBatch, model: pa.RecordBatch
        ) -> Iterator[dict]:
            for matches in _iter_term_matches(documents, model, len(category_names)):
                labels = build_label_matrix(matches.documents, category_names)
                remaining_counts = (
                    matches.counts - labels.ravel()[matches.places] * matches.tf
                )
                scores = np.log(
                    n_examples - labels,
                    out=np.full(labels.shape, -np.inf),
                    where=n_examples > labels,
                )
                scores += matches.lengths * np.log(
                    smoothing / (smoothed_totals - labels * matches.lengths)
                )
                scores += matches.summed(
                    matches.tf * np.log1p(remaining_counts / smoothing),
                    len(category_names),
                )
                predicted = argmax_with_tolerance(scores, SCORE_TIE_TOLERANCE)
                no_other_examples = np.isinf(take_per_row(scores, predicted))
                yield {
                    "doc_id": matches.documents["doc_id"],
                    "category": category_names.take(
                        pa.array(predicted, mask=no_other_examples)
                    ),
                    "agrees": pa.array(
                        take_per_row(labels, predicted) > 0, mask=no_other_examples
                    ),
                }

        schema = "doc_id bigint, category string, agrees boolean"
        return filter_labelled(training).apply_sparse(
            self._by_term(), predict_batch, schema
        )

    def _by_term(self) -> MaterializedTable:
        entries = collect_list(struct("column", "count")).alias("entries")
        indexed_counts = self.counts.join(self.categories.numbered(), "category")
        return measure(indexed_counts.groupBy("term_id").agg(entries))


def _iter_term_matches(
    documents: pa.RecordBatch, model: pa.RecordBatch, n_categories: int
) -> Iterator[TermMatches]:
    """Join document cells to model entries on term id, yielding chunks of bounded size."""
    rows = SparseRows.of(documents)
    model_terms = model["term_id"].to_numpy()
    offsets = model["entries"].offsets.to_numpy() if len(model) else np.zeros(1, int)
    category_indices, counts = (
        field.to_numpy() for field in model["entries"].values.flatten()
    )
    starts, ends = (
        offsets[model_terms.searchsorted(rows.terms, side)]
        for side in ("left", "right")
    )
    starts, n_matches, row_indices = (
        starts[rows.columns],
        (ends - starts)[rows.columns],
        rows.row_of_cells(),
    )
    match_offsets = np.concatenate([[0], np.cumsum(n_matches, dtype=np.int64)])
    doc_lengths = np.bincount(row_indices, rows.values, len(rows))[:, None]
    chunk_ids = (
        match_offsets[rows.offsets[:-1]] + n_categories * np.arange(len(rows))
    ) // MAX_CHUNK_ELEMENTS
    for row_start, row_end in pairwise(
        [*np.unique(chunk_ids, return_index=True)[1].tolist(), len(rows)]
    ):
        cell_start = rows.offsets[row_start]
        cell_end = rows.offsets[row_end]
        cell_indices = np.repeat(
            np.arange(cell_start, cell_end), n_matches[cell_start:cell_end]
        )
        entry_indices = (
            starts[cell_indices]
            + np.arange(match_offsets[cell_start], match_offsets[cell_end])
            - match_offsets[cell_indices]
        )
        score_indices = (
            row_indices[cell_indices] - row_start
        ) * n_categories + category_indices[entry_indices]
        chunk = slice(row_start, row_end)
        yield TermMatches(
            documents[chunk],
            doc_lengths[chunk],
            score_indices,
            rows.values[cell_indices],
            counts[entry_indices],
        )
