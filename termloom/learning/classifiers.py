"""Logistic regression for predicting a document's category from its terms.

Each distinct pair of document and non-null category is one training example.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from termloom.learning.descent import Point, minimize
from termloom.learning.labels import Labels
from termloom.learning.sparse import argmax_with_tolerance, take_per_row
from termloom.learning.term_matrix import TermMatrix
from termloom.learning.vectors import Batch, SparseVectors, Sums, hstack_sums
from termloom.scaling.workspace import run_concurrently

# Scores within this tolerance of the maximum are ties, broken by ascending category name.
SCORE_TIE_TOLERANCE = 1e-9
PREDICTION_SCHEMA = "category string, score double, probability double"


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier with one weight column and one intercept per category."""

    categories: Labels
    weights: TermMatrix
    intercepts: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a saved model from ``path``."""
        intercepts_df = spark.read.parquet(f"{path}/intercepts")
        categories = Labels.of(intercepts_df, "category")
        weights = categories.to_matrix(spark.read.parquet(f"{path}/weights"))
        return cls(categories, weights, categories.figures(intercepts_df, "intercept"))

    def save(self, path: str) -> None:
        """Write the Parquet tables ``weights`` and ``intercepts`` under ``path``."""
        weights_df = self.categories.to_cells(self.weights)
        intercepts_df = self.categories.table(intercept=self.intercepts).coalesce(1)
        run_concurrently(
            weights_df.sparkSession,
            lambda: weights_df.write.parquet(f"{path}/weights"),
            lambda: intercepts_df.write.parquet(f"{path}/intercepts"),
        )

    def predict(self, vectors: SparseVectors) -> DataFrame:
        """Replace each vector with its predicted ``category``, ``score`` and ``probability``.

        All three are null if the model had no training examples.
        """
        names = self.categories.values
        intercepts = self.intercepts
        return vectors.describe(
            self.weights,
            lambda b: scores_to_predictions(b.scores() + intercepts, names),
            PREDICTION_SCHEMA,
        )


def scores_to_predictions(scores: np.ndarray, category_names: pa.Array) -> dict:
    """Convert a document-by-category score matrix to the columns of ``PREDICTION_SCHEMA``."""
    if not len(category_names):
        nulls = pa.nulls(len(scores), pa.float64())
        return {
            "category": nulls.cast(pa.string()),
            "score": nulls,
            "probability": nulls,
        }
    labels = argmax_with_tolerance(scores, SCORE_TIE_TOLERANCE)
    return {
        "category": category_names.take(labels),
        "score": take_per_row(scores, labels),
        "probability": np.exp(take_per_row(_log_softmax(scores), labels)),
    }


def fit_logistic(
    vectors: SparseVectors, penalty: float = 0.0005, tolerance: float = 0.01
) -> LinearModel:
    """Fit multinomial logistic regression to vectors with a nullable ``categories`` array.

    Minimizes the mean negative log-likelihood plus ``penalty`` times the squared L2 norm of the
    weights. Regularization bounds the distance to the optimum, and the optimizer stops once that
    bound is within ``tolerance``.
    """
    labelled = filter_labelled(vectors)
    categories = get_distinct_categories(labelled)
    if len(categories) < 2:
        return _create_zero_model(categories)
    loss = _LogisticLoss(labelled, categories, penalty)
    initial = Point(
        TermMatrix.zeros(vectors.spark, len(categories)), np.zeros(len(categories))
    )
    initial_step_size = 1 / (8 * penalty)
    gradient_tolerance = 2 * penalty * tolerance
    return loss.model(
        minimize(loss.with_slope, initial, initial_step_size, gradient_tolerance)
    )


class _LogisticLoss:
    """L2-regularized logistic loss, reparameterized for faster convergence.

    Document vectors are mean-centered to decouple the intercepts from the weights. Intercepts are
    offsets from the log priors, scaled so the loss has similar curvature in intercepts and weights.
    """

    def __init__(self, labelled: SparseVectors, categories: Labels, penalty: float):
        self.labelled = labelled
        self.categories = categories
        self.penalty = penalty
        sums, counts = _sum_by_category(labelled, categories)
        self.n_examples = n_examples = counts.sum()
        self.mean = sums.map_rows(
            lambda values: values.sum(axis=1, keepdims=True) / n_examples
        )
        self.priors = counts / n_examples
        self.units = np.sqrt(4 * penalty / self.priors)

    def model(self, point: Point) -> LinearModel:
        centered_intercepts = np.log(self.priors) + self.units * point.extras
        intercepts = centered_intercepts - self.mean.inner_products(point.matrix)[0]
        return LinearModel(self.categories, point.matrix, intercepts)

    def with_slope(self, point: Point) -> tuple[float, Point]:
        names = self.categories.values
        k = len(self.units)
        intercepts = self.model(point).intercepts
        n_examples = self.n_examples
        penalty = self.penalty

        def aggregate_batch(batch: Batch) -> Sums:
            targets = build_label_matrix(batch.columns, names) / n_examples
            log_probs = _log_softmax(batch.scores() + intercepts)
            residuals = targets.sum(axis=1, keepdims=True) * np.exp(log_probs) - targets
            loss = np.array([-(targets * log_probs).sum()])
            return hstack_sums(batch.weighted_sums(residuals), batch.counts_only(loss))

        sums, totals = self.labelled.sum_by_term(point.matrix, aggregate_batch, k + 1)

        def compute_gradient(rows: np.ndarray) -> np.ndarray:
            mean, weights, residual_sums, _ = np.hsplit(rows, [1, 1 + k, 1 + 2 * k])
            return 2 * penalty * weights + residual_sums - mean * totals[:k]

        weight_grad = TermMatrix.joined(self.mean, point.matrix, sums).map_rows(
            compute_gradient
        )
        objective = totals[k] + penalty * point.matrix.squared_lengths().sum()
        return objective, Point(weight_grad, self.units * totals[:k])


def filter_labelled(vectors: SparseVectors) -> SparseVectors:
    """Return the documents with non-null ``categories``."""
    return vectors.with_table(vectors.table.filter(col("categories").isNotNull()))


def get_distinct_categories(vectors: SparseVectors) -> Labels:
    """Return the distinct categories across all documents."""
    return Labels.of(
        vectors.table.select(explode("categories").alias("category")), "category"
    )


def _sum_by_category(
    vectors: SparseVectors, categories: Labels
) -> tuple[TermMatrix, np.ndarray]:
    """Return the vector sum and example count for each category."""
    names = categories.values
    return vectors.sum_by_term(
        None,
        lambda batch: batch.weighted_sums(build_label_matrix(batch.columns, names)),
        len(names),
    )


def _create_zero_model(categories: Labels) -> LinearModel:
    k = len(categories)
    return LinearModel(categories, TermMatrix.zeros(categories.spark, k), np.zeros(k))


def build_label_matrix(
    documents: pa.RecordBatch, category_names: pa.Array
) -> np.ndarray:
    """Return a multi-hot label matrix with one row per document and one column per category."""
    label_lists = documents["categories"]
    label_matrix = np.zeros((len(label_lists), len(category_names)))
    columns = pc.index_in(pc.list_flatten(label_lists), value_set=category_names)
    label_matrix[pc.list_parent_indices(label_lists).to_numpy(), columns.to_numpy()] = 1
    return label_matrix


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
