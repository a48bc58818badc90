"""Latent Dirichlet allocation, fitted by expectation-maximization.

This is the maximum a posteriori form (Asuncion et al., "On smoothing and inference for topic
models", 2009). Document mixtures are inferred within each task, so the topics are the only state
kept between passes.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termloom.functions.batches import matrix_to_lists
from termloom.learning.progress import ConvergenceMonitor
from termloom.learning.sparse import random_rows, safe_reciprocal
from termloom.learning.term_matrix import TermMatrix
from termloom.learning.vectors import Batch, SparseVectors, Sums

# Pseudo-counts for each topic in a document, and for each term in a topic.
TOPIC_SMOOTHING = 0.05
TERM_SMOOTHING = 0.05
# A mixture has converged when no topic proportion changes by more than this in one iteration.
MIXTURE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model, with one column of term probabilities per topic."""

    topics: TermMatrix

    def term_weights(self) -> DataFrame:
        """Return ``(topic_id, term_id, weight)`` rows; each topic's weights sum to 1."""
        return self.topics.cells().select(
            col("column").alias("topic_id"), "term_id", col("value").alias("weight")
        )

    def mixtures(self, counts: SparseVectors) -> DataFrame:
        """Replace each document's counts with its ``mixture``: topic proportions that sum to 1."""
        return counts.describe(
            self.topics,
            lambda batch: {"mixture": matrix_to_lists(_infer_mixtures(batch)[0])},
            "mixture array<double>",
        )


def fit_topics(
    counts: SparseVectors, n_topics: int = 20, tolerance: float = 0.001, seed: int = 0
) -> TopicModel:
    """Fit topics until the relative improvement in log-likelihood is at most ``tolerance``."""

    def normalize_topics(sums: TermMatrix) -> TermMatrix:
        totals = sums.total(
            lambda values: (values[:, :n_topics] + TERM_SMOOTHING).sum(axis=0)
        )
        return sums.map_rows(
            lambda values: (values[:, :n_topics] + TERM_SMOOTHING) / totals
        )

    def e_step(batch: Batch) -> Sums:
        if batch.model is None:
            batch = replace(
                batch, model=np.exp(random_rows(batch.rows.terms, n_topics, seed))
            )
        mixtures, likelihoods = _infer_mixtures(batch)
        ratios = replace(batch.rows, values=batch.rows.values / likelihoods)
        totals = np.zeros(n_topics)
        totals[0] = batch.rows.values @ np.log(likelihoods)
        return ratios.transposed().times(mixtures) * batch.model, totals

    topics = normalize_topics(counts.sum_by_term(None, e_step, n_topics)[0])
    previous = -np.inf
    monitor = ConvergenceMonitor("The topic model")
    while True:
        sums, (log_likelihood, *_) = counts.sum_by_term(topics, e_step, n_topics)
        topics = normalize_topics(sums)
        if log_likelihood - previous <= tolerance * abs(log_likelihood):
            return TopicModel(topics)
        monitor.note(-log_likelihood)
        previous = log_likelihood


def _infer_mixtures(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's MAP topic mixture and each cell's likelihood under that mixture."""
    n_topics = batch.model.shape[1]
    mixtures = np.empty((len(batch.rows), n_topics))
    likelihoods = np.empty(len(batch.rows.values))
    for rows, cells in batch.rows.rectangles(n_topics):
        topics = batch.model[batch.rows.columns[cells]]
        counts = batch.rows.values[cells][:, None]
        mixture = _iterate_mixtures(topics, counts)
        mixtures[rows] = mixture[:, 0]
        likelihoods[cells] = (mixture @ topics.swapaxes(1, 2))[:, 0]
    return mixtures, likelihoods


def _iterate_mixtures(topics: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Update the mixtures of equal-length documents until each converges independently."""
    mixtures = np.full((len(topics), 1, topics.shape[2]), 1 / topics.shape[2])
    active = np.arange(len(topics))
    while len(active):
        old = mixtures[active]
        new = (
            old * ((counts * safe_reciprocal(old @ topics.swapaxes(1, 2))) @ topics)
            + TOPIC_SMOOTHING
        )
        mixtures[active] = new = new / new.sum(axis=2, keepdims=True)
        unconverged = np.abs(new - old).max(axis=(1, 2)) > MIXTURE_TOLERANCE
        if not unconverged.all():
            active = active[unconverged]
            topics = topics[unconverged]
            counts = counts[unconverged]
    return mixtures
