"""A generative label model of noisy voters, conditioned on a mostly unobserved true label.

A conditionally independent model would double-count correlated voters. Here each voter depends on
the label and on one other voter. These dependencies form the tree with maximum conditional mutual
information given the label (Chow and Liu, 1968; Friedman et al., 1997). Expectation maximization
fits the tree and the firing rates jointly, as in data programming (Ratner et al., 2016), using
known labels where available.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from termloom.llm.tallies import sum_partition_arrays
from termloom.llm.words import Batches
from termloom.scaling.workspace import materialize_as_table

# Pseudo-count, in documents, that smooths a conditional rate toward the voter's marginal rate.
PRIOR_DOCUMENTS = 1.0
# EM initialization: the confidence in each vote, and the weight of an unlabelled document.
FIRST_TRUST, FIRST_WEIGHT = 0.7, 0.01
TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """``together[y, i, j]`` counts documents with label ``y`` where voters ``i`` and ``j`` fire.

    The last row and column belong to a dummy voter that always fires.
    """

    together: np.ndarray

    @classmethod
    def fit(cls, votes: DataFrame, n_voters: int) -> "LabelModel":
        """Fit on all rows, using ``fired`` (a boolean per voter) and ``label`` (0 to 1 or null)."""
        pattern_counts = materialize_as_table(votes.groupBy("fired", "label").count())

        def initial_log_joint(fired: np.ndarray) -> np.ndarray:
            clean_prob = 0.99 * (1 - FIRST_TRUST) ** fired.sum(axis=1)
            return np.log([clean_prob, 1 - clean_prob])

        has_both_classes = (
            pattern_counts.filter(col("label").isin(0, 1))
            .select("label")
            .distinct()
            .count()
            == 2
        )
        model = cls(
            _expectation_step(
                pattern_counts,
                n_voters,
                initial_log_joint,
                FIRST_WEIGHT if has_both_classes else 1,
            )[0]
        )
        prev_log_likelihood = -np.inf
        while True:
            cooccurrences, log_likelihood = _expectation_step(
                pattern_counts, n_voters, model.log_joint
            )
            model = cls(cooccurrences)
            if (
                log_likelihood - prev_log_likelihood
                <= TOLERANCE * cooccurrences[:, -1, -1].sum()
            ):
                return model
            prev_log_likelihood = log_likelihood

    @property
    def precision(self) -> np.ndarray:
        """The smoothed precision of each voter."""
        false_positives, true_positives = self.together[:, -1, :-1]
        return (true_positives + 0.5) / (false_positives + true_positives + 1)

    @property
    def accuracy(self) -> np.ndarray:
        """The smoothed accuracy of each voter, where not firing counts as a vote for clean."""
        (*false_positives, n_clean), (*true_positives, n_toxic) = self.together[:, -1]
        return (np.array(true_positives) + n_clean - false_positives + 0.5) / (
            n_clean + n_toxic + 1
        )

    @property
    def correlation(self) -> np.ndarray:
        """The pairwise correlation between voters, conditioned on the label."""
        class_counts = self.together[:, -1:, -1:]
        fire_counts = self.together[:, :-1, -1:]
        expected = fire_counts * fire_counts.mT / np.maximum(class_counts, 1e-12)
        covariance = (self.together[:, :-1, :-1] - expected).sum(axis=0)
        std = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
        return covariance / np.outer(std, std)

    @property
    def parents(self) -> np.ndarray:
        """Each voter's parent, found by Prim's algorithm. The root's parent is the dummy voter."""
        contingency = self._cells() + 1e-12
        class_counts = contingency.sum(axis=(0, 1), keepdims=True)
        ratio = (
            contingency
            * class_counts
            / (
                contingency.sum(axis=0, keepdims=True)
                * contingency.sum(axis=1, keepdims=True)
            )
        )
        mutual_info = (contingency * np.log(ratio)).sum(axis=(0, 1, 2))[:-1, :-1]
        parents = np.full(len(mutual_info), -1)
        in_tree = np.zeros(len(mutual_info), bool)
        in_tree[self.accuracy.argmax()] = True
        while not in_tree.all():
            edge_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
            parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
            parents[child], in_tree[child] = parent, True
        return parents

    def log_joint(self, fired: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each row of votes and each label."""
        parents = self.parents
        voters = np.arange(fired.shape[1])
        n_not_fired, n_fired = self._cells()[..., voters, parents]
        class_counts = self.together[:, -1, -1:]
        fire_counts = self.together[:, -1, :-1]
        # The prior assumes that a voter fires more often on toxic texts than on clean ones.
        marginal_rates = (fire_counts + PRIOR_DOCUMENTS * np.array([[0.1], [0.5]])) / (
            class_counts + PRIOR_DOCUMENTS
        )
        rates = (n_fired + PRIOR_DOCUMENTS * marginal_rates) / (
            n_not_fired + n_fired + PRIOR_DOCUMENTS
        )
        parent_fired = np.column_stack([fired, np.ones(len(fired), bool)])[:, parents]
        fire_probs = np.where(parent_fired, rates[1][:, None], rates[0][:, None])
        prior = (class_counts + np.array([[0.9], [0.1]])) / (class_counts.sum() + 1)
        return np.log(prior) + np.log(
            np.where(fired, fire_probs, 1 - fire_probs) + 1e-300
        ).sum(axis=2)

    def posterior(self, fired: Column) -> Column:
        """Return the probability of label 1, given an array of votes."""

        @arrow_udf("double")
        def compute_posterior(vote_lists: pa.Array) -> pa.Array:
            log_probs = self.log_joint(_lists_to_matrix(vote_lists))
            return pa.array(np.exp(log_probs[1] - np.logaddexp(*log_probs)))

        return compute_posterior(fired)

    def _cells(self) -> np.ndarray:
        """Return pairwise contingency tables, indexed by ``[i fires, j fires, label, i, j]``."""
        n_both = self.together
        class_counts = self.together[:, -1:, -1:]
        n_i, n_j = n_both[:, :, -1:], n_both[:, -1:, :]
        contingency = [
            [class_counts - n_i - n_j + n_both, n_j - n_both],
            [n_i - n_both, n_both],
        ]
        return np.maximum(contingency, 0)


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _expectation_step(
    pattern_counts: DataFrame,
    n_voters: int,
    log_joint: Callable,
    unlabelled_weight: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Return the expected counts for ``LabelModel.together`` and the log likelihood."""

    def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            fired = _lists_to_matrix(batch["fired"])
            counts = batch["count"].to_numpy()
            labels = batch["label"].to_numpy(zero_copy_only=False)
            log_probs = log_joint(fired)
            is_unlabelled = np.isnan(labels)
            log_evidence = np.logaddexp(*log_probs)
            weighted_posterior = unlabelled_weight * np.exp(log_probs - log_evidence)
            responsibilities = np.where(
                is_unlabelled, weighted_posterior, [1 - labels, labels]
            )
            log_likelihood = counts @ np.where(
                is_unlabelled, log_evidence, (responsibilities * log_probs).sum(axis=0)
            )
            votes = np.column_stack([fired, np.ones(len(fired))])
            yield np.append(
                (votes.T * (counts * responsibilities)[:, None]) @ votes, log_likelihood
            )

    totals = sum_partition_arrays(
        pattern_counts, compute_partial_sums, 2 * (n_voters + 1) ** 2 + 1
    )
    return totals[:-1].reshape(2, n_voters + 1, n_voters + 1), totals[-1]
