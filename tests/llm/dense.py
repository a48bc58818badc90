"""Dense reference implementation of the sparse learner, used to validate the classifiers."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql.functions import xxhash64


def make_recording_learner(learner, recorded_examples):
    """Wrap a learner to record its ``(text, target)`` examples in training order."""

    def fit(examples_df, *args):
        pairs_df = examples_df.select("text", "target")
        recorded_examples.extend(pairs_df.orderBy(xxhash64("text", "target")).collect())
        return learner.fit(examples_df, *args)

    return SimpleNamespace(fit=fit)


def logits_to_probabilities(logits):
    """Apply softmax to each row of logits."""
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def add_intercept(features):
    """Append an intercept column of ones."""
    return np.column_stack([features, np.ones(len(features))])


def fit_ftrl(learner, features, targets):
    """Run FTRL-Proximal over one small shard; return a column of weights for each class."""

    def compute_weights():
        learning_rate = learner.alpha / (learner.beta + np.sqrt(n))
        thresholded = np.where(abs(z) > learner.l1, np.sign(z) * learner.l1 - z, 0)
        return thresholded / (1 / learning_rate + learner.l2)

    features, targets = add_intercept(features), np.array(targets)
    z, n, ever_nonzero = np.zeros((3, features.shape[1], targets.shape[1]))
    batch_starts = list(range(0, len(features), learner.batch_rows))
    for _ in range(learner.passes):
        for start in batch_starts * -(-learner.least_steps // len(batch_starts)):
            x, y = (
                rows[start : start + learner.batch_rows] for rows in (features, targets)
            )
            weights = compute_weights()
            gradient = x.T @ (
                logits_to_probabilities(x @ weights) * y.sum(axis=1, keepdims=True) - y
            )
            z += (
                gradient
                - (np.sqrt(n + gradient**2) - np.sqrt(n)) / learner.alpha * weights
            )
            n += gradient**2
        ever_nonzero[compute_weights() != 0] = 1
        z, n = z * ever_nonzero, n * ever_nonzero
    return compute_weights()
