"""Log-likelihood gains from moving words between the classes of a class bigram model."""

from typing import NamedTuple

import numpy as np

# Minimum gain in nats required to move a word. Set above floating-point rounding error.
MIN_GAIN = 1e-3
# Number of matrix cells per chunk when computing exact gains.
CHUNK_CELLS = 1 << 13


class Profiles(NamedTuple):
    """Each word's class, self-bigram count (``own``), and counts of other neighbors by class."""

    classes: np.ndarray
    before: np.ndarray
    after: np.ndarray
    own: np.ndarray

    def take(self, indices: np.ndarray) -> "Profiles":
        """Return the profiles at the given indices."""
        return Profiles(*(field[indices] for field in self))


def class_log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the log-likelihood from class bigram counts."""
    return _xlogx_delta(0, counts).sum() - 2 * _xlogx_delta(0, counts.sum(axis=1)).sum()


def compute_insertion_gains(
    counts: np.ndarray, profiles: Profiles, targets: np.ndarray
) -> np.ndarray:
    """Return the ``class_log_likelihood`` gain from inserting each word into its target class.

    Gains are measured after removing the word from its current class.
    """
    sources, before, after, self_counts = profiles
    word_idx = np.arange(len(targets))
    is_same_class = sources == targets
    from_target = before[word_idx, targets]
    to_target = after[word_idx, targets]
    rows = counts[targets] - is_same_class[:, None] * after
    columns = counts.T[targets] - is_same_class[:, None] * before
    rows[word_idx, sources] -= from_target + is_same_class * self_counts
    columns[word_idx, sources] -= to_target + is_same_class * self_counts
    gains = _xlogx_delta(rows, after).sum(axis=1) + _xlogx_delta(columns, before).sum(
        axis=1
    )
    diag = rows[word_idx, targets]
    n_tokens = after.sum(axis=1) + self_counts
    gains += (
        _xlogx_delta(diag, from_target + to_target + self_counts)
        - _xlogx_delta(diag, from_target)
        - _xlogx_delta(diag, to_target)
    )
    return gains - 2 * _xlogx_delta(
        counts.sum(axis=1)[targets] - is_same_class * n_tokens, n_tokens
    )


def find_best_moves(counts: np.ndarray, profiles: Profiles) -> tuple[np.ndarray, ...]:
    """Return the words with an improving move, their best target classes, and the gains.

    Moves are evaluated independently, and class 0 is never a target. An exact gain is computed only
    if its cheap upper bound beats the best gain found so far.
    """
    lower_bounds, upper_bounds = _compute_gain_bounds(counts, profiles)
    candidates = np.flatnonzero(upper_bounds.max(axis=1) > lower_bounds)
    profiles, upper_bounds, word_idx = (
        profiles.take(candidates),
        upper_bounds[candidates],
        np.arange(len(candidates)),
    )
    exact_gains = np.full(upper_bounds.shape, -np.inf)
    chunk_size = CHUNK_CELLS // len(counts) + 1

    def evaluate_moves(rows: np.ndarray, targets: np.ndarray) -> None:
        for start in range(0, len(rows), chunk_size):
            chunk_rows = rows[start : start + chunk_size]
            chunk_targets = targets[start : start + chunk_size]
            exact_gains[chunk_rows, chunk_targets] = compute_insertion_gains(
                counts, profiles.take(chunk_rows), chunk_targets
            )
        upper_bounds[rows, targets] = -np.inf

    evaluate_moves(word_idx, profiles.classes)
    baseline = exact_gains[word_idx, profiles.classes]
    top_targets = upper_bounds.argmax(axis=1)
    exact_gains[word_idx, profiles.classes] += MIN_GAIN
    unpruned = np.flatnonzero(upper_bounds[word_idx, top_targets] > baseline)
    evaluate_moves(unpruned, top_targets[unpruned])
    evaluate_moves(*np.nonzero(upper_bounds >= exact_gains.max(axis=1, keepdims=True)))
    targets = exact_gains.argmax(axis=1)
    gains = exact_gains.max(axis=1) - baseline
    should_move = targets != profiles.classes
    return candidates[should_move], targets[should_move], gains[should_move]


def exchange_sequentially(
    bigrams: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reassign every word except word 0 in order; return the classes and class bigram counts.

    ``bigrams`` has one row and column per word, followed by one per class for its remaining words.
    """
    n_words = len(classes)
    n_classes = len(bigrams) - len(classes)
    labels = np.append(classes, np.arange(n_classes))
    targets = np.arange(1, n_classes)
    counts = aggregate_by_class(bigrams, classes)
    for word in np.flatnonzero(bigrams[1:n_words].any(axis=1)) + 1:
        source, self_count = labels[word], bigrams[word, word]
        before, after = np.bincount(labels, bigrams[:, word]), np.bincount(
            labels, bigrams[word]
        )
        before[source] -= self_count
        after[source] -= self_count
        profile = Profiles(
            *(np.array([field]) for field in (source, before, after, self_count))
        )
        gains = compute_insertion_gains(
            counts, profile.take(np.zeros_like(targets)), targets
        )
        labels[word] = targets[(gains + MIN_GAIN * (targets == source)).argmax()]
        for label, sign in (source, -1), (labels[word], 1):
            counts[label] += sign * after
            counts[:, label] += sign * before
            counts[label, label] += sign * self_count
    return labels[:n_words], counts


def aggregate_by_class(bigrams: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Sum the leading per-word rows and columns into the trailing per-class ones."""
    identity = np.eye(len(bigrams) - len(classes))
    membership = np.vstack([identity[classes], identity])
    return membership.T @ bigrams @ membership


def _xlogx_delta(counts: np.ndarray | int, increment: np.ndarray) -> np.ndarray:
    """Return the increase in ``x * log(x)``, in a form that is numerically stable for large counts."""
    total = np.maximum(counts + increment, 1)
    return increment * np.log(total) + counts * np.log1p(
        increment / np.maximum(counts, 1)
    )


def _compute_gain_bounds(
    counts: np.ndarray, profiles: Profiles
) -> tuple[np.ndarray, np.ndarray]:
    """Bound ``compute_insertion_gains`` below for a word's current class and above for its targets.

    Both bounds use a second-order Taylor expansion, replacing logarithms with matrix products.
    """
    sources, before, after, self_counts = profiles
    word_idx = np.arange(len(sources))
    clipped_counts = np.maximum(counts, 1)
    class_sizes = counts.sum(axis=1)
    linear_coefs = np.log(clipped_counts) + 1
    quad_coefs = 0.5 / clipped_counts
    repeat_idx = np.flatnonzero(self_counts)
    linear = after @ linear_coefs.T + before @ linear_coefs
    quadratic = (
        after**2 @ quad_coefs.T
        + before**2 @ quad_coefs
        + before * after * (2 * quad_coefs.diagonal())
    )
    n_repeats = self_counts[repeat_idx, None]
    n_neighbors = before[repeat_idx] + after[repeat_idx]
    linear[repeat_idx] += n_repeats * linear_coefs.diagonal()
    quadratic[repeat_idx] += (
        n_repeats * (n_repeats + 2 * n_neighbors) * quad_coefs.diagonal()
    )
    n_tokens = after.sum(axis=1) + self_counts
    size_penalty = _xlogx_delta(class_sizes[sources] - n_tokens, n_tokens)
    lower_bounds = linear[word_idx, sources] - 2 * (
        quadratic[word_idx, sources] + size_penalty
    )
    unique_counts, inverse = np.unique(n_tokens, return_inverse=True)
    upper_bounds = (
        linear
        + quadratic
        - (2 * _xlogx_delta(class_sizes, unique_counts[:, None]))[inverse]
    )
    upper_bounds[:, 0] = upper_bounds[word_idx, sources] = -np.inf
    return lower_bounds, upper_bounds
