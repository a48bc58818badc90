"""Minimize a smooth convex loss over a model that may be too large for one process.

Implements vector-free L-BFGS (Chen, Wang and Zhou, "Large-scale L-BFGS using MapReduce", 2014),
which computes each step using only the inner products of recent iterates and gradients.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from termloom.learning.progress import ConvergenceMonitor
from termloom.learning.term_matrix import TermMatrix

HISTORY_SIZE = 6
# Armijo condition: accept a step that achieves this fraction of the predicted decrease in loss.
SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class Point:
    """Model parameters or their gradient: a term-indexed matrix plus a few extra scalars."""

    matrix: TermMatrix
    extras: np.ndarray


def minimize(
    loss_and_gradient: Callable[[Point], tuple[float, Point]],
    initial: Point,
    initial_step_size: float,
    gradient_tolerance: float,
) -> Point:
    """Run L-BFGS until the gradient norm is at most ``gradient_tolerance``."""
    loss, gradient = loss_and_gradient(initial)
    points, gradients = (
        deque([first], HISTORY_SIZE + 1) for first in (initial, gradient)
    )
    monitor = ConvergenceMonitor("The descent")
    while True:
        history = _LbfgsHistory(points, gradients)
        gram = history.inner_products()
        if gram[-1, -1] <= gradient_tolerance**2:
            return points[-1]
        step = _two_loop_recursion(gram, initial_step_size)
        while True:
            trial = history.moved(step)
            predicted_decrease = -step @ gram[-1]
            trial_loss, gradient = loss_and_gradient(trial)
            if (
                trial_loss <= loss - SUFFICIENT_DECREASE * predicted_decrease
                or loss - predicted_decrease == loss
            ):
                break
            # Backtrack using quadratic interpolation of the current and trial losses.
            step *= max(
                predicted_decrease / (2 * (trial_loss - loss + predicted_decrease)), 0.1
            )
        loss = trial_loss
        points.append(trial)
        gradients.append(gradient)
        monitor.note(loss)


class _LbfgsHistory:
    """A basis of recent parameter deltas, their gradient deltas and the latest gradient."""

    def __init__(self, points: Sequence[Point], gradients: Sequence[Point]):
        entries = [*points, *gradients]
        point_coeffs, grad_coeffs = np.split(np.eye(len(entries)), 2)
        steps = np.diff(point_coeffs, axis=0)
        grad_deltas = np.diff(grad_coeffs, axis=0)
        self._basis = np.vstack([steps, grad_deltas, grad_coeffs[-1]])
        self._last = point_coeffs[-1]
        self._matrices = TermMatrix.joined(*(entry.matrix for entry in entries))
        self._extras = np.vstack([entry.extras for entry in entries])

    def inner_products(self) -> np.ndarray:
        basis = self._basis

        def compute_gram(entries: np.ndarray) -> np.ndarray:
            vectors = basis @ entries
            return vectors @ vectors.T

        term_gram = self._matrices.total(
            lambda values: compute_gram(_flatten_matrices(values, basis.shape[1]))
        )
        return term_gram + compute_gram(self._extras)

    def moved(self, step: np.ndarray) -> Point:
        coeffs = self._last + step @ self._basis
        shape = (-1, len(coeffs), self._matrices.width // len(coeffs))
        matrix = self._matrices.map_rows(lambda values: coeffs @ values.reshape(shape))
        return Point(matrix, coeffs @ self._extras)


def _flatten_matrices(values: np.ndarray, n_matrices: int) -> np.ndarray:
    """Flatten horizontally stacked matrices into one row per matrix."""
    return np.stack(np.hsplit(values, n_matrices)).reshape(n_matrices, -1)


def _two_loop_recursion(gram: np.ndarray, initial_step_size: float) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on basis coefficients instead of full vectors."""
    n = len(gram) // 2
    step, alphas = -np.eye(len(gram))[-1], np.zeros(n)
    for i in reversed(range(n)):
        alphas[i] = step @ gram[i] / gram[i, n + i]
        step[n + i] -= alphas[i]
    step *= gram[n - 1, -2] / gram[-2, -2] if n else initial_step_size
    for i in range(n):
        step[i] += alphas[i] - step @ gram[n + i] / gram[i, n + i]
    return step
