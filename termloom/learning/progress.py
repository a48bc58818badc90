"""Stall detection for learners that iterate until they converge."""

from math import inf

PATIENCE = 5


class ConvergenceError(ArithmeticError):
    """Raised when a learner stops improving before it converges."""


class ConvergenceMonitor:
    """Tracks a loss that should decrease on every training pass."""

    def __init__(self, learner: str):
        self._learner = learner
        self._best = inf
        self._n_idle = 0

    def note(self, loss: float) -> None:
        """Record a non-final pass's loss; raise after ``PATIENCE`` passes without improvement."""
        self._best, self._n_idle = (
            (loss, 0) if loss < self._best else (self._best, self._n_idle + 1)
        )
        if self._n_idle >= PATIENCE:
            raise ConvergenceError(
                f"{self._learner} has not settled, and {PATIENCE} passes gained nothing"
            )
