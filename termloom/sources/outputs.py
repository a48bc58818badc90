"""Output tracking for resumable jobs."""

import logging
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame

from termloom.sources.files import Files

log = logging.getLogger(__name__)

Listener = Callable[[str], None]


def log_written(path: str) -> None:
    """Log that an output has been written."""
    log.info("Wrote %s", path)


class OutputTracker:
    """Tracks which outputs a previous run completed and which are still pending.

    ``settings`` is a single row describing the job's input and parameters. It is saved in
    ``folder`` so that a run cannot be resumed with different settings.
    """

    def __init__(
        self,
        folder: str,
        paths: Iterable[str],
        settings: DataFrame,
        resume: bool,
        on_written: Listener = log_written,
    ):
        fs = Files(settings.sparkSession)
        self._settings = settings
        self._settings_path = f"{folder}/run-settings"
        self._on_written = on_written
        paths = [*paths, self._settings_path]
        if not resume and any(map(fs.exists, paths)):
            raise FileExistsError(
                f"{folder} holds an earlier run; resume it or choose another"
            )
        self._pending = {path for path in paths if not fs.is_complete(path)}
        if not self.lacks(self._settings_path):
            self._check_settings()
        for path in self._pending:
            fs.set_aside(path)

    def lacks(self, *paths: str) -> bool:
        """Return whether any of the outputs was missing or incomplete when this run started."""
        return not self._pending.isdisjoint(paths)

    def save_settings(self) -> None:
        """Save the run settings. Call this before writing the first output."""
        if self.lacks(self._settings_path):
            self._settings.write.json(self._settings_path)

    def write(self, path: str, write_fn: Callable[[str], Any]) -> None:
        """Call ``write_fn(path)`` unless that output is already complete."""
        if self.lacks(path):
            write_fn(path)
            self._on_written(path)

    def _check_settings(self) -> None:
        reader = self._settings.sparkSession.read.schema(self._settings.schema)
        saved = reader.json(self._settings_path).first()
        current = self._settings.first()
        if saved != current:
            raise ValueError(
                f"The run began with {saved.asDict()}, not with {current.asDict()}"
            )
