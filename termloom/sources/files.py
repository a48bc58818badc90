"""File and directory operations on any Hadoop-compatible file system. None of them delete data."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Files:
    """Hadoop FileSystem wrapper that resolves local, HDFS and object store paths as Spark does."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether ``path`` exists."""
        return self._system(path).exists(self._path(path))

    def is_complete(self, output_dir: str) -> bool:
        """Return whether ``output_dir`` has the success marker of a completed Spark write."""
        return self.exists(f"{output_dir}/{SUCCESS_MARKER}")

    def mark_complete(self, output_dir: str) -> None:
        """Write Spark's success marker to a manually assembled output directory."""
        self._system(output_dir).create(
            self._path(f"{output_dir}/{SUCCESS_MARKER}"), False
        ).close()

    def names(self, folder: str) -> list[str]:
        """List sorted entry names, excluding markers and checksums; empty if ``folder`` is absent."""
        if not self.exists(folder):
            return []
        entries = self._system(folder).listStatus(self._path(folder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system(folder).mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system(source).rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot move {source} to {target}")

    def uri(self, path: str) -> str:
        """Return a path's fully qualified URI, which resolves the same way on every node."""
        return (
            self._system(path).makeQualified(self._path(path)).toUri().toASCIIString()
        )

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path if ``path`` is on a mounted file system, otherwise None."""
        location = self._system(path).makeQualified(self._path(path)).toUri()
        return location.getPath() if location.getScheme() == "file" else None

    def allows_many_writers(self, folder: str) -> bool:
        """Return whether multiple tasks can write a single file in ``folder``."""
        return self.mounted_path(folder) is not None or self.can_concatenate(folder)

    def can_concatenate(self, folder: str) -> bool:
        """Return whether the file system supports native file concatenation, as HDFS does."""
        return self._system(folder).hasPathCapability(
            self._path(folder), CONCAT_CAPABILITY
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Natively concatenate ``parts`` into a new file in the same directory."""
        sources = self._gateway.new_array(self._path, len(parts))
        for i, part in enumerate(parts):
            sources[i] = self._path(part)
        self._system(target).create(self._path(target), False).close()
        self._system(target).concat(self._path(target), sources)

    def set_aside(self, output_dir: str) -> None:
        """Move an incomplete output to a sibling path, keeping its files for inspection."""
        if self.exists(output_dir):
            parent, name = output_dir.rstrip("/").rsplit("/", 1)
            backup_path = f"{parent}/_unfinished-{name}-{uuid.uuid4().hex[:8]}"
            self.move(output_dir, backup_path)
            log.warning("%s was unfinished and is kept as %s", output_dir, backup_path)

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._settings)
