"""File and folder operations for any Hadoop-compatible file system. None of them deletes data."""

import posixpath
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for ``location``, using the application's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        self.make_folder(posixpath.dirname(target) or ".")
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the entry names in a folder that match a glob pattern."""
        statuses = self._system.listStatus(
            self._path(folder), self._glob_filter(pattern)
        )
        return [status.getPath().getName() for status in statuses]

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())
