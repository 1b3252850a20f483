"""Crash-safe folder overwrites.

Spark's overwrite mode deletes before writing, so a table rewritten from its own data is lost if
the job fails. This module writes to a staging path and then renames it into place. The replaced
data is retained in a sibling ``_history`` folder until its owner prunes it.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillhouse.sources.files import HadoopFileSystem


class DirectorySwap:
    """Replaces a folder or selected subfolders. Assumes a single writer per folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder.rstrip("/")
        self._files = HadoopFileSystem(spark, folder)
        parent, name = posixpath.split(self._folder)
        self._history = posixpath.join(parent, "_history", name)
        self._pending = f"{self._history}/pending"

    @contextmanager
    def whole(self) -> Iterator[str]:
        """Yield a staging path that replaces the folder if the block succeeds."""
        self.finish()
        change_path = self._new_change()
        if self._files.exists(self._folder):
            yield f"{change_path}/whole"
            self._commit(change_path)
        else:
            yield change_path
            self._files.move(change_path, self._folder)

    @contextmanager
    def subfolders(self, names: Sequence[str]) -> Iterator[str]:
        """Like :meth:`whole`, but replace only the named subfolders, emptying any not written."""
        self.finish()
        change_path = self._new_change()
        yield f"{change_path}/parts"
        if unexpected := set(self._files.names(f"{change_path}/parts")) - set(names):
            raise ValueError(
                f"rows were written to {sorted(unexpected)}, which are not being replaced"
            )
        for name in names:
            self._files.make_folder(f"{change_path}/parts/{name}")
        self._commit(change_path)

    def is_unfinished(self) -> bool:
        return self._files.exists(self._pending)

    def finish(self) -> None:
        """Roll a committed change forward, including one partially applied by an earlier run."""
        if not self.is_unfinished():
            return
        pending_path = self._pending
        if self._files.exists(f"{pending_path}/whole"):
            self._exchange(
                f"{pending_path}/whole", self._folder, f"{pending_path}/replaced"
            )
        for name in self._files.names(f"{pending_path}/parts"):
            target_path = f"{self._folder}/{name}"
            self._exchange(
                f"{pending_path}/parts/{name}",
                target_path,
                f"{pending_path}/replaced/{name}",
            )
        self._files.move(pending_path, self._new_change())

    def _new_change(self) -> str:
        return (
            f"{self._history}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    def _commit(self, change_path: str) -> None:
        """Commit the change with a single rename, then apply it.

        A failure before the rename leaves the folder unchanged; after it, recovery rolls forward.
        """
        self._files.move(change_path, self._pending)
        self.finish()

    def _exchange(self, staging_path: str, target_path: str, backup_path: str) -> None:
        if self._files.exists(target_path):
            self._files.move(target_path, backup_path)
        self._files.move(staging_path, target_path)
