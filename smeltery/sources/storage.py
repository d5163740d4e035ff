"""File system operations for any storage accessible to the Spark session.

Arbitrary paths cannot be deleted. Only temporary paths created by this module are ever removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")


def literal_path(path: str) -> str:
    """Escape glob characters in a path so Spark's readers do not expand them."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """A wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def make_folder(self, folder: str) -> None:
        if not self._files.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")

    def folder_until_exit(self, prefix: str) -> str:
        """Create a temporary folder under the root, deleted when the Spark application exits."""
        folder = self._new_name(prefix)
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def folder_for_block(self, prefix: str) -> Iterator[str]:
        """Create a temporary folder under the root, deleted when the ``with`` block exits."""
        folder = self._new_name(prefix)
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's children, or an empty list if it does not exist."""
        children = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(child.getPath().getName() for child in children)

    def parts(self, folder: str, min_entries: int) -> list[str]:
        """Split a folder into paths that cover its files, without a full recursive listing.

        Return the entries at the first depth with at least ``min_entries`` entries, plus any files
        at shallower depths. If no depth has enough, return the folder itself. Hidden paths, which
        Spark's readers ignore, are excluded.
        """
        pattern, levels = literal_path(folder), []
        while entries := self._files.globStatus(self._path(pattern := f"{pattern}/*")):
            levels.append(entries)
            if len(entries) >= min_entries:
                files = [
                    entry for level in levels[:-1] for entry in level if entry.isFile()
                ]
                paths = [entry.getPath().toString() for entry in [*files, *entries]]
                prefix_length = len(self.absolute(folder))
                return [
                    path
                    for path in paths
                    if not _HIDDEN_PATH_PATTERN.search(path, prefix_length)
                ]
        return [folder]

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the data file count and total size in bytes of a Spark output folder."""
        summary = self._files.getContentSummary(self._path(folder))
        return (
            summary.getFileCount() - self.exists(f"{folder}/_SUCCESS"),
            summary.getLength(),
        )

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, path: str, content: bytes) -> bool:
        """Create a file atomically. If it already exists, leave it unchanged and return False."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if not self._files.exists(target) and self._files.rename(temp_path, target):
            return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target):
            raise OSError(f"Could not create {path}")
        return False

    def move(self, source: str, target: str) -> None:
        """Move a folder to ``target``, which must not already exist."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}")

    def _new_name(self, prefix: str) -> str:
        return f"{self._root}/{prefix}-{uuid.uuid4().hex}"
