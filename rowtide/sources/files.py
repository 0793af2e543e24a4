"""Folder and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# The success marker that Spark writes after all data files, and the option that controls it.
_MARKER = "_SUCCESS"
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class HadoopPath:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_complete(self) -> bool:
        """Return whether this folder contains a ``_SUCCESS`` marker."""
        return (self / _MARKER).exists()

    def complete_children(self) -> list[str]:
        """Return the sorted names of non-hidden subfolders that contain a ``_SUCCESS`` marker."""
        markers = self._fs.globStatus((self / f"[^._]*/{_MARKER}")._path) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, excluding those Spark treats as hidden."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create this folder, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)

    def make_folder_until_exit(self) -> None:
        """Create this folder, which must not exist, and delete it on application exit."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create this folder, which must not exist, and delete it when the block exits."""
        self.make_folder()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        """Delete this path if the block raises. The path must not exist on entry."""
        if self.exists():
            raise FileExistsError(self.path)
        try:
            yield
        except Exception:
            self._fs.delete(self._path, True)
            raise

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temp file. Fails if it already exists."""
        temp_file = self._hidden_sibling("draft")
        with temp_file.removed_on_failure():
            stream = self._fs.create(temp_file._path, False)
            try:
                stream.write(content)
            finally:
                stream.close()
            temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or folder to a path that does not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def completing(self) -> Iterator[None]:
        """Wrap an in-place write to this folder, adding a ``_SUCCESS`` marker if it succeeds.

        The commit renames no data, because a rename is a copy on object stores. Partial output
        from a previous attempt is first moved to a hidden sibling folder.
        """
        if self.exists():
            if self.is_complete() or not all(
                name.startswith("part-") for name in self.children()
            ):
                raise FileExistsError(self.path)
            self.move_to(backup := self._hidden_sibling("unfinished"))
            logger.warning(
                "%s was left unfinished and is now at %s", self.path, backup.path
            )
        yield
        if not self.is_complete():
            (self / _MARKER).create_text("")

    def _hidden_sibling(self, label: str) -> HadoopPath:
        parent, name = posixpath.split(self.path)
        return HadoopPath(
            self.spark, posixpath.join(parent, f".{name}.{label}-{uuid.uuid4().hex}")
        )


def write_new_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table to a path that must not exist, then read it back."""
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_once(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table unless a previous run completed it, then read it back.

    The write is idempotent: a job that uses it for every step skips completed steps on restart.
    """
    target = HadoopPath(frame.sparkSession, path)
    if not target.is_complete():
        with target.completing():
            frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
