"""Folder utilities for any file system Spark supports: HDFS, object storage or local disk."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path that can be listed and written to, but not moved or removed."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def uri(self) -> str:
        """Return the normalized, fully qualified URI."""
        return self._file_system().makeQualified(self._hadoop_path()).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system().exists(self._hadoop_path())

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system().mkdirs(self._hadoop_path())

    def children(self, prefix: str = "") -> list[Self]:
        """List entries starting with ``prefix``, sorted by name; empty if the folder is missing."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._hadoop_path())
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if name.startswith(prefix)]

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system().getContentSummary(self._hadoop_path()).getLength()

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        with closing(self._file_system().open(self._hadoop_path())) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes, update: bool = False) -> None:
        """Write a small file at this path. Fails if it exists, unless ``update`` is true."""
        with closing(self._file_system().create(self._hadoop_path(), update)) as stream:
            stream.write(content)

    def new_child(self, prefix: str) -> OwnedFolder:
        """Return a unique child path without creating it."""
        return OwnedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def publish(self, write: Callable[[OwnedFolder], None]) -> OwnedFolder:
        """Publish atomically: call ``write`` on a hidden sibling folder, then rename it here."""
        staging = Folder(self.spark, posixpath.dirname(self.path)).new_child("_pending")
        try:
            write(staging)
            return staging.move_to(self)
        except Exception:
            staging.remove()
            raise

    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self) -> JavaObject:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by this process. Only owned folders can be moved or removed."""

    def move_to(self, target: Folder) -> OwnedFolder:
        """Publish the folder with a single rename to ``target``, which must not exist."""
        if target.exists() or not self._file_system().rename(
            self._hadoop_path(), target._hadoop_path()
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return OwnedFolder(self.spark, target.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system().delete(self._hadoop_path(), True)


def get_shared_root(spark: SparkSession) -> Folder:
    """Return the checkpoint directory, used for intermediate data shared by all executors.

    In local mode, fall back to a temporary folder if none is configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {_CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="airtally-")
        sc.setCheckpointDir(root)
    return Folder(spark, root)


def checkpoint_to_shared_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame on shared storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = create_work_folder(spark, "checkpoint").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_work_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a unique work folder path on shared storage."""
    return get_shared_root(spark).new_child(f"airtally-{purpose}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[OwnedFolder]:
    """Yield a folder from :func:`create_work_folder` and remove it on exit."""
    folder = create_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.remove()
