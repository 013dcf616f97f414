"""Folder utilities for any file system Spark is configured to use: local disk, HDFS or an object store."""

from __future__ import annotations

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tidewright.session import is_single_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class HadoopFolder:
    """Wraps the Hadoop FileSystem API for file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._own_path = self._hadoop_path(self.path)
        self._files = self._own_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str | None = None) -> bool:
        """Return whether this path exists or, if ``name`` is given, whether that child path exists."""
        return self._files.exists(self._own_path if name is None else self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this folder."""
        return list(self._statuses(pattern))

    def modification_seconds(self, pattern: str) -> dict[str, float]:
        """Return the modification time of each file matching ``pattern``, in epoch seconds by the storage clock."""
        return {
            path: status.getModificationTime() / 1000
            for path, status in self._statuses(pattern).items()
        }

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        self._files.mkdirs(target_path.getParent())
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def _statuses(self, pattern: str) -> dict[str, JavaObject]:
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._child(pattern)) or []
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status
            for status in statuses
        }

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


class ManagedFolder(HadoopFolder):
    """A new, uniquely named folder under ``parent``. This is the only folder type that supports deletion."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, suffix: str = ""
    ) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}{suffix}"
        super().__init__(spark, f"{parent}/{self.name}")

    def touch(self, name: str) -> None:
        """Create an empty file, or update its modification time."""
        self._files.create(self._child(name), True).close()

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._files.mkdirs(self._own_path)
        self._files.deleteOnExit(self._own_path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.cancelDeleteOnExit(self._own_path)
        self._files.delete(self._own_path, True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the library's root folder under ``spark.checkpoint.dir``, which all executors must be able to access.

    If no checkpoint directory is set, local mode alone falls back to a temporary folder that is deleted on exit.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        temp_folder = ManagedFolder(spark, tempfile.gettempdir(), "tidewright-")
        temp_folder.remove_on_exit()
        spark.sparkContext.setCheckpointDir(temp_folder.path)
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/tidewright"
