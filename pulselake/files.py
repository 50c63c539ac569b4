"""Streaming Parquet reads and file system operations that the DataFrame API doesn't provide."""

import re
import threading
import time
import uuid
from collections.abc import Mapping, Sequence
from pathlib import Path, PurePosixPath

from pyspark.sql import DataFrame, SparkSession

_BACKLOG_BYTES_PER_CORE = 1 << 30
UNLIMITED_TRIGGER_OPTIONS = {"maxBytesPerTrigger": 1 << 62}

# HDFS rejects a rename if the destination exists. The local file system doesn't, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes, which bounds how much data is reprocessed after a failure."""
    return _BACKLOG_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_files(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    pattern: str = "",
    **options: object,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, optionally limited to subdirectories matching ``pattern``.

    A backlog is processed in size-limited micro-batches, oldest files first, unless overridden by the source ``options``.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": get_max_bytes_per_trigger(spark),
    } | options
    # The file source only accepts a single file via a glob, so wrap the last path component in braces.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**options)
        .parquet(f"{parent}{slash}{{{name}}}/{pattern}")
    )


class Folder:
    """A directory on any Hadoop-compatible file system. All file names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._apache = spark.sparkContext._jvm.org.apache
        self._path_class = self._apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._system = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._path_class(self._root, name)

    def exists(self, name: str = ".") -> bool:
        return self._system.exists(self._path(name))

    def mounted_at(self) -> Path | None:
        """Return the directory's local path, or None if it is on remote storage such as HDFS."""
        uri = self._system.makeQualified(self._root).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def size_in_bytes(self, name: str = ".") -> int:
        return (
            self._system.getContentSummary(self._path(name)).getLength()
            if self.exists(name)
            else 0
        )

    def date_in_order(self, names: Sequence[str]) -> bool:
        """Set increasing modification times on the files. Return False if they don't persist, as on object stores."""
        for mtime_ms, path in enumerate(
            map(self._path, names), time.time_ns() // 1_000_000
        ):
            self._system.setTimes(path, mtime_ms, -1)
            if self._system.getFileStatus(path).getModificationTime() != mtime_ms:
                return False
        return True

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Concatenate the paths in the JVM: one Py4J call per entry would cost more than the listing itself.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        depth = pattern.count("/") + 1
        return [
            "/".join(uri.split("/")[-depth:])
            for uri in re.split(r",(?=[\w+.-]+:/)", listing)
        ]

    def last_matching(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        # Keep the temp file in the target directory: a local rename into a missing directory falls back to a copy.
        temp_name = str(PurePosixPath(name).with_name(f"_draft-{uuid.uuid4().hex}"))
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.rename_new(temp_name, name):
            return True
        self.remove(temp_name)
        return False

    def rename_new(self, name: str, new_name: str) -> bool:
        """Rename without overwriting. Return False if ``new_name`` already exists."""
        with _RENAME_LOCK:
            if not self.exists(new_name) and self._system.rename(
                self._path(name), self._path(new_name)
            ):
                return True
        if not self.exists(new_name):
            raise OSError(f"could not rename {name} to {new_name} in {self._root}")
        return False

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they created in the current run."""
        self._system.delete(self._path(name), True)
