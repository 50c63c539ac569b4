"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones exist, so a crash in between loses
rows. A :class:`Table` instead writes every change to a new folder and then commits it by adding one small
version file, a manifest of the folders that make up the table::

    data/write=<id>/part_day=2026-06-29/*.parquet
    versions/000000000007.json

Readers get snapshot isolation, and partitions unaffected by a change are not rewritten. A stream reads a
snapshot of the current version and then consumes subsequent appends.
"""

import json
import threading
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract, substring_index

from pulselake.files import Folder, to_ddl, stream_files
from pulselake.session import default_settings
from pulselake.warehouse.definition import (
    PARTITION_TYPES,
    SLICE_COLUMN,
    TableDefinition,
)

DEFINITION_FILE = "definition.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_APPEND_PREFIX = "write=append-"
_ONE_OFF = "once"

# Slice value of an unsliced partition. A change to at most this many partitions slices them, as more will follow.
_UNSLICED = -1
_LIVE_PARTITIONS = 4

# Per table, the folders and versions this process wrote, and when each was superseded. Only these are deleted.
_LOCAL_WRITES: defaultdict[str, dict[str, float | None]] = defaultdict(dict)
_CLEANUP_LOCK = threading.RLock()

# How long a writer retains its own superseded folders for in-flight readers.
READER_GRACE_SECONDS = 3600

# Opening a file costs more than writing a small one, so small writes are parallelized across cores too.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Parquet pages carry their own checksums, so a mounted disk needs no checksum file beside every data file.
_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per sender."""

    sender: str
    number: int

    @property
    def folder(self) -> str:
        return f"{_APPEND_PREFIX}{self.sender}-{self.number}"


class Version(NamedTuple):
    """A table snapshot. ``batches`` holds each sender's last batch number and other high-water marks."""

    number: int
    folders: list[str]
    batches: dict[str, int]
    written_at: float = 0

    def has(self, batch: Batch) -> bool:
        return (
            batch.sender in self.batches and self.batches[batch.sender] >= batch.number
        )

    def precedes(self, folder: str) -> bool:
        """Return whether the folder is an append that was not yet committed as of this version."""
        sender, _, number = (
            get_write_id(folder).removeprefix(_APPEND_PREFIX).rpartition("-")
        )
        return is_appended(folder) and not self.has(Batch(sender, int(number)))


class WriteConflict(RuntimeError):
    """A concurrent writer changed the same partitions first. Nothing was committed; the job is safe to retry."""


def partition_of(folder: str) -> str:
    """Return the ``column=value/...`` part of a folder name; empty for an unpartitioned table."""
    return folder.partition("/")[2]


def get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def is_appended(folder: str) -> bool:
    return folder.startswith(_APPEND_PREFIX)


def folder_of_file(path: str) -> Column:
    """Extract the folder name, relative to ``data/``, from the data file path in the column ``path``."""
    return regexp_extract(substring_index(path, "/data/", -1), "(.*)/", 1)


def version_file(number: int) -> str:
    return f"versions/{number:012}.json"


def _without_slice(folder: str) -> str:
    return partition_of(folder).partition(f"/{SLICE_COLUMN}=")[0]


def _is_slice(folder: str) -> bool:
    return f"/{SLICE_COLUMN}=" in folder and not folder.endswith(f"={_UNSLICED}")


def _may_share_keys(folders: Sequence[str]) -> bool:
    """Return whether the same key could appear in more than one of the folders."""
    counts = Counter(map(_without_slice, folders))
    has_unsliced_overlap = any(
        counts[_without_slice(folder)] > 1
        for folder in folders
        if not _is_slice(folder)
    )
    return has_unsliced_overlap or len(set(map(partition_of, folders))) < len(folders)


def partition_value(folder: str, column: str) -> str | None:
    value = dict(part.split("=", 1) for part in folder.split("/"))[column]
    return None if value == NULL_PARTITION else value


class Table:
    def __init__(self, spark: SparkSession, path: str, definition: TableDefinition):
        self.spark = spark
        self.path = path
        self.definition = definition
        self._files = Folder(spark, path)

    def exists(self) -> bool:
        return self._files.exists(DEFINITION_FILE)

    def create(self) -> bool:
        """Create the table if missing and return whether it was created. An existing table's layout must match."""
        if set(self.path) & set("*?[]{}\\"):
            raise ValueError(
                f"Spark would read {self.path} as a pattern, so a table can't be stored there"
            )
        declared = asdict(self.definition)
        if not self.exists():
            return self._files.write_new(
                DEFINITION_FILE, json.dumps(declared, indent=2)
            )
        stored = json.loads(self._files.read_text(DEFINITION_FILE))
        layout = (tuple(stored["key"]), stored["partitions"], stored.get("slices"))
        if layout != (declared["key"], declared["partitions"], declared["slices"]):
            raise ValueError(
                f"{self.path} is stored with another key or other partitions"
            )
        return False

    def version(self, number: int | None = None) -> Version:
        """Load a version, by default the current one. The version number is 0 until the first commit."""
        number = number or int(
            (self._files.last_matching("versions/*.json") or "0").removesuffix(".json")
        )
        return (
            Version(**json.loads(self._files.read_text(version_file(number))))
            if number
            else Version(0, [], {})
        )

    def was_written(self) -> bool:
        return self.version().number > 0

    def folders(self) -> list[str]:
        return self.version().folders

    def folders_where(self, column: str, predicate: Callable[[str], bool]) -> list[str]:
        """Return the current folders whose partition value, as a string, matches ``predicate``. Nulls never match."""
        return [
            folder
            for folder in self.folders()
            if (value := partition_value(folder, column)) and predicate(value)
        ]

    def folders_for(self, rows: DataFrame) -> list[str]:
        """Return the current folders of the partitions, or slices, that ``rows`` belong to."""
        folders = self.folders()
        if not folders or not self.definition.partitions:
            return folders
        affected_df = (
            self._placed(rows, set(filter(_is_slice, folders)))
            .select(*self.definition.levels)
            .distinct()
        )
        partition_paths = {
            row[0] for row in affected_df.select(self.partition_name()).collect()
        }
        return [folder for folder in folders if partition_of(folder) in partition_paths]

    def stored_folders(self, write: str = "write=*") -> list[str]:
        """List the data folders in storage, whether current, superseded or uncommitted."""
        pattern = "/".join(
            ["data", write, *(f"{name}=*" for name in self.definition.levels)]
        )
        return [name.removeprefix("data/") for name in self._files.matching(pattern)]

    def partition_name(self) -> Column:
        """Build a row's partition path from its partition columns, in the format of :func:`partition_of`."""
        return expr(_partition_path_sql(self.definition.levels))

    def locations(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the declared and partition columns from the whole table, or from the given folders."""
        folders = self.folders() if folders is None else folders
        columns = {
            **self.definition.columns,
            **{n: PARTITION_TYPES[n] for n in self.definition.levels},
        }
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).filter("false")
        reader = self.spark.read.schema(to_ddl(columns | {"write": "string"}))
        with default_settings(self.spark, listing_settings(self.spark)):
            df = reader.option("basePath", f"{self.path}/data").parquet(
                *self.locations(folders)
            )
        return df.drop("write")

    def rows(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Like :meth:`read`, without the partition columns."""
        return self.read(folders).drop(*self.definition.levels)

    def rows_since(self, day: date | None) -> DataFrame:
        """Read a day-partitioned table from ``day`` onwards. Earlier partitions are pruned before file listing."""
        return self.rows(
            day
            and self.folders_where("part_day", lambda value: value >= day.isoformat())
        )

    def stream(self, checkpoint: str, **options: object) -> DataFrame:
        """Stream the current snapshot and all later appends, for the query with this checkpoint.

        Compaction and other rewrites don't re-emit rows. The query's starting version is stored with its
        checkpoint, and the reader is registered with the table so that cleanup retains its unread files.
        """
        self._files.write_new(
            f"readers/{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint)}.txt", checkpoint
        )
        Folder(self.spark, checkpoint).write_new(
            self._start_file, json.dumps(self.version()._asdict())
        )
        start = self._start_of(checkpoint)
        write_ids = {
            f"{_APPEND_PREFIX}*",
            *(
                get_write_id(folder)
                for folder in start.folders
                if not is_appended(folder)
            ),
        }
        pattern = f"{{{','.join(sorted(write_ids))}}}"
        df = stream_files(
            self.spark, self.path, self.definition.columns, f"data/{pattern}", **options
        )
        superseded = {
            name for name in self.stored_folders(pattern) if not start.precedes(name)
        } - set(start.folders)
        return (
            df.filter(~folder_of_file("_metadata.file_path").isin(superseded))
            if superseded
            else df
        )

    def readers(self) -> dict[str, Version]:
        """Map the checkpoint of each streaming reader to its starting version."""
        checkpoints = map(self._files.read_text, self._files.matching("readers/*.txt"))
        return {
            path: self._start_of(path)
            for path in checkpoints
            if Folder(self.spark, path).exists(self._start_file)
        }

    def append(
        self, rows: DataFrame, batch: Batch | None = None, shuffle: bool = True
    ) -> list[str]:
        """Append rows, idempotently per ``batch``, and return the folders they were written to.

        Rows are shuffled by day or bucket to avoid small files. Disable this when each task spans few partitions.
        """
        batch = batch or Batch(f"{_ONE_OFF}{uuid.uuid4().hex}", 0)
        if self.version().has(batch):
            return self.stored_folders(batch.folder)
        if not self._files.exists(f"data/{batch.folder}"):
            staged = self._write(rows, shuffle)
            if not staged:
                return []
            # Streams watch for this name, so rename the folder only once it is fully written.
            if self._files.rename_new(
                f"data/{get_write_id(staged[0])}", f"data/{batch.folder}"
            ):
                renamed = (
                    f"data/{folder.replace(get_write_id(folder), batch.folder)}"
                    for folder in staged
                )
                with _CLEANUP_LOCK:
                    _LOCAL_WRITES[self.path] |= dict.fromkeys(renamed)
        return self._switch(self.stored_folders(batch.folder), [], dict([batch]))

    def has_received(self, batch: Batch) -> bool:
        """Return whether ``batch`` is already written, in which case appending it won't evaluate its rows."""
        return self._files.exists(f"data/{batch.folder}") or self.version().has(batch)

    def replace(
        self,
        rows: DataFrame,
        folders: Sequence[str] | None = None,
        shuffle: bool = True,
        batch: Batch | None = None,
    ) -> list[str]:
        """Overwrite ``folders``, by default the whole table, with ``rows`` and return the new folders.

        The same commit records ``batch`` as processed.
        """
        folders = self.folders() if folders is None else folders
        is_live = len(set(map(_without_slice, folders))) <= _LIVE_PARTITIONS
        return self._switch(
            self._write(rows, shuffle, folders if is_live else ()),
            folders,
            batch and dict([batch]),
        )

    def rearrange(self, rows: DataFrame, folders: Sequence[str]) -> list[str]:
        """Rewrite ``rows``, the contents of ``folders``, as one file per task and partition; return the new folders.

        Concurrent writers take precedence: partitions replaced in the meantime are skipped.
        """
        staged = self._write(rows, shuffle=False)
        conflicts = {
            _without_slice(folder) for folder in set(folders) - set(self.folders())
        }
        added, removed = (
            [f for f in group if _without_slice(f) not in conflicts]
            for group in (staged, folders)
        )
        return self._switch(added, removed)

    def drop(self, folders: Sequence[str], batch: Batch | None = None) -> None:
        """Remove folders from the table and, if there are any, record ``batch`` as processed."""
        self._switch([], folders, dict([batch]) if batch and folders else None)

    def mark(self, progress: Mapping[str, int]) -> None:
        """Advance high-water marks in the version's ``batches`` with a metadata-only commit."""
        self._switch([], [], progress)

    def erase_own(self, names: Sequence[str]) -> tuple[int, list[str]]:
        """Delete the unreferenced ``names`` this process wrote; return the bytes freed and the remaining names."""
        with _CLEANUP_LOCK:
            tracked, bytes_freed = _LOCAL_WRITES[self.path], 0
            owned = tracked.keys() & names
            remaining = [name for name in names if name not in tracked]
            for name in sorted(owned):
                bytes_freed += self._files.size_in_bytes(name)
                self._files.remove(name)
                del tracked[name]
            for empty_dir in _top_level_data_dirs(owned) - _top_level_data_dirs(
                tracked
            ):
                self._files.remove(empty_dir)
        return bytes_freed, remaining

    @property
    def _start_file(self) -> str:
        return f"start-{self.definition.name}.json"

    def _start_of(self, checkpoint: str) -> Version:
        return Version(
            **json.loads(Folder(self.spark, checkpoint).read_text(self._start_file))
        )

    def _placed(self, rows: DataFrame, sliced_folders: Collection[str]) -> DataFrame:
        """Add the partition and slice columns. Only the partitions of ``sliced_folders`` are sliced."""
        rows = self.definition.with_partitions(rows)
        if not self.definition.slices:
            return rows
        in_list = ", ".join(
            f"'{name}'" for name in set(map(_without_slice, sliced_folders))
        )
        is_sliced = (
            f"({_partition_path_sql(self.definition.partitions)}) IN ({in_list})"
            if in_list
            else "false"
        )
        return rows.withColumn(
            SLICE_COLUMN,
            expr(
                f"IF({is_sliced}, nvl(int({self.definition.slices}), 0), {_UNSLICED})"
            ),
        )

    def _write(
        self, rows: DataFrame, shuffle: bool, folders_to_slice: Collection[str] = ()
    ) -> list[str]:
        """Stage ``rows`` in new folders without committing them."""
        write_id = f"write={uuid.uuid4().hex}"
        partition_cols = self.definition.levels
        sliced_folders = (
            {*folders_to_slice, *filter(_is_slice, self.folders())}
            if self.definition.slices
            else ()
        )
        rows = self._placed(self.definition.conform(rows), sliced_folders)
        settings = {}
        # Rebalancing writes each small partition as one file and splits large ones across tasks.
        # Monthly partitions are few enough that every task can write to each without a shuffle.
        if shuffle and set(partition_cols) - {"part_month"}:
            rows = rows.hint("rebalance", *partition_cols)
            settings = _WRITE_SETTINGS
        if self.definition.key:
            rows = rows.sortWithinPartitions(*partition_cols, *self.definition.key)
        with default_settings(rows.sparkSession, settings):
            rows.write.options(**_WRITE_OPTIONS).partitionBy(*partition_cols).parquet(
                f"{self.path}/data/{write_id}"
            )
        staged = self.stored_folders(write_id)
        if not staged:
            self._files.remove(f"data/{write_id}")
        return staged

    def _switch(
        self,
        added: list[str],
        removed: Sequence[str],
        progress: Mapping[str, int] | None = None,
    ) -> list[str]:
        """Publish the next version, on top of whatever other writers did to other partitions meanwhile."""
        while added or removed or progress:
            current = self.version()
            folders = sorted(set(current.folders) - set(removed) | set(added))
            if (self.definition.key and _may_share_keys(folders)) or not set(
                removed
            ) <= set(current.folders):
                raise WriteConflict(
                    f"{self.definition.name} was changed by another writer"
                )
            batches = (
                self._still_needed(current.batches)
                if any(map(is_appended, removed))
                else current.batches
            )
            batches |= {
                name: max(number, batches.get(name, number))
                for name, number in (progress or {}).items()
            }
            version = Version(current.number + 1, folders, batches, time.time())
            if self._files.write_new(
                version_file(version.number), json.dumps(version._asdict())
            ):
                self._tidy(version, added)
                break
        return added

    def _still_needed(self, batches: Mapping[str, int]) -> dict[str, int]:
        """Return ``batches`` without the one-off (non-streaming) appends whose folders no longer exist."""
        stored = set(self._files.matching(f"data/{_APPEND_PREFIX}{_ONE_OFF}*"))
        committed = map(Batch._make, batches.items())
        return dict(
            b
            for b in committed
            if not b.sender.startswith(_ONE_OFF) or f"data/{b.folder}" in stored
        )

    def _tidy(self, version: Version, added: Sequence[str]) -> None:
        """Vacuum this process's superseded files after the grace period, so long streams don't accumulate them.

        Appended folders and streams' starting snapshots are left to a separate cleanup, which tracks unread files.
        """
        now, name = time.monotonic(), version_file(version.number)
        in_use = {name, *(f"data/{folder}" for folder in version.folders)}
        with _CLEANUP_LOCK:
            tracked = _LOCAL_WRITES[self.path]
            tracked |= dict.fromkeys(
                [
                    name,
                    *(f"data/{folder}" for folder in added if not is_appended(folder)),
                ]
            )
            for name, replaced_at in tracked.items():
                tracked[name] = (
                    None
                    if name in in_use or name.startswith(f"data/{_APPEND_PREFIX}")
                    else replaced_at or now
                )
            if expired := {
                name
                for name, since in tracked.items()
                if since and now - since >= READER_GRACE_SECONDS
            }:
                pinned = {
                    f"data/{folder}"
                    for start in self.readers().values()
                    for folder in start.folders
                }
                self.erase_own(sorted(expired - pinned))


def _partition_path_sql(columns: Collection[str]) -> str:
    parts = (
        f"'{name}=' || coalesce(CAST({name} AS STRING), '{NULL_PARTITION}')"
        for name in columns
    )
    return " || '/' || ".join(parts) or "''"


def _top_level_data_dirs(names: Collection[str]) -> set[str]:
    return {"/".join(name.split("/")[:2]) for name in names if name.startswith("data/")}


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that run file listing with one task per core instead of Spark's one task per folder."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}
