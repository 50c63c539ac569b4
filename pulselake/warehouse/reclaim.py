"""Find obsolete table files that are safe to delete."""

import time
from collections.abc import Sequence

from pyspark.sql.functions import col, explode, substring_index

from pulselake.files import Folder
from pulselake.warehouse.table import (
    READER_GRACE_SECONDS,
    Table,
    folder_of_file,
    is_appended,
    version_file,
)


def find_obsolete_files(
    table: Table, grace_seconds: float = READER_GRACE_SECONDS
) -> list[str]:
    """Return table-relative paths of data folders and version files superseded at least ``grace_seconds`` ago.

    Uncommitted writes and folders that a stream has not yet processed are always excluded.
    """
    if not table.was_written():
        return []
    stored_folders = table.stored_folders()
    cutoff = time.time() - grace_seconds
    reader = table.spark.read.schema(
        "number long, folders array<string>, written_at double"
    )
    history_df = (
        reader.option("ignoreMissingFiles", True)
        .json(f"{table.path}/versions")
        .fillna(0)
    )
    # The two collect() calls are bounded by the table's version count and folder count, respectively.
    old_versions = {
        row.number
        for row in history_df.filter(col("written_at") <= cutoff)
        .select("number")
        .collect()
    }
    if not old_versions:
        return []
    last_version_by_folder = dict(
        history_df.select(explode("folders"), "number")
        .groupBy("col")
        .max("number")
        .collect()
    )

    oldest_live_version = table.version(max(old_versions))
    stream_readers = table.readers()
    referenced = set(last_version_by_folder).union(
        *(start_version.folders for start_version in stream_readers.values())
    )
    committed = [
        name
        for name in stored_folders
        if name in referenced
        or (is_appended(name) and not oldest_live_version.precedes(name))
    ]
    superseded = {
        folder
        for folder in committed
        if last_version_by_folder.get(folder, 0) < oldest_live_version.number
    }
    unprocessed = set()
    for checkpoint, start_version in stream_readers.items():
        stream_folders = (superseded & set(start_version.folders)) | set(
            filter(start_version.precedes, superseded)
        )
        unprocessed |= _find_unprocessed_folders(
            table, checkpoint, sorted(stream_folders)
        )
    obsolete_versions = old_versions - {
        oldest_live_version.number,
        *map(last_version_by_folder.get, unprocessed),
    }
    return [
        *(f"data/{folder}" for folder in sorted(superseded - unprocessed)),
        *map(version_file, sorted(obsolete_versions)),
    ]


def stored_versions(table: Table) -> int:
    return len(Folder(table.spark, table.path).matching("versions/*.json"))


def _find_unprocessed_folders(
    table: Table, checkpoint: str, folders: Sequence[str]
) -> set[str]:
    """Return the folders containing a file that the checkpoint does not record in a committed batch."""
    commits = Folder(table.spark, checkpoint).matching("commits/[0-9]*")
    committed_batch_ids = [int(name.removeprefix("commits/")) for name in commits]
    if not folders or not committed_batch_ids:
        return set(folders)
    relative_path = substring_index("path", "/data/", -1).alias("file")
    source_log_df = table.spark.read.schema("path string, batchId long").json(
        f"{checkpoint}/sources/*"
    )
    processed_df = source_log_df.filter(
        col("batchId") <= max(committed_batch_ids)
    ).select(relative_path)
    files_df = table.spark.read.load(
        table.locations(folders), "binaryFile", recursiveFileLookup=True
    )
    unprocessed_df = files_df.select(relative_path).join(
        processed_df, "file", "left_anti"
    )
    return {
        row[0]
        for row in unprocessed_df.select(folder_of_file("file")).distinct().collect()
    }
