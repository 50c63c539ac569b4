"""Tests that table writes are atomic and that merges and maintenance modify only the affected data."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from pulselake.files import Folder
from pulselake.operators.latest import latest_by_key
from pulselake.session import run_concurrently
from pulselake.streaming.runner import start
from pulselake.warehouse import table as table_module
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import Retention, TableDefinition, by_day, by_month
from pulselake.warehouse.merges import (
    load_history,
    load_once,
    needs_shuffle,
    replace_matching,
    upsert,
    upsert_columns,
)
from pulselake.warehouse.reclaim import stored_versions, find_obsolete_files
from pulselake.warehouse.table import Batch, WriteConflict, version_file
from pulselake.warehouse.upkeep import (
    compact,
    expire_months,
    file_sizes,
    month_window,
    purge_expired_rows,
)
from tests.building import at, make_df
from tests.comparing import assert_same_rows

COLUMNS = {"id": "bigint", "time": "timestamp_ntz", "value": "int"}
EVENTS = TableDefinition(
    "ods.events", COLUMNS, partitions=by_day("time"), retention=Retention("time", 7)
)
KEYED_EVENTS = replace(EVENTS, name="dwd.keyed", key=("id", "time"))

MONDAY = at("06-01 10:00")
TUESDAY = at("06-02 10:00")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, values)


def greatest_value(versions):
    return latest_by_key(versions, KEYED_EVENTS.key, ["value"])


def files_per_partition(table) -> dict[str, int]:
    return {row.partition: row.files for row in file_sizes(table).collect()}


def test_first_file_in_folder_is_written_atomically(spark, tmp_path):
    target = tmp_path / "versions" / "1.json"
    text = "x" * 5_000_000
    observed_sizes = set()
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            Folder(spark, str(tmp_path)).write_new, "versions/1.json", text
        )
        while not write_future.done():
            if target.exists():
                observed_sizes.add(target.stat().st_size)
    assert write_future.result()
    assert observed_sizes | {target.stat().st_size} == {len(text)}


def test_new_table_is_empty_with_declared_schema(warehouse):
    stored_df = warehouse.table(EVENTS).read()
    assert stored_df.dtypes == [*COLUMNS.items(), ("part_day", "date")]
    assert stored_df.collect() == []


def test_table_rejects_mismatched_partitioning(warehouse):
    warehouse.table(EVENTS)
    with pytest.raises(ValueError, match="other partitions"):
        warehouse.table(replace(EVENTS, partitions=by_month("time")))


def test_table_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Warehouse(spark, tmp_path / "lake[1]").table(EVENTS)


def test_empty_append_leaves_no_data_files(warehouse, rows):
    table = warehouse.table(EVENTS)
    assert table.append(rows(), Batch("sender", 0)) == []
    assert list(Path(table.path, "data").iterdir()) == []


def test_conform_matches_by_name_and_requires_columns_without_defaults(spark):
    definition = replace(EVENTS, defaults={"value": "5"})
    input_df = spark.sql(
        "SELECT 'extra' AS other, '2026-06-01 10:00:00' AS time, 1 AS id"
    )
    assert_same_rows(definition.conform(input_df), [(1, MONDAY, 5)])
    with pytest.raises(ValueError, match="lack id"):
        definition.conform(input_df.drop("id"))


def test_batch_append_is_idempotent_after_interruption(warehouse, rows, stops):
    table = warehouse.table(EVENTS)
    first_row = (1, MONDAY, 1)
    second_row = (2, None, 2)
    table.append(rows(first_row), Batch("sender", 0))
    with stops.at(table.path):
        table.append(rows(second_row), Batch("sender", 1))
    assert_same_rows(table.rows(), [first_row])
    for batch_id, row in ((1, second_row), (1, second_row), (0, first_row)):
        table.append(rows(row), Batch("sender", batch_id))
    table.append(rows(first_row), Batch("other", 0))
    assert_same_rows(table.rows(), [first_row, first_row, second_row])


def test_concurrent_appends_all_commit(spark, warehouse, rows):
    values = [(i, MONDAY, i) for i in range(6)]
    run_concurrently(
        spark,
        *(partial(warehouse.table(EVENTS).append, rows(value)) for value in values),
    )
    assert_same_rows(warehouse.table(EVENTS).rows(), values)


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table(KEYED_EVENTS)
    table.replace(rows((1, MONDAY, 1)))
    with pytest.raises(Exception, match="no good"):
        table.replace(
            table.rows().selectExpr(
                "id", "time", "int(raise_error('no good')) AS value"
            )
        )
    assert_same_rows(table.rows(), [(1, MONDAY, 1)])


def test_reads_use_snapshot_isolation(warehouse, rows):
    table = warehouse.table(KEYED_EVENTS)
    table.replace(rows((1, MONDAY, 1)))
    snapshot_df = table.rows()
    table.replace(rows((1, MONDAY, 2)))
    assert_same_rows(snapshot_df, [(1, MONDAY, 1)])


def test_writers_conflict_only_on_same_partition(warehouse, rows):
    table = warehouse.table(KEYED_EVENTS)
    monday_folders = table.replace(rows((1, MONDAY, 1)))
    table.replace(rows((1, TUESDAY, 1)), [])
    table.replace(rows((1, MONDAY, 2)), monday_folders)
    for stale_folders in (monday_folders, []):
        with pytest.raises(WriteConflict):
            table.replace(rows((1, MONDAY, 3)), stale_folders)
    assert_same_rows(table.rows(), [(1, MONDAY, 2), (1, TUESDAY, 1)])


def test_writer_deletes_only_its_own_files(warehouse, rows, monkeypatch):
    monkeypatch.setattr(table_module, "READER_GRACE_SECONDS", 0)
    other_run_folders = warehouse.table(KEYED_EVENTS).replace(rows((1, MONDAY, 1)))
    table = warehouse.table(KEYED_EVENTS)
    del table_module._LOCAL_WRITES[table.path]
    own_folders = table.replace(rows((1, MONDAY, 2)))
    table.replace(rows((1, MONDAY, 3)))
    assert not Path(*table.locations(own_folders)).exists()
    assert table.erase_own(find_obsolete_files(table, 0)) == (
        0,
        [f"data/{other_run_folders[0]}", version_file(1)],
    )
    assert Path(*table.locations(other_run_folders)).exists()
    assert_same_rows(table.rows(), [(1, MONDAY, 3)])


def test_streams_read_exactly_once_across_purge_compaction_and_cleanup(warehouse, rows):
    table = warehouse.table(EVENTS)

    def consume_ids(consumer: str) -> list:
        consumed_rows = []
        checkpoint = warehouse.checkpoint(consumer)
        start(
            table.stream(checkpoint),
            lambda df, _: consumed_rows.extend(df.collect()),
            checkpoint,
            True,
        ).awaitTermination()
        return sorted(row.id for row in consumed_rows)

    def clean_up_and_count_rows() -> int:
        bytes_before = Folder(table.spark, table.path).size_in_bytes()
        bytes_freed, _ = table.erase_own(find_obsolete_files(table, 0))
        assert (
            Folder(table.spark, table.path).size_in_bytes()
            <= bytes_before - bytes_freed
            < bytes_before
        )
        return table.spark.read.parquet(
            f"{table.path}/data", recursiveFileLookup=True
        ).count()

    table.append(rows((1, MONDAY, 0), (2, TUESDAY, 0)))
    assert consume_ids("lagging") == [1, 2]
    table.append(rows((3, at("06-02 09:00"), 0), (4, at("06-03 10:00"), 0)))
    table.append(rows((5, at("06-03 10:00"), 0)), Batch("sender", 0))
    purge_expired_rows(table, at("06-09 10:00"))
    compact(table)
    assert consume_ids("before the clean-up") == [2, 4, 5]
    assert find_obsolete_files(table) == []
    assert clean_up_and_count_rows() == 6
    assert consume_ids("after the clean-up") == [2, 4, 5]

    table.append(rows((6, at("06-03 10:00"), 0)), Batch("sender", 1))
    compact(table)
    assert consume_ids("lagging") == [3, 4, 5, 6]
    assert (
        consume_ids("before the clean-up") == consume_ids("after the clean-up") == [6]
    )
    assert clean_up_and_count_rows() == table.rows().count() == 4
    assert (find_obsolete_files(table, 0), stored_versions(table)) == ([], 1)


def test_writer_retains_folders_in_initial_stream_snapshot(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "READER_GRACE_SECONDS", 0)
    table = warehouse.table(EVENTS)
    consumed_rows = []
    checkpoint = warehouse.checkpoint("slow")
    table.replace(rows((1, MONDAY, 0)))
    stream_df = table.stream(checkpoint)
    table.append(rows((2, MONDAY, 0)))
    compact(table)
    table.erase_own(find_obsolete_files(table, 0))
    start(
        stream_df,
        lambda df, _: consumed_rows.extend(df.collect()),
        checkpoint,
        once=True,
    ).awaitTermination()
    assert_same_rows(consumed_rows, table.rows())
    table.erase_own(find_obsolete_files(table, 0))
    assert table.stored_folders() == table.folders()


def test_cleanup_skips_uncommitted_writes(warehouse, rows, stops):
    table = warehouse.table(EVENTS)
    table.append(rows((1, MONDAY, 0)))
    for write in (table.append, table.replace):
        with stops.at(table.path):
            write(rows((2, TUESDAY, 0)))
    assert (len(table.stored_folders()), find_obsolete_files(table, 0)) == (3, [])


def test_old_versions_are_deleted_across_table_instances(warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "READER_GRACE_SECONDS", 0)
    for batch_id in range(20):
        warehouse.table(EVENTS).mark({"sender": batch_id})
    assert stored_versions(warehouse.table(EVENTS)) == 1


def test_small_upserts_split_daily_partition_into_buckets(warehouse, rows):
    table = warehouse.table(replace(KEYED_EVENTS, slices="id % 4"))
    initial_rows = [
        (row_id, day, 0) for row_id in range(8) for day in (MONDAY, TUESDAY)
    ]
    monday_folder, _ = upsert(table, rows(*initial_rows), greatest_value)
    assert [
        len(upsert(table, rows((row_id, TUESDAY, 1)), greatest_value))
        for row_id in (8, 9)
    ] == [4, 1]
    assert monday_folder in table.folders()
    assert_same_rows(table.rows(), [*initial_rows, (8, TUESDAY, 1), (9, TUESDAY, 1)])
    purge_expired_rows(table, at("06-09 00:00"))
    assert (compact(table), table.rows().count()) == ([], 10)


def test_load_once_does_not_reload_truncated_table(warehouse, rows):
    table = warehouse.table(EVENTS)
    load_once(table, rows((1, MONDAY, 1)))
    table.drop(table.folders())
    load_once(table, rows((1, MONDAY, 1)))
    assert table.folders() == []


@pytest.mark.parametrize(("day", "shuffled"), [("id div 64", False), ("id % 32", True)])
def test_load_history_shuffles_only_unordered_input(spark, warehouse, day, shuffled):
    table = warehouse.table(EVENTS)
    num_tasks = max(16, spark.sparkContext.defaultParallelism)
    time_expr = (
        f"CAST(date_add(DATE '2026-06-01', int({day})) AS TIMESTAMP_NTZ) AS time"
    )
    input_df = spark.range(0, 2048, numPartitions=num_tasks).selectExpr(
        "id", time_expr, "0 AS value"
    )
    assert needs_shuffle(table, input_df) == shuffled
    load_history(table, input_df)
    assert sum(files_per_partition(table).values()) <= 32 + num_tasks
    assert_same_rows(table.rows(), input_df)


def test_upsert_rewrites_only_affected_partitions(warehouse, rows, stops):
    table = warehouse.table(KEYED_EVENTS)
    initial_rows = [(1, MONDAY, 5), (1, TUESDAY, 5), (2, TUESDAY, 5)]
    monday_folder, _ = upsert(table, rows(*initial_rows), greatest_value)
    updates_df = rows((1, TUESDAY, 4), (2, TUESDAY, 6), (3, TUESDAY, None))
    with stops.at(table.path):
        upsert(table, updates_df, greatest_value)
    assert_same_rows(table.rows(), initial_rows)
    upsert(table, updates_df, greatest_value)
    assert monday_folder in table.folders()
    assert_same_rows(
        table.rows(),
        [(1, MONDAY, 5), (1, TUESDAY, 5), (2, TUESDAY, 6), (3, TUESDAY, None)],
    )
    assert {row.time for row in table.rows_since(TUESDAY.date()).collect()} == {TUESDAY}


def test_replace_matching_overwrites_by_key_or_group(warehouse, rows):
    table = warehouse.table(KEYED_EVENTS)
    replace_matching(
        table, rows((1, MONDAY, 5), (None, MONDAY, 5), (1, TUESDAY, 5), (2, TUESDAY, 5))
    )
    replace_matching(table, rows((None, MONDAY, 1)))
    replace_matching(table, rows((3, TUESDAY, 1)), ["time"])
    assert_same_rows(table.rows(), [(1, MONDAY, 5), (None, MONDAY, 1), (3, TUESDAY, 1)])


def test_partial_upsert_updates_only_specified_columns(warehouse, rows):
    table = warehouse.table(TableDefinition("dim.registry", COLUMNS, key=("id",)))
    upsert_columns(table, rows((1, MONDAY, 1), (2, MONDAY, 1)), ["time"], ["value"])
    upsert_columns(
        table,
        rows((1, TUESDAY, None), (3, TUESDAY, 3), (3, MONDAY, 9)),
        ["time"],
        ["value"],
    )
    assert_same_rows(table.rows(), [(1, MONDAY, None), (2, MONDAY, 1), (3, MONDAY, 3)])
    with pytest.raises(ValueError, match="can be updated"):
        upsert_columns(table, rows(), ["time"], ["id"])


def test_month_window_crosses_year_boundary():
    assert month_window(date(2026, 1, 31), back=2, ahead=1) == {
        "2025-11",
        "2025-12",
        "2026-01",
        "2026-02",
    }


def test_expire_months_is_idempotent_and_respects_dry_run(warehouse, rows):
    table = warehouse.table(replace(EVENTS, partitions=by_month("time")))
    retained_rows = [(1, at("03-01 00:00"), 0), (1, at("07-31 23:59"), 0), (1, None, 0)]
    folders = table.append(
        rows(*retained_rows, (1, at("02-28 23:59"), 0), (1, at("08-01 00:00"), 0))
    )
    assert expire_months(table, date(2026, 6, 29), dry_run=True) == [
        "2026-02",
        "2026-08",
    ]
    assert table.folders() == folders
    assert expire_months(table, date(2026, 6, 29)) == ["2026-02", "2026-08"]
    assert expire_months(table, date(2026, 6, 29)) == []
    assert set(table.folders()) < set(folders)
    assert_same_rows(table.rows(), retained_rows)


def test_purge_applies_cutoff_within_partition_and_recovers_from_interruption(
    warehouse, rows, stops
):
    table = warehouse.table(EVENTS)
    as_of = at("06-09 10:00")
    retained_rows = [(1, TUESDAY, 0), (2, None, 0), (3, at("12-01 00:00"), 0)]
    expired_rows = [(4, MONDAY, 0), (5, at("06-02 09:59:59.999999"), 0)]
    table.append(rows(*retained_rows, *expired_rows))
    with stops.at(table.path):
        purge_expired_rows(table, as_of)
    assert_same_rows(table.rows(), retained_rows + expired_rows)
    purge_expired_rows(table, as_of)
    version_after_purge = table.version()
    purge_expired_rows(table, as_of)
    assert table.version() == version_after_purge
    assert_same_rows(table.rows(), retained_rows)


@pytest.mark.parametrize("days", [2, 12])
def test_compaction_preserves_rows_and_reduces_file_count(warehouse, rows, stops, days):
    table = warehouse.table(EVENTS)
    batch_rows = [
        (1, None, 0),
        *((1, at(f"06-{day + 1:02} 10:00"), 0) for day in range(days)),
    ]
    for _ in range(3):
        table.append(rows(*batch_rows))
    with stops.at(table.path):
        compact(table)
    assert_same_rows(table.rows(), 3 * batch_rows)
    assert len(compact(table)) == len(batch_rows)
    assert list(files_per_partition(table).values()) == [1] * len(batch_rows)
    assert compact(table) == []
    assert_same_rows(table.rows(), 3 * batch_rows)


def test_compaction_skips_concurrently_modified_partition(warehouse, rows):
    table = warehouse.table(KEYED_EVENTS)
    initial_folders = table.replace(rows((1, MONDAY, 1), (1, TUESDAY, 1)))
    upsert(table, rows((1, TUESDAY, 2)), greatest_value)
    (compacted_folder,) = table.rearrange(table.rows(initial_folders), initial_folders)
    assert compacted_folder.endswith("part_day=2026-06-01")
    assert_same_rows(table.rows(), [(1, MONDAY, 1), (1, TUESDAY, 2)])


@pytest.mark.parametrize("days", [2, 12])
def test_compaction_splits_large_partition_by_target_size(spark, warehouse, days):
    table = warehouse.table(EVENTS)
    time_expr = f"make_timestamp_ntz(2026, 6, IF(id % 100 = 0, int(id / 100) % {days} + 1, 1), 0, 0, 0)"
    input_df = spark.range(0, 24_000, numPartitions=12).selectExpr(
        "id", f"{time_expr} AS time", "hash(id) AS value"
    )
    table.append(input_df, shuffle=False)
    compact(
        table,
        target_bytes=max(row.bytes for row in file_sizes(table).collect()) // 4 + 1,
    )
    file_counts = files_per_partition(table)
    assert 2 <= file_counts.pop("part_day=2026-06-01") <= 4
    assert set(file_counts.values()) == {1}
    assert_same_rows(table.rows(), input_df)


def test_compaction_limits_task_input_to_target_size(spark, warehouse):
    table = warehouse.table(EVENTS)
    days = 2 * spark.sparkContext.defaultParallelism + 5
    time_expr = (
        f"CAST(date_add(DATE '2026-06-01', int(id % {days})) AS TIMESTAMP_NTZ) AS time"
    )
    input_df = spark.range(0, 100 * days, numPartitions=2).selectExpr(
        "id", time_expr, "hash(id) AS value"
    )
    table.append(input_df, shuffle=False)
    bytes_by_day = {row.partition: row.bytes for row in file_sizes(table).collect()}
    compact(table, target_bytes=max(bytes_by_day.values()))
    task_by_day = {
        file.parent.name: file.name.split("-")[1]
        for file in map(Path, table.read().inputFiles())
    }
    for task in set(task_by_day.values()):
        assert sum(
            size for day, size in bytes_by_day.items() if task_by_day[day] == task
        ) <= max(bytes_by_day.values())
    assert files_per_partition(table) == dict.fromkeys(bytes_by_day, 1)
    assert_same_rows(table.rows(), input_df)
