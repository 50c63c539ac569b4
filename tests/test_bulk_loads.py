"""Bulk loads are written without unnecessary shuffles or copies."""

from pathlib import Path

import pytest

from pulselake.plans.models.hot import upsert_hot
from pulselake.plans.models.snapshots import to_snapshot_versions, upsert_snapshot
from pulselake.warehouse import merges
from pulselake.warehouse.definition import TableDefinition, by_day
from pulselake.warehouse.layers import HOT_HOURLY, SNAPSHOT
from tests.building import make_observation, observations
from tests.comparing import assert_same_rows

EVENTS = TableDefinition(
    "ods.events", {"id": "bigint", "day": "date"}, partitions=by_day("day")
)


def test_unsorted_load_skips_shuffle_when_files_are_large_enough(spark, warehouse):
    table = warehouse.table(EVENTS)
    num_tasks = max(10, spark.sparkContext.defaultParallelism)
    num_days = 10
    num_rows = 2500 * num_tasks * num_days
    day_expr = f"date_add(DATE '2026-06-01', int(id % {num_days})) AS day"
    merges.load_history(
        table,
        spark.range(0, num_rows, numPartitions=num_tasks).selectExpr("id", day_expr),
    )
    assert len(list(Path(table.path).rglob("*.parquet"))) == num_tasks * num_days
    assert_same_rows(
        table.rows().selectExpr("count(*)", "count(DISTINCT id)"),
        [(num_rows, num_rows)],
    )


def test_incremental_load_is_merged_without_checkpoint(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        merges,
        "materialize",
        lambda df: pytest.fail("the load was copied to a checkpoint"),
    )
    snapshot_table = warehouse.table(SNAPSHOT)
    hot_table = warehouse.table(HOT_HOURLY)
    initial_load = [(1, "06-01 10:10", 1), (2, "06-01 10:10", 2)]
    incremental_load = [
        (1, "06-01 10:20", 3),
        (1, "06-01 10:30", 4),
        (2, "06-01 10:05", 5),
        *[(3, "06-02 10:00", 6)] * 2,
    ]
    for load in (initial_load, incremental_load):
        df = observations(spark, *(make_observation(*values) for values in load))
        upsert_snapshot(snapshot_table, to_snapshot_versions(df))
        upsert_hot(hot_table, df)
    assert_same_rows(
        snapshot_table.rows().select("repo_id", "stars"), [(1, 4), (2, 2), (3, 6)]
    )
    assert_same_rows(
        hot_table.rows().select("repo_id", "current_stars"), [(1, 4), (2, 2), (3, 6)]
    )
