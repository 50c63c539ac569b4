"""Tests for topics, collector output, the SQL store and the shared directory. URLs and malformed bodies are fake."""

import json
from types import SimpleNamespace

import pytest

from pulselake.jobs import JOBS
from pulselake.plans.collector.search import SEARCH_QUARANTINE, collect_search_responses
from pulselake.session import (
    INITIAL_PARTITIONS_SETTING,
    SHARED_DIR_SETTING,
    default_settings,
    get_shared_dir,
    shuffle_settings,
)
from pulselake.streaming.ingest import ods_ingest_stream
from pulselake.streaming.sql_delivery import embedded_database_url, hot_sql_store_upsert
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.sql_store import SqlTable, dialect_for
from tests.building import at, make_df, write_input, message, make_observation
from tests.comparing import assert_same_rows


def test_directory_source_reads_from_starting_offset(spark, tmp_path):
    data_dir = write_input(
        tmp_path,
        "repo_messages",
        [message(offset, None, {"repo_id": offset}) for offset in (1, 5, 9)],
    )
    assert_same_rows(
        ods_ingest_stream(spark, data_dir, start_at="5").select("repo_id"), [(5,), (9,)]
    )
    with pytest.raises(ValueError, match="a folder is read from"):
        ods_ingest_stream(spark, data_dir, start_at="latest")


def test_collector_output_is_ingested_into_raw_table(spark, sample_dir, tmp_path):
    topic = str(tmp_path / "topic")
    published_df = collect_search_responses(spark, sample_dir, destination=topic)
    stored_df = ods_ingest_stream(spark, sample_dir, source=topic)
    assert_same_rows(
        stored_df.select(*published_df.columns),
        published_df.fillna({"language": "Unknown"}),
    )


def test_invalid_search_input_is_quarantined_once_with_reason(
    spark, tmp_path, warehouse
):
    counts = {"stargazers_count": 1, "forks_count": 0}
    item = {
        "id": 1,
        "full_name": "ann/kit",
        "html_url": "https://code.example",
        **counts,
    }
    cases = [
        (403, "{}"),
        (200, '{"items": ['),
        (200, "{}"),
        (200, json.dumps({"items": [item, {"id": 2}]})),
    ]
    responses = [
        (response_id, "poll", "time", 1, status, body)
        for response_id, (status, body) in enumerate(cases)
    ]
    data_dir = write_input(tmp_path, "search_responses", responses)
    for _ in range(2):
        assert collect_search_responses(spark, data_dir, warehouse.root).count() == 1
    quarantine_df = (
        warehouse.table(SEARCH_QUARANTINE)
        .rows()
        .select("response_id", "item_index", "reason", "content")
    )
    expected = [
        (0, None, "failed_response", "{}"),
        (1, None, "broken_body", '{"items": ['),
        (2, None, "no_item_list", "{}"),
        (3, 1, "incomplete_item", '{"id":2}'),
    ]
    assert_same_rows(quarantine_df, expected)


def test_sql_upsert_limits_flush_size_and_applies_only_newer_rows(spark, warehouse):
    columns = {
        "slot": "string",
        "id": "bigint",
        "time": "timestamp_ntz",
        "name": "string",
        "stars": "bigint",
    }
    table = SqlTable(
        spark,
        embedded_database_url(warehouse),
        "hours",
        columns,
        key=["id", "slot"],
        connections=1,
    )

    def upsert_rows(*rows) -> int:
        table.create()
        return table.upsert(make_df(spark, columns, rows), ["time"], flush_rows=4)

    rows = [
        ("o'clock", i, at("03-08 02:30:00.000001"), "Ann/é🚀 ", i) for i in range(10)
    ]
    assert upsert_rows(*rows) == 3
    assert upsert_rows(*rows) == 0
    newer = ("o'clock", 0, at("03-09 00:00"), "", None)
    older = ("o'clock", 1, at("03-01 00:00"), "old", 0)
    assert upsert_rows(newer, older) == 1
    assert_same_rows(table.read(), [newer, *rows[1:]])


def test_sql_dialect_is_selected_by_url_scheme():
    def build_upsert_sql(scheme: str) -> str:
        return dialect_for(f"{scheme}://db").upsert("t", ["k", "row_version"], ["k"])

    assert build_upsert_sql("mysql") == (
        "INSERT INTO t (k, row_version) VALUES (%s, %s) ON DUPLICATE KEY UPDATE "
        "row_version = IF(VALUES(row_version) > row_version, VALUES(row_version), row_version)"
    )
    assert build_upsert_sql("postgresql") == build_upsert_sql("sqlite").replace(
        "?", "%s"
    )
    with pytest.raises(ValueError, match="starts with one of"):
        build_upsert_sql("jdbc")


def test_paginated_sql_read_returns_all_rows_across_full_key_range(spark, warehouse):
    columns = {
        "id": "bigint",
        "slot": "string",
        "name": "string",
        "time": "timestamp_ntz",
    }
    table = SqlTable(
        spark, embedded_database_url(warehouse), "wide", columns, key=["id", "slot"]
    )
    table.create()
    assert table.read().collect() == []
    values = [
        (-(2**63), None, None),
        (-1, "007", at("06-01 10:00")),
        (0, "a\x00b", None),
        (2**63 - 1, "", None),
    ]
    rows = [
        (row_id, slot, name, time)
        for row_id, name, time in values
        for slot in ("", "A", "a")
    ]
    table.upsert(make_df(spark, columns, rows), ["time"])
    assert_same_rows(table.read(page_rows=2), rows)


def test_sql_store_parallelism_matches_connection_count(
    spark, tmp_path, warehouse, monkeypatch
):
    flush_counts = []
    original_upsert = SqlTable.upsert
    monkeypatch.setattr(
        SqlTable, "upsert", lambda *args: flush_counts.append(original_upsert(*args))
    )
    messages = [
        message(i, "06-01 10:00", make_observation(i, "06-01 10:00", 1))
        for i in range(60)
    ]
    stored_df = hot_sql_store_upsert(
        spark,
        write_input(tmp_path, "repo_messages", messages),
        warehouse.root,
        connections=3,
    )
    assert flush_counts == [3]
    partition_ids = stored_df.selectExpr("spark_partition_id()").collect()
    assert (len(partition_ids), len(set(partition_ids))) == (60, 3)


def test_temporary_warehouse_uses_configured_shared_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={SHARED_DIR_SETTING: f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert Warehouse(session).root.startswith(f"{tmp_path}/warehouse-")


def test_cluster_requires_shared_dir_setting():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_shuffle_partitions_scale_with_input_size(spark):
    partition_counts = [
        int(shuffle_settings(spark, size)[INITIAL_PARTITIONS_SETTING])
        for size in (0, 1 << 40)
    ]
    assert partition_counts == [8, 2048]


def test_default_settings_preserve_user_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    "name", ["collect_search_responses", "detail_fetch_targets", "search_poll_health"]
)
def test_page_with_duplicate_json_keys_is_not_dropped(spark, tmp_path, name):
    item = '"id": 7, "full_name": "ann/kit", "html_url": "u", "stargazers_count": 5, "forks_count": 1'

    def run_job(folder: str, json_fields: str) -> list:
        page = (
            1,
            "poll",
            "2026-06-01T10:00:00+00:00",
            1,
            200,
            f'{{"items": [{{{json_fields}}}]}}',
        )
        return JOBS[name](
            spark.newSession(),
            write_input(tmp_path / folder, "search_responses", [page]),
        ).collect()

    assert (
        run_job("repeated", f'"size": 1, "size": 2, "forks_count": 0, {item}')
        == run_job("plain", item)
        != []
    )
