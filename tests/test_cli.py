"""End-to-end tests for the CLI, from message ingestion to SQL queries."""

import re
from pathlib import Path

import pytest

from pulselake.cli import RAW_STREAMS, build_parser, main, parse_time
from pulselake.jobs import JOBS
from pulselake.sources.inputs import DETAIL_MESSAGES, OBSERVATION_MESSAGES
from pulselake.streaming.sql_delivery import embedded_database_url, hot_sql_table
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import RAW_OBSERVATIONS
from tests.building import at, write_inputs, message, make_observation, observations
from tests.comparing import assert_same_rows


def test_parse_time_normalizes_to_utc():
    assert (
        parse_time("2026-06-01T12:00:00+02:00")
        == parse_time("2026-06-01 10:00")
        == at("06-01 10:00")
    )


def test_job_parameters_map_to_cli_options():
    argv = ["--data", "in", "--warehouse", "out", "--as-of", "2026-06-01", "--dry-run"]
    options = build_parser().parse_args(["run", "hot_partition_expiry", *argv])
    assert (options.warehouse_dir, options.as_of, options.dry_run) == (
        "out",
        at("06-01 00:00"),
        True,
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))


def test_stream_maintain_and_sql_commands_end_to_end(
    spark, tmp_path, warehouse, capsys
):
    payload = {
        "repo_id": 1,
        "repo_name": "ann/kit",
        "stars": 5,
        "crawl_batch": "poll",
        "data_type": "issues",
    }
    messages = [message(0, "06-01 10:00", payload)]
    data_dir = write_inputs(
        tmp_path,
        {
            "repo_messages": messages,
            "detail_messages": messages,
            "language_categories": (),
        },
    )
    observations_path = OBSERVATION_MESSAGES.path(data_dir)
    details_path = DETAIL_MESSAGES.path(data_dir)
    url = embedded_database_url(warehouse)
    for stream_args in (
        ["realtime", "--source", observations_path],
        ["serving", "--source", observations_path],
        ["replica"],
        ["ingest", "--details", "--source", details_path],
        ["enrich", "--source", observations_path, "--data", data_dir],
        ["match", "--source", observations_path, "--detail-source", details_path],
        ["sql-store", "--source", observations_path, "--url", url],
    ):
        main(["stream", *stream_args, "--warehouse", warehouse.root, "--once"])
    assert hot_sql_table(spark, url).read().count() == 1

    main(
        [
            "maintain",
            "--warehouse",
            warehouse.root,
            "--retain-as-of",
            "2026-06-29",
            "--grace-seconds",
            "0",
        ]
    )
    assert re.search(
        r"ods_trending_raw: .* [1-9]\d* bytes freed", capsys.readouterr().out
    )
    tables = (
        "ods_trending_raw",
        "ods_detail_raw",
        "dws_repo_daily_agg",
        "enriched_observations",
        "detail_matches",
    )
    count_exprs = ", ".join(
        f"(SELECT count(*) FROM {table}) AS {table}" for table in tables
    )
    main(
        [
            "sql",
            f"SELECT {count_exprs}",
            "--warehouse",
            warehouse.root,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), [(0, 0, 1, 1, 1)])


@pytest.mark.parametrize("name", RAW_STREAMS)
def test_stream_consumes_raw_table(concurrently, name):
    def check(spark, name):
        warehouse = Warehouse(spark)
        observations_df = observations(
            spark,
            make_observation(1, "06-01 10:00", 1),
            make_observation(1, "06-01 12:00", 2),
        )
        warehouse.table(RAW_OBSERVATIONS).append(observations_df)
        argv = [
            "stream",
            name,
            "--warehouse",
            warehouse.root,
            "--once",
            "--restarts",
            "0",
        ]
        options = build_parser().parse_args(argv)
        options.handler(spark, options)
        assert len(warehouse.tables()) > 1
        assert all(
            table.folders()
            for table in warehouse.tables()
            if "quarantine" not in table.definition.name
        )

    concurrently(check)
