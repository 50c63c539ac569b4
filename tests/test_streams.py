"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or interruptions."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pulselake.jobs import JOBS, equivalent_sql
from pulselake.sources.inputs import OBSERVATION_MESSAGES, OBSERVATIONS
from pulselake.streaming import (
    boards,
    dedup,
    enrich,
    ingest,
    layers,
    matching,
    star_log,
    windows,
)
from pulselake.streaming.feed import SNAPSHOT_FEED, snapshot_feed_run
from pulselake.streaming.runner import start, supervise
from pulselake.warehouse.layers import (
    LINEAGE_LOG,
    RAW_OBSERVATIONS,
    SNAPSHOT,
    STARS_CHANGELOG,
)
from pulselake.warehouse.upkeep import compact
from tests.awkward import generate_edge_case_tables
from tests.building import (
    at,
    make_df,
    write_input,
    write_inputs,
    message,
    make_observation,
    observations,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    read_module_sql,
)


def uncommit_last_batch(warehouse_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a batch that was written but not yet committed."""
    for commits_dir in warehouse_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a function that appends observations to the input and runs a streaming job on them."""

    def run_job(job, *rows, **options):
        return job(
            spark,
            write_input(tmp_path, "repo_observations", rows),
            warehouse.root,
            **options,
        )

    return run_job


# Maps each watermarked stream to the warehouse layer where a failure is injected.
REPLAYED_STREAMS = {
    "stream_detail_match": "dwd",
    "stream_dedup_within_watermark": "dwd",
    "stream_hourly_windows": "dws",
    "stream_five_minute_windows": "dws",
}


@pytest.mark.parametrize("name", REPLAYED_STREAMS)
def test_replay_in_small_batches_matches_reference_sql(
    concurrently, awkward_dir, tmp_path, stops, name
):
    def check(spark, name):
        warehouse_dir = tmp_path / name

        def run_job():
            return JOBS[name](spark, awkward_dir, str(warehouse_dir), step_bytes=1)

        with stops.at(warehouse_dir / REPLAYED_STREAMS[name]):
            run_job()
        run_job()
        uncommit_last_batch(warehouse_dir)
        assert_matches_sql(run_job(), equivalent_sql(JOBS[name]), awkward_dir)
        assert list(warehouse_dir.glob("checkpoints/dw*/commits/5"))

    concurrently(check)


@pytest.mark.parametrize("step_bytes", [1, 1 << 40])
@pytest.mark.parametrize("name", list(REPLAYED_STREAMS)[:3])
def test_second_replay_accepts_rows_within_watermark_and_lagging_topic(
    concurrently, tmp_path, name, step_bytes
):
    def check(spark, name, step_bytes):
        data_dir = tmp_path / f"{name}-{step_bytes}"

        def run_job(repo_times: list[str], detail_times: list[str]):
            def make_messages(times):
                payload = {"repo_id": 1, "crawl_batch": "poll"}
                return [
                    message(int(time.replace(":", "")), f"06-01 {time}", payload)
                    for time in times
                ]

            rows = [
                make_observation(
                    1, f"06-01 {time}", len(repo_times), record_id=time[:4]
                )
                for time in repo_times
            ]
            write_inputs(
                data_dir,
                {
                    "repo_observations": rows,
                    "repo_messages": make_messages(repo_times),
                    "detail_messages": make_messages(detail_times),
                },
            )
            return JOBS[name](spark, str(data_dir), str(data_dir / "lake"), step_bytes)

        run_job(["10:00:00", "10:40:00", "11:30:00"], ["10:01:00"])
        result_df = run_job(
            ["11:30:00", "11:29:55", "11:35:00", "13:00:00"], ["10:41:00"]
        )
        assert_matches_sql(result_df, equivalent_sql(JOBS[name]), data_dir)
        assert result_df.count() >= 2

    concurrently(check)


def test_split_stream_join_matches_reference_sql(spark, awkward_dir):
    job = JOBS["stream_detail_match"]
    assert_matches_sql(
        job(spark, awkward_dir, splits=3), equivalent_sql(job), awkward_dir
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_detail_ingest_preserves_json_payload_values(spark, request, tables):
    def normalize_payloads(rows):
        return [
            (*row[:3], row[3] and json.dumps(json.loads(row[3])), *row[4:])
            for row in rows
        ]

    data_dir = request.getfixturevalue(tables)
    expected = query_duckdb(read_module_sql(ingest, "decoded_details"), data_dir)
    actual = ingest.ods_detail_ingest_stream(spark, data_dir).collect()
    assert_same_rows(normalize_payloads(actual), normalize_payloads(expected))


def test_payload_of_any_type_is_stored_as_json(spark, tmp_path):
    payloads = [
        "text",
        '["looks like a list"]',
        "",
        1.5,
        True,
        {"b": None, "a": [2**70]},
        [{"t": "é\n🚀"}],
        [],
        None,
    ]
    messages = [
        message(offset, None, {"repo_id": offset, "payload": value})
        for offset, value in enumerate(payloads)
    ]
    actual = (
        ingest.ods_detail_ingest_stream(
            spark, write_input(tmp_path, "detail_messages", messages)
        )
        .sort("repo_id")
        .collect()
    )
    assert [row.payload and json.loads(row.payload) for row in actual] == payloads
    assert [row.payload is None for row in actual] == [
        value is None for value in payloads
    ]
    assert [row.payload_entries for row in actual] == [
        len(v) if isinstance(v, list) else None for v in payloads
    ]


def test_malformed_messages_are_quarantined_once_with_offsets(
    spark, tmp_path, warehouse, stops
):
    # The malformed values are synthetic.
    values = [{"repo_id": 1}, '{"repo_id": 2', None, "[]", {}]
    data_dir = write_input(
        tmp_path,
        "repo_messages",
        [message(n, "06-01 10:00", value) for n, value in enumerate(values)],
    )
    with stops.at(warehouse.table(RAW_OBSERVATIONS).path):
        ingest.ods_ingest_stream(spark, data_dir, warehouse.root)
    stored_df = ingest.ods_ingest_stream(spark, data_dir, warehouse.root)
    assert_same_rows(
        stored_df.select("repo_id", "language", "license"),
        [(1, "Unknown", ""), (None, "Unknown", "")],
    )
    quarantine_df = warehouse.table(ingest.OBSERVATION_FEED.quarantine).rows()
    assert_same_rows(
        quarantine_df.select("msg_offset", "msg_value"),
        [(1, values[1]), (2, None), (3, "[]")],
    )


def test_realtime_pipeline_records_lineage(spark, tmp_path, warehouse):
    repo_message = message(
        0,
        "06-01 10:00",
        {"repo_id": 1, "repo_name": "ann/kit", "crawl_batch": "poll-1"},
    )
    layers.realtime_layers_run(
        spark, write_input(tmp_path, "repo_messages", [repo_message]), warehouse.root
    )
    for definition in layers.DERIVED_TABLES:
        audit_df = warehouse.table(definition).rows().select("etl_time", "source_batch")
        assert_same_rows(audit_df, [(at("06-01 10:00"), "poll-1")])
    lineage_df = (
        warehouse.table(LINEAGE_LOG).rows().select("source_table", "target_table")
    )
    assert_same_rows(
        lineage_df,
        [(source.name, target.name) for source, target in layers.DEPENDENCIES],
    )


def test_realtime_pipeline_starts_from_bootstrapped_history(spark, tmp_path, warehouse):
    history = [
        make_observation(1, "05-01 10:00", 1),
        make_observation(1, "06-01 09:00", 5),
    ]
    messages = [
        message(0, "06-01 10:00", {"repo_id": 1, "repo_name": "ann/kit", "stars": 8})
    ]
    data_dir = write_inputs(
        tmp_path,
        {"repo_observations": history, "repo_details": (), "repo_messages": messages},
    )
    JOBS["warehouse_bootstrap"](spark, data_dir, warehouse.root)
    daily_df = layers.realtime_layers_run(spark, data_dir, warehouse.root)
    metrics_df = daily_df.select(
        "stat_date", "snapshot_stars", "daily_stars_delta", "hot_rows"
    )
    assert_same_rows(metrics_df, [("2026-05-01", 1, 0, 1), ("2026-06-01", 8, 3, 2)])


def test_invalid_hot_table_rows_are_quarantined(feed, warehouse):
    valid_row = make_observation(1, "06-01 10:00", 1)
    time = "06-01 10:30"
    invalid_rows = [
        make_observation(1, time, 2, repo_name=None),
        make_observation(None, time, 3),
        make_observation(1, None, 4),
    ]
    assert_same_rows(
        feed(layers.hot_hourly_stream, valid_row, *invalid_rows).select(
            "current_stars"
        ),
        [(1,)],
    )
    assert_same_rows(
        warehouse.table(layers.HOT_QUARANTINE).rows().select("stars"),
        [(2,), (3,), (4,)],
    )


def test_raw_table_compaction_does_not_redeliver_rows(spark, warehouse):
    raw_table = warehouse.table(RAW_OBSERVATIONS)
    for minute in ("00", "05", "10"):
        raw_table.append(
            observations(spark, make_observation(1, f"06-01 10:{minute}", 1))
        )
        compact(raw_table)
        hourly_df = JOBS["stream_latency_alarms"](spark, warehouse.root, warehouse.root)
    assert_same_rows(hourly_df.select("hour_slot", "row_cnt"), [("2026-06-01/10", 3)])


def test_window_is_emitted_once_when_watermark_passes_its_end(feed):
    job = windows.stream_hourly_windows
    closed_windows = [(1, at("06-01 10:00"), 2, 7, 2, 0)]
    first_batch = [
        make_observation(1, "06-01 10:00", 5),
        make_observation(1, "06-01 11:00:09.999", 9),
    ]
    assert feed(job, *first_batch).collect() == []
    assert_same_rows(
        feed(
            job,
            make_observation(1, "06-01 10:59:59.999", 7),
            make_observation(2, "06-01 11:00:10", 1),
        ),
        closed_windows,
    )
    assert_same_rows(feed(job, make_observation(1, "06-01 10:30", 99)), closed_windows)


def test_dedup_drops_duplicates_within_watermark_and_evicts_expired_state(feed):
    def make_record(time: str, record_id: str = "a") -> dict:
        return make_observation(1, f"06-01 {time}", 1, record_id=record_id)

    job = dedup.stream_dedup_within_watermark
    feed(job, make_record("10:00:00"), make_record("10:00:00"))
    assert_same_rows(
        feed(job, make_record("10:00:05"), make_record("10:30:00", "b")), [("a", 1)]
    )
    assert_same_rows(
        feed(job, make_record("11:00:00"), make_record("11:00:20", "c")),
        [("a", 2), ("b", 1)],
    )


def test_exact_dedup_rewrites_partition_only_for_earlier_duplicate(feed, warehouse):
    job = dedup.stream_dedup_records
    table = warehouse.table(dedup.UNIQUE_RECORDS)
    feed(job, make_observation(1, "06-02 10:00", 5, record_id="a"))
    initial_folders = table.folders()
    feed(
        job,
        make_observation(1, "06-03 10:00", 6, record_id="a"),
        make_observation(1, "06-02 10:00", 7, record_id="A"),
    )
    assert set(initial_folders) < set(table.folders())
    deduplicated_df = feed(job, make_observation(1, "06-01 10:00", 8, record_id="a"))
    assert_same_rows(deduplicated_df.select("record_id", "stars"), [("a", 8), ("A", 7)])


def test_late_reading_deletes_updates_or_inserts_next_changelog_entry(feed, warehouse):
    def ingest_and_get_changes(*rows):
        changelog = (
            feed(star_log.stream_stars_changelog, *rows)
            .filter("repo_id = 1")
            .sort("event_time")
            .collect()
        )
        return [
            (entry.event_time.day, entry.stars_before, entry.stars_after)
            for entry in changelog
        ]

    history = [
        make_observation(1, f"06-{day} 10:00", stars)
        for day, stars in (("01", 5), ("10", 8), ("20", 8))
    ]
    assert ingest_and_get_changes(*history, make_observation(2, "06-10 10:00", 1)) == [
        (1, None, 5),
        (10, 5, 8),
    ]
    first_day_folder = warehouse.table(STARS_CHANGELOG).folders()[0]
    assert ingest_and_get_changes(make_observation(1, "06-05 10:00", 8)) == [
        (1, None, 5),
        (5, 5, 8),
    ]
    assert ingest_and_get_changes(make_observation(1, "06-15 10:00", 9)) == [
        (1, None, 5),
        (5, 5, 8),
        (15, 8, 9),
        (20, 9, 8),
    ]
    assert first_day_folder in warehouse.table(STARS_CHANGELOG).folders()
    assert warehouse.table(STARS_CHANGELOG).rows().filter("repo_id = 2").count() == 1


def test_repo_reenters_leaderboard_with_cumulative_gain(feed):
    job = boards.stream_gain_leaderboard
    morning = "06-01 08:00"
    noon = "06-01 12:00"
    initial_df = feed(
        job,
        make_observation(1, morning, 0),
        make_observation(1, noon, 5),
        make_observation(2, morning, 10),
        n=1,
    )
    assert_same_rows(initial_df, [("2026-06-01", 1, 1, 5, 5)])
    assert_same_rows(
        feed(job, make_observation(2, noon, 17), n=1), [("2026-06-01", 1, 2, 17, 7)]
    )


def test_leaderboard_rewrites_only_changed_partitions(feed, warehouse):
    feed(
        boards.stream_gain_leaderboard,
        make_observation(1, "06-01 08:00", 0),
        make_observation(1, "06-02 08:00", 0),
    )
    monday_folder, tuesday_folder = warehouse.table(boards.LEADERBOARD).folders()
    feed(boards.stream_gain_leaderboard, make_observation(1, "06-02 09:00", 4))
    assert {monday_folder, tuesday_folder} & set(
        warehouse.table(boards.LEADERBOARD).folders()
    ) == {monday_folder}


def test_change_feed_matches_snapshot_after_applying_retractions(feed, warehouse):
    rows = generate_edge_case_tables(seed=4)["repo_observations"]
    columns = ["repo_id", "snapshot_date", "etl_time", "stars", "url"]
    feed(snapshot_feed_run, *rows[::2])
    initial_folders = set(warehouse.table(SNAPSHOT_FEED).folders())
    feed(snapshot_feed_run, *rows[1::2])
    assert initial_folders < set(warehouse.table(SNAPSHOT_FEED).folders())
    signed_counts_df = (
        warehouse.table(SNAPSHOT_FEED)
        .rows()
        .selectExpr(*columns, "IF(op = '+', copies, -copies) AS n")
    )
    net_counts_df = signed_counts_df.groupBy(*columns).sum("n").filter("`sum(n)` != 0")
    assert_same_rows(
        net_counts_df, warehouse.table(SNAPSHOT).rows().selectExpr(*columns, "1")
    )


def test_language_change_retracts_previous_contribution(feed):
    feed(
        boards.stream_language_totals,
        make_observation(1, "06-01 08:00", 5, language="Old"),
    )
    totals_df = feed(
        boards.stream_language_totals,
        make_observation(1, "06-01 09:00", 6, language="New"),
    )
    assert_same_rows(totals_df, [("2026-06-01", "New", 1, 6, 0)])


def test_enrichment_picks_up_dimension_update_in_next_batch(spark, tmp_path, warehouse):
    for offset in range(2):
        data_dir = write_input(
            tmp_path, "repo_messages", [message(offset, "06-01 10:00", {"repo_id": 1})]
        )
    schema = OBSERVATION_MESSAGES.read(spark, data_dir).schema
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .load(OBSERVATION_MESSAGES.path(data_dir))
    )
    dim_snapshots = (
        enrich.first_listings(observations(spark, *rows))
        for rows in ([], [make_observation(1, "05-01 10:00", 1)])
    )
    categories_df = make_df(
        spark, {"language_name": "string", "category": "string"}, []
    )
    enrich.start_enrichment(
        stream_df, warehouse, lambda: next(dim_snapshots), categories_df, once=True
    ).awaitTermination()
    assert_same_rows(
        warehouse.table(enrich.ENRICHED_MESSAGES).rows().select("is_new"),
        [(True,), (False,)],
    )


def test_supervisor_enforces_restart_limit(spark, tmp_path):
    data_dir = write_input(
        tmp_path, "repo_observations", [make_observation(1, "06-01 10:00", 1)]
    )
    attempts = []
    stream_df = OBSERVATIONS.stream(spark, data_dir, str(tmp_path / "checkpoint"))

    def fail_three_times(_, batch):
        attempts.append(batch)
        if len(attempts) <= 3:
            raise RuntimeError("not yet")

    def start_query():
        return start(
            stream_df, fail_three_times, str(tmp_path / "checkpoint"), once=True
        )

    with pytest.raises(StreamingQueryException):
        supervise(start_query, restarts=1, pause_seconds=0)
    supervise(start_query, restarts=1, pause_seconds=0)
    assert attempts == 4 * attempts[:1]


def test_supervisor_resets_restart_count_after_progress(spark, tmp_path):
    for stars in range(3):
        data_dir = write_input(
            tmp_path, "repo_observations", [make_observation(1, "06-01 10:00", stars)]
        )
    stream_df = (
        spark.readStream.schema("stars bigint")
        .option("maxFilesPerTrigger", 1)
        .load(OBSERVATIONS.path(data_dir))
    )
    attempts = []

    def fail_every_batch_once(_, batch):
        attempts.append(batch.number)
        if attempts.count(batch.number) == 1:
            raise RuntimeError("not yet")

    checkpoint = str(tmp_path / "checkpoint")
    supervise(
        lambda: start(stream_df, fail_every_batch_once, checkpoint, once=True),
        restarts=1,
        pause_seconds=0,
    )
    assert attempts == [0, 0, 1, 1, 2, 2]


def test_failed_maintenance_task_is_retried_without_stopping_stream(
    spark, tmp_path, caplog
):
    data_dir = write_input(
        tmp_path, "repo_observations", [make_observation(1, "06-01 10:00", 1)]
    )
    stream_df = spark.readStream.schema("stars bigint").load(
        OBSERVATIONS.path(data_dir)
    )
    query = start(stream_df, lambda *_: None, str(tmp_path / "checkpoint"), once=False)
    active_states = []

    def fail_once_then_stop():
        active_states.append(query.isActive)
        if len(active_states) == 1:
            raise OSError("the store is busy")
        query.stop()

    supervise(lambda: query, restarts=0, chore=fail_once_then_stop, chore_seconds=1)
    assert active_states == [True, True]
    assert "the store is busy" in caplog.text
