"""Tests for jobs on a persistent warehouse: bootstrap, scheduled runs, incremental loads, maintenance and logging."""

import json
from datetime import date, datetime
from itertools import pairwise

import pytest

from pulselake.jobs import JOBS, equivalent_sql
from pulselake.plans.governance import provenance, quality
from pulselake.plans.governance.checks import AcceptedRange, NotNull, Unique, run_checks
from pulselake.plans.governance.lineage import lineage_rebuild_order
from pulselake.plans.governance.message_audits import consumer_lag_check
from pulselake.plans.models import hot, languages, repositories, snapshots, stars
from pulselake.plans.operations import housekeeping, maintenance, marts, nightly
from pulselake.plans.operations.bootstrap import warehouse_bootstrap
from pulselake.plans.operations.maintenance import maintain
from pulselake.plans.serving import history, rankings
from pulselake.warehouse import layers
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.upkeep import purge_expired_rows
from tests.awkward import generate_edge_case_tables
from tests.building import (
    at,
    write_input,
    write_inputs,
    message,
    make_observation,
    observations,
)
from tests.comparing import assert_matches_sql, assert_same_rows, read_module_sql

MERGING_JOBS = (
    "stream_stars_changelog",
    "stars_changelog",
    "ads_language_trend",
    "ads_global_metrics",
    "approx_distinct_repos",
    "dim_repo_scd1",
    "dwd_snapshot_stream",
    "hot_hourly_stream",
    "hot_bucketed_layout",
    "stream_gain_leaderboard",
    "stream_language_totals",
    "upsert_url_only",
)


@pytest.fixture
def load(spark, tmp_path_factory, warehouse):
    """Return a function that runs a job against the test warehouse using only the given observations."""

    def run_job(job, *rows, **options):
        tables = {
            "repo_observations": rows,
            "repo_details": (),
            "language_categories": [("b", "Web")],
        }
        return job(
            spark,
            write_inputs(tmp_path_factory.mktemp("load"), tables),
            warehouse.root,
            **options,
        )

    return run_job


@pytest.fixture(scope="module")
def marts_without_raw_rows(spark, awkward_dir) -> Warehouse:
    warehouse = Warehouse(spark)
    marts.marts_batch_run(spark, awkward_dir, warehouse.root)
    return warehouse


def test_bootstrap_creates_core_tables_idempotently(load, warehouse):
    first_run = load(
        warehouse_bootstrap, make_observation(1, "06-01 10:00", 1)
    ).collect()
    assert (len(first_run), {row.layer for row in first_run}) == (
        10,
        {"ods", "dwd", "dim", "dws", "ads"},
    )
    assert all(row.created for row in first_run)
    versions = [table.version() for table in warehouse.tables()]

    second_run = load(
        warehouse_bootstrap, make_observation(2, "06-02 10:00", 1)
    ).collect()
    assert not any(row.created for row in second_run)
    assert {row.table_name: row.row_cnt for row in second_run if row.row_cnt} == {
        layers.RAW_OBSERVATIONS.name: 1
    }
    assert [table.version() for table in warehouse.tables()] == versions
    assert all(table.definition in layers.CORE_TABLES for table in warehouse.tables())


def test_nightly_run_recovers_from_interruption_and_logs_quality_and_lineage(
    spark, awkward_dir, warehouse, stops
):
    with stops.at(f"{warehouse.root}/dws"):
        nightly.nightly_batch_run(spark, awkward_dir, warehouse.root)
    report_df = nightly.nightly_batch_run(
        spark, awkward_dir, warehouse.root, etl_time=at("06-30 00:30")
    )
    assert_matches_sql(
        report_df, equivalent_sql(nightly.nightly_batch_run), awkward_dir
    )

    checks_df = report_df.filter("stage = 'check'").selectExpr(
        "'dwd.stg_repo_daily:' || item", "status", "amount"
    )
    summary_df = quality.quality_log_summary(spark, warehouse.root)
    assert_same_rows(
        summary_df.select("check_name", "last_status", "failed_rows"), checks_df
    )
    lineage_df = (
        warehouse.table(layers.LINEAGE_LOG).rows().select("batch_id", "etl_time")
    )
    assert_same_rows(lineage_df, 3 * [("nightly_20260630003000", at("06-30 00:30"))])
    rebuild_order = dict(
        lineage_rebuild_order(spark, warehouse.root)
        .select("table_name", "wave")
        .collect()
    )
    dependency_levels = [
        (rebuild_order[source.name], rebuild_order[target.name])
        for source, target in nightly.DEPENDENCIES
    ]
    assert dependency_levels == [(0, 1), (1, 2), (1, 2)]


def test_incremental_load_preserves_history_and_uses_it_for_growth_rate(
    load, warehouse
):
    initial_rows = [
        make_observation(1, "05-31 10:00", 4),
        make_observation(1, "05-31 10:30", 10),
        make_observation(1, "06-03 10:00", 11),
    ]
    load(
        marts.marts_batch_run,
        *initial_rows,
        make_observation(2, "06-03 10:00", 0, language="Abandoned"),
    )
    cold_table = warehouse.table(layers.COLD_DAILY)
    cold_table.drop(cold_table.folders()[:1])

    late_rows = [
        make_observation(1, "06-03 10:30", 15),
        make_observation(2, "06-03 11:00", 0),
    ]
    report_df = load(marts.marts_batch_run, *late_rows, since=date(2026, 6, 2))
    assert {row.status for row in report_df.collect()} == {"PASS"}
    trend_df = (
        warehouse.table(layers.LANGUAGE_TREND)
        .rows()
        .select("language", "total_stars", "stars_growth_rate")
    )
    assert_same_rows(trend_df, [("Velmora", 10, 0.0), ("Velmora", 15, 0.5)])
    metrics_df = (
        warehouse.table(layers.GLOBAL_METRICS)
        .rows()
        .select("stat_date", "total_stars_added")
    )
    assert_same_rows(metrics_df, [(date(2026, 5, 31), 6), (date(2026, 6, 3), 4)])


def test_changelog_resumes_after_old_entries_are_purged(load, warehouse):
    recent_rows = [
        make_observation(1, "06-25 10:00", 5),
        make_observation(2, "06-25 10:00", 5),
        make_observation(2, "06-26 10:00", 6),
    ]
    load(
        stars.stars_changelog,
        *(make_observation(repo, "04-01 10:00", 5) for repo in (1, 2, 3)),
        *recent_rows,
    )
    purge_expired_rows(warehouse.table(layers.STARS_CHANGELOG), at("06-29 12:00"))
    changelog_df = load(
        stars.stars_changelog, *recent_rows, make_observation(3, "06-28 10:00", 9)
    )
    assert_same_rows(
        changelog_df.select("repo_id", "stars_before", "stars_after"),
        [(2, 5, 6), (3, 5, 9)],
    )


def test_tiered_history_includes_new_days_and_days_rejected_by_hot_table(load):
    null_name_row = make_observation(1, "06-02 10:00", 2, repo_name=None)
    load(
        history.tiered_star_history,
        make_observation(1, "06-01 10:00", 1),
        null_name_row,
    )
    history_df = load(
        history.tiered_star_history, make_observation(1, "06-03 10:00", 3)
    ).select("slot", "tier")
    assert_same_rows(
        history_df,
        [("2026-06-01/10", "hot"), ("2026-06-02", "cold"), ("2026-06-03/10", "hot")],
    )


@pytest.mark.parametrize("rival", ["a", "z"])
def test_snapshot_merge_keeps_existing_row_on_full_tie(
    spark, tmp_path, warehouse, rival
):
    existing_row = make_observation(1, "06-01 10:00", 5, description="m")
    tied_message = message(0, "06-01 10:00", existing_row | {"description": rival})
    tables = {"repo_observations": [existing_row], "repo_messages": [tied_message]}
    assert (
        snapshots.dwd_snapshot_merge(
            spark, write_inputs(tmp_path, tables), warehouse.root
        )
        .first()
        .outcome
        == "kept"
    )
    assert warehouse.table(layers.SNAPSHOT).rows().first().description == "m"


def test_scd1_keeps_latest_attributes_and_earliest_trending_date(load):
    load(
        repositories.dim_repo_scd1,
        make_observation(1, "06-02 10:00", 1, description="second"),
    )
    load(
        repositories.dim_repo_scd1,
        make_observation(1, "06-03 10:00", 1, description=None, repo_name="kit"),
    )
    dimension_df = load(
        repositories.dim_repo_scd1,
        make_observation(1, "06-01 10:00", 1, description="first"),
    )
    actual_df = dimension_df.select(
        "full_name", "description", "first_trending_date", "last_seen_date"
    )
    assert_same_rows(
        actual_df, [("owner/kit", None, date(2026, 6, 1), date(2026, 6, 3))]
    )


def test_incremental_registry_upserts_match_full_load(load, awkward_dir):
    timestamped_rows = [
        row
        for row in generate_edge_case_tables(seed=1)["repo_observations"]
        if row["_insert_time"]
    ]
    for start, end in pairwise(
        (datetime.min, at("04-01 00:00"), at("06-22 12:00"), datetime.max)
    ):
        registry_df = load(
            repositories.upsert_url_only,
            *(row for row in timestamped_rows if start <= row["_insert_time"] < end),
        )
    assert_matches_sql(
        registry_df, equivalent_sql(repositories.upsert_url_only), awkward_dir
    )


def test_language_ids_are_stable_across_loads(load, warehouse):
    def load_language_ids(*language_days):
        rows = [
            make_observation(1, f"{day} 10:00", 1, language=language)
            for language, day in language_days
        ]
        dimension_df = load(languages.dim_language_incremental, *rows)
        return [
            (row.language_id, row.language_name)
            for row in dimension_df.sort("language_id").collect()
        ]

    first_batch = [("z", "05-31"), ("c", "06-01"), ("b", "06-02"), ("z", "07-01")]
    assert (
        load_language_ids(*first_batch)
        == load_language_ids(*first_batch)
        == [(1, "z"), (2, "b"), (3, "c")]
    )
    assert warehouse.table(languages.LANGUAGE_IDS).version().number == 2
    assert load_language_ids(("a", "04-01"), ("b", "04-01")) == [
        (1, "z"),
        (2, "b"),
        (3, "c"),
        (4, "a"),
    ]


@pytest.mark.parametrize(
    ("job", "definition"),
    [(snapshots.dwd_snapshot_merge, layers.SNAPSHOT)],
)
def test_backlog_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, warehouse, stops, job, definition
):
    write_input(
        tmp_path,
        "repo_observations",
        [make_observation(1, "06-01 10:00", 5), make_observation(1, "06-02 10:00", 5)],
    )
    data_dir = write_input(tmp_path, "repo_messages", [])
    table = warehouse.table(definition)
    job(spark, data_dir, warehouse.root)
    folders_before = table.folders()

    backlog = [
        message(repo, "06-02 11:00", {"repo_id": repo, "stars": 8}) for repo in (1, 2)
    ]
    write_input(tmp_path, "repo_messages", backlog)
    with stops.at(table.path):
        job(spark, data_dir, warehouse.root)
    assert table.folders() == folders_before
    assert_matches_sql(
        job(spark, data_dir, warehouse.root), equivalent_sql(job), data_dir
    )
    merged_rows = table.rows().collect()
    job(spark, data_dir, warehouse.root)
    assert_same_rows(table.rows(), merged_rows)
    assert set(table.folders()) & set(folders_before) == {folders_before[0]}


def test_buckets_colocate_repo_rows_and_are_balanced(spark, large_sample_dir):
    expected_sql = read_module_sql(hot, "hot_rows_per_repo")
    layout_df = hot.hot_bucketed_layout(spark, large_sample_dir)
    assert_matches_sql(layout_df.drop("bucket_no"), expected_sql, large_sample_dir)
    bucket_sizes = dict(layout_df.groupBy("bucket_no").count().collect())
    assert sorted(bucket_sizes) == list(range(hot.HOT_BUCKETS))
    assert max(bucket_sizes.values()) < sum(bucket_sizes.values()) / 6


def test_single_repo_upsert_rewrites_one_bucket_and_is_visible_to_lookup(
    spark, warehouse
):
    table = warehouse.table(hot.HOT_BUCKETED)
    hot.upsert_hot(
        table,
        observations(
            spark, *(make_observation(repo, "06-01 10:00", 1) for repo in range(40))
        ),
    )
    folders_before = set(table.folders())
    hot.upsert_hot(table, observations(spark, make_observation(7, "06-01 10:30", 2)))
    assert (len(folders_before), len(folders_before - set(table.folders()))) == (
        hot.HOT_BUCKETS,
        1,
    )
    assert_same_rows(
        hot.read_repo_hourly_rows(table, 7).select("current_stars"), [(2,)]
    )


def test_partition_expiry_and_retention_are_idempotent(spark, awkward_dir, warehouse):
    for job in (housekeeping.hot_partition_expiry, housekeeping.layer_retention):
        first_run, second_run = (
            job(spark, awkward_dir, warehouse.root).collect() for _ in range(2)
        )
        assert any(row.rows_after < row.rows_before for row in first_run)
        assert all(row.rows_after == row.rows_before for row in second_run)
        assert sum(row.rows_after for row in second_run) == sum(
            row.rows_after for row in first_run
        )


def test_compaction_reports_row_and_file_counts_per_day(spark, load, warehouse):
    observations_df = observations(
        spark, make_observation(1, "06-01 10:00", 5), make_observation(2, None, None)
    )
    for _ in range(3):
        warehouse.table(layers.RAW_OBSERVATIONS).append(observations_df)
    assert_same_rows(
        load(housekeeping.ods_compaction),
        [(date(2026, 6, 1), 3, 1, 15, 3, 1), (None, 3, 1, 0, 3, 1)],
    )


def test_maintenance_applies_retention_only_with_as_of_time(spark, warehouse):
    observations_df = observations(
        spark,
        make_observation(1, "02-01 10:00", 1),
        make_observation(1, "06-28 10:00", 2),
    )
    raw_table = warehouse.table(layers.RAW_OBSERVATIONS)
    hot_table = warehouse.table(layers.HOT_HOURLY)
    hot.upsert_hot(hot_table, observations_df)
    raw_table.append(observations_df)
    raw_table.append(observations_df)
    assert [len(report.compacted_partitions) for report in maintain(warehouse)] == [
        0,
        2,
    ]
    assert (hot_table.rows().count(), raw_table.rows().count()) == (2, 4)
    assert [
        report.expired_months for report in maintain(warehouse, at("06-29 12:00"))
    ] == [["2026-02"], []]
    assert (hot_table.rows().count(), raw_table.rows().count()) == (1, 2)


def test_published_ranking_overwrites_previous_and_uses_exact_match_lookup(
    load, warehouse
):
    load(
        rankings.top_gainers_per_language,
        make_observation(9, "06-01 10:00", 1, language="Gone"),
    )
    rows = [
        make_observation(repo, "06-01 10:00", 1, language=name)
        for repo, name in enumerate(("A/b:*", "a/b:*"))
    ]
    load(rankings.top_gainers_per_language, *rows)
    load(rankings.repo_detail_latest, *rows)
    assert rankings.get_language_ranking(warehouse, "Gone").collect() == []
    assert_same_rows(
        rankings.get_language_ranking(warehouse, "a/b:*").select("repo_id"), [(1,)]
    )
    assert_same_rows(
        rankings.get_repo_record(warehouse, 0).select("language"), [("A/b:*",)]
    )


def test_checks_pass_warn_and_fail_independently(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 0), (1, 10), (NULL, 11), (NULL, NULL) AS t (id, stars)"
    )
    checks = [
        NotNull("strict", "stars"),
        NotNull("tolerant", "stars", tolerance=0.25),
        AcceptedRange("from_zero", "stars", lowest=0),
        AcceptedRange("one_to_ten", "stars", lowest=1, highest=10),
        Unique("id", ("id",)),
        Unique("both", ("id", "stars")),
    ]
    assert {
        row.check_name: (row.status, row.failures)
        for row in run_checks(df, checks).collect()
    } == {
        "strict": ("FAIL", 1),
        "tolerant": ("WARN", 1),
        "from_zero": ("PASS", 0),
        "one_to_ten": ("FAIL", 2),
        "id": ("FAIL", 1),
        "both": ("PASS", 0),
    }


def test_freshness_check_logs_status_at_threshold_boundaries(load, warehouse):
    times = {
        "at 30 s": "11:59:30",
        "past 30 s": "11:59:29.999",
        "at 5 min": "11:55:00",
        "future": "12:00:00.001",
    }
    load(
        quality.freshness_check,
        *(
            make_observation(1, f"06-29 {time}", 1, language=name)
            for name, time in times.items()
        ),
    )
    log_rows = (
        warehouse.table(layers.QUALITY_LOG)
        .rows()
        .filter("checked_at IS NOT NULL")
        .collect()
    )
    assert {
        row.check_name: (row.status, json.loads(row.detail)["age_ms"])
        for row in log_rows
    } == {
        "ods.ods_trending_raw:freshness:at 30 s": ("PASS", 30_000),
        "ods.ods_trending_raw:freshness:past 30 s": ("WARN", 30_001),
        "ods.ods_trending_raw:freshness:at 5 min": ("WARN", 300_000),
        "ods.ods_trending_raw:freshness:future": ("FAIL", None),
    }


def test_failing_check_flags_downstream_tables_until_it_passes(spark, tmp_path):
    edges = [
        (entry_id, *pair, "ETL", None, None)
        for entry_id, pair in enumerate(("ab", "bc", "cb", "xc", "yz"))
    ]
    check_runs = [
        ("a:unique", "FAIL"),
        ("a:range", "FAIL"),
        ("x:range", "FAIL"),
        ("y:range", "FAIL"),
        ("y:range", "PASS"),
    ]
    check_results = [
        (entry_id, *run, None, None) for entry_id, run in enumerate(check_runs)
    ]
    job = JOBS["failing_check_exposure"]
    impacted_df = job(
        spark,
        write_inputs(
            tmp_path, {"lineage_log": edges, "quality_check_log": check_results}
        ),
    )
    assert_same_rows(
        impacted_df,
        [
            ("a", "a", 0, 1, 2),
            ("b", "a", 1, 2, 3),
            ("c", "x", 1, 2, 3),
            ("x", "x", 0, 1, 1),
        ],
    )
    assert_matches_sql(impacted_df, equivalent_sql(job), tmp_path)


def test_table_is_stale_only_after_newer_etl_load_of_its_source(spark, tmp_path):
    entries = [
        ("ab", "ETL", "12"),
        ("bc", "ETL", "11"),
        ("bd", "ETL", "12"),
        ("xb", "FK", "13"),
        ("bb", "ETL", "14"),
    ]
    log_rows = [
        (entry_id, *pair, relation, None, at(f"06-01 {hour}:00"))
        for entry_id, (pair, relation, hour) in enumerate(entries)
    ]
    stale_df = JOBS["lineage_stale_tables"](
        spark, write_input(tmp_path, "lineage_log", log_rows)
    )
    assert_same_rows(
        stale_df, [("c", "b", at("06-01 11:00"), at("06-01 12:00"), 3_600_000)]
    )


def test_consumer_lag_check_passes_for_ingested_topic_even_after_purge(spark, tmp_path):
    messages = [
        message(offset, "06-01 10:00", value)
        for offset, value in enumerate([{"record_id": "r"}, {}, None])
    ]
    root = write_inputs(
        tmp_path, {"repo_messages": messages, "detail_messages": messages}
    )
    JOBS["ods_ingest_stream"](spark, root, root)
    purge_expired_rows(
        Warehouse(spark, root).table(layers.RAW_OBSERVATIONS), at("06-29 12:00")
    )
    lag_df = consumer_lag_check(spark, root, max_pending=2).select(
        "topic", "pending", "status"
    )
    assert_same_rows(
        lag_df, [("repo_messages", 0, "PASS"), ("detail_messages", 3, "FAIL")]
    )


def test_monitoring_jobs_read_warehouse_logs(spark, load, tmp_path, warehouse):
    load(marts.marts_batch_run, make_observation(1, "06-01 10:00", 1))
    load(quality.freshness_check, make_observation(1, "06-01 10:00", 1))
    raw_dependents = [
        target.name
        for source, target in marts.DEPENDENCIES
        if source is layers.RAW_OBSERVATIONS
    ]
    hops_by_table = dict(
        JOBS["failing_check_exposure"](spark, warehouse.root)
        .select("table_name", "hops")
        .collect()
    )
    assert hops_by_table == {
        layers.RAW_OBSERVATIONS.name: 0,
        **dict.fromkeys(raw_dependents, 1),
        layers.GLOBAL_METRICS.name: 2,
    }

    assert JOBS["lineage_stale_tables"](spark, warehouse.root).isEmpty()
    JOBS["ods_ingest_stream"](
        spark,
        write_input(tmp_path, "repo_messages", [message(0, "06-02 10:00", {})]),
        warehouse.root,
    )
    stale_tables = JOBS["lineage_stale_tables"](spark, warehouse.root).collect()
    assert sorted(row.target_table for row in stale_tables) == sorted(raw_dependents)


def test_maintenance_logs_warning_when_stored_versions_exceed_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "MAX_STORED_VERSIONS", 2)
    for index in range(3):
        warehouse.table(layers.RAW_DETAILS).mark({"sender": index})
    maintain(warehouse)
    quality_log_df = (
        warehouse.table(layers.QUALITY_LOG).rows().select("check_name", "status")
    )
    assert_same_rows(quality_log_df, [("ods.ods_detail_raw:stored_versions", "WARN")])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_provenance_traces_derived_rows_to_source_polls(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    traced_df = provenance.derived_row_provenance(spark, data_dir).filter(
        "etl_time IS NOT NULL"
    )
    assert_matches_sql(
        traced_df.drop("etl_time"), read_module_sql(provenance, "traced_rows"), data_dir
    )
