"""Tests that compare sketch estimates with exact results and evaluate the ML models on held-out rows."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import length

from pulselake.plans.governance import profiles
from pulselake.plans.learning import forecast, imputation
from pulselake.plans.learning.forecast import star_count_forecast
from pulselake.plans.learning.imputation import language_imputation
from tests.building import write_input, make_observation
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    read_module_sql,
)

PARAMETRIZE_INPUTS = pytest.mark.parametrize(
    "tables", ["large_sample_dir", "awkward_dir"]
)


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that rows match, allowing the count in the last column to differ by 2 or 5%, whichever is larger."""
    assert_same_rows((row[:-1] for row in estimated), (row[:-1] for row in exact))
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert all(
        abs(row[-1] - exact_counts[row[:-1]]) <= max(2, 0.05 * exact_counts[row[:-1]])
        for row in estimated
    )


@PARAMETRIZE_INPUTS
def test_approx_distinct_repos_within_tolerance_after_rerun(
    spark, request, warehouse, tables
):
    data_dir = request.getfixturevalue(tables)
    exact_sql = read_module_sql(profiles, "exact_distinct_repos")
    profiles.approx_distinct_repos(spark, data_dir, warehouse.root)
    estimated_df = profiles.approx_distinct_repos(spark, data_dir, warehouse.root)
    assert_close_counts(estimated_df.collect(), query_duckdb(exact_sql, data_dir))


@PARAMETRIZE_INPUTS
def test_approx_column_profile_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = read_module_sql(profiles, "exact_column_profile")
    assert_close_counts(
        profiles.approx_column_profile(spark, data_dir).collect(),
        query_duckdb(exact_sql, data_dir),
    )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "id AS repo_id", "'' AS language", "TIMESTAMP_NTZ '2026' AS _insert_time"
    )
    sketches_df = profiles.build_daily_repo_sketches(df)
    assert sketches_df.select(length("repos")).first()[0] < 20_000
    assert [
        row.repo_estimate
        for row in profiles.estimate_repos_by_period(sketches_df).collect()
    ] == 3 * [pytest.approx(1e6, 0.03)]


@PARAMETRIZE_INPUTS
def test_latency_percentiles_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_sql = read_module_sql(profiles, "sorted_daily_delays")
    delays_by_date = dict(query_duckdb(exact_sql, data_dir))
    daily_rows = profiles.approx_latency_percentiles(spark, data_dir).collect()
    assert {row.stat_date: row.timed_rows for row in daily_rows} == {
        date: len(delays) for date, delays in delays_by_date.items()
    }
    for row in daily_rows:
        delays, n = delays_by_date[row.stat_date], row.timed_rows
        for name, quantile in profiles.LATENCY_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n), n)
            assert delays[min_rank - 1] <= row[name] <= delays[max_rank - 1]


@PARAMETRIZE_INPUTS
def test_forecast_is_finite_for_every_held_out_day(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = read_module_sql(forecast, "forecast_days")
    forecast_df = star_count_forecast(spark, data_dir)
    assert_matches_sql(forecast_df.drop("predicted_stars"), expected_sql, data_dir)
    assert all(0 <= row.predicted_stars < math.inf for row in forecast_df.collect())


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_last_value_baseline(spark, request, tables):
    rows = star_count_forecast(spark, request.getfixturevalue(tables)).collect()

    def mean_absolute_log_error(column: str) -> float:
        return mean(
            abs(math.log1p(row[column]) - math.log1p(row.actual_stars)) for row in rows
        )

    assert mean_absolute_log_error("predicted_stars") <= 0.9 * mean_absolute_log_error(
        "previous_stars"
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, tmp_path):
    past_rows = [
        make_observation(repo, f"06-{day:02} 10:00", repo * day * day)
        for repo in (1, 2, 3)
        for day in range(1, 16)
    ]

    def run_forecast(subdir: str, *future_rows: dict) -> list:
        forecast_df = star_count_forecast(
            spark,
            write_input(
                tmp_path / subdir, "repo_observations", [*past_rows, *future_rows]
            ),
        )
        return sorted(
            forecast_df.filter("stat_date <= DATE '2026-06-16'")
            .drop("actual_stars")
            .collect()
        )

    baseline = run_forecast("calm", make_observation(1, "06-16 01:00", 0))
    assert len(baseline) == 4
    assert baseline == run_forecast(
        "viral",
        make_observation(1, "06-16 23:00", 10**6),
        make_observation(1, "06-17 10:00", 10**7),
    )


@PARAMETRIZE_INPUTS
def test_imputation_covers_every_repo_outside_training_set(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = read_module_sql(imputation, "untrained_repos")
    predictions_df = language_imputation(spark, data_dir).filter(
        "predicted_language IS NOT NULL"
    )
    assert_matches_sql(
        predictions_df.drop("predicted_language"), expected_sql, data_dir
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_imputation_beats_majority_class_baseline(spark, request, tables):
    predictions_df = language_imputation(spark, request.getfixturevalue(tables))
    rows = predictions_df.filter("known_language IS NOT NULL AND tag_cnt > 0").collect()
    baseline_accuracy = max(Counter(row.known_language for row in rows).values()) / len(
        rows
    )
    assert (
        mean(row.predicted_language == row.known_language for row in rows)
        >= baseline_accuracy + 0.1
    )


def test_imputation_depends_only_on_tags(spark, tmp_path):
    train_samples = [("Common", ["web"]), ("Common", []), ("Rare", ["gpu", None])]
    held_out_samples = [
        ("Novel", ["gpu"]),
        ("Unknown", ["gpu", "gpu"]),
        ("Rare", ["GPU"]),
        ("Novel", None),
    ]
    rows = [
        make_observation(
            repo,
            "05-31 23:59" if repo < len(train_samples) else "06-01 00:00",
            1,
            language=language,
            topics=topics,
        )
        for repo, (language, topics) in enumerate(train_samples + held_out_samples)
    ]
    repos_by_prediction = defaultdict(set)
    for row in language_imputation(
        spark, write_input(tmp_path, "repo_observations", rows)
    ).collect():
        repos_by_prediction[row.predicted_language].add(row.repo_id)
    assert repos_by_prediction == {"Rare": {3, 4}, "Common": {5, 6}}
