"""Tests that the star changelog stream finds each baseline without scanning every earlier daily partition."""

import random

from pulselake.plans.models.stars import star_readings
from pulselake.streaming.star_log import DAILY_STAR_CLOSES, StarChangelog
from pulselake.warehouse.layers import STARS_CHANGELOG
from pulselake.warehouse.table import Table, partition_value
from tests.building import at, make_observation, observations
from tests.comparing import assert_same_rows


def add(warehouse, readings) -> None:
    StarChangelog(warehouse).add(
        star_readings(
            observations(warehouse.spark, *(make_observation(*row) for row in readings))
        )
    )


def assert_changelog_matches(warehouse, readings) -> None:
    expected, last_stars = [], {}
    for repo_id, time, stars in sorted(readings):
        if last_stars.get(repo_id) != stars:
            expected.append((repo_id, at(time), last_stars.get(repo_id), stars))
        last_stars[repo_id] = stars
    changelog_df = warehouse.table(STARS_CHANGELOG).rows()
    assert_same_rows(
        changelog_df.select("repo_id", "event_time", "stars_before", "stars_after"),
        expected,
    )


def test_batch_reads_daily_closes_only_from_same_month(warehouse, monkeypatch):
    history = [
        (1, "01-10 08:00", 3),
        (1, "01-31 23:59", 4),
        (2, "02-01 00:00", 7),
        (2, "06-02 08:00", 8),
    ]
    batch = [(1, "06-20 08:00", 9), (2, "06-20 08:00", 8), (3, "06-20 08:00", 1)]
    add(warehouse, history)
    days_read, original_read = set(), Table.read

    def spy_on_read(table, folders=None):
        if table.definition is DAILY_STAR_CLOSES:
            scanned_folders = table.folders() if folders is None else folders
            days_read.update(
                partition_value(folder, "part_day") for folder in scanned_folders
            )
        return original_read(table, folders)

    monkeypatch.setattr(Table, "read", spy_on_read)
    add(warehouse, batch)
    assert days_read == {"2026-06-02"}
    assert_changelog_matches(warehouse, history + batch)


def test_changelog_handles_out_of_order_readings_across_months(warehouse):
    rng = random.Random(0)
    times = [
        f"{month:02}-{day:02} {hour}:00"
        for month in range(1, 7)
        for day in (1, 28)
        for hour in (10, 20)
    ]
    readings = [
        (repo_id, time, rng.randint(1, 3))
        for repo_id in range(8)
        for time in rng.sample(times, 6)
    ]
    ingested_readings = []
    for date_prefixes in (
        ("01", "04-01", "06-28"),
        ("03", "05-28"),
        ("06-01",),
        ("02", "04-28", "05-01"),
    ):
        batch = [
            reading for reading in readings if reading[1].startswith(date_prefixes)
        ]
        add(warehouse, batch)
        ingested_readings += batch
        assert_changelog_matches(warehouse, ingested_readings)
    assert len(ingested_readings) == len(readings)
