"""Tests that the change feed co-locates each key's entries and retracts all but one version per key."""

from collections import Counter

from pulselake.streaming.feed import ADD, RETRACT, SNAPSHOT_FEED, snapshot_feed_run
from tests.building import write_input, make_observation


def test_entries_for_same_key_are_written_to_one_file(
    spark, tmp_path, warehouse, many_tasks
):
    rows = [
        make_observation(repo, f"06-01 10:{minute:02}", minute)
        for minute in range(30)
        for repo in range(12)
    ]
    snapshot_feed_run(
        spark, write_input(tmp_path, "repo_observations", rows), warehouse.root
    )
    entries = (
        warehouse.table(SNAPSHOT_FEED)
        .rows()
        .selectExpr("repo_id", "input_file_name() AS file")
        .collect()
    )
    assert Counter(entry.repo_id for entry in entries) == dict.fromkeys(
        range(12), 30 + 29
    )
    assert Counter(entry.repo_id for entry in set(entries)) == dict.fromkeys(
        range(12), 1
    )
    assert len({entry.file for entry in entries}) > 1


def test_duplicate_tied_and_late_versions_are_retracted(spark, tmp_path, warehouse):
    for star_counts in ([None, None], [None, 5, 5], [5], [4, 4]):
        rows = [make_observation(1, "06-01 10:00", count) for count in star_counts]
        snapshot_feed_run(
            spark, write_input(tmp_path, "repo_observations", rows), warehouse.root
        )
    totals = (
        warehouse.table(SNAPSHOT_FEED)
        .rows()
        .groupBy("op", "stars")
        .sum("copies")
        .collect()
    )
    assert {stars: copies for op, stars, copies in totals if op == ADD} == {
        None: 3,
        4: 2,
        5: 3,
    }
    assert {stars: copies for op, stars, copies in totals if op == RETRACT} == {
        None: 3,
        4: 2,
        5: 2,
    }
