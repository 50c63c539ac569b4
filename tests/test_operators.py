"""Tests that compare the operators with brute-force results on random rows with a hot key, ties and nulls."""

import re
from collections import defaultdict
from datetime import timedelta
from functools import cache
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc_nulls_last,
    lit,
    shiftright,
    spark_partition_id,
)

from pulselake.functions.times import DAY_US, HOUR_US
from pulselake.operators.changes import diff
from pulselake.operators.graph import (
    join_paths,
    shortest_hops_from,
    longest_path_depths,
    all_pairs_shortest_hops,
)
from pulselake.operators.latest import earliest_by_key, latest_by_key
from pulselake.operators.lookups import join_lookup, filter_by_keys
from pulselake.operators.ranking import with_row_numbers, top_n, top_n_per_group
from pulselake.operators.sequences import (
    preceding_max,
    with_preceding_measures,
    previous_non_null,
    rows_before,
    values_as_of,
)
from pulselake.session import default_settings
from tests.building import at, make_df, get_physical_plan
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

COLUMNS = {"id": "int", "key": "string", "kind": "string", "value": "int"}

PARAMETRIZE_JOINS = pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(5)
    keys = ("hot", "hot", "hot", "hot", "a", "A", "", None)
    return [
        (
            row_id,
            rng.choice(keys),
            rng.choice(("x", "y", None)),
            rng.choice((None, *range(-2, 4))),
        )
        for row_id in rng.sample(range(-500, 1500), 400)
    ]


def nulls_first_key(*values) -> tuple:
    return tuple((value is not None, value) for value in values)


def expected_row_numbers(rows, group_key) -> dict[int, int]:
    """Map each id to its row number within its group, ordered by value descending (nulls last), then by id."""
    counts, row_numbers = defaultdict(int), {}
    for row in sorted(rows, key=lambda row: (row[3] is None, -(row[3] or 0), row[0])):
        counts[group_key(row)] += 1
        row_numbers[row[0]] = counts[group_key(row)]
    return row_numbers


def get_join_strategies(df) -> set[str]:
    return set(re.findall(r"\w+Join\b", get_physical_plan(df)))


def value_desc_order() -> list:
    return [desc_nulls_last("value"), "id"]


@pytest.mark.parametrize(
    ("pick", "extreme"), [(latest_by_key, max), (earliest_by_key, min)]
)
def test_latest_and_earliest_select_one_complete_row_per_key(
    spark, rows, pick, extreme
):
    groups = [
        [row for row in rows if row[1] == key] for key in {row[1] for row in rows}
    ]
    expected = [
        (*extreme(group, key=lambda row: nulls_first_key(row[3], row[0])), len(group))
        for group in groups
    ]
    assert_same_rows(
        pick(make_df(spark, COLUMNS, rows), ["key"], ["value"], rows=count("*")),
        expected,
    )


def test_row_numbers_overall_and_within_groups(spark, rows):
    numbered_df = with_row_numbers(
        make_df(spark, COLUMNS, rows), value_desc_order(), overall=[], in_key=["key"]
    )
    overall_ranks = expected_row_numbers(rows, lambda row: 0)
    key_ranks = expected_row_numbers(rows, lambda row: row[1])
    assert_same_rows(
        numbered_df, [(*row, overall_ranks[row[0]], key_ranks[row[0]]) for row in rows]
    )


def test_row_numbers_within_nested_groups(spark, rows):
    numbered_df = with_row_numbers(
        make_df(spark, COLUMNS, rows),
        value_desc_order(),
        in_key=["key"],
        in_kind=["key", "kind"],
    )
    key_ranks = expected_row_numbers(rows, lambda row: row[1])
    kind_ranks = expected_row_numbers(rows, lambda row: row[1:3])
    assert_same_rows(
        numbered_df, [(*row, key_ranks[row[0]], kind_ranks[row[0]]) for row in rows]
    )


def test_row_numbers_distribute_hot_key_across_partitions(spark):
    numbered_df = with_row_numbers(
        spark.range(8000).withColumn("key", lit("hot")), ["id"], place=["key"]
    )
    partitions = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("place").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < 2000


def test_top_n_returns_first_rows_with_row_numbers(spark, rows):
    overall_ranks = expected_row_numbers(rows, lambda row: 0)
    expected = [
        (*row, overall_ranks[row[0]]) for row in rows if overall_ranks[row[0]] <= 7
    ]
    assert_same_rows(
        top_n(make_df(spark, COLUMNS, rows), value_desc_order(), 7), expected
    )


@pytest.mark.parametrize("n", [3, 5000])
def test_top_n_per_group_with_small_and_large_n(spark, rows, n):
    key_ranks = expected_row_numbers(rows, lambda row: row[1])
    expected = [(*row, key_ranks[row[0]]) for row in rows if key_ranks[row[0]] <= n]
    assert_same_rows(
        top_n_per_group(make_df(spark, COLUMNS, rows), ["key"], value_desc_order(), n),
        expected,
    )


@pytest.mark.parametrize("block_bits", [(), (4,), (8, 2)])
def test_preceding_measures_are_independent_of_block_size(spark, rows, block_bits):
    expected = []
    for row in rows:
        preceding_rows = sorted(
            other for other in rows if other[1] == row[1] and other[0] < row[0]
        )
        values = [other[3] for other in preceding_rows if other[3] is not None]
        expected.append(
            (
                *row,
                values[-1] if values else None,
                max(values, default=None),
                len(preceding_rows) or None,
            )
        )
    blocks = [shiftright("id", bits) for bits in block_bits]
    measures = {
        "before": previous_non_null("value"),
        "greatest": preceding_max("value"),
        "rows": rows_before(),
    }
    assert_same_rows(
        with_preceding_measures(
            make_df(spark, COLUMNS, rows), ["key"], blocks, ["id"], **measures
        ),
        expected,
    )


def test_values_as_of_lag_boundary_is_inclusive(spark):
    rng = Random(2)
    lags = {"hour": HOUR_US, "day": DAY_US}
    times = [
        at("03-07 00:00") + timedelta(hours=hours, microseconds=offset)
        for hours in range(60)
        for offset in (-1, 0, 1)
    ]
    points = [
        (key, time, rng.randrange(99))
        for key in "ab"
        for time in sorted(rng.sample(times, 70))
    ]

    def get_value_as_of(key, time):
        return next(
            (
                value
                for point_key, point_time, value in reversed(points)
                if point_key == key and point_time <= time
            ),
            None,
        )

    expected = [
        (
            key,
            time,
            *(
                get_value_as_of(key, time - timedelta(microseconds=lag))
                for lag in lags.values()
            ),
        )
        for key, time, _ in points
    ]
    series_df = make_df(
        spark, {"key": "string", "time": "timestamp_ntz", "value": "int"}, points
    )
    assert_same_rows(values_as_of(series_df, ["key"], "time", "value", lags), expected)


@PARAMETRIZE_JOINS
def test_join_lookup_adds_group_max_to_every_row(spark, rows, max_bytes, join):
    valid_rows = [row for row in rows if row[1] and row[3] is not None]
    expected = [
        (
            *row,
            max((other[3] for other in valid_rows if other[1] == row[1]), default=None),
        )
        for row in rows
    ]
    group_max_df = (
        make_df(spark, COLUMNS, valid_rows)
        .groupBy("key")
        .agg(F.max("value").alias("greatest"))
    )
    joined_df = join_lookup(
        make_df(spark, COLUMNS, rows), group_max_df, ["key"], "id", max_bytes
    )
    assert get_join_strategies(joined_df) == {join}
    assert_same_rows(joined_df.select(*COLUMNS, "greatest"), expected)


def test_large_lookup_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=1).selectExpr(
        "id", "string(id < 0) AS key"
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_lookup(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "id", max_bytes=0
        )
        partitions = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("count").alias("rows"))
            .collect()
        )
    assert sum(partition.rows for partition in partitions) == 8000
    assert max(partition.rows for partition in partitions) < 8000 / 3


@PARAMETRIZE_JOINS
def test_filter_by_keys_keeps_only_matching_rows(spark, max_bytes, join):
    filtered_df = filter_by_keys(
        spark.range(60),
        spark.range(100, 200).selectExpr("id div 2 AS id"),
        ["id"],
        max_bytes,
    )
    assert get_join_strategies(filtered_df) == {join}
    assert_same_rows(filtered_df, spark.range(50, 60))


def test_preceding_measures_distribute_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000).selectExpr("id", "string(id < 0) AS key")
    result_df = with_preceding_measures(
        skewed_df,
        ["key"],
        [shiftright("id", 5)],
        ["id"],
        before=previous_non_null("id"),
    )
    partitions = (
        result_df.groupBy(spark_partition_id())
        .agg(count("before").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < 2000


def test_diff_captures_inserts_updates_and_deletes(spark):
    rng = Random(3)
    schema = {"id": "int", "value": "int"}
    before, after = (
        {key: rng.choice((None, 1, 2)) for key in rng.sample(range(60), 40)}
        for _ in range(2)
    )
    changes_df = diff(
        make_df(spark, schema, list(before.items())),
        make_df(spark, schema, list(after.items())),
        ["id"],
    )
    changes = changes_df.collect()
    removed, added = (
        {(row.id, row.value) for row in changes if row.op[0] == sign} for sign in "-+"
    )
    assert (removed, added) == (
        before.items() - after.items(),
        after.items() - before.items(),
    )
    assert all(
        (row.op[1] == "U") == (row.id in before and row.id in after) for row in changes
    )


GRAPHS = {
    "long chain": [(node, node + 1) for node in range(33)],
    "cycle with a way in and out": [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (5, 5),
        (5, 6),
        (5, 6),
    ],
    "shortcuts": [(node, node + step) for node in range(16) for step in (1, 3)],
    "hub": [
        *((node, 50) for node in range(40)),
        *((50, node) for node in range(60, 100)),
        (99, 100),
        (100, 101),
    ],
    "random": [
        (Random(seed).randrange(40), Random(-seed - 99).randrange(40))
        for seed in range(45)
    ],
}


def shortest_path_lengths(edges) -> dict[tuple[int, int], int]:
    """Return the minimum hop count for every reachable node pair. A node on a multi-node cycle reaches itself."""
    distances, frontier, hops = {}, {edge for edge in edges if edge[0] != edge[1]}, 1
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            (start, end)
            for start, via in frontier
            for source, end in edges
            if source == via
        } - distances.keys()
        hops += 1
    return distances


@pytest.mark.parametrize("graph", GRAPHS)
def test_all_pairs_shortest_hops(concurrently, graph):
    def check(spark, graph):
        expected = [
            (*pair, hops)
            for pair, hops in shortest_path_lengths(GRAPHS[graph]).items()
            if pair[0] != pair[1]
        ]
        assert_same_rows(
            all_pairs_shortest_hops(
                make_df(spark, {"source": "int", "target": "int"}, GRAPHS[graph])
            ),
            expected,
        )

    concurrently(check)


@pytest.mark.parametrize("graph", GRAPHS)
def test_shortest_hops_from_source_nodes(concurrently, graph):
    def check(spark, graph):
        distances = {
            pair: hops
            for pair, hops in shortest_path_lengths(GRAPHS[graph]).items()
            if pair[0] in (0, 2)
        }
        expected = [
            (*pair, hops) for pair, hops in (distances | {(0, 0): 0, (2, 2): 0}).items()
        ]
        edges_df = make_df(spark, {"source": "int", "target": "int"}, GRAPHS[graph])
        assert_same_rows(
            shortest_hops_from(make_df(spark, {"node": "int"}, [(0,), (2,)]), edges_df),
            expected,
        )

    concurrently(check)


def test_join_paths_distributes_hub_node_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes_df = session.range(1, 1001)
    in_edges_df = nodes_df.selectExpr("id AS source", "0L AS target")
    out_edges_df = nodes_df.selectExpr("0L AS source", "-id AS target")
    partition_sizes = dict(
        join_paths(in_edges_df, out_edges_df)
        .selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 1_000_000 > 3 * max(partition_sizes.values())
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_longest_path_depths(concurrently, graph):
    def check(spark, graph):
        edges = GRAPHS[graph]
        distances = shortest_path_lengths(GRAPHS[graph])
        nodes = {999, *(node for edge in edges for node in edge)}
        reachable_from_cycle = {
            end for start, end in distances if (start, start) in distances
        }

        @cache
        def get_depth(node):
            return max(
                (
                    get_depth(source) + 1
                    for source, target in edges
                    if target == node != source
                ),
                default=0,
            )

        depths_df = longest_path_depths(
            make_df(spark, {"node": "int"}, [(node,) for node in nodes]),
            make_df(spark, {"source": "int", "target": "int"}, edges),
        )
        assert_same_rows(
            depths_df,
            [
                (node, None if node in reachable_from_cycle else get_depth(node))
                for node in nodes
            ],
        )

    concurrently(check)
