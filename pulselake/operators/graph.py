"""Reachability and depth in a directed graph, given as a DataFrame of ``source`` and ``target``.

Whole-graph searches use path doubling, so a chain of a thousand edges takes ten iterations.
Each iteration is checkpointed to shared storage, which truncates the query plan and tolerates executor loss.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, pmod

from pulselake.session import (
    materialize,
    materialize_measured,
    run_concurrently,
    get_initial_shuffle_partitions,
)

# The walk length is only doubled while the self-join produces at most this many rows per graph edge.
MAX_WALKS_PER_EDGE = 8
_HOPS_PER_PASS = 4


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("source", "target").filter("source != target").distinct()


def join_paths(left_paths: DataFrame, right_paths: DataFrame) -> DataFrame:
    """Join left ``target`` to right ``source``, returning each matching right path with the left path's ``source``.

    Spark's skew handling misses the join fan-out at high-degree nodes, where few input rows produce many pairs. Left
    paths are therefore salted by source, and right paths are replicated only to the salts present for their node.
    """
    salt = pmod(
        F.hash("source"),
        lit(4 * get_initial_shuffle_partitions(left_paths.sparkSession)),
    )
    incoming = left_paths.select(
        "source", col("target").alias("via"), salt.alias("split")
    )
    outgoing = (
        incoming.select("via", "split")
        .distinct()
        .join(right_paths.withColumnRenamed("source", "via"), "via")
    )
    return incoming.join(outgoing, ["via", "split"]).select(*right_paths.columns)


def _materialize_shortest_paths(paths: DataFrame) -> tuple[DataFrame, dict]:
    shortest = paths.groupBy("source", "target").agg(F.min("hops").alias("hops"))
    return materialize_measured(shortest, farthest="max(hops)")


def shortest_hops_from(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each start node to every reachable ``target``, including itself.

    ``start_nodes`` has a single column. The search is breadth-first, so its cost depends on the reachable subgraph
    rather than the whole graph.
    """
    edges = materialize(_distinct_edges(edges).toDF("target", "next"))
    paths = start_nodes.toDF("source").selectExpr(
        "source", "source AS target", "0 AS hops"
    )
    distance = 0
    while True:
        frontier = paths.filter(col("hops") == distance)
        for _ in range(_HOPS_PER_PASS):
            distance += 1
            frontier = (
                frontier.join(edges, "target")
                .selectExpr("source", "next AS target")
                .distinct()
            )
            paths = paths.union(frontier.withColumn("hops", lit(distance)))
        paths, metrics = _materialize_shortest_paths(paths)
        if metrics.get("farthest") != distance:
            return paths


def all_pairs_shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every pair of distinct nodes with a path from ``source`` to ``target``.

    A shortest path longer than the current search distance passes through a node at exactly that distance, so only
    those pairs are extended. This derives each pair about once, rather than once per node on its path.
    """
    paths = materialize(_distinct_edges(edges).withColumn("hops", lit(1)))
    distance = max_hops = 1
    while max_hops == distance:
        extended = join_paths(
            paths.filter(col("hops") == distance),
            paths.withColumn("hops", col("hops") + distance),
        )
        paths, metrics = _materialize_shortest_paths(
            paths.unionByName(extended.filter("source != target"))
        )
        distance = 2 * distance
        max_hops = metrics.get("farthest")
    return paths


class _FixedLengthWalks(NamedTuple):
    """The endpoints of all walks of exactly ``length`` edges, with their row count and that of their self-join."""

    ends: DataFrame
    length: int
    rows: int
    doubled_rows: float


def longest_path_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the length of the longest path into each ``node`` as ``depth``; null in or downstream of a cycle.

    After each iteration a node holds its true depth capped at ``limit``, and joining with the fixed-length walks
    raises the limit by their length. Doubling the walks through a high-degree node could pair all its ancestors with
    all its descendants, so the join size is computed first, and the length is left unchanged if that is too large.
    """
    spark = nodes.sparkSession
    depths, walks = run_concurrently(
        spark,
        partial(
            materialize, nodes.select("node").distinct().withColumn("depth", lit(0))
        ),
        partial(_build_walks, _distinct_edges(edges), 1),
    )
    limit = 0
    max_walk_rows = MAX_WALKS_PER_EDGE * walks.rows
    unfinished = True
    while unfinished:
        limit += walks.length
        (depths, unfinished), walks = run_concurrently(
            spark,
            partial(_propagate_depths, depths, walks, limit),
            partial(_double_walk_length, walks, max_walk_rows),
        )
    return depths.withColumn("depth", nullif("depth", lit(limit)))


def _propagate_depths(
    depths: DataFrame, strides: _FixedLengthWalks, limit: int
) -> tuple[DataFrame, bool]:
    """Return the depths capped at ``limit``, and whether any finite depth may exceed it."""
    joined = depths.withColumnRenamed("node", "source").join(strides.ends, "source")
    candidates = joined.selectExpr(
        "target AS node", f"depth + {strides.length} AS depth"
    )
    # Finite depths are contiguous. If no node is at limit - 1, the nodes at the limit have infinite depth.
    updated_depths, metrics = materialize_measured(
        depths.unionByName(candidates)
        .groupBy("node")
        .agg(F.max("depth").alias("depth")),
        unfinished=f"any(depth = {limit}) AND any(depth = {limit - 1})",
    )
    return updated_depths, bool(metrics.get("unfinished"))


def _double_walk_length(
    strides: _FixedLengthWalks, most_rows: int
) -> _FixedLengthWalks:
    if strides.doubled_rows > most_rows:
        return strides
    joined = strides.ends.toDF("source", "via").join(
        strides.ends.toDF("via", "target"), "via"
    )
    return _build_walks(joined.drop("via").distinct(), 2 * strides.length)


def _build_walks(ends: DataFrame, length: int) -> _FixedLengthWalks:
    ends = materialize(ends)
    endpoints = ends.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, leaves, enters)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("leaves").alias("leaving"), F.sum("enters").alias("entering")
    )
    counts = degrees.selectExpr(
        "nvl(sum(leaving), 0)", "nvl(sum(double(leaving) * entering), 0)"
    ).first()
    return _FixedLengthWalks(ends, length, *counts)
