"""Connected components of a distributed graph, by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

import math
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from pulselake.files import Folder
from pulselake.llm.support.arrays import mix64
from pulselake.llm.support.batches import map_batches
from pulselake.llm.support.frames import checkpoint_rows
from pulselake.session import get_shared_dir

EDGES_PER_TASK = 1 << 19


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the representative node of its ``component``.

    Each iteration hash-partitions the edges, about ``links_per_task`` per task. Every node is merged into the node
    with the smallest hash that any task can reach from it, and the edges are relabeled to match. Cliques and stars
    converge in two iterations and chains in O(log n). No step collects a node's adjacency list.
    """
    spark = edges.sparkSession
    temp_dir = f"components-{uuid.uuid4().hex}"
    shared_dir = Folder(spark, get_shared_dir(spark))
    mappings = []
    try:
        for iteration in count():
            # Unlike a checkpoint, writing to Parquet also resets the size estimates that every join multiplies.
            path = f"{shared_dir.path}/{temp_dir}/{iteration}"
            edges.select("a", "b").filter("a != b").distinct().write.parquet(path)
            edges = spark.read.schema("a long, b long").parquet(path)
            num_partitions = max(1, math.ceil(edges.count() / links_per_task))
            partitioned = (
                edges.repartition(num_partitions, "a", "b")
                if num_partitions > 1
                else edges.coalesce(1)
            )
            local_roots = map_batches(
                partitioned,
                partial(_find_local_components, seed=iteration // 2),
                "node long, least long, lot long",
            )
            mappings.append(
                checkpoint_rows(
                    local_roots.groupBy("node").agg(
                        min_by("least", "lot").alias("component")
                    )
                )
            )
            if num_partitions == 1:
                break
            edges = relabel_nodes(
                relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
            )
    finally:
        shared_dir.remove(temp_dir)
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = checkpoint_rows(relabel_nodes(mapping, "component", components))
    return components


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("renamed")
    )
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("renamed", column))
        .drop("renamed")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition's edges: hook each root to its smallest neighbour, compress paths, and repeat."""
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    hashes = mix64(endpoints.view(np.uint64) + seed).view(np.int64)
    hashes, first_indices, edges = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indices]
    roots = np.arange(len(hashes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "least": nodes[roots], "lot": hashes[roots]})
