"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Each distinct text is sketched. Similar sketches share most values, and therefore at least one of their rarest, so
   only those are added to the inverted index (prefix filtering). Common phrases produce no posting lists.
2. Posting lists with the same first node in hash order are merged into one *candidate group*, so texts that share
   dozens of lists are compared about once. Group members whose sketches may overlap enough form candidate pairs. These
   are filtered using the sketch of their union, then verified against their full shingle sets.
3. Edges within a component are redundant, so only a group's *outsiders*, the members outside its largest component
   (counted in ``strangers``), probe for matches. While that would still produce too many pairs, as in a large cluster
   of near duplicates, a few outsiders are sampled as leaders to connect the cluster first, with two edges per member.

Neither the length of a posting list nor the number of candidates per text is capped.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from pulselake.llm.bottom_k import (
    SKETCH_TYPE,
    JaccardSimilarity,
    symmetric_difference_lower_bound,
)
from pulselake.llm.components import connected_components, relabel_nodes
from pulselake.llm.support.batches import make_text_udf
from pulselake.llm.support.expressions import fingerprint
from pulselake.llm.support.frames import (
    restore_input_columns,
    deduplicate_by_key,
    checkpoint_rows,
    checkpoint_with_metrics,
    prepare_documents,
)
from pulselake.llm.support.sieve import BitmapFilter, checkpoint_with_bitmap_filter

_NUM_LEADERS = 16
_TILE_SIZE = 256
_MAX_BANDS = 1 << 16


def mark_near_copies(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Cluster directly or transitively similar documents, and mark the smallest id in each cluster as kept.

    Adds ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``. Null, empty and blank texts never
    match, even each other; long texts are compared in full. A null id is kept only if its cluster has no other ids.
    Rows that tie for the smallest id, such as duplicate rows, are all marked kept. Empty input returns no rows, and
    input columns with the same names as the output columns are overwritten.
    """
    rows = _with_text_key(docs)
    clustered = rows.join(_cluster_texts(rows, similarity), "key")
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    is_kept = col("doc_id").eqNullSafe(component_id)
    return restore_input_columns(
        clustered, n_shingles="n_shingles", component_id=component_id, kept=is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows that ``mark_near_copies`` keeps, unchanged, with only one row per cluster when ids tie."""
    rows = _with_text_key(docs)
    clusters, bitmap_filter = checkpoint_with_bitmap_filter(
        _cluster_texts(rows, similarity).filter("has_copies"), ["key"]
    )
    candidates, unique_rows = bitmap_filter.split(rows, ["key"])
    candidates = checkpoint_rows(
        candidates.join(clusters, "key", "left").filter(
            "has_copies is null or doc_id <=> component_id"
        )
    )
    deduplicated = deduplicate_by_key(
        candidates.filter("has_copies"), ["component"], greatest="doc_id"
    )
    return restore_input_columns(
        deduplicated.union(candidates.filter("has_copies is null"))
    ).union(restore_input_columns(unique_rows))


def _with_text_key(docs: DataFrame) -> DataFrame:
    return prepare_documents(docs).withColumn("key", fingerprint(col("text")))


def _cluster_texts(rows: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``n_shingles``, ``component``, the component's smallest id and ``has_copies`` for each distinct text."""
    sketched = rows.select(
        "key",
        "doc_id",
        make_text_udf(similarity.sketches, SKETCH_TYPE)("text").alias("sketch"),
    )
    distinct_texts = sketched.groupBy("key").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        any_value("sketch").alias("sketch"),
    )
    nodes = checkpoint_rows(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )

    components = _find_similarity_components(nodes, rows, similarity)
    min_ids = checkpoint_rows(
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    n_shingles = col("sketch.outline.size")
    return nodes.join(components.join(min_ids, "component"), "node", "left").select(
        "key",
        n_shingles.alias("n_shingles"),
        coalesce("component", "node").alias("component"),
        coalesce("component_id", "first_id").alias("component_id"),
        (col("component").isNotNull() | (col("copies") > 1) & (n_shingles > 0)).alias(
            "has_copies"
        ),
    )


def _find_similarity_components(
    nodes: DataFrame, rows: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the connected ``component`` of every node that is similar to at least one other."""
    members = _build_candidate_groups(
        _build_prefix_index(nodes, similarity)
    ).withColumn("component", col("node"))
    components = members.select("node", "component").limit(0)
    estimated_pairs = math.inf
    for iteration in count():
        with_outlines = _filter_multi_component_groups(members).join(
            similarity.outlines(nodes, "node"), "node"
        )
        members, metrics = checkpoint_with_metrics(
            with_outlines, crowded=f"count_if(strangers > {_NUM_LEADERS})"
        )
        if not metrics["count"]:
            return components
        is_last = not metrics["crowded"]
        if not is_last:
            # Leaders are a sample of the outsiders, so their pairs give an estimate of the total pair count.
            leader_pairs, sample_metrics = checkpoint_with_metrics(
                _pair_with_leaders(members, similarity, iteration),
                pairs="sum(strangers)",
            )
            previous_estimate = estimated_pairs
            estimated_pairs = sample_metrics["pairs"] / _NUM_LEADERS
            is_last = not metrics["count"] < estimated_pairs < previous_estimate / 2
        pairs = (
            _pair_across_components(members, similarity)
            if is_last
            else _keep_two_nearest(leader_pairs)
        )

        merged = connected_components(_confirmed_links(pairs, nodes, rows, similarity))
        components = checkpoint_rows(
            relabel_nodes(components, "component", merged)
            .unionByName(merged)
            .distinct()
        )
        if is_last:
            return components
        members = relabel_nodes(
            members.select("hub", "node", "component"), "component", merged
        )


def _build_prefix_index(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Index each node by its shared sketch values, skipping the ``min_overlap - 1`` most frequent ones."""
    min_overlap = similarity.least_overlap(col("sketch.outline.size"))
    sketch_values = nodes.withColumn("needed", min_overlap).select(
        "node", "needed", explode("sketch.values").alias("value")
    )
    frequencies = checkpoint_rows(
        sketch_values.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("holders"), "value")
    )
    prefix_values = (
        sketch_values.join(frequencies, "value")
        .withColumn("place", rank)
        .filter("place >= needed")
    )
    return checkpoint_rows(prefix_values.select("value", "node"))


def _build_candidate_groups(entries: DataFrame) -> DataFrame:
    posting_lists = entries.groupBy("value").agg(
        min_by("node", xxhash64("node")).alias("hub"), F.count("*").alias("n")
    )
    return checkpoint_rows(
        entries.join(checkpoint_rows(posting_lists.filter("n > 1")), "value")
        .select("hub", "node")
        .distinct()
    )


def _filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that span multiple components."""
    component_sizes = members.groupBy("hub", "component").agg(
        F.count("*").alias("members")
    )
    group_stats = component_sizes.groupBy("hub").agg(
        F.sum("members").alias("neighbours"),
        (F.sum("members") - F.max("members")).alias("strangers"),
        F.max(struct("members", "component"))["component"].alias("main"),
    )
    multi_component = members.join(
        checkpoint_rows(group_stats.filter("strangers > 0")), "hub"
    )
    return multi_component.withColumn(
        "is_stranger", col("component") != col("main")
    ).drop("main")


def _pair_with_leaders(
    members: DataFrame, similarity: JaccardSimilarity, iteration: int
) -> DataFrame:
    large_groups = members.filter(col("strangers") > _NUM_LEADERS)
    is_sampled = (
        pmod(xxhash64("node", "hub", lit(iteration)), "strangers") < _NUM_LEADERS
    )
    return _join_candidates_in_tiles(
        large_groups.filter(col("is_stranger") & is_sampled),
        lit(_NUM_LEADERS),
        large_groups,
        similarity.outlines_agree(),
    )


def _keep_two_nearest(leader_pairs: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy("other").orderBy("difference", "one"))
    return leader_pairs.withColumn("place", rank).filter("place <= 2")


def _pair_across_components(
    members: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    is_canonical_pair = expr("not other.is_stranger or one.node < other.node")
    return _join_candidates_in_tiles(
        members.filter("is_stranger"),
        col("strangers"),
        members,
        is_canonical_pair & similarity.outlines_agree(),
    )


def _join_candidates_in_tiles(
    probes: DataFrame, probe_count: Column, members: DataFrame, condition: Column
) -> DataFrame:
    """Join probes to all members of their group on ``condition``, tiling the join to spread it across tasks."""

    def count_bands(size: Column) -> Column:
        return least(ceil(size / _TILE_SIZE), lit(_MAX_BANDS))

    def assign_band(size: Column) -> Column:
        return pmod(F.hash("node"), count_bands(size))

    def explode_bands(size: Column) -> Column:
        return explode(sequence(lit(0), count_bands(size) - 1))

    salted_probes = probes.withColumns(
        {"y": assign_band(probe_count), "x": explode_bands(col("neighbours"))}
    )
    salted_members = members.withColumns(
        {"x": assign_band(col("neighbours")), "y": explode_bands(probe_count)}
    )
    tiles = salted_probes.alias("one").join(
        salted_members.alias("other"), ["hub", "x", "y"]
    )
    return tiles.filter(expr("one.component != other.component") & condition).select(
        col("one.node").alias("one"),
        col("other.node").alias("other"),
        col("one.component").alias("a"),
        col("other.component").alias("b"),
        symmetric_difference_lower_bound().alias("difference"),
        "one.strangers",
    )


def _confirmed_links(
    pairs: DataFrame, nodes: DataFrame, rows: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return component edges (``a``, ``b``) for the pairs that pass the sketch estimate and then the exact check."""
    sketches = nodes.select("node", struct("key", "sketch"))
    with_sketches = _look_up_pair_values(
        pairs.select("one", "other", "a", "b").distinct(), sketches
    )
    candidates = with_sketches.filter(
        similarity.estimate_suffices(col("one.sketch"), col("other.sketch"))
    )
    with_keys = candidates.withColumns(
        {"one": col("one.key"), "other": col("other.key")}
    )
    with_texts = _look_up_pair_values(with_keys, rows.select("key", "text"))
    return with_texts.filter(
        make_text_udf(similarity.holds, "boolean")("one", "other")
    ).select("a", "b")


def _look_up_pair_values(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace the keys ``one`` and ``other`` with values from a two-column lookup, prefiltered as few rows match."""
    pairs, metrics = checkpoint_with_metrics(pairs)
    key_filter = BitmapFilter(
        pairs.select(explode(array("one", "other"))), 2 * metrics["count"]
    )
    lookup = checkpoint_rows(
        key_filter.passing(lookup.toDF("end", "found"), ["end"]).dropDuplicates(["end"])
    )
    for side in ("one", "other"):
        pairs = (
            pairs.join(lookup.toDF(side, "found"), side)
            .drop(side)
            .withColumnRenamed("found", side)
        )
    return pairs
