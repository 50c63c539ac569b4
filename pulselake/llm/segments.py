"""Co-locate identical windows of a corpus in shards that are small enough to index in memory.

An index of the whole corpus doesn't fit on one machine, and querying every shard with every document is quadratic.
Windows are therefore partitioned by content:

1. A window's *anchor* (its minimizer) is the minimum hash of its short sub-windows. Identical windows share an anchor,
   and adjacent windows usually do, so a text splits into *segments*: runs of windows with the same anchor.
2. An anchor that occurs only once has no repeated window. Only the remaining segments are extracted from the texts,
   deduplicated by content, with their occurrence count and their minimum and maximum id.
3. Segments are partitioned into shards by anchor, and each shard is searched independently.
4. The segments of a skewed anchor are split again with longer anchors, up to the full window length, so that shard
   size doesn't grow with the corpus.

Every step is lossless.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    lit,
    struct,
    transform,
)

from pulselake.llm.support.arrays import (
    concat_ranges,
    run_bounds,
    run_start_mask,
    sliding_hashes,
    sliding_minima,
)
from pulselake.llm.support.batches import (
    Texts,
    rebatch_by_size,
    list_array,
    map_batches,
    struct_array,
    make_text_udf,
)
from pulselake.llm.support.expressions import (
    id_nulls_last,
    let,
    merge_spans,
    spans_or_empty,
    record_key,
    span,
)
from pulselake.llm.support.frames import checkpoint_rows, checkpoint_with_metrics
from pulselake.llm.support.sieve import (
    BitmapFilter,
    join_sparse,
    checkpoint_with_bitmap_filter,
)

_SEGMENTS_TYPE = "array<struct<anchor: long, digest: binary, start: int, at_byte: int, bytes: int, loops: boolean>>"
_MATCHES_SCHEMA = "digest binary, since long, from long, to long"
_WINDOWS_PER_BATCH = 1 << 15


class TextUnits(NamedTuple):
    """The units that make up windows: a value per unit, each text's offset, and byte ranges unless units are bytes."""

    values: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray | None = None
    byte_ends: np.ndarray | None = None


class Matches(NamedTuple):
    """Matched unit spans in a shard's segments. Each applies to the occurrences whose id is at least ``since``."""

    segment: np.ndarray
    since: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class WindowSearch(ABC):
    """Base class for finding repeats of ``window`` units. Anchors with more than ``crowd`` segments are split."""

    window: int
    shard_bytes: int = 4 << 20
    crowd: int = 1024

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("a window must hold at least one unit")

    @abstractmethod
    def units(self, texts: Texts) -> TextUnits: ...

    @abstractmethod
    def may_repeat(self) -> Column:
        """Return an aggregate over an anchor's occurrences that is false only if none of its windows can match."""

    @abstractmethod
    def search(self, shard: pa.Table) -> Matches:
        """Find matches in segments sorted by ``anchor``, with ``text``, ``copies``, ``first_id`` and ``last_id``."""

    def spans_of(
        self, window_starts: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert ascending window positions in concatenated texts to one (text, start, end) per consecutive run."""
        text_indices = np.searchsorted(offsets, window_starts, "right") - 1
        run_starts, run_ends = run_bounds(
            window_starts - np.arange(len(window_starts)) + text_indices
        )
        text_starts = offsets[text_indices[run_starts]]
        return (
            text_indices[run_starts],
            window_starts[run_starts] - text_starts,
            window_starts[run_ends - 1] + self.window - text_starts,
        )


def with_repeated_spans(rows: DataFrame, search: WindowSearch) -> DataFrame:
    """Add ``spans`` to prepared documents: the maximal runs of units covered by windows that the search matches."""
    keyed = rows.withColumn("key", record_key(col("doc_id"), col("text")))
    sort_id = id_nulls_last(col("doc_id"))
    texts = keyed.select(
        "key",
        col("text").cast("binary").alias("text"),
        lit(1).cast("long").alias("copies"),
        sort_id.alias("first_id"),
        sort_id.alias("last_id"),
    )
    n_subwindows = search.window - search.window // 3
    anchor_lengths = sorted(
        {
            search.window + 1 - count
            for count in (n_subwindows, math.isqrt(n_subwindows), 1)
        }
    )
    repeated_spans = _find_spans_by_text(texts, search, anchor_lengths).drop("since")
    return join_sparse(keyed, repeated_spans, ["key"], "left").withColumn(
        "spans", spans_or_empty(col("spans"))
    )


def _find_spans_by_text(
    texts: DataFrame, search: WindowSearch, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return the merged ``spans`` for each ``key``, with the minimum id they apply to (``since``)."""
    anchor_length, *remaining_lengths = anchor_lengths
    segment_udf = make_text_udf(
        partial(cut_segments, search=search, anchor_length=anchor_length),
        _SEGMENTS_TYPE,
    )
    segmented = checkpoint_rows(
        texts.withColumn("segments", segment_udf("text")).drop("text")
    )
    occurrences = segmented.select("*", inline("segments")).drop("segments")

    is_skewed = (F.count("*") > search.crowd) & lit(bool(remaining_lengths))
    anchors = occurrences.groupBy("anchor").agg(
        search.may_repeat().alias("live"), is_skewed.alias("crowded")
    )
    candidate_anchors, metrics = checkpoint_with_metrics(
        anchors.filter("live").drop("live"), crowded="count_if(crowded)"
    )
    occurrences = checkpoint_rows(
        BitmapFilter(candidate_anchors.select("anchor"), metrics["count"])
        .passing(occurrences, ["anchor"])
        .join(candidate_anchors, "anchor")
    )

    segments = _distinct_segments(occurrences, texts)
    if metrics["crowded"]:
        segments = checkpoint_rows(segments)
    shards = (
        segments.filter("not crowded")
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    matches = map_batches(
        shards, partial(_search_shards, search=search), _MATCHES_SCHEMA
    )
    if metrics["crowded"]:
        skewed_segments = (
            segments.filter("crowded")
            .withColumnRenamed("digest", "key")
            .select(texts.columns)
        )
        matches = matches.union(
            _find_spans_by_text(skewed_segments, search, remaining_lengths).select(
                "key", "since", inline("spans")
            )
        )

    text_span = span(col("start") + col("from"), col("start") + col("to"))
    return (
        occurrences.join(matches, "digest")
        .filter("since <= last_id")
        .groupBy("key", greatest("since", "first_id").alias("since"))
        .agg(collect_set(text_span).alias("spans"))
        .withColumn("spans", merge_spans(col("spans")))
    )


def _distinct_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments by content, extracting each segment's text from its first occurrence."""
    unique_segments = occurrences.groupBy("anchor", "digest", "crowded").agg(
        F.sum("copies").alias("copies"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.min(struct("key", "at_byte", "bytes")).alias("source"),
    )
    segments_by_text = unique_segments.groupBy("source.key").agg(
        collect_list(struct("*")).alias("wanted")
    )
    segments_by_text, bitmap_filter = checkpoint_with_bitmap_filter(
        segments_by_text, ["key"]
    )
    sources = (
        bitmap_filter.passing(texts.select("key", "text"), ["key"])
        .dropDuplicates(["key"])
        .join(segments_by_text, "key")
    )

    def extract_segment(text: Column, segment: Column) -> Column:
        source = segment["source"]
        return segment.withField(
            "text", text.substr(source["at_byte"] + 1, source["bytes"])
        ).dropFields("source")

    return sources.select(
        inline(
            let(
                col("text"),
                lambda text: transform(
                    "wanted", lambda segment: extract_segment(text, segment)
                ),
            )
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], search: WindowSearch
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_size(batches, search.shard_bytes, unsplit="anchor"):
        segment, since, start, end = search.search(shard)
        digests = shard["digest"].combine_chunks().take(segment)
        yield pa.record_batch(
            {"digest": digests, "since": since, "from": start, "to": end}
        )


def cut_segments(
    texts: Texts, search: WindowSearch, anchor_length: int
) -> pa.ListArray:
    """Split each text into segments. ``loops`` flags segments that may contain the same window more than once."""
    units = search.units(texts)
    window_size = search.window
    batch_starts = range(0, len(units.values) - window_size + 1, _WINDOWS_PER_BATCH)
    segment_batches = [
        _find_anchor_segments(units, batch_start, window_size, anchor_length)
        for batch_start in batch_starts
    ]
    text_indices, starts, ends, anchors, may_self_repeat = np.hstack(
        [np.empty((5, 0), np.int64), *segment_batches]
    )

    bounds = zip(starts.tolist(), ends.tolist(), strict=True)
    byte_starts = starts if units.byte_starts is None else units.byte_starts[starts]
    byte_ends = ends if units.byte_ends is None else units.byte_ends[ends - 1]
    segments = struct_array(
        anchor=anchors,
        digest=pa.array(
            [xxhash.xxh3_128_digest(units.values[start:end]) for start, end in bounds],
            pa.binary(),
        ),
        start=(starts - units.offsets[text_indices]).astype(np.int32),
        at_byte=(byte_starts - texts.offsets[text_indices]).astype(np.int32),
        bytes=(byte_ends - byte_starts).astype(np.int32),
        loops=may_self_repeat.astype(bool),
    )
    return list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), segments
    )


def _find_anchor_segments(
    units: TextUnits, batch_start: int, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return the text index, start, end, anchor and ``loops`` flag of each segment in the batch at ``batch_start``."""
    hashes = sliding_hashes(
        units.values[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
        anchor_length,
    )
    anchors = sliding_minima(hashes, window_size - anchor_length + 1)
    is_run_start = run_start_mask(anchors)
    text_boundaries = (
        np.concatenate([units.offsets, units.offsets - window_size + 1]) - batch_start
    )
    is_run_start[
        text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(is_run_start))]
    ] = True
    # Periodic text keeps the same anchor indefinitely, so also split runs every window length.
    starts = np.flatnonzero(is_run_start)
    starts = concat_ranges(
        starts,
        -(-np.diff(starts, append=len(is_run_start)) // window_size),
        window_size,
    )
    ends = np.append(starts[1:], len(is_run_start)) + window_size - 1
    # Between two identical windows in a run, the minimum hash must leave the window and be replaced by an equal one.
    may_self_repeat = np.logical_or.reduceat(
        (hashes[: len(anchors)] == anchors) & ~np.roll(is_run_start, -1), starts
    )
    text_indices = np.searchsorted(units.offsets, batch_start + starts, "right") - 1
    runs = np.stack(
        [
            text_indices,
            batch_start + starts,
            batch_start + ends,
            anchors[starts].view(np.int64),
            may_self_repeat,
        ]
    )
    return runs[:, batch_start + ends <= units.offsets[text_indices + 1]]
