"""Substring deduplication using FM-indexes: remove passages that appear in an earlier document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, size, when

from pulselake.llm.fm_index import FMIndex
from pulselake.llm.segments import Matches, TextUnits, WindowSearch, with_repeated_spans
from pulselake.llm.support.arrays import lengths_to_offsets, concat_ranges, run_bounds
from pulselake.llm.support.batches import (
    Texts,
    WordSpans,
    list_array,
    struct_array,
    make_text_udf,
)
from pulselake.llm.support.expressions import SPANS_TYPE, remove_byte_spans, has_word
from pulselake.llm.support.frames import restore_input_columns, prepare_documents


def remove_seen_passages(
    docs: DataFrame, min_words: int = 50, **sizes: int
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also appears in a document with a smaller ID.

    Words are matched exactly, ignoring the whitespace between them, and always against the original input.
    Adds ``removed_spans`` (the merged spans of removed word positions), ``kept_text`` (the text without those words
    and their trailing whitespace) and ``emptied`` (whether all words were removed). ``sizes`` configures shard
    sizing; see ``WindowSearch``.

    Rows with the same ID, including duplicate rows, are not deduplicated against each other. Null IDs compare equal
    and sort last. Nothing is removed from texts that are null, empty or shorter than ``min_words``, and a null text
    produces an empty ``kept_text``. Long texts are searched in segments like any other. Empty input returns no rows.
    Input columns with the same names as the outputs are replaced.
    """
    df = with_repeated_spans(prepare_documents(docs), FMIndexSearch(min_words, **sizes))
    matched_text = when(size("spans") > 0, col("text"))
    df = df.withColumn(
        "byte_spans", make_text_udf(_to_byte_spans, SPANS_TYPE)(matched_text, "spans")
    )
    kept_text = remove_byte_spans(col("text").cast("binary"), col("byte_spans")).cast(
        "string"
    )
    # Wrap the expression in a generator (explode) so that a downstream filter on the text does not re-evaluate it.
    df = df.withColumn("kept", explode(array(kept_text)))
    is_emptied = (size("spans") > 0) & ~has_word(col("kept"))
    return restore_input_columns(
        df, removed_spans="spans", kept_text="kept", emptied=is_emptied
    )


def _to_byte_spans(texts: Texts, spans: pa.ListArray) -> pa.ListArray:
    """Convert word spans to byte spans that include trailing whitespace."""
    words = WordSpans(texts)
    span_counts = spans.value_lengths().to_numpy()
    text_idx = np.repeat(np.arange(len(texts)), span_counts)
    starts = np.append(words.starts, len(texts.data))
    start, end = (
        np.minimum(
            starts[words.offsets[text_idx] + bound.to_numpy()],
            texts.offsets[text_idx + 1],
        )
        - texts.offsets[text_idx]
        for bound in spans.flatten().flatten()
    )
    return list_array(
        lengths_to_offsets(span_counts), struct_array(start=start, end=end)
    )


@dataclass(frozen=True)
class FMIndexSearch(WindowSearch):
    """Indexes the segments in a shard that a later document may duplicate, then queries with the later segments."""

    def units(self, texts: Texts) -> TextUnits:
        words = WordSpans(texts)
        return TextUnits(words.hashes, words.offsets, words.starts, words.ends)

    def may_repeat(self) -> Column:
        return F.min("first_id") < F.max("last_id")

    def search(self, shard: pa.Table) -> Matches:
        words = WordSpans(Texts(shard["text"]))
        symbols = words.numbers()
        lengths = np.diff(words.offsets)

        def gather_sequences(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return symbols[
                concat_ranges(words.offsets[segments], lengths[segments])
            ], lengths_to_offsets(lengths[segments])

        first_id = shard["first_id"].to_numpy()
        last_id = shard["last_id"].to_numpy()
        run_starts, run_ends = run_bounds(shard["anchor"].to_numpy())
        to_index = np.flatnonzero(
            first_id
            < np.repeat(np.maximum.reduceat(last_id, run_starts), run_ends - run_starts)
        )
        to_query = np.flatnonzero(
            first_id
            > np.repeat(
                np.minimum.reduceat(first_id, run_starts), run_ends - run_starts
            )
        )
        index = FMIndex(*gather_sequences(to_index), first_id[to_index])

        # Query a segment once for the first document that contains it, and once more for all later ones.
        duplicates = np.flatnonzero(first_id < last_id)
        query_segments = np.append(to_query, duplicates)
        doc_ids = np.append(first_id[to_query], first_id[duplicates] + 1)
        query_symbols, offsets = gather_sequences(query_segments)
        match_positions = np.flatnonzero(
            index.matching_statistics(query_symbols, offsets, doc_ids) >= self.window
        )
        query_idx, start, end = self.spans_of(match_positions, offsets)
        return Matches(query_segments[query_idx], doc_ids[query_idx], start, end)
