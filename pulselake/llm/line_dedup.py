"""Deduplicate blocks of lines across the corpus using content-defined chunking."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pulselake.llm.support.expressions import (
    remove_element_spans,
    has_word,
    let,
    merge_spans,
    spans_or_empty,
    record_key,
    span,
)
from pulselake.llm.support.frames import (
    restore_input_columns,
    checkpoint_rows,
    prepare_documents,
)
from pulselake.llm.support.sieve import join_sparse, checkpoint_with_bitmap_filter


def remove_repeated_chunks(
    docs: DataFrame, mean_lines: int = 3, window: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate blocks of ``min_lines`` or more non-blank lines, keeping the first by id and position.

    A chunk ends where a rolling hash of the last ``window`` lines is divisible by ``mean_lines``, and undersized chunks
    are merged with a neighbour. Blocks need not align with chunk boundaries, so every run of ``min_lines`` non-blank
    lines is compared too. A chunk or run is removed only if its bytes equal the first occurrence; hashes only select
    candidates. Blank lines at the edge of a block are removed only as part of a duplicate chunk. Adds
    ``removed_spans``, the contiguous line ranges that were removed, and ``kept_text``.

    Null ids sort last, and ties are broken by a hash of the text. Duplicate rows count as one document. Null and
    empty texts give an empty ``kept_text``, and long texts are processed in full. Empty input returns no rows, and
    existing columns with the output names are overwritten.
    """
    if min(mean_lines, window, min_lines) < 1:
        raise ValueError("mean_lines, window and min_lines must be positive")
    df = prepare_documents(docs).withColumn(
        "key", record_key(col("doc_id"), col("text"))
    )
    chunks = let(
        split("text", "\n"),
        lambda lines: _candidate_chunks(lines, mean_lines, window, min_lines),
    )
    chunks_df = df.select("key", inline(chunks)).withColumn("hash", xxhash64("content"))

    _, duplicate_filter = checkpoint_with_bitmap_filter(
        chunks_df.groupBy("hash").count().filter("count > 1"), ["hash"]
    )
    candidates_df = checkpoint_rows(duplicate_filter.passing(chunks_df, ["hash"]))
    first_seen_df = checkpoint_rows(
        candidates_df.groupBy("hash", "content").agg(
            F.min(struct("key", "lines")).alias("first")
        )
    )
    duplicates_df = candidates_df.join(first_seen_df, ["hash", "content"]).filter(
        struct("key", "lines") != col("first")
    )

    removed_spans_df = duplicates_df.groupBy("key").agg(
        merge_spans(collect_set("lines")).alias("spans")
    )
    df = join_sparse(df, removed_spans_df, ["key"], "left").withColumn(
        "spans", spans_or_empty(col("spans"))
    )
    kept_text = array_join(
        remove_element_spans(split("text", "\n"), col("spans")), "\n"
    )
    return restore_input_columns(df, removed_spans="spans", kept_text=kept_text)


def chunk_spans(lines: Column, mean_lines: int, window: int, min_lines: int) -> Column:
    """Split a non-empty array of lines into chunk spans, using a cyclic rolling hash over the line hashes.

    A chunk with fewer than ``min_lines`` non-blank lines is merged into the next chunk that is long enough, or into
    the previous one at the end of the text.
    """

    def compute_rolling_hash(hashes: Column, end: Column) -> Column:
        window_hashes = (
            coalesce(get(hashes, end - 1 - lag), lit(0)) for lag in range(window)
        )
        return reduce(
            lambda acc, x: acc.bitwiseXOR(x),
            map(_rotate_left, window_hashes, range(1, window + 1)),
        )

    def find_boundaries(hashes: Column) -> Column:
        count = size(hashes)
        return F.filter(
            sequence(lit(1), count),
            lambda n: (compute_rolling_hash(hashes, n) % mean_lines == 0)
            | (n == count),
        )

    def boundaries_to_spans(boundaries: Column) -> Column:
        return transform(
            boundaries,
            lambda end, n: span(coalesce(get(boundaries, n - 1), lit(0)), end),
        )

    def extend_last_chunk(boundaries: Column) -> Column:
        return array_append(
            F.filter(boundaries, lambda _, n: n < size(boundaries) - 1),
            size(lines).cast("long"),
        )

    def find_valid_spans(line_array: Column) -> Column:
        spans = let(
            let(transform(line_array, lambda line: xxhash64(line)), find_boundaries),
            boundaries_to_spans,
        )
        return F.filter(
            spans,
            lambda line_span: size(
                F.filter(_slice_lines(line_array, line_span), has_word)
            )
            >= min_lines,
        )

    return let(
        let(let(lines, find_valid_spans)["end"], extend_last_chunk), boundaries_to_spans
    )


def _candidate_chunks(
    lines: Column, mean_lines: int, window: int, min_lines: int
) -> Column:
    """Return the blocks to compare: a text's chunks and its overlapping runs of ``min_lines`` non-blank lines."""

    def build_chunk(line_span: Column) -> Column:
        return struct(
            line_span.alias("lines"),
            array_join(_slice_lines(lines, line_span), "\n")
            .cast("binary")
            .alias("content"),
        )

    def build_candidate_spans(non_blank: Column) -> Column:
        runs = transform(
            F.slice(non_blank, min_lines, size(non_blank)),
            lambda last, n: span(non_blank[n], last + 1),
        )
        # A chunk of exactly ``min_lines`` lines is already among the runs.
        spans = chunk_spans(lines, mean_lines, window, min_lines)
        long_spans = F.filter(
            spans, lambda line_span: line_span["end"] - line_span["start"] > min_lines
        )
        return spans_or_empty(
            when(size(non_blank) >= min_lines, concat(runs, long_spans))
        )

    line_numbers = transform(lines, lambda line, n: when(has_word(line), n))
    return transform(
        let(F.filter(line_numbers, lambda n: n.isNotNull()), build_candidate_spans),
        build_chunk,
    )


def _slice_lines(lines: Column, line_span: Column) -> Column:
    return F.slice(
        lines,
        (line_span["start"] + 1).cast("int"),
        (line_span["end"] - line_span["start"]).cast("int"),
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
