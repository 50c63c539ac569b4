"""Quality rules based on per-document text statistics and per-host boilerplate line detection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pulselake.llm.support.expressions import (
    remove_element_spans,
    fingerprint,
    has_word,
    let,
    spans_or_empty,
    normalize_whitespace,
    span,
    words,
)
from pulselake.llm.support.frames import (
    restore_input_columns,
    checkpoint_rows,
    prepare_documents,
)
from pulselake.llm.support.sieve import join_sparse

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    max_line_documents: int = 10,
    max_line_percent: float = 1,
    min_words: int = 50,
    max_repeat_percent: float = 50,
    min_words_left: int = 25,
    min_percent_left: float = 30,
    any_share_documents: int = 100,
) -> DataFrame:
    """Remove each host's boilerplate lines, and flag documents based on their statistics and remaining text.

    Lines are compared after normalising case, whitespace and numbers. A line is boilerplate if it appears in more than
    ``max_line_documents`` and more than ``max_line_percent`` of its host's documents. The percentage check is skipped
    above ``any_share_documents``, since a section footer appears on only a small fraction of a large host's pages.
    Adds the ``STATISTICS`` columns and:

    - ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated trigrams;
    - ``n_boilerplate_lines``, ``n_boilerplate_words`` and ``clean_text``, the text with boilerplate removed;
    - ``depleted``: lines were removed, leaving under ``min_words_left`` or ``min_percent_left`` of the words;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Identical texts within a host count as one document, so duplicates don't turn their own lines into boilerplate; ids
    are not used. Null hosts are treated as one host. Blank lines are preserved. Null and empty texts have no words and
    fail, and long texts are processed in full. Empty input returns no rows, and input columns with the same names as
    the output columns are overwritten.
    """
    rows = prepare_documents(docs, host=xxhash64(host)).withColumn(
        "key", fingerprint(col("text"))
    )
    boilerplate_spans = _find_boilerplate_spans(
        rows, max_line_documents, max_line_percent, any_share_documents
    )
    rows = join_sparse(rows, boilerplate_spans, ["host", "key"], "left").withColumn(
        "spans", spans_or_empty(col("spans"))
    )
    # Emit the statistics from a generator so that downstream filters don't recompute them.
    rows = rows.select(
        "*", inline(array(_compute_text_statistics(col("text"), col("spans"))))
    )

    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_boilerplate_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    depleted = (n_remaining < n_words) & (
        (n_remaining < min_words_left)
        | (100 * n_remaining < min_percent_left * n_words)
    )
    return restore_input_columns(
        rows,
        **{name: name for name in STATISTICS},
        base_failed=base_failed,
        n_boilerplate_lines=size("spans").cast("long"),
        n_boilerplate_words="n_boilerplate_words",
        clean_text=array_join(
            remove_element_spans(split("text", "\n"), col("spans")), "\n"
        ),
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def _find_boilerplate_spans(
    rows: DataFrame, max_documents: int, max_percent: float, any_share_documents: int
) -> DataFrame:
    """Return the boilerplate line ``spans`` for each (host, text) that has any. Only hashes are shuffled."""

    def hash_line(line: Column) -> Column:
        return when(
            has_word(line),
            xxhash64(regexp_replace(normalize_whitespace(lower(line)), r"\d+", "0")),
        )

    hashed = checkpoint_rows(
        rows.select(
            "host", "key", transform(split("text", "\n"), hash_line).alias("lines")
        )
    )
    lines = hashed.select(
        "host", "key", posexplode("lines").alias("number", "line")
    ).dropna(subset="line")
    host_counts = checkpoint_rows(
        hashed.groupBy("host").agg(count_distinct("key").alias("host_documents"))
    )
    line_frequencies = lines.groupBy("host", "line").agg(
        count_distinct("key").alias("documents")
    )
    exceeds_max_percent = 100 * col("documents") > max_percent * col("host_documents")
    boilerplate = (
        line_frequencies.filter(col("documents") > max_documents)
        .join(host_counts, "host")
        .filter(exceeds_max_percent | (col("documents") > any_share_documents))
    )
    matched_lines = join_sparse(
        lines, boilerplate.select("host", "line"), ["host", "line"]
    )
    line_span = span(col("number"), col("number") + 1)
    return matched_lines.groupBy("host", "key").agg(
        sort_array(collect_set(line_span)).alias("spans")
    )


def _compute_text_statistics(text: Column, boilerplate_spans: Column) -> Column:
    def build_stats(all_words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                F.filter(lines, has_word),
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _words_in_repeated_windows(all_words),
            "n_boilerplate_words": size(
                flatten(
                    transform(
                        boilerplate_spans,
                        lambda line_span: words(lines[line_span["start"]]),
                    )
                )
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return let(
        words(text),
        lambda all_words: let(
            split(text, "\n"), lambda lines: build_stats(all_words, lines)
        ),
    )


def _words_in_repeated_windows(all_words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are first sorted by a 32-bit hash packed with their position; only those that collide are compared as text.
    """

    def get_positions(start: Column) -> list[Column]:
        return [start, start + 1, start + 2]

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(*(all_words[i] for i in get_positions(start))).cast("long"), 32
            )
            + start
        )

    def build_trigram(start: Column) -> Column:
        window = concat_ws(" ", *(all_words[i] for i in get_positions(start)))
        return struct(window.alias("window"), start.alias("start"))

    packed_hashes = transform(
        F.slice(all_words, 3, size(all_words)), pack_hash_and_position
    )
    collisions = _filter_duplicate_elements(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    candidates = transform(
        collisions,
        lambda packed: build_trigram(packed.bitwiseAND(0x7FFFFFFF).cast("int")),
    )
    repeated = _filter_duplicate_elements(candidates, lambda trigram: trigram["window"])
    return size(
        array_distinct(
            flatten(
                transform(
                    repeated, lambda trigram: array(*get_positions(trigram["start"]))
                )
            )
        )
    )


def _filter_duplicate_elements(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must also order them by key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return let(sort_array(values), keep_duplicates)
