"""Native expressions on texts, their keys, and half-open spans of positions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    trim,
    unhex,
    xxhash64,
    zip_with,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"
_MAX_ID = (1 << 63) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row. Named inside an array function, it would be evaluated for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def has_word(text: Column) -> Column:
    return text.rlike(r"\S")


def normalize_whitespace(text: Column) -> Column:
    """The words of a text joined by one space."""
    return trim(regexp_replace(text, r"\s\s+|[\t-\r]", " "))


def word_count(spaced: Column) -> Column:
    """The number of words in a single-spaced text."""

    def count(text: Column) -> Column:
        return (
            octet_length(text)
            - octet_length(replace(text, lit(" ")))
            + (text != "").cast("long")
        )

    return let(spaced, count)


def fingerprint(text: Column) -> Column:
    """128 bits that stand for a text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def id_nulls_last(doc_id: Column) -> Column:
    """The id with null as the greatest value."""
    return coalesce(doc_id, lit(_MAX_ID))


def record_key(doc_id: Column, text: Column) -> Column:
    """Sixteen bytes that tell documents apart even if their ids repeat or are null, and that sort as the ids do."""
    halves = (
        id_nulls_last(doc_id).bitwiseXOR(lit(-_MAX_ID - 1)),
        xxhash64(doc_id, text),
    )
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """The number of positions in disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, one: total + one["end"] - one["start"]
    )


def merge_spans(spans: Column) -> Column:
    """The maximal runs that spans cover, in order. A run ends wherever the n-th end precedes the next start."""

    def runs(starts: Column, ends: Column) -> Column:
        opening = F.filter(
            starts, lambda start, n: coalesce(get(ends, n - 1) < start, lit(True))
        )
        closing = F.filter(
            ends, lambda end, n: coalesce(end < get(starts, n + 1), lit(True))
        )
        return zip_with(opening, closing, lambda start, end: span(start, end))

    return let(
        sort_array(spans["start"]),
        lambda s: let(sort_array(spans["end"]), lambda e: runs(s, e)),
    )


def remove_element_spans(values: Column, spans: Column) -> Column:
    """An array without the elements in ordered, disjoint spans."""
    return let(
        values,
        lambda whole: flatten(
            _map_span_gaps(spans, size(whole), lambda at, n: F.slice(whole, at, n))
        ),
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """A binary value without the bytes in ordered, disjoint spans."""

    def pieces(whole: Column) -> Column:
        return _map_span_gaps(
            spans, octet_length(whole), lambda at, n: whole.substr(at, n).cast("string")
        )

    return array_join(let(data, pieces), "").cast("binary")


def _map_span_gaps(
    spans: Column, length: Column, take: Callable[[Column, Column], Column]
) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(
        starts,
        ends,
        lambda start, end: take((start + 1).cast("int"), (end - start).cast("int")),
    )
