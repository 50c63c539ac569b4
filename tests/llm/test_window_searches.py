"""Test the suffix-array and FM-index searches against brute-force implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import suffix_dedup
from pulselake.llm.fm_index import FMIndex, WaveletTree
from pulselake.llm.substring_dedup import remove_seen_passages
from pulselake.llm.suffix_dedup import SuffixArraySearch, remove_repeated_bytes
from pulselake.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from pulselake.llm.support.arrays import lengths_to_offsets
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    id_order,
    odd_docs,
    random_text,
    words_of,
)


def tangled_docs() -> list[Doc]:
    """Build documents from a tiny vocabulary to produce overlapping, nested and periodic repeats."""
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(["a", "b", "é\n"], [8, 2, 1], k=rng.randint(0, 90)))
        for _ in range(60)
    ]
    return [Doc(rng.choice([None, *range(50)]), rng.choice(texts)) for _ in range(80)]


CORPORA = {"odd": odd_docs, "tangled": tangled_docs}


def runs(mask: np.ndarray) -> tuple:
    groups = [
        list(indices)
        for is_removed, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return tuple((indices[0], indices[-1] + 1) for indices in groups)


def windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def duplicate_window_mask(sequence, width: int, is_duplicate) -> np.ndarray:
    mask = np.zeros(len(sequence), bool)
    for start, window in enumerate(windows(sequence, width)):
        if is_duplicate(window):
            mask[start : start + width] = True
    return mask


@pytest.mark.parametrize(
    ("name", "length", "count", "sizes"),
    [
        ("odd", 400, 2, {}),
        ("odd", 400, 2, {"crowd": 1, "shard_bytes": 5000}),
        ("tangled", 30, 2, {"crowd": 4, "shard_bytes": 2000}),
        ("tangled", 24, 5, {"crowd": 20}),
        ("tangled", 1, 400, {}),
    ],
)
def test_remove_repeated_bytes_matches_brute_force(
    concurrently, name, length, count, sizes
):
    def check(spark, name, length, count, sizes):
        docs = CORPORA[name]()
        texts = [(doc.text or "").encode() for doc in docs]
        window_counts = Counter(
            hash(window) for text in texts for window in windows(text, length)
        )
        expected = Counter()
        for doc, text in zip(docs, texts, strict=True):
            mask = duplicate_window_mask(
                text, length, lambda window: window_counts[hash(window)] >= count
            )
            expected[
                doc.doc_id, runs(mask), np.frombuffer(text, np.uint8)[~mask].tobytes()
            ] += 1
        rows = remove_repeated_bytes(
            make_corpus_df(spark, docs), length, count, **sizes
        ).collect()
        assert (
            Counter(
                (row.doc_id, tuple(row.removed_spans), bytes(row.kept_bytes))
                for row in rows
            )
            == expected
        )
        assert any(row.removed_spans and row.kept_bytes for row in rows)

    concurrently(check)


@pytest.mark.parametrize(
    ("name", "length", "sizes"),
    [
        ("odd", 50, {}),
        ("odd", 50, {"crowd": 1, "shard_bytes": 5000}),
        ("tangled", 14, {"crowd": 4, "shard_bytes": 2000}),
        ("tangled", 20, {}),
        ("odd", 1, {}),
    ],
)
def test_remove_seen_passages_matches_brute_force(concurrently, name, length, sizes):
    def check(spark, name, length, sizes):
        docs = CORPORA[name]()
        first_seen = {}
        expected = Counter()
        for doc in sorted(docs, key=lambda doc: id_order(doc.doc_id)):
            words, sort_key = tuple(words_of(doc.text)), id_order(doc.doc_id)
            mask = duplicate_window_mask(
                words,
                length,
                lambda window, sort_key=sort_key: first_seen.setdefault(
                    window, sort_key
                )
                < sort_key,
            )
            kept_words = tuple(
                word
                for word, is_removed in zip(words, mask, strict=True)
                if not is_removed
            )
            expected[
                doc.doc_id, runs(mask), kept_words, bool(words and not kept_words)
            ] += 1
        rows = remove_seen_passages(
            make_corpus_df(spark, docs), length, **sizes
        ).collect()
        actual = [
            (
                row.doc_id,
                tuple(row.removed_spans),
                tuple(words_of(row.kept_text)),
                row.emptied,
            )
            for row in rows
        ]
        assert Counter(actual) == expected
        assert any(row.removed_spans and row.kept_text for row in rows)
        assert all(
            row.kept_text == (row.text or "") for row in rows if not row.removed_spans
        )

    concurrently(check)


def test_frequent_passage_does_not_cause_shard_skew(spark, monkeypatch):
    class SkewCheckingSearch(SuffixArraySearch):
        def search(self, shard):
            assert max(Counter(shard["anchor"].to_pylist()).values()) <= self.crowd
            return super().search(shard)

    monkeypatch.setattr(suffix_dedup, "SuffixArraySearch", SkewCheckingSearch)
    passage = random_text(0, 70)
    docs = [
        (
            doc_id,
            f"{random_text(doc_id, 60)} {passage} {random_text(-doc_id - 500, 60)}",
        )
        for doc_id in range(1, 300)
    ]
    rows = remove_repeated_bytes(make_corpus_df(spark, docs), crowd=20).collect()
    assert all(
        len(row.removed_spans) == 1 and passage[:40].encode() not in row.kept_bytes
        for row in rows
    )


def test_difference_cover_is_complete():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"\0", b"\1", b"\xff", b"ab" * 40, b"a" * 70, b"\0" * 65]
        ),
        max_size=20,
    )
)
def test_concatenated_buckets_form_suffix_array(parts):
    text = b"".join(parts)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size=40).buckets(
        np.arange(len(text))
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:] + b"\1")
    assert [start for bucket in buckets for start in bucket] == expected


@pytest.mark.parametrize("bucket_size", [40, 1000])
def test_suffix_sort_handles_embedded_sentinel_bytes(bucket_size):
    text = b"ab" * 40 + b"\1" + b"\0" * 65 + b"a" + b"ab" * 40
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size).buckets(
        np.arange(len(text))
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:] + b"\1"
    )


def test_bucket_size_is_bounded_for_long_repeat():
    buckets = SuffixSorter(
        np.full(50_000, ord("a"), np.uint8), bucket_size=1000
    ).buckets(np.arange(50_000))
    assert max(map(len, buckets)) < 3000


TEXTS_WITH_OWNERS = st.lists(
    st.tuples(st.text("abc", max_size=25), st.integers(0, 3)), min_size=1, max_size=5
)


@settings(max_examples=100, deadline=None)
@given(TEXTS_WITH_OWNERS, TEXTS_WITH_OWNERS)
def test_matching_statistics_match_brute_force(indexed_docs, query_docs):
    def flatten_docs(docs):
        texts, ids = zip(*docs, strict=True)
        return (
            np.frombuffer("".join(texts).encode(), np.uint8),
            lengths_to_offsets(list(map(len, texts))),
            np.array(ids),
        )

    def get_longest_match_length(suffix, query_id):
        earlier_texts = [text for text, doc_id in indexed_docs if doc_id < query_id]
        return sum(
            any(suffix[: length + 1] in text for text in earlier_texts)
            for length in range(len(suffix))
        )

    query_docs = [
        *query_docs,
        *((f"d{text}{text}", doc_id + 1) for text, doc_id in indexed_docs),
    ]
    expected = [
        get_longest_match_length(text[start:], query_id)
        for text, query_id in query_docs
        for start in range(len(text))
    ]
    assert (
        FMIndex(*flatten_docs(indexed_docs))
        .matching_statistics(*flatten_docs(query_docs))
        .tolist()
        == expected
    )


def test_wavelet_tree_size_is_close_to_entropy():
    _, symbols, counts = np.unique(
        np.random.default_rng(0).zipf(1.5, 100_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert sum(
        8 * level.words.nbytes for level in WaveletTree(symbols).levels
    ) < entropy + len(symbols)
