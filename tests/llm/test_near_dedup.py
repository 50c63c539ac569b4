import random
from itertools import combinations

import pytest

from pulselake.llm import near_dedup
from pulselake.llm.bottom_k import JaccardSimilarity
from pulselake.llm.components import connected_components
from pulselake.llm.near_dedup import drop_near_duplicates, mark_near_copies
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    Doc,
    make_corpus_df,
    apply_random_edits,
    ascii_lower,
    id_order,
    odd_docs,
    random_text,
    words_of,
)


def brute_force_near_dedup(docs: list[Doc], width: int) -> list[tuple]:
    doc_words = [words_of(ascii_lower(doc.text)) for doc in docs]
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in doc_words
    ]
    groups = [{n} for n in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and 100 * overlap
            >= 80 * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
            and j not in groups[i]
        ):
            groups[i] |= groups[j]
            for member in groups[j]:
                groups[member] = groups[i]
    min_ids = [
        min((docs[member].doc_id for member in group), key=id_order) for group in groups
    ]
    return [
        (*doc, len(shingles), min_id, doc.doc_id == min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids, strict=True)
    ]


def borderline_docs() -> list[Doc]:
    """Build pairs of varying size with Jaccard similarity at or just below 0.8, and a chain with disjoint endpoints."""
    texts = []
    for size in [*range(5, 400, 5), 2000]:
        for num_missing in (0, 1):
            words = [f"w{size}.{num_missing}.{n}" for n in range(size + 1)]
            texts += [words, words[: size * 4 // 5 + 1 - num_missing]]
    texts += [
        [f"chain{n}" for n in range(start, start + 100)] for start in range(0, 400, 10)
    ]
    return [Doc(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def crowded_docs() -> list[Doc]:
    """Build a high-similarity cluster, a lower-similarity cluster and non-duplicates that share a long passage."""
    tight_base = random_text(1, 200)
    loose_base = random_text(2, 150)
    texts = [apply_random_edits(tight_base, seed, 2) for seed in range(300)]
    texts += [
        apply_random_edits(loose_base, seed, 2 + seed % 12) for seed in range(300)
    ]
    texts += [f"{tight_base} {random_text(seed, 60 + seed)}" for seed in range(3, 40)]
    random.Random(0).shuffle(texts)
    return [Doc(*doc) for doc in enumerate(texts)]


@pytest.mark.parametrize(
    ("make", "width"),
    [(odd_docs, 2), (odd_docs, 5), (borderline_docs, 2), (crowded_docs, 2)],
)
def test_duplicate_groups_match_brute_force(concurrently, make, width):
    def check(spark, make, width):
        assert_same_rows(
            mark_near_copies(make_corpus_df(spark, make()), JaccardSimilarity(width)),
            brute_force_near_dedup(make(), width),
        )

    concurrently(check)


def test_keeps_one_row_per_duplicate_group(spark):
    keep_candidates = {
        Doc(*row[:5]) for row in brute_force_near_dedup(odd_docs(), 5) if row[-1]
    }
    # Two groups contain different texts tied for the minimum ID, so either text may be kept.
    ties = [
        {doc for doc in keep_candidates if passage in (doc.text or "")}
        for passage in (random_text(4, 70), random_text(8, 90))
    ]
    deduplicated = [
        Doc(*row)
        for row in drop_near_duplicates(make_corpus_df(spark, odd_docs())).collect()
    ]
    assert [(len(tied), len(tied.intersection(deduplicated))) for tied in ties] == [
        (2, 1),
        (2, 1),
    ]
    assert_same_rows(
        deduplicated, keep_candidates - (set.union(*ties) - set(deduplicated))
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    pair_counts = []
    original_confirmed_links = near_dedup._confirmed_links

    def confirmed_links_spy(pairs, *args):
        pair_counts.append(pairs.select("one", "other").distinct().count())
        return original_confirmed_links(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    cluster = [
        (doc_id, apply_random_edits(random_text(0, 300), doc_id, 1))
        for doc_id in range(2000)
    ]
    assert (
        mark_near_copies(make_corpus_df(spark, cluster))
        .filter("component_id = 0")
        .count()
        == 2000
    )
    assert sum(pair_counts) < 5 * len(cluster)


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(500, 900)]
        + [(-1, -2), (-2, -1)]
    )
    rows = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=100
    ).collect()
    components = {
        frozenset(row.node for row in rows if row.component == label)
        for label in {row.component for row in rows}
    }
    assert components == {
        frozenset(range(201)),
        frozenset([1000, *range(500, 900)]),
        frozenset([-1, -2]),
    }
