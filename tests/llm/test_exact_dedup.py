from collections import defaultdict

from pulselake.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from tests.comparing import assert_same_rows
from tests.llm.corpora import Doc, make_corpus_df, ascii_lower, odd_docs, random_text

COMMON_PREFIX = random_text(0, 5000)
DOCS = [
    *odd_docs(),
    *(
        Doc(20 + n, COMMON_PREFIX + suffix)
        for n, suffix in enumerate(["a", "b", "A", "é", "É"])
    ),
    Doc(None, "one"),
]


def groups() -> list[tuple[int | None, list[Doc]]]:
    by_text = defaultdict(list)
    for doc in DOCS:
        by_text[ascii_lower(doc.text)].append(doc)
    return [
        (max({doc.doc_id for doc in group} - {None}, default=None), group)
        for group in by_text.values()
    ]


def test_duplicate_groups_match_brute_force(spark):
    expected = [
        (*doc, keep_id, len(group), doc.doc_id == keep_id)
        for keep_id, group in groups()
        for doc in group
    ]
    assert_same_rows(mark_exact_copies(make_corpus_df(spark, DOCS)), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    expected = [
        next(doc for doc in group if doc.doc_id == keep_id)
        for keep_id, group in groups()
    ]
    assert_same_rows(drop_exact_duplicates(make_corpus_df(spark, DOCS)), expected)
