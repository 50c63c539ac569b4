import random
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import coalesce, col, lit, split

from pulselake.llm.line_dedup import chunk_spans, remove_repeated_chunks
from pulselake.llm.support.expressions import record_key
from tests.comparing import assert_same_rows
from tests.llm.corpora import Doc, make_corpus_df, odd_docs, random_text, words_of

BLOCK = random_text(100, 300, per_line=5)


def test_chunk_removal_matches_brute_force(spark):
    docs = [
        *odd_docs(),
        Doc(20, f"{random_text(101, 9)}\n{BLOCK}"),
        Doc(21, f"{BLOCK}\n{random_text(102, 40, per_line=3)}\n{BLOCK}"),
        Doc(21, f"{BLOCK}\nend"),
        Doc(None, BLOCK),
        Doc(22, BLOCK.upper()),
        Doc(23, "\n" * 50),
        Doc(24, "tick\ntock\ntack\n" * 5000),
    ]
    text = coalesce("text", lit(""))
    keyed_df = make_corpus_df(spark, docs).select(
        record_key(col("doc_id"), text), "doc_id", text
    )
    first_seen, expected = {}, []
    for key, doc_id, body, spans in sorted(
        keyed_df.select("*", chunk_spans(split(keyed_df[2], "\n"), 3, 2, 2)).collect()
    ):
        lines, removed_lines = body.split("\n"), set()
        nonblank_indices = [n for n, line in enumerate(lines) if words_of(line)]
        for start, end in [
            *spans,
            *((i, j + 1) for i, j in pairwise(nonblank_indices)),
        ]:
            chunk = tuple(lines[start:end])
            if sum(map(bool, map(words_of, chunk))) > 1 and first_seen.setdefault(
                chunk, (key, start)
            ) != (key, start):
                removed_lines.update(range(start, end))
        removed_runs = [
            list(indices)
            for is_removed, indices in groupby(
                range(len(lines)), removed_lines.__contains__
            )
            if is_removed
        ]
        removed_spans = [
            Row(start=indices[0], end=indices[-1] + 1) for indices in removed_runs
        ]
        expected.append(
            (
                doc_id,
                removed_spans,
                "\n".join(
                    line for n, line in enumerate(lines) if n not in removed_lines
                ),
            )
        )
    assert sum(bool(removed_spans) for _, removed_spans, _ in expected) >= 3
    result_df = remove_repeated_chunks(make_corpus_df(spark, docs))
    assert_same_rows(result_df.select("doc_id", "removed_spans", "kept_text"), expected)


def test_detects_duplicate_block_at_any_line_offset(spark):
    docs = [
        (offset, "".join(f"lead {offset} {n}\n" for n in range(offset)) + BLOCK)
        for offset in range(12)
    ]
    rows = (
        remove_repeated_chunks(make_corpus_df(spark, docs), min_lines=1)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].kept_text == BLOCK
    for row in rows[1:]:
        assert row.text.startswith(row.kept_text)
        assert row.doc_id <= len(row.kept_text.split("\n")) <= row.doc_id + 10


def test_removes_all_lines_from_duplicates_of_any_length(spark):
    plain_texts = [
        random_text(num_lines, 3 * num_lines, per_line=3) for num_lines in range(2, 40)
    ]
    spaced_texts = [
        "\n" + text.upper().replace("\n", "\n\n") + "\n \n" for text in plain_texts
    ]
    texts = [*plain_texts, *spaced_texts]
    rows = (
        remove_repeated_chunks(make_corpus_df(spark, enumerate(texts * 2)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == texts + [""] * len(texts)


def test_fully_removes_embedded_multiline_duplicates(spark):
    blocks = [random_text(n, 3 * (1 + n % 8), per_line=3) for n in range(80)]
    embedded = [f"above {n}\n{block}\nbelow {n}" for n, block in enumerate(blocks)]
    remaining = [
        f"above {n}\nbelow {n}" if "\n" in block else embedded[n]
        for n, block in enumerate(blocks)
    ]
    rows = (
        remove_repeated_chunks(make_corpus_df(spark, enumerate(blocks + embedded)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == blocks + remaining


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_removes_all_repeated_blocks_and_preserves_other_lines(spark, min_lines):
    rng = random.Random(min_lines)
    choices = ["", "", " ", *"abcdefghijklmnopqrst"]
    texts = [rng.choices(choices, k=rng.randint(1, 14)) for _ in range(200)]
    docs = make_corpus_df(spark, enumerate(map("\n".join, texts)))
    first_seen = {}
    for row in (
        remove_repeated_chunks(docs, min_lines=min_lines).orderBy("doc_id").collect()
    ):
        lines, repeated_lines = texts[row.doc_id], set()
        for start, end in combinations(range(len(lines) + 1), 2):
            block = tuple(lines[start:end])
            position = (row.doc_id, start)
            if (
                sum(map(bool, map(words_of, block))) >= min_lines
                and first_seen.setdefault(block, position) != position
            ):
                repeated_lines.update(range(start, end))
        removed_lines = {n for span in row.removed_spans for n in range(*span)}
        assert (
            {n for n in repeated_lines if words_of(lines[n])}
            <= removed_lines
            <= repeated_lines
        )
