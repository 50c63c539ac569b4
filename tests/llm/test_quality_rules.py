import re
from collections import Counter

import pyarrow.parquet as pq

from pulselake.jobs import equivalent_sql
from pulselake.llm.quality_rules import STATISTICS, apply_quality_rules
from pulselake.llm.queries import line_frequency_rules
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    Doc,
    to_arrow_table,
    make_corpus_df,
    odd_docs,
    random_text,
    words_of,
)


def reference_quality_stats(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_statistics_match_brute_force(spark):
    half_repeated = " ".join([random_text(1, 15)] * 2 + [random_text(2, 30)])
    docs = [
        *odd_docs(),
        Doc(20, half_repeated),
        Doc(21, half_repeated.rpartition(" ")[0]),
        Doc(22, "a a a a"),
        Doc(23, random_text(3, 49)),
    ]
    result_df = apply_quality_rules(make_corpus_df(spark, docs)).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "clean_text"
    )
    expected = [
        (
            doc.doc_id,
            *(stats := reference_quality_stats(doc.text)),
            not stats[-1],
            doc.text or "",
        )
        for doc in docs
    ]
    assert_same_rows(result_df, expected)


def test_lines_are_counted_per_host_and_distinct_text(spark):
    menu = random_text(0, 80, per_line=40)
    duplicate_text = random_text(1, 60)
    pages = [
        Doc(n, f"Page {n}  of 99\n\n{random_text(n + 10, 60)}\n{menu}", source="shop")
        for n in range(11)
    ]
    low_content_doc = Doc(
        20, f"PAGE 7 OF 9\n{menu}\n{random_text(2, 30)}", source="shop"
    )
    other_host_docs = [
        Doc(30 + n, f"{random_text(n + 30, 60)}\n{menu}\n{menu[:20]}", source="blog")
        for n in range(10)
    ]
    duplicates = [Doc(50 + n, duplicate_text, source="shop") for n in range(15)]
    null_host_docs = [
        Doc(70 + n, f"footer\n{random_text(n + 70, 60)}", source=None)
        for n in range(11)
    ]
    docs = make_corpus_df(
        spark, [*pages, low_content_doc, *other_host_docs, *duplicates, *null_host_docs]
    )
    rows = {row.doc_id: row for row in apply_quality_rules(docs).collect()}

    def get_result(doc_id):
        return (
            rows[doc_id].clean_text,
            rows[doc_id].n_boilerplate_lines,
            rows[doc_id].kept,
        )

    assert get_result(3) == (f"\n{random_text(13, 60)}", 3, True)
    assert get_result(20) == (random_text(2, 30), 3, False)
    assert (rows[20].n_boilerplate_words, rows[20].depleted, rows[20].base_failed) == (
        84,
        True,
        False,
    )
    assert get_result(30) == (other_host_docs[0].text, 0, True)
    assert get_result(50) == (duplicate_text, 0, True)
    assert get_result(70) == (random_text(70, 60), 1, True)
    assert apply_quality_rules(docs, max_line_percent=95).filter(
        "n_boilerplate_lines > 0"
    ).count() == len(null_host_docs)


def test_removes_high_frequency_lines_regardless_of_host_percentage(spark, tmp_path):
    last_lines = ["footer"] * 101 + ["saying"] * 100 + [""] * 10_000
    docs = [
        Doc(n, f"{random_text(n, 4)}\n{last_line}")
        for n, last_line in enumerate(last_lines)
    ]
    pq.write_table(to_arrow_table(docs), tmp_path / "documents.parquet")
    report_df = line_frequency_rules(spark, str(tmp_path))
    stripped_df = report_df.filter("n_boilerplate_lines > 0").select(
        "doc_id", "n_boilerplate_words"
    )
    assert_same_rows(stripped_df, [(n, 1) for n in range(101)])
    assert_matches_sql(report_df, equivalent_sql(line_frequency_rules), str(tmp_path))
