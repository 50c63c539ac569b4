import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulselake.llm.quality_ranker import (
    Ranker,
    find_best_drop_fraction,
    preferences_from_labels,
    quantile_cutoff,
)
from pulselake.llm.queries import pairwise_quality_scores
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_corpus_df, odd_docs, random_text


def test_predicts_held_out_labels(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    rows = (
        pairwise_quality_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    for quality in (0, 1):
        is_correct = [
            row.predicted == quality for row in rows if row.quality == quality
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct) > 50
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    flipped_labels = [
        row
        | {
            "quality": row["quality"]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        }
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert_same_rows(
        pairwise_quality_scores(spark, str(tmp_path)),
        pairwise_quality_scores(spark, sample_dir),
    )


def test_learns_full_ranking_from_adjacent_preferences(spark):
    # Synthetic quality signal: higher levels have a larger fraction of uppercase text.
    def make_text(seed: int, level: int) -> str:
        return f"{random_text(seed, 20 * level).upper()} {random_text(seed + 999, 100 - 20 * level)}"

    docs = make_corpus_df(
        spark, [(doc_id, make_text(doc_id, doc_id % 5)) for doc_id in range(100)]
    )
    preferences = [(doc_id, doc_id + 1) for doc_id in range(99) if doc_id % 5 < 4] + [
        (None, 1),
        (5, 12345),
    ]
    ranker = Ranker.fit(
        docs, spark.createDataFrame(preferences, "winner long, loser long")
    )
    scored_df = ranker.rate(
        make_corpus_df(
            spark, [(level, make_text(500 + level, level)) for level in range(5)]
        )
    )
    assert [row.doc_id for row in scored_df.orderBy("strength").collect()] == [
        4,
        3,
        2,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "labels",
    [[(6, 1), (8, 1), (9, 1), (12, 0), (1, 0), (None, 0), (7, None), (6, 1)], [(6, 1)]],
)
def test_edge_case_scores_depend_only_on_text(spark, labels):
    docs = make_corpus_df(spark, odd_docs())
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored_df = Ranker.fit(docs, preferences_from_labels(labels)).rate(docs)
    rows = scored_df.collect()
    cutoff = quantile_cutoff(scored_df, find_best_drop_fraction(scored_df, labels))
    assert_same_rows([row[:5] for row in rows], odd_docs())
    assert len({(row.text or "", row.strength) for row in rows}) == len(
        {doc.text or "" for doc in odd_docs()}
    )
    labels_by_id = dict(labels.dropna().collect())
    assert all(
        (row.strength > cutoff) == labels_by_id[row.doc_id]
        for row in rows
        if row.doc_id in labels_by_id
    )


def test_preference_pair_count_is_bounded(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "id % 2 as quality")
    pairs = preferences_from_labels(labels, max_pairs=100).collect()
    assert 50 < len(pairs) <= 100
    assert all((pair.winner % 2, pair.loser % 2) == (1, 0) for pair in pairs)


def test_cutoff_is_exact_quantile(spark):
    scored_df = spark.range(1000).selectExpr("cast(id div 10 as double) as strength")
    assert [
        quantile_cutoff(scored_df, fraction) for fraction in (0, 0.25, 0.253, 1)
    ] == [-0.5, 24.5, 24.5, 99.5]
