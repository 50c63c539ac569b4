"""Invariants shared by all operators, reports and pipeline stages."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from pulselake.jobs import equivalent_sql
from pulselake.llm import bpe, queries
from pulselake.llm.__main__ import main
from pulselake.llm.exact_dedup import mark_exact_copies
from pulselake.llm.line_dedup import remove_repeated_chunks
from pulselake.llm.near_dedup import mark_near_copies
from pulselake.llm.quality_ranker import Ranker
from pulselake.llm.quality_rules import apply_quality_rules
from pulselake.llm.sharding import assign_shards
from pulselake.llm.substring_dedup import remove_seen_passages
from pulselake.llm.suffix_dedup import remove_repeated_bytes
from pulselake.llm.support import frames, sieve
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpora import to_arrow_table, make_corpus_df, odd_docs, random_text
from tests.test_resilience import drop_cached_blocks

REPORTS = [
    queries.sequence_packing,
    queries.line_frequency_rules,
    queries.bpe_round_trip,
    queries.progressive_exact_dedup,
    queries.rendezvous_sharding,
    queries.pairwise_quality_scores,
    queries.bottom_k_near_dedup,
    queries.line_chunk_dedup,
    queries.suffix_array_dedup,
    queries.fm_index_dedup,
    corpus_pipeline.run,
]

OPERATORS = {
    "rules": apply_quality_rules,
    "bpe": bpe.encode_and_decode,
    "exact": mark_exact_copies,
    "shards": lambda docs: assign_shards(docs, [1, 1]),
    "ranker": lambda docs: Ranker.fit(
        docs, docs.selectExpr("doc_id as winner", "doc_id + 1 as loser")
    ).rate(docs),
    "near": mark_near_copies,
    "lines": remove_repeated_chunks,
    "bytes": remove_repeated_bytes,
    "passages": remove_seen_passages,
} | {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in corpus_pipeline.STAGES
}

INTERNAL_COLUMN_NAMES = "key host spans digest length prefix count order hash lane row sieve_page given_text _slice a.b".split()
OUTPUT_COLUMN_NAMES = "KEPT n_words clean_text token_ids keep_id shard slot strength component_id kept_text emptied".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_overwritten(concurrently, name):
    def check(spark, name):
        docs = make_corpus_df(
            spark,
            [
                (1, random_text(1, 90)),
                (2, random_text(1, 90)),
                (3, random_text(1, 91)),
                (4, random_text(1, 300)),
            ],
        )
        extra_columns = dict.fromkeys(
            [*INTERNAL_COLUMN_NAMES, *OUTPUT_COLUMN_NAMES],
            create_map(lit("own"), lit(1)),
        )
        baseline_df = OPERATORS[name](docs)
        result_df = OPERATORS[name](docs.withColumns(extra_columns))
        rows = [row.asDict() for row in result_df.collect()]
        assert_same_rows(
            [[row[column] for column in baseline_df.columns] for row in rows],
            baseline_df,
        )
        passthrough_columns = [
            column
            for column in extra_columns
            if column.lower() not in baseline_df.columns and name != "packing"
        ]
        assert sorted(result_df.columns) == sorted(
            [*baseline_df.columns, *passthrough_columns]
        )
        assert all(
            row[column] == {"own": 1} for row in rows for column in passthrough_columns
        )

    concurrently(check)


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    input_dirs = {
        "empty": tmp_path_factory.mktemp("empty"),
        "odd": tmp_path_factory.mktemp("odd"),
    }
    labels = pa.table({"doc_id": [6, 12, 13, None, 8], "quality": [1, 0, 0, 1, None]})
    for name, folder in input_dirs.items():
        row_limit = 0 if name == "empty" else None
        pq.write_table(
            to_arrow_table(odd_docs())[:row_limit], folder / "documents.parquet"
        )
        pq.write_table(labels[:row_limit], folder / "labels.parquet")
    return {name: str(folder) for name, folder in input_dirs.items()}


@pytest.mark.parametrize("table", ["empty", "odd"])
@pytest.mark.parametrize("report", REPORTS[::-1])
def test_reports_handle_empty_and_edge_case_tables(
    concurrently, folders, report, table
):
    def check(spark, report, table):
        result_df = report(spark, folders[table])
        rows = result_df.where(
            "start = 0" if "start" in result_df.columns else "true"
        ).collect()
        expected = [doc.doc_id for doc in odd_docs()]
        if report is corpus_pipeline.run:
            expected = [None, None, 6, 7, 8, 9, 9, 10, 11, 15]
        assert_same_rows(
            [[row.doc_id] for row in rows],
            [[doc_id] for doc_id in expected if table == "odd"],
        )

    concurrently(check)


@pytest.mark.parametrize("report", list(filter(equivalent_sql, REPORTS)))
def test_reports_match_equivalent_sql(concurrently, sample_dir, report):
    def check(spark, report):
        assert_matches_sql(
            report(spark, sample_dir), equivalent_sql(report), sample_dir
        )

    concurrently(check)


def test_pipeline_tolerates_cached_block_loss_between_stages(
    spark, folders, monkeypatch
):
    expected = corpus_pipeline.run(spark, folders["odd"]).collect()
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_and_drop_cache(df):
        checkpointed_df = original_checkpoint(df)
        drop_cached_blocks(spark)
        return checkpointed_df

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_and_drop_cache)
    assert_same_rows(corpus_pipeline.run(spark, folders["odd"]), expected)


def test_operators_can_be_chained_via_cli(spark, folders, tmp_path):
    docs_path, labels_path = (
        f"{folders['odd']}/{name}.parquet" for name in ("documents", "labels")
    )
    filtered_path = str(tmp_path / "good")
    shards_path = str(tmp_path / "shards")
    main(
        [
            "classify",
            "--input",
            docs_path,
            "--labels",
            labels_path,
            "--output",
            filtered_path,
        ]
    )
    main(
        [
            "shard",
            "--input",
            filtered_path,
            "--weights",
            "1",
            "2",
            "--output",
            shards_path,
        ]
    )
    assert {row.doc_id for row in spark.read.parquet(shards_path).collect()} & {
        6,
        12,
        13,
    } == {6}


@pytest.mark.parametrize(
    "operator", [apply_quality_rules, mark_exact_copies, remove_repeated_chunks]
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch, operator
):
    captured_dfs = []
    original_materialize = frames.materialize_measured

    def materialize_spy(df, **metrics):
        captured_dfs.append(df)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(frames, "materialize_measured", materialize_spy)
    captured_dfs.append(operator(make_corpus_df(spark, [(1, "a\nb"), (2, "a\nb")])))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize("max_bits", [1 << 28, 256, 8])
def test_sparse_join_is_exact_at_any_bitmap_saturation(spark, monkeypatch, max_bits):
    monkeypatch.setattr(sieve, "MAX_BITS", max_bits)
    left_df = spark.range(3000)
    right_df = spark.range(0, 4000, 20).withColumn("found", lit(True))
    assert_same_rows(
        sieve.join_sparse(left_df, right_df, ["id"], "left"),
        left_df.join(right_df, "id", "left"),
    )


def test_bitmap_filter_rejects_most_unmatched_rows(spark):
    filtered_df = sieve.BitmapFilter(spark.range(5000), 5000).passing(
        spark.range(100_000), ["id"]
    )
    assert 5000 == filtered_df.where("id < 5000").count() > filtered_df.count() / 2
