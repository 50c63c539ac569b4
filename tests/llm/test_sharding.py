from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from pulselake.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpora import Doc, make_corpus_df, odd_docs

NUM_KEYS = 20_000


def count_shard_moves(
    spark, old_weights: list[float], new_weights: list[float]
) -> Counter:
    shards = spark.range(NUM_KEYS).select(
        *(
            rendezvous_shard(col("id"), weights)
            for weights in (old_weights, new_weights)
        )
    )
    return Counter(
        {
            (old, new): count
            for old, new, count in shards.toDF("a", "b")
            .groupBy("a", "b")
            .count()
            .collect()
        }
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    fractions = {
        old: count / NUM_KEYS
        for (old, _), count in count_shard_moves(spark, [1, 0, 3, 4], [1]).items()
    }
    assert fractions == pytest.approx({0: 1 / 8, 2: 3 / 8, 3: 4 / 8}, abs=0.015)


def test_adding_shard_moves_only_its_share_of_keys(spark):
    move_counts = {
        pair: count
        for pair, count in count_shard_moves(spark, [1] * 40, [1] * 41).items()
        if pair[0] != pair[1]
    }
    assert {new for _, new in move_counts} == {40}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 41, rel=0.2)


def test_removing_shard_moves_only_its_keys(spark):
    assert {
        pair
        for pair in count_shard_moves(spark, [1, 1, 2], [1, 0, 2])
        if pair[0] != pair[1]
    } == {(1, 0), (1, 2)}


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(lit(1), weights)


def test_slots_are_contiguous_under_key_skew(spark, many_tasks):
    docs = [
        *odd_docs(),
        *[Doc(8, "flood")] * 500,
        *(Doc(doc_id, "") for doc_id in range(100, 600)),
    ]
    rows = assign_shards(make_corpus_df(spark, docs), [1, 2, 1]).collect()
    assert_same_rows([row[:5] for row in rows], docs)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {doc.doc_id for doc in docs}
    )
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_writes_rows_in_slot_order(spark, many_tasks, tmp_path):
    docs = make_corpus_df(
        spark, [*odd_docs(), *(Doc(doc_id, "") for doc_id in range(100, 300))]
    )
    write_shards(docs, [1, 1], str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_rows = [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert written_rows == [
        row[:5]
        for row in assign_shards(docs, [1, 1]).orderBy("shard", "slot").collect()
    ]
