"""Weighted rendezvous hashing: score every shard for each key and assign the key to the lowest-scoring shard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    log,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from pulselake.llm.support.expressions import let
from pulselake.llm.support.frames import restore_input_columns, stash_input_columns
from pulselake.operators.ranking import with_row_numbers


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard ID for a key. Shard n receives a fraction of the keys proportional to ``weights[n]``.

    A score depends only on the key, the shard ID and the shard's weight. Adding a shard or raising its weight only
    moves keys into that shard. Lowering its weight, or retiring it with weight 0, only moves keys out of it.
    """
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def score_shard(key_hash: Column, weight: Column, shard_id: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard_id), 12) + 0.5) / 2.0**52
        return try_divide(-log(uniform), weight)

    weights_col = array(*(lit(float(weight)) for weight in weights))
    scores = let(
        _key_hash(key),
        lambda key_hash: transform(
            weights_col, lambda w, i: score_shard(key_hash, w, i)
        ),
    )
    return let(
        scores, lambda values: array_position(values, array_min(values)) - 1
    ).cast("int")


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based row number within the shard, ordered by key hash.

    Keys are hashed as strings, so changing the key type does not affect the assignment. Rows with duplicate or null
    keys share a shard, but every row gets a unique slot, even exact duplicates. Other columns, including text of any
    length, are only used to break ties in the slot order. Row numbering is distributed, so no single task processes
    a whole shard. Empty input returns no rows. Input columns with the same names as the outputs are replaced.
    """
    sharded_df = _placed(df, weights, key)
    numbered_df = with_row_numbers(
        sharded_df, ["order", "content", "spread"], slot=["shard"]
    )
    return restore_input_columns(numbered_df, shard="shard", slot=col("slot") - 1)


def write_shards(
    df: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, with rows in slot order. Requires one shuffle."""
    sort_cols = ["shard", "order", "content", "spread"]
    sorted_df = (
        _placed(df, weights, key)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    restore_input_columns(sorted_df, shard="shard").write.partitionBy("shard").parquet(
        path
    )


def _key_hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))


def _placed(df: DataFrame, weights: Sequence[float], key: str) -> DataFrame:
    return stash_input_columns(
        df,
        shard=rendezvous_shard(col(key), weights),
        order=_key_hash(col(key)),
        content=xxhash64(struct("*").cast("string")),
        # Salt the sort key so that large numbers of identical rows can be split across range partitions.
        spread=spark_partition_id(),
    )
