"""Joins against a lookup that is usually small but grows with the data.

By default, Spark only learns the size of a derived DataFrame once the large side is already being shuffled. These
joins materialize and measure the lookup first, broadcast it if it fits, and otherwise fall back to a shuffle join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from pulselake.functions.columns import ColumnOrName
from pulselake.session import materialize_measured, get_initial_shuffle_partitions

# Measured as serialized JSON, which approximates the size of the rows in a hash table.
MAX_BROADCAST_BYTES = 32 << 20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``lookup``, which must have one row per join key, avoiding skew on hot keys.

    If the lookup is too large to broadcast, keys are salted with a hash of ``salt_by``, which should vary within a key.
    Lookup rows are replicated only to the salts that occur, so the copies never outnumber the rows of ``df``.
    """
    lookup, size_bytes = _materialize_with_size(lookup)
    if size_bytes <= max_bytes:
        return df.join(broadcast(lookup), list(keys), "left")
    salted = df.withColumn(
        "_salt",
        pmod(
            xxhash64(salt_by), lit(4 * get_initial_shuffle_partitions(df.sparkSession))
        ),
    )
    salted_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup.hint("merge"), list(keys))
    )
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Semi-join a large ``df`` to the keys in ``keys_df``. A small key set is broadcast to avoid shuffling ``df``."""
    distinct_keys, size_bytes = _materialize_with_size(keys_df.select(*keys).distinct())
    return df.join(
        distinct_keys.hint("broadcast" if size_bytes <= max_bytes else "merge"),
        list(keys),
        "left_semi",
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    df, metrics = materialize_measured(df, size="sum(octet_length(to_json(struct(*))))")
    return df, metrics.get("size") or 0
