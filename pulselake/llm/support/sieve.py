"""Bitmap pre-filtering for joins where most rows on the large side have no match and can skip the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    xxhash64,
)

from pulselake.llm.support.frames import checkpoint_with_metrics

MAX_BITS = 1 << 28
_BITS_PER_KEY = 32
_PAGE_BITS = 1 << 15


class BitmapFilter:
    """A broadcast bitmap of hashed keys (a single-hash Bloom filter) of at most 32 MB, with no false negatives.

    With more keys than bits the bitmap would be saturated, so it is not built and all rows pass. False positives
    are possible, so the filter is only an optimisation and must be followed by an exact join or comparison.
    """

    def __init__(self, keys_df: DataFrame, count: int):
        self._bits = min(MAX_BITS, _BITS_PER_KEY * max(count, 1))
        self._is_full = count > MAX_BITS
        page, bit = self._place(keys_df.columns)
        self._pages = keys_df.groupBy(page.alias("sieve_page")).agg(
            bitmap_construct_agg(bit).alias("sieve_bitmap")
        )

    def _place(self, keys: Sequence[str]) -> tuple[Column, Column]:
        position = pmod(xxhash64(*keys), lit(self._bits))
        return floor(position / _PAGE_BITS), position % _PAGE_BITS

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into candidate matches and definite non-matches."""
        if self._is_full:
            return rows, rows.filter(lit(False))
        page, bit = self._place(keys)
        byte = col("sieve_bitmap").substr((bit / 8).cast("int") + 1, lit(1))
        may_match = getbit(
            conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
        ).eqNullSafe(1)
        joined_df = rows.join(broadcast(self._pages), page == col("sieve_page"), "left")
        return tuple(
            joined_df.filter(cond).drop("sieve_page", "sieve_bitmap")
            for cond in (may_match, ~may_match)
        )

    def passing(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.split(rows, keys)[0]


def checkpoint_with_bitmap_filter(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, BitmapFilter]:
    """Checkpoint ``rows`` and build a bitmap filter on the key columns."""
    rows, metrics = checkpoint_with_metrics(rows)
    return rows, BitmapFilter(rows.select(*keys), metrics["count"])


def join_sparse(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, shuffling only the ``rows`` that are likely to have a match in ``right_df``."""
    right_df, bitmap_filter = checkpoint_with_bitmap_filter(right_df, keys)
    candidate_df, unmatched_df = bitmap_filter.split(rows, keys)
    joined_df = candidate_df.join(right_df, list(keys), how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )
