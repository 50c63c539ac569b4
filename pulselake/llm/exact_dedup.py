"""Exact deduplication by progressive refinement: length, then prefix hash, then full-text hash."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    xxhash64,
)

from pulselake.llm.support.frames import (
    restore_input_columns,
    deduplicate_by_key,
    checkpoint_rows,
    prepare_documents,
)
from pulselake.llm.support.sieve import checkpoint_with_bitmap_filter


def folded(text: Column) -> Column:
    """Lowercase ASCII letters for comparison, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def mark_exact_copies(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Group texts that are equal after ASCII lowercasing, and mark the highest id in each group as kept.

    Adds ``keep_id``, ``group_size`` and ``kept``. Null and empty texts are equal, and long texts are compared in full.
    A null id is kept only if its group has no non-null ids. Rows that tie for the highest id, such as duplicate rows,
    all count towards ``group_size`` and are all marked as kept. Empty input returns no rows, and existing columns with
    the output names are overwritten.
    """
    candidates_df, unique_df = _split_duplicate_candidates(
        prepare_documents(docs), prefix_length
    )
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    df = (
        candidates_df.join(checkpoint_rows(groups_df), "digest")
        .drop("digest")
        .unionByName(singletons_df)
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return restore_input_columns(
        df, keep_id="keep_id", group_size="group_size", kept=is_kept
    )


def drop_exact_duplicates(docs: DataFrame, prefix_length: int = 64) -> DataFrame:
    """Return the rows that ``mark_exact_copies`` keeps, unchanged, with ties reduced to one row per group."""
    candidates_df, unique_df = _split_duplicate_candidates(
        prepare_documents(docs), prefix_length
    )
    deduplicated_df = deduplicate_by_key(candidates_df, ["digest"], greatest="doc_id")
    return restore_input_columns(deduplicated_df.drop("digest").unionByName(unique_df))


def _split_duplicate_candidates(
    df: DataFrame, prefix_length: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into duplicate candidates, with a full-text ``digest``, and rows known to be unique.

    The split shuffles no text, and for unique rows only the prefix is lowercased and hashed.
    """
    signature = {
        "length": octet_length("text"),
        "prefix": xxhash64(folded(substring("text", 1, prefix_length))),
    }
    df = df.withColumns(signature)
    signatures_df = checkpoint_rows(df.select(*signature))
    for keys in (["length"], ["length", "prefix"]):
        _, duplicate_filter = checkpoint_with_bitmap_filter(
            signatures_df.groupBy(*keys).count().filter("count > 1"), keys
        )
        signatures_df = duplicate_filter.passing(signatures_df, keys)
    candidates_df, unique_df = duplicate_filter.split(df, keys)
    return (
        candidates_df.withColumn("digest", unhex(sha2(folded(col("text")), 256))),
        unique_df,
    )
