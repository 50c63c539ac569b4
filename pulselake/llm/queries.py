"""Queries that run each operator on a directory's full ``documents`` table, with output comparable across runs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from pulselake.llm.bottom_k import JaccardSimilarity
from pulselake.llm.bpe import encode_and_decode
from pulselake.llm.exact_dedup import folded, mark_exact_copies
from pulselake.llm.line_dedup import remove_repeated_chunks
from pulselake.llm.near_dedup import mark_near_copies
from pulselake.llm.packing import pack_documents
from pulselake.llm.quality_ranker import (
    Ranker,
    find_best_drop_fraction,
    preferences_from_labels,
    quantile_cutoff,
    win_probability,
)
from pulselake.llm.quality_rules import STATISTICS, apply_quality_rules
from pulselake.llm.sharding import assign_shards, rendezvous_shard
from pulselake.llm.substring_dedup import remove_seen_passages
from pulselake.llm.suffix_dedup import remove_repeated_bytes
from pulselake.llm.support.expressions import (
    total_span_length,
    normalize_whitespace,
    word_count,
)
from pulselake.llm.support.frames import read_documents, checkpoint_rows

NUM_SHARDS = 40
PASS_SCORE = 0.3


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 4096-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_documents(spark, data_dir)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its counts of source-level boilerplate, and whether it is kept."""
    flagged = apply_quality_rules(read_documents(spark, data_dir))
    return flagged.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_and_decode(read_documents(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def progressive_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id kept for that group."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", sha2(folded(_text_or_empty()), 256)
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def rendezvous_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment among 40 equally weighted shards, and its shard if one more were added."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + 16).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
    )
    shard_after_resize = rendezvous_shard(col("doc_id"), [1] * (NUM_SHARDS + 1))
    return assign_shards(
        records.withColumn("law", lit("key")), [1] * NUM_SHARDS
    ).withColumn("grown_shard", shard_after_resize)


def pairwise_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained on 80% of the labels. The cutoff quantile scores 0.3."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = checkpoint_rows(
        Ranker.fit(docs, preferences_from_labels(labels))
        .rate(docs)
        .select("doc_id", "strength")
    )
    cutoff = quantile_cutoff(scored, find_best_drop_fraction(scored, labels))
    score = win_probability(
        col("strength"), cutoff - math.log(PASS_SCORE / (1 - PASS_SCORE))
    )
    predicted = (score >= PASS_SCORE).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def bottom_k_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, based on 2-word shingles, and whether it is kept."""
    marked = mark_near_copies(
        read_documents(spark, data_dir), JaccardSimilarity(shingle_words=2)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the line chunks seen earlier in the corpus, along with removal counts."""
    return remove_repeated_chunks(read_documents(spark, data_dir)).select(
        "doc_id",
        size("removed_spans").cast("long").alias("n_removed_chunks"),
        total_span_length(col("removed_spans")).alias("n_removed_lines"),
        "kept_text",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes."""
    n_removed = total_span_length(col("removed_spans"))
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        (octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fm_index_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages seen in an earlier document, and hash the remaining words."""
    n_removed = total_span_length(col("removed_spans"))
    deduplicated = remove_seen_passages(read_documents(spark, data_dir)).withColumn(
        "kept", normalize_whitespace(col("kept_text"))
    )
    return deduplicated.select(
        "doc_id",
        (word_count(col("kept")) + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
