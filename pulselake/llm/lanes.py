"""Deterministically partition a corpus by id range into buckets of roughly equal size."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from pulselake.llm.support.batches import Texts, make_array_udf
from pulselake.llm.support.expressions import record_key
from pulselake.llm.support.frames import checkpoint_with_metrics
from pulselake.session import get_initial_shuffle_partitions

MAX_RANGE_BUCKETS = 1 << 16
_SAMPLES_PER_BUCKET = 16


def partition_by_id_range(df: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add a range bucket id as ``lane``, and shuffle once so that each bucket is in one partition, sorted by id.

    Spark's range partitioning resamples its bounds for every job and balances rows, not bytes. Here documents are
    sampled by a hash of their key, weighted by size, and every sixteenth sample becomes a bound. Buckets grow beyond
    ``bucket_bytes`` to cap their number at about ``MAX_RANGE_BUCKETS``, which limits the samples sent to the driver.
    """
    keyed_df = df.withColumn("key", record_key(col("doc_id"), col("text")))
    bounds = _compute_range_bounds(keyed_df, bucket_bytes)

    def assign_buckets(keys: pa.Array, partition_ids: pa.Array) -> pa.Array:
        key_bytes = Texts(keys).data.view("S16")
        low = np.searchsorted(bounds, key_bytes, "left")
        high = np.searchsorted(bounds, key_bytes, "right")
        # A hot key from many identical rows spans several buckets; each input task sends its share to one of them.
        return pa.array(
            high - partition_ids.to_numpy() % np.maximum(high - low, 1), pa.int32()
        )

    bucket_id = make_array_udf(assign_buckets, "int", pc.binary_length)(
        "key", "partition"
    )
    bucketed_df = keyed_df.withColumn("partition", spark_partition_id()).withColumn(
        "lane", bucket_id
    )
    num_partitions = min(
        len(bounds) + 1, get_initial_shuffle_partitions(df.sparkSession)
    )
    return (
        bucketed_df.repartitionById(num_partitions, "lane")
        .sortWithinPartitions("lane", "key")
        .drop("key", "partition")
    )


def _compute_range_bounds(keyed_df: DataFrame, bucket_bytes: int) -> np.ndarray:
    weight = least(octet_length("text") + 1, lit(max(bucket_bytes // 2, 1)))
    sizes_df, metrics = checkpoint_with_metrics(
        keyed_df.groupBy("key").agg(F.sum(weight).alias("bytes")), total="sum(bytes)"
    )
    bytes_per_sample = (
        max(bucket_bytes, metrics["total"] / MAX_RANGE_BUCKETS) / _SAMPLES_PER_BUCKET
    )
    jitter = shiftrightunsigned(xxhash64("key"), 11) / 2.0**53
    sample_counts_df = sizes_df.select(
        "key", floor(col("bytes") / bytes_per_sample + jitter).alias("tickets")
    )
    sampled_keys = sample_counts_df.filter("tickets > 0").toArrow()
    samples = np.sort(
        np.repeat(
            Texts(sampled_keys["key"]).data.view("S16"),
            sampled_keys["tickets"].to_numpy(),
        )
    )
    return samples[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
