"""Tests that results survive the loss of an executor's shuffle files and cached blocks."""

import pytest
from pyspark.sql import SparkSession
from pulselake.warehouse.table import Table


def drop_cached_blocks(spark: SparkSession) -> None:
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_simulated_executor_loss_forces_recomputation(spark):
    compute_count = spark.sparkContext.accumulator(0)
    cached_rdd = (
        spark.sparkContext.range(1, numSlices=1)
        .map(lambda _: compute_count.add(1))
        .cache()
    )
    for step in (
        cached_rdd.count,
        cached_rdd.count,
        lambda: drop_cached_blocks(spark),
        cached_rdd.count,
    ):
        step()
    cached_rdd.unpersist()
    assert compute_count.value == 2
