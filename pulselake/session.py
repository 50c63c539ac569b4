"""Spark session setup and the shared directory for checkpoints and temporary warehouses."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SHARED_DIR_SETTING = "spark.checkpoint.dir"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Jobs prune columns and aggregate before shuffling, so one shuffle partition can handle this much on-disk input.
_INPUT_BYTES_PER_PARTITION = 512 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project's defaults. Jobs also run unchanged in any existing session."""
    builder = SparkSession.builder.appName("pulselake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulselake-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so they are computed once and survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_measured(rows: DataFrame, **figures: str) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect SQL aggregate metrics in one job. Metrics may be missing for empty input."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr(sql).alias(name) for name, sql in figures.items())
    )
    return materialize(observed_df), observation.get


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that scale initial shuffle partitions to the input size. AQE coalesces small partitions."""
    return {
        INITIAL_PARTITIONS_SETTING: str(
            max(
                get_initial_shuffle_partitions(spark),
                input_bytes // _INPUT_BYTES_PER_PARTITION,
            )
        )
    }


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether a newly read DataFrame has so few partitions that at least half of the cores would be idle."""
    return (
        2 * rows.rdd.getNumPartitions()
        <= rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition newly read rows across all cores before expensive per-row work. Large inputs are unchanged."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(rows)
        else rows
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
