"""Record table lineage and query it for impact analysis and rebuild planning."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, xxhash64

from pulselake.functions.times import millis_between, time_literal
from pulselake.operators.graph import longest_path_depths, all_pairs_shortest_hops
from pulselake.operators.latest import latest_by_key
from pulselake.operators.lookups import join_lookup
from pulselake.session import materialize
from pulselake.sources.inputs import LINEAGE_ENTRIES, Input
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.layers import LINEAGE_LOG
from pulselake.warehouse.table import Batch
from pulselake.warehouse.upkeep import compact

ETL_RELATION = "ETL"
FOREIGN_KEY_RELATION = "FK"

# Streams append to the log on every micro-batch, so compact it periodically to limit the number of directories.
BATCHES_PER_COMPACTION = 100


def record_lineage(
    warehouse: Warehouse,
    dependencies: Sequence[tuple[TableDefinition | Input, TableDefinition]],
    batch_id: str,
    etl_time: datetime,
    batch: Batch | None = None,
) -> None:
    """Append a load's source-to-target dependencies to the lineage log; for a stream, once per ``batch``."""
    pairs = array(
        *(struct(lit(source.name), lit(target.name)) for source, target in dependencies)
    )
    edges = warehouse.spark.tvf.inline(pairs).toDF("source_table", "target_table")
    entries = edges.withColumns(
        {
            "relation": lit(ETL_RELATION),
            "batch_id": lit(batch_id),
            "etl_time": time_literal(etl_time),
        }
    )
    log = warehouse.table(LINEAGE_LOG)
    log.append(entries.withColumn("id", xxhash64(*entries.columns)), batch)
    if batch and (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
        compact(log)


def get_latest_edges(log: DataFrame) -> DataFrame:
    """Return the latest log entry and the entry count for each edge."""
    return latest_by_key(
        log, ["source_table", "target_table"], ["etl_time", "id"], entries=count("*")
    ).drop("id")


def find_downstream_tables(log: DataFrame) -> DataFrame:
    """Return every pair of upstream and downstream tables, with the minimum hops between them."""
    return all_pairs_shortest_hops(to_edge_list(log)).toDF(
        "upstream_table", "downstream_table", "hops"
    )


def compute_rebuild_order(log: DataFrame) -> DataFrame:
    """Assign each table a topological level (``wave``) after all its sources, ignoring foreign key edges."""
    tables = log.select(explode(array("source_table", "target_table")).alias("node"))
    depths = longest_path_depths(
        tables, to_edge_list(log.filter(col("relation") != FOREIGN_KEY_RELATION))
    )
    return depths.selectExpr(
        "node AS table_name", "depth AS wave", "depth IS NULL AS blocked"
    )


def find_stale_dependencies(log: DataFrame) -> DataFrame:
    """Return dependencies whose source was loaded after the target last read it. Foreign keys don't count as loads."""
    loads = log.filter(
        (col("relation") != FOREIGN_KEY_RELATION)
        & (col("source_table") != col("target_table"))
    )
    reads = materialize(
        loads.groupBy("target_table", "source_table").agg(
            F.max("etl_time").alias("read_at")
        )
    )
    sources = reads.groupBy(col("target_table").alias("source_table")).agg(
        F.max("read_at").alias("source_loaded_at")
    )
    return (
        join_lookup(reads, sources, ["source_table"], salt_by="target_table")
        .filter("source_loaded_at > read_at")
        .select(
            *reads.columns,
            "source_loaded_at",
            millis_between("read_at", "source_loaded_at").alias("behind_ms")
        )
    )


def to_edge_list(log: DataFrame) -> DataFrame:
    return log.selectExpr("source_table AS source", "target_table AS target")


def lineage_latest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lineage log to its current edges, each with the latest batch that used it.

    Returns one row per source and target, with its log entry count. This is the graph that a data catalog shows.
    """
    return get_latest_edges(LINEAGE_ENTRIES.read(spark, data_dir))


def lineage_impact_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all tables downstream of each table (the transitive closure of the lineage graph).

    Returns one row per pair of tables, with the minimum hops between them. Filter on ``upstream_table`` to see what a
    change would affect, or on ``downstream_table`` to see where data came from. Cycles are allowed.
    """
    return find_downstream_tables(LINEAGE_ENTRIES.read(spark, data_dir))


def lineage_rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all tables topologically into waves for a full rebuild, and flag those blocked by a cycle.

    Returns one row per table. Tables in the same wave can be built in parallel once earlier waves have finished.
    A table in or downstream of a cycle has a null ``wave``.
    """
    return compute_rebuild_order(LINEAGE_ENTRIES.read(spark, data_dir))


def lineage_stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that are stale because a source was loaded after they last read it.

    Returns one row per table and updated source, with both timestamps. These loads need to be rerun.
    """
    return find_stale_dependencies(LINEAGE_ENTRIES.read(spark, data_dir))
