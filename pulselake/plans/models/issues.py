"""Issues and pull requests parsed from the JSON payloads of the raw detail table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, when

from pulselake.functions.json_text import with_object_list
from pulselake.functions.times import (
    HOUR_US,
    day_of,
    format_day,
    epoch_micros,
    parse_utc_time,
)
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import latest_by_key
from pulselake.plans.models.daily import repo_days
from pulselake.session import repartition_across_cores
from pulselake.sources.inputs import DETAILS, OBSERVATIONS
from pulselake.sources.schemas import DETAIL_TYPES

_METRIC_FIELDS = {
    "id": "bigint",
    "state": "string",
    "user": "struct<login: string>",
    "created_at": "string",
    "closed_at": "string",
}
_STATE_FIELDS = _METRIC_FIELDS | {
    "number": "bigint",
    "title": "string",
    "updated_at": "string",
}


def explode_payload_entries(details: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Explode well-formed payload arrays into an ``entry`` struct column, keeping elements with an integer id."""
    valid = filter_not_null(details, "repo_id", "_insert_time").filter(
        col("data_type").isin(*DETAIL_TYPES)
    )
    parsed = with_object_list(valid, "entries", "payload", fields)
    entries = parsed.select(
        "repo_id", "data_type", "_insert_time", explode("entries").alias("entry")
    )
    return entries.filter("entry.id IS NOT NULL")


def get_latest_entries(details: DataFrame) -> DataFrame:
    """Return the latest record for each issue and pull request, so a reopened one shows as open."""
    entries = explode_payload_entries(details, _STATE_FIELDS).select(
        "repo_id",
        "data_type",
        col("entry.id").alias("entry_id"),
        col("entry.number").alias("entry_no"),
        "entry.title",
        "entry.state",
        col("entry.user.login").alias("author"),
        *(
            parse_utc_time(f"entry.{name}").alias(name)
            for name in ("created_at", "updated_at", "closed_at")
        ),
        "_insert_time",
    )
    key_cols = ["repo_id", "data_type", "entry_id"]
    return latest_by_key(entries, key_cols, ["_insert_time", "updated_at"]).drop(
        "_insert_time"
    )


def compute_issue_metrics(details: DataFrame) -> DataFrame:
    """Compute closed issue count, mean hours to close and PR author count per repository and ingestion date."""
    is_closed_issue = expr("data_type = 'issues' AND entry.state = 'closed'")
    opened_at, closed_at = (
        epoch_micros(parse_utc_time(f"entry.{name}"))
        for name in ("created_at", "closed_at")
    )
    # A row never has both a closed issue id and a contributor, so a single groupBy deduplicates both.
    deduplicated = (
        explode_payload_entries(details, _METRIC_FIELDS)
        .groupBy(
            "repo_id",
            day_of("_insert_time").alias("stat_date"),
            when(is_closed_issue, col("entry.id")).alias("closed_issue"),
            expr("IF(data_type = 'pulls', entry.user.login, NULL)").alias(
                "contributor"
            ),
        )
        .agg(F.max(when(is_closed_issue, closed_at - opened_at)).alias("response_us"))
    )
    return deduplicated.groupBy("repo_id", "stat_date").agg(
        count("closed_issue").alias("closed_issues"),
        (avg("response_us") / HOUR_US).alias("avg_response_hours"),
        count("contributor").alias("contributor_cnt"),
    )


def issue_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest known state of every issue and pull request.

    The stored payloads repeat entries across polls. The result has one row per repository, data type and entry,
    with all columns taken from its latest record. Malformed payloads are skipped.
    """
    return get_latest_entries(repartition_across_cores(DETAILS.read(spark, data_dir)))


def daily_agg_issue_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the issue and contributor metrics that the daily tables store as zeros.

    Returns one row per observed repository-day, computed from that day's payloads: closed issue count, mean hours
    to close, and pull request author count. Metrics default to 0 for days without payloads.
    """
    spine = repo_days(OBSERVATIONS.read(spark, data_dir)).select("repo_id", "stat_date")
    metrics = spine.join(
        compute_issue_metrics(repartition_across_cores(DETAILS.read(spark, data_dir))),
        spine.columns,
        "left",
    ).fillna(0)
    return metrics.withColumn("stat_date", format_day("stat_date"))
