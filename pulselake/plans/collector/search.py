"""Transform landed search API responses into observation messages and the detail calls they trigger."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    to_json,
    transform,
    when,
)

from pulselake.functions.columns import format_topics, total
from pulselake.functions.identifiers import record_id
from pulselake.functions.json_text import (
    as_scalar,
    json_list,
    json_fields,
    json_scalar,
    parse_variant,
    with_column_evaluated_once,
)
from pulselake.operators.filters import filter_not_null
from pulselake.operators.latest import earliest_by_key
from pulselake.operators.ranking import top_n_per_group
from pulselake.session import repartition_across_cores, materialize, run_concurrently
from pulselake.sources.inputs import SEARCH_RESPONSES
from pulselake.sources.schemas import DETAIL_TYPES, OBSERVATION_FIELDS, UNKNOWN_LANGUAGE
from pulselake.sources.topics import publish
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.definition import TableDefinition
from pulselake.warehouse.table import Table

HTTP_OK = 200
HTTP_RATE_LIMITED = 403
REQUIRED_FIELDS = ("repo_id", "repo_name", "url", "stars", "forks")

# Maps each observation field to its JSON key in a search result item.
_ITEM_KEYS = {
    "repo_id": "id",
    "repo_name": "full_name",
    "description": "description",
    "url": "html_url",
    "language": "language",
    "stars": "stargazers_count",
    "forks": "forks_count",
    "topics": "topics",
    "is_fork": "fork",
    "created_at": "created_at",
    "open_issues": "open_issues_count",
}
# Default values for missing keys. An explicit JSON null stays null.
_FIELD_DEFAULTS = {
    "description": "",
    "language": UNKNOWN_LANGUAGE,
    "topics": [],
    "is_fork": False,
    "created_at": "",
    "open_issues": 0,
}
# Maps fields returned as nested objects to the key to extract. Missing values default to an empty string.
_NESTED_KEYS = {"owner": "login", "license": "spdx_id"}

SEARCH_QUARANTINE = TableDefinition(
    "ods.search_quarantine",
    {
        "response_id": "bigint",
        "crawl_batch": "string",
        "event_time": "string",
        "page_no": "int",
        "http_status": "int",
        "item_index": "int",
        "reason": "string",
        "content": "string",
    },
)


def _with_item_fields(items: DataFrame) -> DataFrame:
    """Add the observation fields extracted from the variant column ``item``."""

    def cast_field(field_path: str, data_type: str) -> Column:
        if data_type == "array<string>":
            return transform(
                json_list(field_path, "$"), lambda element: as_scalar(element, "string")
            )
        return as_scalar(field_path, data_type)

    fields = {
        name: cast_field(f"members.{key}", OBSERVATION_FIELDS[name])
        for name, key in _ITEM_KEYS.items()
    }
    for name, default in _FIELD_DEFAULTS.items():
        fields[name] = when(
            isnull(f"members.{_ITEM_KEYS[name]}"), lit(default)
        ).otherwise(fields[name])
    for name, nested_key in _NESTED_KEYS.items():
        fields[name] = coalesce(
            json_scalar(f"members.{name}", f"$.{nested_key}", "string"), lit("")
        )
    default_metrics = dict.fromkeys(
        ("daily_stars", "stars_1d", "stars_7d"), lit(0).cast("bigint")
    )
    raw_fields = json_fields("item", [*_ITEM_KEYS.values(), *_NESTED_KEYS])
    return (
        items.withColumn("members", raw_fields)
        .withColumns(fields | default_metrics)
        .drop("members")
    )


def _with_page(responses: DataFrame) -> DataFrame:
    """Parse the body into the variant ``page``; null unless the response succeeded and is a single JSON object."""
    should_parse = (col("http_status") == HTTP_OK) & btrim(
        "body", lit(" \t\r\n")
    ).startswith("{")
    return with_column_evaluated_once(
        responses, "page", when(should_parse, parse_variant("body"))
    )


def unpack_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per listed repository and one per invalid response.

    Rows that can't be published have a ``reason``, and the offending JSON as ``content``.
    """
    page_error = (
        when(col("http_status") != HTTP_OK, "failed_response")
        .when(col("page").isNull(), "broken_body")
        .when(col("items").isNull(), "no_item_list")
    )
    pages = with_column_evaluated_once(
        _with_page(responses), "items", json_list("page", "$.items")
    )
    pages = pages.withColumns(
        {"reason": page_error, "content": when(col("items").isNull(), col("body"))}
    )
    items = pages.filter("items IS NULL OR size(items) > 0").select(
        "*", posexplode_outer("items").alias("item_index", "item")
    )
    missing_required = expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_FIELDS))
    is_incomplete = col("reason").isNull() & missing_required
    return (
        _with_item_fields(items)
        .withColumns(
            {
                "record_id": record_id("repo_id", "event_time"),
                "reason": when(is_incomplete, "incomplete_item").otherwise(
                    col("reason")
                ),
                "content": when(is_incomplete, to_json("item")).otherwise(
                    col("content")
                ),
            }
        )
        .drop("body", "page", "items", "item")
    )


def quarantine_new_responses(table: Table, invalid_records: DataFrame) -> None:
    """Append invalid records from responses that are not yet quarantined, so reruns are idempotent."""
    table.append(invalid_records.join(table.rows(), "response_id", "left_anti"))


def build_detail_calls(responses: DataFrame, repos_per_poll: int) -> DataFrame:
    """Build one call per detail type for each of a poll's top repositories, after deduplicating pages."""
    poll_keys = ["crawl_batch", "event_time"]
    ids = transform(
        json_list("page", "$.items"), lambda item: json_scalar(item, "$.id", "bigint")
    )
    # A page can't contribute more ids than the per-poll limit, so truncate the array before the shuffle.
    top_ids = F.slice(array_compact(ids), 1, repos_per_poll)
    pages = with_column_evaluated_once(
        _with_page(responses.filter(col("http_status") == HTTP_OK)), "ids", top_ids
    )
    pages = filter_not_null(pages, "ids").select(
        *poll_keys, "page_no", "response_id", "ids"
    )
    repos = earliest_by_key(pages, [*poll_keys, "page_no"], ["response_id"]).select(
        *poll_keys, "page_no", posexplode("ids").alias("index", "repo_id")
    )
    calls = top_n_per_group(
        repos, poll_keys, ["page_no", "index"], repos_per_poll
    ).select(
        *poll_keys,
        col("place").alias("list_position"),
        explode(lit(list(DETAIL_TYPES))).alias("data_type"),
        "repo_id",
    )
    return calls.withColumn(
        "record_id", record_id("repo_id", "data_type", "event_time")
    )


def summarise_poll_health(responses: DataFrame) -> DataFrame:
    """Count each poll's responses, its failures by type, and the items in its valid responses."""
    status = col("http_status")
    return (
        _with_page(responses)
        .groupBy("crawl_batch", "event_time")
        .agg(
            count("*").alias("responses"),
            count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
            count_if(~status.isin(HTTP_OK, HTTP_RATE_LIMITED)).alias("failed"),
            count_if((status == HTTP_OK) & col("page").isNull()).alias("broken"),
            total(array_size(json_list("page", "$.items"))).alias("listed"),
        )
    )


def collect_search_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish every listed repository as an observation message, and quarantine invalid records.

    ``destination`` is a topic or a directory, and defaults to ``topics/observations`` under the warehouse root.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    unpacked = materialize(
        unpack_responses(
            repartition_across_cores(SEARCH_RESPONSES.read(spark, data_dir))
        )
    )
    observations = unpacked.filter("reason IS NULL").select(*OBSERVATION_FIELDS)
    messages = observations.withColumn("_insert_time", col("event_time"))
    run_concurrently(
        spark,
        lambda: publish(
            messages, destination or f"{warehouse.root}/topics/observations"
        ),
        lambda: quarantine_new_responses(
            warehouse.table(SEARCH_QUARANTINE), filter_not_null(unpacked, "reason")
        ),
    )
    return observations.withColumn("topics", format_topics())


def search_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which polls returned incomplete results because of rate limits, errors or malformed bodies.

    Returns one row per poll, which helps distinguish a real drop in the metrics from a gap in data collection.
    """
    return summarise_poll_health(
        repartition_across_cores(SEARCH_RESPONSES.read(spark, data_dir))
    )


def detail_fetch_targets(
    spark: SparkSession, data_dir: str, repos_per_poll: int = 10
) -> DataFrame:
    """List the issue and pull request calls that each poll triggers, with their record ids.

    Returns two rows for each of a poll's first ``repos_per_poll`` items, in page order. The responses will have
    the same record ids, so calls with no response can be identified.
    """
    return build_detail_calls(
        repartition_across_cores(SEARCH_RESPONSES.read(spark, data_dir)), repos_per_poll
    )
