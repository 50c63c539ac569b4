"""Schemas for collector messages and logs, as mappings from column name to Spark SQL type."""

# Fields that a collector reports for one repository in one poll.
OBSERVATION_FIELDS = {
    "record_id": "string",
    "repo_id": "bigint",
    "repo_name": "string",
    "description": "string",
    "url": "string",
    "language": "string",
    "stars": "bigint",
    "forks": "bigint",
    "daily_stars": "bigint",
    "stars_1d": "bigint",
    "stars_7d": "bigint",
    "topics": "array<string>",
    "owner": "string",
    "license": "string",
    "is_fork": "boolean",
    "created_at": "string",
    "open_issues": "bigint",
    "crawl_batch": "string",
    "event_time": "string",
}

# Response fields for one detail API call.
DETAIL_FIELDS = {
    "record_id": "string",
    "repo_id": "bigint",
    "data_type": "string",
    "payload": "string",
    "crawl_batch": "string",
    "event_time": "string",
}

OBSERVATION_COLUMNS = OBSERVATION_FIELDS | {
    "raw_json": "string",
    "_insert_time": "timestamp_ntz",
}
DETAIL_COLUMNS = DETAIL_FIELDS | {"_insert_time": "timestamp_ntz"}
MESSAGE_COLUMNS = {
    "msg_offset": "bigint",
    "msg_value": "string",
    "msg_time": "timestamp_ntz",
}

SEARCH_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "crawl_batch": "string",
    "event_time": "string",
    "page_no": "int",
    "http_status": "int",
    "body": "string",
}

LINEAGE_COLUMNS = {
    "id": "bigint",
    "source_table": "string",
    "target_table": "string",
    "relation": "string",
    "batch_id": "string",
    "etl_time": "timestamp_ntz",
}

QUALITY_COLUMNS = {
    "id": "bigint",
    "check_name": "string",
    "status": "string",
    "detail": "string",
    "checked_at": "timestamp_ntz",
}

# Allowed lateness: how far a message may lag the latest ingestion time before it is considered late.
WATERMARK_SECONDS = 10

UNKNOWN_LANGUAGE = "Unknown"
DETAIL_TYPES = ("issues", "pulls")
