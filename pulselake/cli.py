"""Command-line interface for running jobs, streams, SQL queries and warehouse maintenance."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulselake.files import Folder
from pulselake.functions.times import current_utc_datetime
from pulselake.jobs import JOBS, Job
from pulselake.plans.operations.maintenance import maintain
from pulselake.session import build_session, default_settings, shuffle_settings
from pulselake.sources.inputs import LANGUAGE_CATEGORIES
from pulselake.sources.topics import subscribe
from pulselake.streaming import (
    alarms,
    boards,
    dedup,
    enrich,
    feed,
    ingest,
    layers,
    matching,
    serving,
    sql_delivery,
    star_log,
    windows,
)
from pulselake.streaming.runner import supervise
from pulselake.warehouse.catalog import Warehouse
from pulselake.warehouse.layers import (
    COLD_DAILY,
    HOT_HOURLY,
    RAW_OBSERVATIONS,
    REPO_DIMENSION,
    SNAPSHOT,
    STARS_CHANGELOG,
)
from pulselake.warehouse.sql_store import MAX_CONNECTIONS
from pulselake.warehouse.table import READER_GRACE_SECONDS

Options = argparse.Namespace

# Streams that read the raw observations table, as name -> (start function, target table).
RAW_STREAMS = {
    "snapshot": (layers.start_snapshot, SNAPSHOT),
    "daily": (layers.start_daily, COLD_DAILY),
    "hot": (layers.start_hot, HOT_HOURLY),
    "dedup": (dedup.start_dedup, dedup.UNIQUE_RECORDS),
    "watermark-dedup": (dedup.start_watermark_dedup, dedup.WATERMARK_DEDUPED_RECORDS),
    "windows": (windows.start_windows, windows.window_table(60)),
    "star-log": (star_log.start_star_log, STARS_CHANGELOG),
    "leaderboard": (boards.start_leaderboard, boards.LEADERBOARD),
    "language-totals": (boards.start_language_totals, boards.LANGUAGE_TOTALS),
    "latency-alarms": (alarms.start_latency_alarms, alarms.LATENCY_ALARMS),
    "snapshot-feed": (feed.start_feed, feed.SNAPSHOT_FEED),
}


def _start_realtime_stream(
    messages: DataFrame, warehouse: Warehouse, options: Options
) -> StreamingQuery:
    """Populate the raw, snapshot, daily, hot and hourly activity tables from observation messages."""
    return layers.start_realtime_layers(messages, warehouse, options.once)


def _start_ingest_stream(
    messages: DataFrame, warehouse: Warehouse, options: Options
) -> StreamingQuery:
    """Ingest messages into a raw table."""
    feed = ingest.DETAIL_FEED if options.details else ingest.OBSERVATION_FEED
    return ingest.start_ingest(
        messages, warehouse, options.once, feed, options.processing_time
    )


def _start_enrich_stream(
    messages: DataFrame, warehouse: Warehouse, options: Options
) -> StreamingQuery:
    """Enrich observation messages with the repository dimension and language categories."""
    categories = LANGUAGE_CATEGORIES.read(warehouse.spark, options.data)
    return enrich.start_enrichment(
        messages,
        warehouse,
        warehouse.table(REPO_DIMENSION).rows,
        categories,
        options.once,
    )


def _start_match_stream(
    messages: DataFrame, warehouse: Warehouse, options: Options
) -> StreamingQuery:
    """Match observation messages to the detail messages they triggered."""
    details = subscribe(warehouse.spark, options.detail_source, options.detail_start)
    return matching.start_matching(
        matching.union_poll_events(messages, details),
        warehouse,
        options.once,
        options.splits,
    )


def _start_serving_stream(
    messages: DataFrame, warehouse: Warehouse, options: Options
) -> StreamingQuery:
    """Refresh the rankings and lookup records every five minutes from observation messages."""
    return serving.start_serving(
        messages, warehouse, warehouse.table(RAW_OBSERVATIONS).rows, options.once
    )


def _start_sql_store_stream(
    messages: DataFrame, warehouse: Warehouse, options: Options
) -> StreamingQuery:
    """Upsert hot-tier rows derived from observation messages into a SQL database."""
    table = sql_delivery.hot_sql_table(
        warehouse.spark, options.url, options.table, options.connections
    )
    return sql_delivery.start_sql_delivery(messages, warehouse, table, options.once)


def parse_time(text: str) -> datetime:
    """Parse ``now`` or an ISO 8601 timestamp into a naive UTC datetime."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": parse_time},
    Sequence[str]: {"nargs": "+"},
}

# Help text for common job parameters. Job-specific parameters are documented in the job's docstring.
_OPTION_HELP = {
    "warehouse_dir": "where tables are stored (default: a new scratch warehouse)",
    "as_of": "the current time, in ISO 8601 or 'now' (default: %(default)s)",
    "since": "load only the days from this one on (default: all)",
    "step_bytes": "how much stored history to feed at a time (default: 1 GiB per core)",
}


def _help_from_docstring(func: Callable) -> dict[str, str]:
    text = inspect.getdoc(func).replace(":func:", "").replace("`", "")
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )


def _add_job_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        command = subparsers.add_parser(name, **_help_from_docstring(job))
        command.set_defaults(handler=_run_job, job=job)
        command.add_argument(
            "--data", required=True, help="folder of landed tables, or a warehouse"
        )
        _add_output_options(command)
        for parameter in _get_job_parameters(job):
            param_type = parameter.annotation
            if isinstance(param_type, UnionType):
                (param_type,) = set(typing.get_args(param_type)) - {NoneType}
            flag = "--" + parameter.name.removesuffix("_dir").replace("_", "-")
            help_text = _OPTION_HELP.get(parameter.name, "default: %(default)s")
            kwargs = {
                "dest": parameter.name,
                "default": parameter.default,
                "help": help_text,
            }
            command.add_argument(flag, **kwargs, **_ARGPARSE_KWARGS_BY_TYPE[param_type])


def _add_stream_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="STREAM")

    def add_command(
        name: str, start_query: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, **_help_from_docstring(start_query))
        command.set_defaults(handler=handler, start_query=start_query)
        command.add_argument("--warehouse", required=True)
        command.add_argument(
            "--once", action="store_true", help="stop when the backlog is done"
        )
        command.add_argument(
            "--restarts",
            type=int,
            default=10,
            help="how many failures in a row to resume after",
        )
        command.add_argument(
            "--maintain",
            action="store_true",
            help="every hour, apply retention and clean up",
        )
        return command

    def add_message_command(
        name: str, start_query: Callable
    ) -> argparse.ArgumentParser:
        command = add_command(name, start_query, _run_message_stream)
        command.add_argument(
            "--source", required=True, help="kafka://host:port/topic or a folder"
        )
        command.add_argument(
            "--start", help="latest (default for a topic), earliest, or offsets"
        )
        return command

    add_message_command("realtime", _start_realtime_stream)
    add_message_command("serving", _start_serving_stream)
    command = add_message_command("ingest", _start_ingest_stream)
    command.add_argument(
        "--details", action="store_true", help="the source holds detail messages"
    )
    command.add_argument(
        "--processing-time", action="store_true", help="fill the column proc_time"
    )
    command = add_message_command("enrich", _start_enrich_stream)
    command.add_argument(
        "--data", required=True, help="folder that holds language_categories.parquet"
    )
    command = add_message_command("match", _start_match_stream)
    command.add_argument("--detail-source", required=True)
    command.add_argument("--detail-start")
    command.add_argument(
        "--splits",
        type=int,
        default=matching.SPLITS,
        help="tasks that share a flood of copies",
    )
    command = add_message_command("sql-store", _start_sql_store_stream)
    command.add_argument(
        "--url", required=True, help="a postgresql://, mysql:// or sqlite:// address"
    )
    command.add_argument("--table", default=HOT_HOURLY.short_name)
    command.add_argument(
        "--connections",
        type=int,
        default=MAX_CONNECTIONS,
        help="tasks that write at a time",
    )
    for name, (start_query, target) in RAW_STREAMS.items():
        add_command(name, start_query, _run_table_stream).set_defaults(
            followed=RAW_OBSERVATIONS, target=target
        )
    add_command("replica", feed.start_replica, _run_table_stream).set_defaults(
        followed=feed.SNAPSHOT_FEED, target=feed.REPLICA
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulselake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_job_commands(subparsers.add_parser("run", help="run one job to its end"))
    _add_stream_commands(subparsers.add_parser("stream", help="keep a stream running"))

    command = subparsers.add_parser(
        "sql", help="query the warehouse's tables by their short names"
    )
    command.set_defaults(handler=_run_sql)
    command.add_argument("statement")
    command.add_argument("--warehouse", required=True)
    _add_output_options(command)

    command = subparsers.add_parser(
        "maintain", help="compact and clean up all tables; optionally apply retention"
    )
    command.set_defaults(handler=_run_maintenance)
    command.add_argument("--warehouse", required=True)
    command.add_argument(
        "--retain-as-of",
        type=parse_time,
        help="drop what has expired at this time, or 'now'",
    )
    command.add_argument(
        "--list-unused",
        action="store_true",
        help="print the files that no reader needs any more",
    )
    command.add_argument(
        "--grace-seconds",
        type=int,
        default=READER_GRACE_SECONDS,
        help="how long readers may take",
    )
    return parser


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=40)


def _run_job(spark: SparkSession, options: Options) -> None:
    parameters = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    with default_settings(
        spark, shuffle_settings(spark, Folder(spark, options.data).size_in_bytes())
    ):
        _write_or_show(options.job(spark, options.data, **parameters), options)


def _run_sql(spark: SparkSession, options: Options) -> None:
    Warehouse(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _run_supervised(
    start_query: Callable[[], StreamingQuery], warehouse: Warehouse, options: Options
) -> None:
    supervise(
        start_query,
        options.restarts,
        chore=lambda: options.maintain and maintain(warehouse, current_utc_datetime()),
    )


def _run_message_stream(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    messages = subscribe(spark, options.source, options.start)
    _run_supervised(
        lambda: options.start_query(messages, warehouse, options), warehouse, options
    )


def _run_table_stream(spark: SparkSession, options: Options) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    source_df = warehouse.table(options.followed).stream(
        warehouse.checkpoint(options.target.name)
    )
    _run_supervised(
        lambda: options.start_query(source_df, warehouse, options.once),
        warehouse,
        options,
    )


def _run_maintenance(spark: SparkSession, options: Options) -> None:
    for report in maintain(
        Warehouse(spark, options.warehouse), options.retain_as_of, options.grace_seconds
    ):
        print(
            f"{report.table}: {len(report.expired_months)} months expired, "
            f"{len(report.compacted_partitions)} partitions compacted, {report.bytes_freed} bytes freed, "
            f"{len(report.removable)} unused files and folders of earlier runs, {report.versions} versions"
        )
        if options.list_unused:
            for path in report.removable:
                print(f"  {path}")


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.handler(SparkSession.getActiveSession() or build_session(), options)
