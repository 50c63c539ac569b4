"""Build small inputs for tests."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulselake.files import to_ddl
from pulselake.sources import inputs

INPUTS = {
    table.name: table
    for table in vars(inputs).values()
    if isinstance(table, inputs.Input)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(text: str) -> datetime:
    """Parse ``MM-dd HH:mm[:ss[.ffffff]]`` as a timestamp in 2026."""
    return datetime.fromisoformat(f"2026-{text}")


def make_observation(
    repo_id: int | None, timestamp: str | None, stars: int | None, **overrides: object
) -> dict:
    """Build a realistic raw observation; ``overrides`` can set any column."""
    return {
        "record_id": f"{repo_id}@{timestamp}",
        "repo_id": repo_id,
        "repo_name": f"owner/repo{repo_id}",
        "owner": "owner",
        "language": "Velmora",
        "license": "",
        "stars": stars,
        "forks": 0,
        "event_time": timestamp and f"{at(timestamp).isoformat()}+00:00",
        "_insert_time": timestamp and at(timestamp),
        **overrides,
    }


def message(offset: int, timestamp: str | None, value: Mapping | str | None) -> dict:
    payload = json.dumps(value, default=str) if isinstance(value, Mapping) else value
    return {
        "msg_offset": offset,
        "msg_value": payload,
        "msg_time": timestamp and at(timestamp),
    }


def _arrow_table(
    columns: Mapping[str, str], rows: Sequence[Mapping | tuple]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(_arrow_table(columns, rows), to_ddl(columns))


def observations(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, inputs.OBSERVATIONS.columns, rows)


def write_input(data_dir: Path, name: str, rows: Sequence[Mapping | tuple]) -> str:
    """Append rows to an input table as a new Parquet file, and return the data directory."""
    folder = Path(INPUTS[name].path(data_dir))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _arrow_table(INPUTS[name].columns, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(data_dir)


def write_inputs(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for name, rows in tables.items():
        write_input(data_dir, name, rows)
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the detailed physical plan, as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
