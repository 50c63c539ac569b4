"""Compare Spark results with DuckDB's and with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path
from types import ModuleType

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def read_module_sql(module: ModuleType, name: str) -> str:
    """Read the ``<name>.sql`` file located next to a library module."""
    return Path(module.__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def query_duckdb(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return rows as sorted tuples, nulls first. Floats are compared last so rounding error can't change the order."""

    def sort_key(row: tuple) -> list:
        key_parts = [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]
        return sorted(key_parts, key=lambda pair: isinstance(pair[1], float))

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by summation rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [
            (name, DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes
        ]
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
        assert_same_rows(result_df, expected.fetchall())
