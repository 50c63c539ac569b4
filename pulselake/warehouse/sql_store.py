"""A keyed table in an external SQL database, written and read by the executors.

Spark's JDBC writer can only insert, so tasks send upserts through the database's Python client. Every row has a
``row_version`` and only overwrites a row with a lower version. Writes are therefore idempotent and
order-independent, and need no read-before-write.
"""

import re
import sqlite3
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from importlib import import_module
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulselake.files import to_ddl
from pulselake.functions.columns import total
from pulselake.functions.ordering import sortable_bytes
from pulselake.operators.latest import latest_by_key

MAX_CONNECTIONS = 8
FLUSH_ROWS = 1000
PAGE_ROWS = 10_000
VERSION_COLUMN = "row_version"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Dialect(ABC):
    """Database-specific connection handling and SQL generation."""

    types = {
        "bigint": "BIGINT",
        "int": "INTEGER",
        "string": "TEXT",
        "timestamp_ntz": "TIMESTAMP",
        "binary": "BYTEA",
    }
    key_types = types
    placeholder = "%s"

    @abstractmethod
    def connector(self, url: str) -> Callable:
        """Return a connection factory that can be called on the driver or an executor."""

    def create(self, table: str, columns: Mapping[str, str], key: Sequence[str]) -> str:
        column_defs = [
            (
                f"{name} {self.key_types[dtype]} NOT NULL"
                if name in key
                else f"{name} {self.types[dtype]}"
            )
            for name, dtype in columns.items()
        ]
        return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(column_defs)}, PRIMARY KEY ({', '.join(key)}))"

    def upsert(self, table: str, columns: Sequence[str], key: Sequence[str]) -> str:
        """Build an upsert that only overwrites rows with a lower version. The version must be the last column."""
        placeholders = ", ".join(self.placeholder for _ in columns)
        on_conflict = self._on_conflict(
            table, key, [name for name in columns if name not in key]
        )
        return f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({placeholders}) {on_conflict}"

    def _on_conflict(
        self, table: str, key: Sequence[str], value_columns: Sequence[str]
    ) -> str:
        updates = ", ".join(f"{name} = excluded.{name}" for name in value_columns)
        return f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates} WHERE excluded.{VERSION_COLUMN} > {table}.{VERSION_COLUMN}"


class PostgreSql(Dialect):
    def connector(self, url: str) -> Callable:
        return partial(import_module("psycopg").connect, url)


class Sqlite(Dialect):
    """Dialect for ``sqlite:///path`` database files. No server is needed, and concurrent writes are serialized."""

    placeholder = "?"
    wait_seconds = 3600

    def connector(self, url: str) -> Callable:
        return partial(
            sqlite3.connect, unquote(urlparse(url).path), timeout=self.wait_seconds
        )


class MySql(Dialect):
    types = Dialect.types | {
        "string": "TEXT CHARSET utf8mb4",
        "timestamp_ntz": "DATETIME(6)",
        "binary": "BLOB",
    }
    key_types = types | {"string": "VARCHAR(64) COLLATE utf8mb4_bin"}

    def connector(self, url: str) -> Callable:
        parsed_url = urlparse(url)
        return partial(
            import_module("pymysql").connect,
            host=parsed_url.hostname,
            port=parsed_url.port,
            user=unquote(parsed_url.username or ""),
            password=unquote(parsed_url.password or ""),
            database=parsed_url.path.lstrip("/"),
        )

    def _on_conflict(
        self, table: str, key: Sequence[str], value_columns: Sequence[str]
    ) -> str:
        updates = (
            f"{name} = IF(VALUES({VERSION_COLUMN}) > {VERSION_COLUMN}, VALUES({name}), {name})"
            for name in value_columns
        )
        return f"ON DUPLICATE KEY UPDATE {', '.join(updates)}"


_DIALECTS = {"postgresql": PostgreSql, "sqlite": Sqlite, "mysql": MySql}


def dialect_for(url: str) -> Dialect:
    scheme = urlparse(url).scheme
    if scheme not in _DIALECTS:
        raise ValueError(
            f"a SQL store's address starts with one of {', '.join(_DIALECTS)}, not {scheme!r}"
        )
    return _DIALECTS[scheme]()


class SqlTable:
    """A SQL table with a numeric leading ``key`` column, accessed by at most ``connections`` concurrent tasks.

    The task closures do not reference this package, so executors don't need it installed.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        connections: int = MAX_CONNECTIONS,
    ):
        if not re.fullmatch(r"\w+(\.\w+)?", name):
            raise ValueError(f"expected table or schema.table, got {name!r}")
        self.spark = spark
        self.name = name
        self.columns = columns
        self.key = key
        self.connections = connections
        self._dialect = dialect_for(url)
        self._connect = self._dialect.connector(url)

    def create(self) -> None:
        """Create the table if it does not exist."""
        with closing(self._connect()) as connection:
            connection.cursor().execute(
                self._dialect.create(
                    self.name, {**self.columns, VERSION_COLUMN: "binary"}, self.key
                )
            )
            connection.commit()

    def upsert(
        self, df: DataFrame, order_by: Sequence[str], flush_rows: int = FLUSH_ROWS
    ) -> int:
        """Upsert ``df`` with one transaction per flush and return the number of flushes that changed the table.

        Keeps the latest row per key by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.
        """
        order_by = [
            name
            for name in dict.fromkeys([*order_by, *self.columns])
            if name not in self.key
        ]
        dtypes = dict(df.dtypes)
        latest_df = latest_by_key(
            df.select(*self.key, *order_by), self.key, order_by
        ).select(
            *(
                col(name).cast("string") if dtype == "timestamp_ntz" else name
                for name, dtype in self.columns.items()
            ),
            sortable_bytes({name: dtypes[name] for name in order_by}).alias(
                VERSION_COLUMN
            ),
        )
        connect = self._connect
        statement = self._dialect.upsert(self.name, latest_df.columns, self.key)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            flushes_with_changes = 0
            with closing(connect()) as connection:
                cursor = connection.cursor()
                for batch in batches:
                    for offset in range(0, len(batch), flush_rows):
                        column_values = (
                            batch.slice(offset, flush_rows).to_pydict().values()
                        )
                        cursor.executemany(
                            statement, list(zip(*column_values, strict=True))
                        )
                        flushes_with_changes += cursor.rowcount > 0
                        connection.commit()
            yield pa.record_batch({"flushes": [flushes_with_changes]})

        sorted_df = latest_df.repartition(
            self.connections, self.key[0]
        ).sortWithinPartitions(*self.key)
        return (
            sorted_df.mapInArrow(write_partition, "flushes bigint")
            .agg(total("flushes"))
            .first()[0]
        )

    def read(self, page_rows: int = PAGE_ROWS) -> DataFrame:
        """Read the full table. Each task scans one range of the leading key column using keyset pagination."""
        connect = self._connect
        num_partitions = self.connections
        partition_column = self.key[0]
        key = self.key
        with closing(connect()) as connection:
            cursor = connection.cursor()
            cursor.execute(
                f"SELECT coalesce(min({partition_column}), 0), coalesce(max({partition_column}), 0) FROM {self.name}"
            )
            lower_bound, upper_bound = cursor.fetchone()
        stride = (upper_bound - lower_bound) // num_partitions + 1
        select_sql = f"SELECT {', '.join(self.columns)} FROM {self.name}"
        keyset_predicate = f"({', '.join(key)}) > ({', '.join(self._dialect.placeholder for _ in key)})"
        page_clause = f"ORDER BY {', '.join(key)} LIMIT {page_rows}"
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in self.columns.items()}
        )

        def fetch_pages(range_start: int, range_end: int) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                cursor = connection.cursor()
                cursor.execute(
                    f"{select_sql} WHERE {partition_column} BETWEEN {range_start} AND {range_end} {page_clause}"
                )
                while page := cursor.fetchall():
                    columns = dict(
                        zip(schema.names, zip(*page, strict=True), strict=True)
                    )
                    yield pa.record_batch(columns).cast(schema)
                    last_key = [columns[name][-1] for name in key]
                    cursor.execute(
                        f"{select_sql} WHERE {keyset_predicate} AND {partition_column} <= {range_end} {page_clause}",
                        last_key,
                    )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for partition_id in batch["id"].to_pylist():
                    yield from fetch_pages(
                        lower_bound + partition_id * stride,
                        min(lower_bound + (partition_id + 1) * stride - 1, upper_bound),
                    )

        return self.spark.range(
            num_partitions, numPartitions=num_partitions
        ).mapInArrow(read_partition, to_ddl(self.columns))
