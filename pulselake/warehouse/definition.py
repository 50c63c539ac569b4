"""Table definitions: schema, primary key, required columns, defaults, partitioning and retention."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, when

SLICE_COLUMN = "slice_no"


class Retention(NamedTuple):
    """Retention policy: rows are kept for ``days`` after the timestamp in ``column``."""

    column: str
    days: int


@dataclass(frozen=True)
class TableDefinition:
    """The schema and storage layout of a table named ``layer.table``.

    ``defaults`` and ``partitions`` map column names to SQL expressions. Partition columns are derived on write.
    ``slices`` is a numeric SQL expression that subdivides partitions frequently rewritten by small loads.
    In a keyed table, the key must determine both the partition and the slice, so each key has a single location.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, str] = field(default_factory=dict)
    retention: Retention | None = None
    slices: str | None = None

    @property
    def levels(self) -> list[str]:
        """The partition columns in directory order, including the slice column if there is one."""
        return (
            [*self.partitions, SLICE_COLUMN] if self.slices else list(self.partitions)
        )

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]

    @property
    def short_name(self) -> str:
        return self.name.partition(".")[2]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them. Only columns with a default may be missing."""
        input_columns = set(df.columns)
        missing = [
            name
            for name in self.columns
            if name not in input_columns and name not in self.defaults
        ]
        if missing:
            raise ValueError(f"rows for {self.name} lack {', '.join(missing)}")
        exprs = {**self.defaults, **{name: f"`{name}`" for name in input_columns}}
        casts = [
            f"CAST({exprs[name]} AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts)

    def validate(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the schema, fill nulls with defaults, and flag invalid rows.

        ``missing`` lists the required columns that are still null; ``accepted`` is true if there are none.
        """
        filled_df = self.conform(df).withColumns(
            {
                name: coalesce(name, expr(sql).cast(self.columns[name]))
                for name, sql in self.defaults.items()
            }
        )
        missing = concat_ws(
            ",", *(when(col(name).isNull(), name) for name in self.required)
        )
        return filled_df.withColumns({"accepted": missing == "", "missing": missing})

    def with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(sql) for name, sql in self.partitions.items()}
        )


PARTITION_TYPES = {
    "part_month": "string",
    "part_day": "date",
    "bucket_no": "int",
    SLICE_COLUMN: "int",
}


def by_day(day_sql: str) -> dict[str, str]:
    """Return a daily partition spec for a date, timestamp or ``yyyy-MM-dd`` string expression."""
    return {"part_day": f"CAST({day_sql} AS DATE)"}


def by_month(column: str) -> dict[str, str]:
    """Return a monthly partition spec for a date, timestamp or string starting with ``yyyy-MM``."""
    return {"part_month": f"left(CAST({column} AS STRING), 7)"}


def by_bucket(column: str, num_buckets: int) -> dict[str, str]:
    """Return a partition spec with one partition per hash bucket of ``column``."""
    return {"bucket_no": f"pmod(hash({column}), {num_buckets})"}
