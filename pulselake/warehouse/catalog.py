"""Catalog of the tables and streaming checkpoints stored under a warehouse root directory."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pulselake.files import Folder
from pulselake.session import get_shared_dir
from pulselake.warehouse.definition import Retention, TableDefinition
from pulselake.warehouse.layers import CORE_TABLES
from pulselake.warehouse.table import DEFINITION_FILE, Table


class Warehouse:
    """A table catalog at ``root``, which defaults to a new scratch directory in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"
        )

    def table(self, definition: TableDefinition) -> Table:
        """Return the table, creating it if it does not exist."""
        table = self._locate(definition)
        table.create()
        return table

    def find(self, definition: TableDefinition) -> Table | None:
        """Return the table, or ``None`` if it does not exist."""
        table = self._locate(definition)
        return table if table.exists() else None

    def bootstrap(
        self, definitions: Sequence[TableDefinition] = CORE_TABLES
    ) -> list[str]:
        """Create any missing tables and return their names. Existing tables are left unchanged."""
        return [
            definition.name
            for definition in definitions
            if self._locate(definition).create()
        ]

    def tables(self) -> list[Table]:
        """Return all tables in the warehouse, each with the definition it was created with."""
        root_dir = Folder(self.spark, self.root)
        tables = []
        for path in root_dir.matching(f"*/*/{DEFINITION_FILE}"):
            metadata = json.loads(root_dir.read_text(path))
            metadata["key"], metadata["required"] = tuple(metadata["key"]), tuple(
                metadata["required"]
            )
            metadata["retention"] = metadata["retention"] and Retention(
                *metadata["retention"]
            )
            tables.append(self._locate(TableDefinition(**metadata)))
        return tables

    def register_views(self) -> list[str]:
        """Register each table's current version as a temp view under its short name and return the view names."""
        tables = self.tables()
        for table in tables:
            table.read().createOrReplaceTempView(table.definition.short_name)
        return [table.definition.short_name for table in tables]

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def _locate(self, definition: TableDefinition) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{definition.layer}/{definition.short_name}",
            definition,
        )
