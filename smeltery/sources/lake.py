"""Data lake access: layer schemas, their tables and the raw landing folder."""

from __future__ import annotations

import re
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from smeltery.errors import ConfigError
from smeltery.functions.columns import sql_literal, quoted
from smeltery.sources.catalog import CatalogTable
from smeltery.sources.logs import CatalogLog, FolderLog, Log
from smeltery.sources.scratch import create_scratch_folder
from smeltery.sources.storage import Storage
from smeltery.sources.table import FolderTable, Table

LAYERS = ("bronze", "silver", "gold", "log", "quarantine", "config")


class Lake:
    """A data lake with tables stored at ``root/<schema>/<table>`` or registered in a ``catalog``.

    Catalog tables are named ``catalog.<prefix><schema>.<table>`` and may already exist. The prefix
    lets several environments share one catalog. Missing schemas are created under the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: str | None = None,
        schema_prefix: str = "",
    ):
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.absolute(root)
        self.catalog = catalog
        self.schema_prefix = schema_prefix
        self._known_schemas: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession, catalog: str | None = None) -> Lake:
        """Create an empty temporary lake whose files are deleted when the application exits."""
        return cls(
            spark,
            create_scratch_folder(spark, "lake"),
            catalog,
            f"trial_{uuid.uuid4().hex[:8]}_",
        )

    @property
    def raw_folder(self) -> str:
        """The landing folder for raw CSV files."""
        return f"{self.root}/raw"

    @property
    def config_folder(self) -> str:
        """The default folder for configuration files."""
        return f"{self.root}/conf"

    def create_layers(self) -> None:
        """Create the six layer schemas and the raw folder if they do not exist."""
        self._storage.make_folder(self.raw_folder)
        for schema in LAYERS:
            self._storage.make_folder(f"{self.root}/{schema}")
            if self.catalog:
                self._catalog_schema(schema)

    def table(self, schema: str, name: str) -> Table:
        """Return the named table, which may not exist yet. Names are case-insensitive, as in SQL."""
        schema = _validate_folder_name(schema)
        name = _validate_folder_name(name)
        if self.catalog:
            return CatalogTable(self.spark, self._catalog_schema(schema), name)
        return FolderTable(self.spark, f"{self.root}/{schema}/{name}")

    def log(self, name: str, schema_ddl: str) -> Log:
        """Return the named log table, creating it if it does not exist."""
        if self.catalog:
            return CatalogLog(
                CatalogTable(self.spark, self._catalog_schema("log"), name), schema_ddl
            )
        return FolderLog(self.spark, f"{self.root}/log/{name}", schema_ddl)

    def publish(self, schema: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(schema, name)
        table.overwrite(df)
        return table.read()

    def staging_folder(self) -> AbstractContextManager[str]:
        """Return a context manager for a temporary folder whose files can be moved into tables."""
        return self._storage.folder_for_block("staging")

    def _catalog_schema(self, schema: str) -> str:
        qualified_name = f"{quoted(self.catalog)}.{quoted(self.schema_prefix + schema)}"
        if qualified_name not in self._known_schemas:
            location = sql_literal(f"{self.root}/{schema}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {qualified_name} LOCATION {location}"
            )
            self._known_schemas.add(qualified_name)
        return qualified_name


def _validate_folder_name(name: str) -> str:
    """Validate and lowercase a configured name, preventing path traversal outside the lake."""
    if not re.fullmatch(r"[^\W_][\w-]*", name):
        raise ConfigError(f"{name!r} is not a valid schema or table name")
    return name.lower()
