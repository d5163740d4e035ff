"""Input tables for queries, read from either a live lake or an extract.

An extract is a folder with one Parquet dataset per table, ``<table>.parquet``. It also stores the
contents of the raw and configuration folders as tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.config.documents import ENTRY_SCHEMA
from smeltery.config.specs import TableSpec, get_spec_by_name
from smeltery.entities import DEFAULT_SOURCE, ENTITIES, TYPE_MASKS, Entity
from smeltery.functions.columns import align_to_schema
from smeltery.functions.keys import KeyFormats
from smeltery.operators.cleaning import filter_valid_rows, deduplicate, parse_dates
from smeltery.operators.versions import current_rows
from smeltery.plans import runlog
from smeltery.plans.environment import get_config_table, load_table_specs
from smeltery.sources.files import file_name, read_documents, read_lines
from smeltery.sources.lake import Lake
from smeltery.sources.storage import literal_path
from smeltery.sources.table import Table

# Spark config keys that select the source to read from a lake and locate its tables in a catalog.
SOURCE_SETTING = "spark.smeltery.source"
CATALOG_SETTING = "spark.smeltery.catalog"
PREFIX_SETTING = "spark.smeltery.schemaPrefix"

_RUN_COLUMNS_DDL = (
    "run_id string, pipeline_name string, environment string, cluster_id string"
)
EXTRACT_SCHEMAS = {
    **{entity.bronze_name: entity.bronze_schema for entity in ENTITIES},
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "config_files": "file_path string, file_text string",
    "config_entries": ENTRY_SCHEMA,
    "run_log": f"""{_RUN_COLUMNS_DDL}, start_time timestamp, end_time timestamp, status string,
        error_message string, additional_info string""",
    "error_events": f"""{_RUN_COLUMNS_DDL}, ts_utc timestamp, stage string, error_type string,
        error_message string, record string, traceback string, cause_traceback string,
        context_traceback string, extra_ctx string""",
    "erasure_requests": "customer_id string, requested_at timestamp",
}


def erasure_requests(lake: Lake) -> Table:
    """Return the table of customer data erasure requests, creating it if it does not exist."""
    return lake.table("config", "erasure_requests").create(
        EXTRACT_SCHEMAS["erasure_requests"]
    )


class Inputs(ABC):
    """Read-only access to the input tables by their extract names."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a table of files, configuration entries or errors by name."""

    @abstractmethod
    def run_log(self) -> DataFrame:
        """Return the run events in the run log schema."""

    @abstractmethod
    def bronze(self, entity: Entity) -> DataFrame:
        """Return all ingested rows for the entity."""

    def key_formats(self, entity: Entity) -> KeyFormats:
        return entity.key_formats

    def accepted(self, entity: Entity) -> DataFrame:
        """Return the complete bronze rows with valid keys, leaving dates as strings."""
        return filter_valid_rows(self.bronze(entity), self.key_formats(entity))

    def usable(self, entity: Entity) -> DataFrame:
        """Return the accepted rows with dates parsed. Sufficient when duplicates do not matter."""
        return parse_dates(self.accepted(entity))

    def silver(
        self, entity: Entity, keep: Literal["first", "last"] = "last"
    ) -> DataFrame:
        """Deduplicate the usable rows, keeping the first or last load timestamp."""
        return deduplicate(self.usable(entity), keep)

    def current(self, entity: Entity) -> DataFrame:
        """Return the latest usable row for each key."""
        return current_rows(self.usable(entity), [entity.key])


class Extract(Inputs):
    """Input tables backed by an extract. Silver is computed from bronze on demand."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(EXTRACT_SCHEMAS[name])
        return reader.parquet(literal_path(_dataset_path(self.folder, name)))

    def run_log(self) -> DataFrame:
        return runlog.to_run_log(self.table("run_log"))

    def bronze(self, entity: Entity) -> DataFrame:
        return self.table(entity.bronze_name)

    def landed_lines(self, *file_names: str) -> DataFrame:
        """Return the lines of the landing files with exactly these names, in any folder."""
        return self.table("landing_lines").where(
            file_name("file_path").isin(list(file_names))
        )

    def share(self, name: str, target: Table) -> None:
        """Initialize ``target`` from an extract table without copying the data."""
        target.adopt(_dataset_path(self.folder, name), EXTRACT_SCHEMAS[name])


class LakeInputs(Inputs):
    """Input tables backed by a lake that the jobs have populated. Silver is read from storage."""

    def __init__(self, lake: Lake, source: str):
        self._lake = lake
        self._source = source

    def table(self, name: str) -> DataFrame:
        lake = self._lake
        readers = {
            "landing_lines": lambda: read_lines(lake.spark, lake.raw_folder),
            "config_files": lambda: read_documents(lake.spark, lake.config_folder),
            "config_entries": get_config_table(lake).read,
            "run_log": lambda: runlog.run_log_table(lake).read(),
            "error_events": lambda: runlog.error_log_table(lake).read(),
            "erasure_requests": lambda: erasure_requests(lake).read(),
        }
        return readers[name]()

    def run_log(self) -> DataFrame:
        return self.table("run_log")

    def bronze(self, entity: Entity) -> DataFrame:
        spec = self._spec(entity)
        return spec.mark_optional(spec.bronze(self._lake).read().drop(TYPE_MASKS))

    def key_formats(self, entity: Entity) -> KeyFormats:
        return self._spec(entity).key_formats

    def silver(
        self, entity: Entity, keep: Literal["first", "last"] = "last"
    ) -> DataFrame:
        if keep == "last":
            return self._spec(entity).silver(self._lake).read()
        return super().silver(entity, keep)

    @cached_property
    def _specs(self) -> list[TableSpec]:
        return load_table_specs(self._lake, self._source)

    def _spec(self, entity: Entity) -> TableSpec:
        return get_spec_by_name(self._specs, entity.name)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open ``data_dir`` as a lake if its config table exists, otherwise as an extract."""
    catalog, prefix = (
        spark.conf.get(name, "") for name in (CATALOG_SETTING, PREFIX_SETTING)
    )
    lake = Lake(spark, data_dir, catalog, prefix)
    if get_config_table(lake).exists():
        return LakeInputs(lake, spark.conf.get(SOURCE_SETTING, DEFAULT_SOURCE))
    return Extract(spark, data_dir)


def save_extract(inputs: Inputs, folder: str) -> None:
    """Write the input tables as a new extract."""
    tables = {entity.bronze_name: inputs.bronze(entity) for entity in ENTITIES}
    # No conversion is needed, since a flat JSON object is also a valid Python literal.
    tables["run_log"] = inputs.run_log().withColumnRenamed(
        "info_json", "additional_info"
    )
    for name, schema in EXTRACT_SCHEMAS.items():
        df = tables[name] if name in tables else inputs.table(name)
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        align_to_schema(df, types).write.parquet(_dataset_path(folder, name))


def _dataset_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
