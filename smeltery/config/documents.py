"""Parse nested YAML config files and flatten them to one entry per source, table and setting."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.errors import ConfigError

try:
    import yaml
except ImportError:
    yaml = None

ENTRY_KEY = ("source_name", "table_name", "key_name")
ENTRY_SCHEMA = (
    "source_name string, table_name string, key_name string, key_value string"
)

# Supported table settings. Any other key in a file is ignored.
SETTINGS = (
    "bronze_target_schema",
    "bronze_table_name",
    "silver_target_schema",
    "silver_table_name",
    "transformation_path",
    "transformation_function",
    "primary_key_column",
    "expected_primary_key_format",
    "foreign_key_columns",
    "expected_foreign_key_format",
)
# Files under a directory with this name are samples and are never loaded.
SAMPLE_FOLDER = "example"
# Fallback name for a table that sets neither ``name`` nor ``table_name``.
UNNAMED_TABLE = "UNKNOWN_TABLE"

_PARSED_CONFIG_SCHEMA = "verdict string, sources array<struct<name: string, tables: array<map<string, string>>>>"


def _build_parser_udf() -> Callable[[Column], Column]:
    """Build a UDF that parses YAML into a validation status and, if ``ok``, sources and tables.

    The UDF is a closure, serialized by value, so executors need PyYAML but not this package.
    """
    if yaml is None:
        raise ImportError("Reading configuration files needs PyYAML")

    def normalize_keys(value: object) -> object:
        if isinstance(value, list):
            return [normalize_keys(item) for item in value]
        if not isinstance(value, dict):
            return value
        keys = (
            key if isinstance(key, str | int | float | None) else str(key)
            for key in value
        )
        return dict(zip(keys, map(normalize_keys, value.values())))

    def serialize_value(value: object) -> str | None:
        if isinstance(value, (dict, list)):
            return json.dumps(normalize_keys(value), ensure_ascii=False, default=str)
        return None if value is None else str(value)

    def validate_sources(sources: object) -> str:
        if not isinstance(sources, dict):
            return "no_source"
        if not all(isinstance(source, dict) for source in sources.values()):
            return "bad_source"
        table_lists = [source.get("tables", []) for source in sources.values()]
        if not all(isinstance(tables, list) for tables in table_lists):
            return "bad_tables"
        if not all(
            isinstance(table, dict) for tables in table_lists for table in tables
        ):
            return "bad_entry"
        return "ok"

    def extract_settings(source: dict) -> list[dict[str, str | None]]:
        tables = source.get("tables", [])
        known_keys = ("name", "table_name", *SETTINGS)
        return [
            {key: serialize_value(table[key]) for key in known_keys if key in table}
            for table in tables
        ]

    def parse_config(text: str) -> tuple[str, list | None]:
        try:
            document = yaml.load(text, getattr(yaml, "CSafeLoader", yaml.SafeLoader))
        except (yaml.YAMLError, ValueError, RecursionError):
            return "unreadable", None
        sources = document.get("source") if isinstance(document, dict) else None
        if (status := validate_sources(sources)) != "ok":
            return status, None
        try:
            return status, [
                (str(name), extract_settings(source))
                for name, source in sources.items()
            ]
        except RecursionError:
            # A setting with a circular reference (via a YAML alias) cannot be serialized.
            return "bad_entry", None

    # Mark as nondeterministic so Spark does not duplicate the call in each filter on its result.
    return F.udf(
        parse_config, _PARSED_CONFIG_SCHEMA, useArrow=True
    ).asNondeterministic()


def is_sample(file_path: Column) -> Column:
    """Return whether the path is under a sample directory."""
    return file_path.rlike(f"(?:^|/){SAMPLE_FOLDER}/")


def parse_config_files(files_df: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into ``verdict`` (validation status) and ``sources`` columns."""
    parsed_df = files_df.select(
        "file_path", _build_parser_udf()(F.col("file_text")).alias("outline")
    )
    return parsed_df.select("file_path", "outline.*")


def validate_config_files(files_df: DataFrame) -> DataFrame:
    """Return each file's skip flag, validation status, and source and table counts."""
    tables = F.flatten(F.col("sources.tables"))
    return parse_config_files(files_df).select(
        "file_path",
        is_sample(F.col("file_path")).alias("skipped"),
        "verdict",
        F.array_size("sources").alias("source_count"),
        F.array_size(tables).alias("table_count"),
    )


def get_loadable_files(files_df: DataFrame) -> DataFrame:
    """Return the parsed config files, excluding samples."""
    return parse_config_files(files_df.where(~is_sample(F.col("file_path"))))


def require_well_formed(parsed_df: DataFrame) -> int:
    """Return the file count, or raise :class:`ConfigError` if any file is malformed."""
    error = F.when(F.col("verdict") != "ok", F.concat_ws(": ", "file_path", "verdict"))
    file_count, error_count, first_error = parsed_df.agg(
        F.count("*"), F.count(error), F.min(error)
    ).first()
    if error_count:
        raise ConfigError(
            f"{error_count} configuration file(s) cannot be loaded, such as {first_error}"
        )
    return file_count


def flatten(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed configs to one entry per table setting, including explicit nulls."""
    sources_df = parsed_df.select(F.inline("sources").alias("source_name", "tables"))
    tables_df = sources_df.select("source_name", F.explode("tables").alias("table"))
    table = F.col("table")
    name = F.coalesce(table["name"], table["table_name"], F.lit(UNNAMED_TABLE))
    entries_df = tables_df.select(
        "source_name",
        name.alias("table_name"),
        F.explode(table).alias("key_name", "key_value"),
    )
    return entries_df.where(F.col("key_name").isin(*SETTINGS))
