"""Maintain tables loaded from full exports, each a complete snapshot of the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.entities import FILE_PATH, LOAD_TIME, Entity
from smeltery.functions.columns import quoted
from smeltery.functions.keys import KeyFormats, keys_are_valid
from smeltery.operators.cleaning import parse_dates, parse_valid_rows
from smeltery.operators.merge import full_sync
from smeltery.operators.versions import current_rows
from smeltery.sources.csv_files import open_csv_files
from smeltery.sources.table import Table


def is_in_latest_load(bronze_df: DataFrame) -> Column:
    """Return a predicate that matches rows from the latest export."""
    return F.col(LOAD_TIME) == bronze_df.agg(F.max(LOAD_TIME)).first()[0]


def get_current_snapshot(
    bronze_df: DataFrame, key: str, key_formats: KeyFormats
) -> DataFrame:
    """Return the latest valid row for each key, without audit columns."""
    valid_df = parse_valid_rows(bronze_df, key_formats).dropna(subset=quoted(key))
    return current_rows(valid_df, [key]).drop(LOAD_TIME)


def sync_with_export(
    table: Table, export_df: DataFrame, key: str, key_formats: KeyFormats
) -> DataFrame:
    """Fully sync a table with one row per key to the bronze rows of a single export.

    Returns each key's ``action`` with its new row, or with its old row if it was deleted.
    """
    source_df = get_current_snapshot(export_df, key, key_formats)
    actions_df = full_sync(table.create(source_df.schema), source_df, [key])
    return actions_df.select(F.coalesce("new", "old").alias("row"), "action").select(
        "row.*", "action"
    )


def replace_from_files(
    table: Table,
    locations: Sequence[str],
    entity: Entity,
    load_time: str,
    column_types: Mapping[str, str] | None = None,
) -> int:
    """Overwrite a silver table with cleaned rows from export files, allowing schema evolution.

    Rows are checked for completeness only against the columns of their own file. Columns missing
    from the files remain in the table as nulls. New columns take their type from ``column_types``
    if listed there; otherwise it is inferred.
    """
    declared_types = {**entity.columns, **(column_types or {})}
    with open_csv_files(table.spark, locations) as files:
        resolved_types = files.infer_types(
            [*entity.columns, *files.columns()], declared_types
        )
        parsed_df = parse_dates(
            files.read(resolved_types, complete_only=True).drop(FILE_PATH)
        )
        valid_df = parsed_df.where(keys_are_valid(entity.key_formats)).distinct()
        return table.overwrite(
            valid_df.withColumn(LOAD_TIME, F.lit(load_time)), keep_columns=True
        )
