"""Build table specs from config entries."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.config.documents import SETTINGS
from smeltery.entities import DEFAULT_SOURCE, ENTITIES, Entity
from smeltery.errors import ConfigError
from smeltery.functions.columns import (
    OPTIONAL,
    data_fields,
    concat_matching_names,
    quoted,
)
from smeltery.functions.keys import KeyFormats
from smeltery.sources.lake import Lake
from smeltery.sources.table import Table

REQUIRED_SETTINGS = (
    "bronze_table_name",
    "bronze_target_schema",
    "primary_key_column",
    "silver_table_name",
    "silver_target_schema",
    "transformation_function",
)


@dataclass(frozen=True)
class TableSpec:
    """Job configuration for a single source table."""

    source: str
    name: str
    bronze_schema: str | None
    bronze_table: str | None
    silver_schema: str | None
    silver_table: str | None
    transformation: str | None
    primary_key: str | None
    key_formats: KeyFormats

    @classmethod
    def default(cls, entity: Entity) -> TableSpec:
        """Return the spec used for a retail entity when no configuration is provided."""
        return cls(
            source=DEFAULT_SOURCE,
            name=entity.name,
            bronze_schema="bronze",
            bronze_table=entity.bronze_name,
            silver_schema="silver",
            silver_table=entity.silver_name,
            transformation=f"transform_{entity.name}",
            primary_key=entity.key,
            key_formats={entity.key: None, **entity.key_formats},
        )

    @property
    def file_name(self) -> str:
        return f"{self.name.lower()}.csv"

    @property
    def columns(self) -> Mapping[str, str]:
        """The declared data columns and their types. Empty for non-retail tables."""
        matches = [
            entity for entity in ENTITIES if entity.bronze_name == self.bronze_table
        ]
        matches += [entity for entity in ENTITIES if entity.name == self.name.lower()]
        return matches[0].columns if matches and self.source == DEFAULT_SOURCE else {}

    def mark_optional(self, bronze_df: DataFrame) -> DataFrame:
        """Mark data columns outside the declared schema as optional, allowing missing values.

        If the table has no declared schema, all columns are required.
        """
        optional_columns = {
            field.name: F.col(quoted(field.name)).alias(
                field.name, metadata={OPTIONAL: True}
            )
            for field in data_fields(bronze_df)
            if self.columns and field.name.lower() not in self.columns
        }
        return bronze_df.select(
            [optional_columns.get(name, quoted(name)) for name in bronze_df.columns]
        )

    @property
    def has_bronze(self) -> bool:
        return self.bronze_schema is not None and self.bronze_table is not None

    @property
    def bronze_name(self) -> str:
        return f"{self.bronze_schema}.{self.bronze_table}"

    @property
    def silver_name(self) -> str:
        return f"{self.silver_schema}.{self.silver_table}"

    def bronze(self, lake: Lake) -> Table:
        return self._table(lake, "bronze", self.bronze_schema, self.bronze_table)

    def silver(self, lake: Lake) -> Table:
        return self._table(lake, "silver", self.silver_schema, self.silver_table)

    def quarantine(self, lake: Lake) -> Table:
        return lake.table(
            "quarantine", re.sub(r"\W", "_", f"{self.source}_{self.name}")
        )

    def _table(
        self, lake: Lake, layer: str, schema: str | None, name: str | None
    ) -> Table:
        if schema is None or name is None:
            raise ConfigError(
                f"{self.source}.{self.name} has no {layer} schema or table name"
            )
        return lake.table(schema, name)


def get_spec_by_name(specs: Iterable[TableSpec], name: str) -> TableSpec:
    """Look up a table spec by name (case-insensitive)."""
    for spec in specs:
        if spec.name.lower() == name.lower():
            return spec
    raise ConfigError(f"No table called {name} is configured for this source")


def pivot_table_settings(entries_df: DataFrame) -> DataFrame:
    """Pivot settings into columns, one row per source and table, using a single aggregation."""
    agg_exprs = [
        f"max(key_value) FILTER (WHERE key_name = '{key}') AS {key}" for key in SETTINGS
    ]
    return entries_df.groupBy("source_name", "table_name").agg(*map(F.expr, agg_exprs))


def describe_tables(entries_df: DataFrame, catalog: str) -> DataFrame:
    """Return each table's qualified names, main settings and missing required settings."""

    def build_qualified_name(layer: str) -> Column:
        schema = F.col(f"{layer}_target_schema")
        table = F.col(f"{layer}_table_name")
        return F.concat(F.lit(f"{catalog}."), schema, F.lit("."), table).alias(
            f"{layer}_path"
        )

    missing = F.expr(
        concat_matching_names(
            {setting: f"{setting} IS NULL" for setting in REQUIRED_SETTINGS}
        )
    )
    return pivot_table_settings(entries_df).select(
        "source_name",
        "table_name",
        build_qualified_name("bronze"),
        build_qualified_name("silver"),
        "transformation_function",
        "primary_key_column",
        "expected_primary_key_format",
        missing.alias("missing_keys"),
    )


def _foreign_key_list(field_name: str) -> Column:
    """Extract a string array from the foreign key JSON object, or null if missing or invalid."""
    value = F.try_variant_get(
        F.try_parse_json("foreign_key_columns"), f"$.{field_name}", "variant"
    )
    is_string_array = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return F.when(is_string_array, value.try_cast("array<string>"))


def _key_rules_expr() -> Column:
    """Build a table's array of key rules, primary key first, keeping the last rule per column."""

    def build_rule(name: Column, pattern: Column, role: str) -> Column:
        return F.struct(
            name.alias("column_name"),
            pattern.alias("pattern"),
            F.lit(role).alias("key_role"),
        )

    primary_rule = build_rule(
        F.col("primary_key_column"), F.col("expected_primary_key_format"), "primary"
    )
    names = _foreign_key_list("column_name")
    patterns = _foreign_key_list("expected_format")
    zipped = F.zip_with(
        names, patterns, lambda name, pattern: build_rule(name, pattern, "foreign")
    )
    foreign_rules = F.slice(
        zipped, 1, F.least(F.array_size(names), F.array_size(patterns))
    )
    all_rules = F.coalesce(
        F.array_prepend(foreign_rules, primary_rule), F.array(primary_rule)
    )

    def is_last_for_column(rule: Column, index: Column) -> Column:
        later_names = F.slice(
            all_rules["column_name"], index + 2, F.array_size(all_rules)
        )
        return F.array_position(later_names, rule["column_name"]) == 0

    return F.filter(all_rules, is_last_for_column)


def extract_key_rules(entries_df: DataFrame) -> DataFrame:
    """Return one row per table and key column, with its pattern and role (primary or foreign)."""
    return pivot_table_settings(entries_df).select(
        "source_name", "table_name", F.inline(_key_rules_expr())
    )


def load_specs(entries_df: DataFrame, source: str) -> list[TableSpec]:
    """Load the table specs for a source, sorted by name."""
    tables_df = pivot_table_settings(entries_df.where(F.col("source_name") == source))
    specs = [
        TableSpec(
            source=source,
            name=row.table_name,
            bronze_schema=row.bronze_target_schema,
            bronze_table=row.bronze_table_name,
            silver_schema=row.silver_target_schema,
            silver_table=row.silver_table_name,
            transformation=row.transformation_function,
            primary_key=row.primary_key_column,
            key_formats={rule.column_name: rule.pattern for rule in row.rules},
        )
        for row in tables_df.withColumn("rules", _key_rules_expr()).collect()
    ]
    return sorted(specs, key=lambda spec: spec.name)
