"""Helpers for quoting column names, selecting columns by role and detecting missing values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from smeltery.entities import AUDIT_PREFIX

# A Spark SQL expression string, as accepted by ``where``, ``selectExpr`` and ``functions.expr``.
Sql = str

# Metadata key for columns present in only some files. Cleaning passes them through unvalidated.
OPTIONAL = "optional"


def quoted(name: str) -> Sql:
    """Quote a column name as a SQL identifier. CSV headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> Sql:
    """Escape text as a SQL string literal, also preventing Spark's ``${...}`` substitution."""
    return (
        "'" + text.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{") + "'"
    )


def struct_of(names: Iterable[str]) -> Sql:
    """Build a struct for field-by-field comparison. Nulls sort first and compare equal."""
    return f"struct({', '.join(map(quoted, names))})"


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return f"({' AND '.join(conditions) or 'true'})"


def concat_matching_names(conditions: Mapping[str, Sql]) -> Sql:
    """Build a comma-separated list of the names whose condition is true, in input order."""
    name_exprs = [
        f"if({condition}, {sql_literal(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    return f"concat_ws({', '.join([sql_literal(','), *name_exprs])})"


def data_fields(df: DataFrame) -> list[StructField]:
    """Return all non-audit fields in schema order."""
    return [field for field in df.schema if not field.name.startswith(AUDIT_PREFIX)]


def required_fields(df: DataFrame) -> list[StructField]:
    """Return the data fields that must be populated, which also form the deduplication key."""
    return [field for field in data_fields(df) if not field.metadata.get(OPTIONAL)]


def is_populated(field: StructField) -> Sql:
    """Return whether the value is neither null nor NaN. Empty strings count as populated."""
    column = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({column} IS NOT NULL AND NOT isnan({column}))"
    return f"({column} IS NOT NULL)"


def align_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns, filling any missing from ``df`` with nulls."""
    exprs = {
        name: quoted(name) if name in df.columns else "NULL" for name in column_types
    }
    return df.selectExpr(
        [
            f"CAST({exprs[name]} AS {data_type}) AS {quoted(name)}"
            for name, data_type in column_types.items()
        ]
    )
