"""Registry of built-in and custom transformations that the configuration can reference by name.

A transformation takes a bronze DataFrame and the table's key patterns, and returns the silver rows.
Rows with a non-null ``failed_columns`` are quarantined instead. It may also return the valid and
rejected rows separately, as ``clean`` does. Incremental and streaming jobs call it once per batch.
"""

from __future__ import annotations

import importlib
import inspect
import runpy
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.config.specs import TableSpec
from smeltery.entities import ENTITIES
from smeltery.errors import ConfigError
from smeltery.functions.keys import KeyFormats
from smeltery.operators.cleaning import (
    FAILED_COLUMNS,
    ValidationResult,
    checked_rows,
    split_by_validity,
    parse_valid_rows,
)

Transformation = Callable[[DataFrame, KeyFormats], DataFrame | ValidationResult]
Transformations = Mapping[str, Transformation]

TRANSFORMATIONS: Transformations = {
    f"transform_{entity.name}": checked_rows for entity in ENTITIES
}


def load_transformations(module: str) -> Transformations:
    """Return the built-in transformations plus the functions in a module (name or ``.py`` path)."""
    members = (
        runpy.run_path(module)
        if module.endswith(".py")
        else vars(importlib.import_module(module))
    )
    custom_transformations = {
        name: member for name, member in members.items() if inspect.isfunction(member)
    }
    return {**TRANSFORMATIONS, **custom_transformations}


@dataclass(frozen=True)
class Cleaner:
    """Applies a table's transformation using its configured key patterns."""

    spec: TableSpec
    transformation: Transformation

    @classmethod
    def of(
        cls, spec: TableSpec, transformations: Transformations = TRANSFORMATIONS
    ) -> Cleaner:
        if spec.transformation not in transformations:
            known_names = ", ".join(sorted(transformations))
            raise ConfigError(
                f"Unknown transformation {spec.transformation!r}; known are {known_names}"
            )
        return cls(spec, transformations[spec.transformation])

    def checked(self, bronze_df: DataFrame) -> DataFrame:
        """Return the transformed rows with ``failed_columns``, which is null for valid rows."""
        result = self.transformation(
            self.spec.mark_optional(bronze_df), self.spec.key_formats
        )
        if not isinstance(result, DataFrame):
            result = DataFrame.unionByName(*result, allowMissingColumns=True)
        if FAILED_COLUMNS in result.columns:
            return result
        return result.withColumn(FAILED_COLUMNS, F.lit(None).cast("string"))

    def valid(self, bronze_df: DataFrame) -> DataFrame:
        return split_by_validity(self.checked(bronze_df)).valid

    def usable(self, bronze_df: DataFrame) -> DataFrame:
        """Return valid rows for duplicate-tolerant jobs, skipping deduplication where possible."""
        if self.transformation is checked_rows:
            return parse_valid_rows(
                self.spec.mark_optional(bronze_df), self.spec.key_formats
            )
        return self.valid(bronze_df)
