"""Cleaning rules applied between the bronze and silver layers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampNTZType, TimestampType

from smeltery.entities import FILE_NAME, FILE_PATH, LOAD_TIME, TYPE_MASKS
from smeltery.functions.columns import (
    Sql,
    all_of,
    is_populated,
    quoted,
    required_fields,
    struct_of,
)
from smeltery.functions.dates import DATE_FORMATS, is_date_column, parse_date
from smeltery.functions.keys import (
    KeyFormats,
    failed_columns,
    keys_are_valid,
    is_full_match,
    repair_key,
    get_key_patterns,
)

FAILED_COLUMNS = "failed_columns"
# Marker set on a quarantine table once its malformed keys have been repaired.
REPLAYED = "replayed"

_BRONZE_ONLY_COLUMNS = FILE_NAME, FILE_PATH, TYPE_MASKS


class ValidationResult(NamedTuple):
    """Result of key validation. Each row is either valid or rejected, never both."""

    valid: DataFrame
    rejected: DataFrame


def is_complete(df: DataFrame) -> Sql:
    """Build a SQL predicate that checks that no required data column is null or NaN."""
    return all_of(is_populated(field) for field in required_fields(df))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any required data column."""
    return df.where(is_complete(df))


def parse_dates(df: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Convert string and timestamp columns with ``date`` in their name to dates.

    Unparseable strings become null and the row is kept. Columns of other types are unchanged, which
    protects numeric columns such as ``update_count``.
    """
    date_exprs = {}
    for field in df.schema:
        if is_date_column(field.name) and isinstance(field.dataType, StringType):
            date_exprs[field] = parse_date(quoted(field.name), formats)
        elif is_date_column(field.name) and field.dataType in (
            TimestampType(),
            TimestampNTZType(),
        ):
            date_exprs[field] = f"date({quoted(field.name)})"
    if not date_exprs:
        return df
    # Without the explode, Spark would inline the parsing into every downstream filter on the date.
    parsed_df = df.selectExpr(
        "*", f"explode(array(array({', '.join(date_exprs.values())}))) AS _dates"
    )
    parsed_cols = {
        field.name: _preserve_optional(field, f"_dates[{index}]")
        for index, field in enumerate(date_exprs)
    }
    return parsed_df.select(
        [parsed_cols.get(name, quoted(name)) for name in df.columns]
    )


def _preserve_optional(field: StructField, expr: Sql) -> Column:
    """Alias ``expr`` with the field's name and metadata, so an optional column stays optional."""
    return F.expr(expr).alias(field.name, metadata=field.metadata)


def deduplicate(
    df: DataFrame,
    keep: Literal["first", "last"] = "last",
    *,
    whole_row: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate on the required data columns, keeping the row from the first or last load.

    Audit columns are ignored because reloading a file gives the same rows a new load time. Set
    ``whole_row`` to compare all columns. ``count_as`` names a column for the occurrence count.
    Partial aggregation removes duplicates within each task before the shuffle.
    """
    key_cols = (
        df.columns if whole_row else [field.name for field in required_fields(df)]
    )
    non_key_cols = sorted(
        set(df.columns) - set(key_cols), key=lambda name: (name != LOAD_TIME, name)
    )
    agg_func = {"first": "min", "last": "max"}[keep]
    count_expr = "count(*) AS _copies"
    deduped_df = df
    if LOAD_TIME in non_key_cols:
        # A fixed-width buffer allows hash aggregation; a string would force a sort of every row.
        load_time = F.expr(
            f"string({agg_func}(CAST({LOAD_TIME} AS timestamp_ntz))) AS {LOAD_TIME}"
        )
        deduped_df = df.groupBy(*map(quoted, df.drop(LOAD_TIME).columns)).agg(
            load_time, F.expr(count_expr)
        )
        count_expr = "sum(_copies) AS _copies"
    if non_key_cols != [LOAD_TIME]:
        struct_agg = f"{agg_func}({struct_of(non_key_cols)})"
        agg_cols = [
            _preserve_optional(df.schema[name], f"{struct_agg}.{quoted(name)}")
            for name in non_key_cols
        ]
        deduped_df = deduped_df.groupBy(*map(quoted, key_cols)).agg(
            *agg_cols, F.expr(count_expr)
        )
    count_cols = [f"_copies AS {quoted(count_as)}"] if count_as else []
    return deduped_df.selectExpr(*map(quoted, df.columns), *count_cols)


def standardise(bronze: DataFrame) -> DataFrame:
    """Apply the row-level rules: drop incomplete rows, then parse dates."""
    return parse_dates(drop_incomplete(bronze.drop(*_BRONZE_ONLY_COLUMNS)))


def apply_common_rules(bronze: DataFrame) -> DataFrame:
    """Run :func:`standardise`, then deduplicate, so rows differing only in date format match."""
    return deduplicate(standardise(bronze))


def validate_keys(df: DataFrame, formats: KeyFormats) -> ValidationResult:
    """Split rows by whether all their keys are valid. Rejected rows list the failed columns."""
    is_valid = keys_are_valid(formats)
    failed_cols = F.expr(failed_columns(formats))
    rejected_df = df.where(f"NOT {is_valid}").withColumn(FAILED_COLUMNS, failed_cols)
    return ValidationResult(df.where(is_valid), rejected_df)


def clean(bronze: DataFrame, formats: KeyFormats) -> ValidationResult:
    """Apply the common rules, then validate keys. Each output has its own query plan."""
    return validate_keys(apply_common_rules(bronze), formats)


def checked_rows(bronze: DataFrame, formats: KeyFormats) -> DataFrame:
    """Apply the standard transformation: both outputs of :func:`clean`, with ``failed_columns``."""
    failed_cols = F.nullif(F.expr(failed_columns(formats)), F.lit(""))
    return apply_common_rules(bronze).withColumn(FAILED_COLUMNS, failed_cols)


def split_by_validity(checked_df: DataFrame) -> ValidationResult:
    is_valid = F.col(FAILED_COLUMNS).isNull()
    return ValidationResult(
        checked_df.where(is_valid).drop(FAILED_COLUMNS), checked_df.where(~is_valid)
    )


def is_repairable(formats: KeyFormats) -> Sql:
    """Build a SQL predicate that checks that all keys are valid after repairing typos."""
    patterns = get_key_patterns(formats).items()
    return all_of(
        is_full_match(repair_key(quoted(name)), pattern) for name, pattern in patterns
    )


def with_repaired_keys(df: DataFrame, formats: KeyFormats) -> DataFrame:
    """Repair keys in rows that fail key validation but would pass after the repair."""
    should_repair = f"NOT {keys_are_valid(formats)} AND {is_repairable(formats)}"
    string_keys = [
        name
        for name in get_key_patterns(formats)
        if df.schema[name].dataType == StringType()
    ]
    repair_exprs = {
        name: f"if({should_repair}, {repair_key(quoted(name))}, {quoted(name)})"
        for name in string_keys
    }
    return df.withColumns({name: F.expr(expr) for name, expr in repair_exprs.items()})


def filter_valid_rows(bronze: DataFrame, formats: KeyFormats) -> DataFrame:
    """Return complete rows with valid keys, without deduplicating or parsing dates."""
    return drop_incomplete(bronze.drop(*_BRONZE_ONLY_COLUMNS)).where(
        keys_are_valid(formats)
    )


def parse_valid_rows(bronze: DataFrame, formats: KeyFormats) -> DataFrame:
    """Run :func:`filter_valid_rows`, then parse dates. This needs no shuffle."""
    return parse_dates(filter_valid_rows(bronze, formats))
