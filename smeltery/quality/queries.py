"""Data quality reports, computed from a lake or an extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.entities import CUSTOMERS, ENTITIES, PRODUCTS, SALES, STORES
from smeltery.functions.columns import data_fields
from smeltery.inputs import open_inputs
from smeltery.quality import amounts, dates, files, keys, loads, profiles
from smeltery.sources.lake import Lake

_SALES_DIMENSIONS = (CUSTOMERS, PRODUCTS, STORES)


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = open_inputs(spark, data_dir)
    return {entity.name: inputs.bronze(entity) for entity in ENTITIES}


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed CSV file from all of its values."""
    return files.infer_column_types(open_inputs(spark, data_dir).table("landing_lines"))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which columns each landed file would add to its bronze table or leave null."""
    tables = _read_bronze_tables(spark, data_dir)
    columns = {
        name: [field.name for field in data_fields(df)] for name, df in tables.items()
    }
    return files.detect_schema_drift(
        open_inputs(spark, data_dir).table("landing_lines"), columns
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landed lines that have too few or too many fields."""
    malformed = files.malformed_lines(
        open_inputs(spark, data_dir).table("landing_lines")
    )
    return Lake.scratch(spark).publish("quarantine", "malformed_lines", malformed)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be dropped for missing values in each bronze column."""
    return profiles.union_table_reports(
        _read_bronze_tables(spark, data_dir), profiles.null_profile
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bronze column to assess candidate keys."""
    return profiles.estimate_column_cardinality(_read_bronze_tables(spark, data_dir))


def date_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each date format in each bronze date column."""
    return dates.profile_date_formats(_read_bronze_tables(spark, data_dir))


def ambiguous_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores that use month-first date formats."""
    return dates.ambiguous_dates(open_inputs(spark, data_dir).bronze(SALES))


def month_first_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how monthly totals of month-first stores would change with correctly parsed dates."""
    inputs = open_inputs(spark, data_dir)
    return dates.month_first_restatement(
        inputs.bronze(SALES), inputs.key_formats(SALES)
    )


def key_violation_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the malformed IDs in bronze sales by pattern."""
    inputs = open_inputs(spark, data_dir)
    return keys.profile_invalid_keys(inputs.bronze(SALES), inputs.key_formats(SALES))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each silver table's duplicate keys and the columns in which their rows differ."""
    inputs = open_inputs(spark, data_dir)
    reports = [
        keys.find_key_conflicts(inputs.silver(entity), entity.key).select(
            F.lit(entity.name).alias("table_name"), "*"
        )
        for entity in ENTITIES
    ]
    return reduce(DataFrame.union, reports)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer, product and store keys referenced by sales but missing from silver."""
    inputs = open_inputs(spark, data_dir)
    parents = {entity.key: inputs.accepted(entity) for entity in _SALES_DIMENSIONS}
    return keys.find_orphan_keys(inputs.silver(SALES), parents)


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of order numbers missing from silver."""
    return keys.find_order_number_gaps(open_inputs(spark, data_dir).accepted(SALES))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find customer, product and store keys that account for a large share of bronze sales rows."""
    foreign_keys = [entity.key for entity in _SALES_DIMENSIONS]
    return keys.find_hot_keys(
        open_inputs(spark, data_dir).bronze(SALES), foreign_keys, share
    )


def reload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sales file's load count and the impact of its duplicate rows."""
    return loads.audit_reloads(open_inputs(spark, data_dir).bronze(SALES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales row counts and revenue from bronze to gold for each load."""
    inputs = open_inputs(spark, data_dir)
    return loads.reconcile_loads(inputs.bronze(SALES), inputs.key_formats(SALES))


def late_arrivals(
    spark: SparkSession, data_dir: str, late_after_days: int = 14
) -> DataFrame:
    """Measure how long each store's sales take to reach bronze."""
    first_arrivals = open_inputs(spark, data_dir).silver(SALES, keep="first")
    return loads.arrival_delays(first_arrivals, late_after_days)


def load_revenue_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales loads whose revenue distribution differs from that of all other loads."""
    return loads.detect_revenue_drift(open_inputs(spark, data_dir).bronze(SALES))


def revenue_outliers(
    spark: SparkSession, data_dir: str, factor: float = 8
) -> DataFrame:
    """Flag sales far above their product's typical revenue, e.g. from a misplaced decimal point."""
    return amounts.revenue_outliers(open_inputs(spark, data_dir).silver(SALES), factor)


def revenue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales whose revenue is inconsistent with their price, by store and likely cause."""
    return amounts.revenue_mismatches(open_inputs(spark, data_dir).silver(SALES))


def order_correction_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much monthly totals are overstated by orders that were later corrected."""
    inputs = open_inputs(spark, data_dir)
    return amounts.correction_effects(inputs.silver(SALES), inputs.current(SALES))
