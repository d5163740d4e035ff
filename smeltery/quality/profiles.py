"""Column profiles of bronze tables. Each scans its table once and shuffles only aggregates."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.entities import to_ddl
from smeltery.functions.columns import (
    Sql,
    data_fields,
    is_populated,
    sql_literal,
    quoted,
    required_fields,
)
from smeltery.metrics.estimates import SKETCH_BITS
from smeltery.sources.local import create_local_df

TASKS_PER_LANE = 1000


def union_table_reports(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a report on each table and union the results, with a leading ``table_name`` column."""
    reports = [
        report_fn(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, reports)


def _unpivot_aggregates(aggregates: Mapping[str, Sql]) -> Sql:
    """Build SQL that unpivots per-column aggregates into one row per ``column_name``."""
    structs = [
        f"struct({sql_literal(name)} AS column_name, {exprs})"
        for name, exprs in aggregates.items()
    ]
    return f"inline(array({', '.join(structs)}))"


def null_profile(bronze: DataFrame) -> DataFrame:
    """Count the rows missing each required column, and those missing only that column."""
    null_checks = {
        field.name: f"NOT {is_populated(field)}" for field in required_fields(bronze)
    }
    null_count = " + ".join(f"int({is_missing})" for is_missing in null_checks.values())
    aggregates = {
        name: f"""count(*) AS row_count,
            count_if({is_missing}) AS missing_count,
            count_if({is_missing} AND _gaps = 1) AS sole_cause_count,
            count_if(_gaps > 0) AS dropped_rows"""
        for name, is_missing in null_checks.items()
    }
    return bronze.selectExpr("*", f"{null_count} AS _gaps").selectExpr(
        _unpivot_aggregates(aggregates)
    )


def partial_column_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Sql]
) -> DataFrame:
    """Compute partial aggregates per ``column_name`` and partition group, for the caller to merge.

    Two-stage aggregation avoids a single task having to merge the sketches of every scan task.
    """
    partition_group = F.expr(f"spark_partition_id() div {TASKS_PER_LANE}")
    grouped = rows.withColumn("_lane", partition_group).groupBy("_lane")
    return grouped.agg(F.expr(_unpivot_aggregates(aggregates))).drop("_lane")


def _build_value_sketches(bronze: DataFrame) -> DataFrame:
    aggregates = {}
    for field in data_fields(bronze):
        # HLL sketches do not support doubles or booleans, so hash every value first.
        value_hash = f"if({is_populated(field)}, xxhash64({quoted(field.name)}), NULL)"
        sketch = f"hll_sketch_agg({value_hash}, {SKETCH_BITS})"
        aggregates[field.name] = (
            f"count_if({is_populated(field)}) AS filled, {sketch} AS sketch"
        )
    return partial_column_aggregates(bronze, aggregates)


def estimate_column_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's exact count of populated values and its approximate distinct count."""
    sketches = union_table_reports(tables, _build_value_sketches)
    defaults = [
        {"table_name": name, "column_name": field.name, "filled": 0}
        for name, df in tables.items()
        for field in data_fields(df)
    ]
    # An empty table has no partial aggregates, so default rows keep its columns in the report.
    defaults_df = create_local_df(
        sketches.sparkSession, defaults, to_ddl(dict(sketches.dtypes))
    )
    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("filled")
    )
    return (
        sketches.union(defaults_df)
        .groupBy("table_name", "column_name")
        .agg(F.sum("filled").alias("value_count"), estimate.alias("distinct_estimate"))
    )


def unpivot_columns(columns: Mapping[str, Sql], value_name: str) -> Sql:
    """Build SQL that unpivots columns into rows of ``column_name`` and a string value."""
    pairs = ", ".join(
        f"{sql_literal(name)}, string({expr})" for name, expr in columns.items()
    )
    return f"explode(CAST(map({pairs}) AS map<string, string>)) AS (column_name, {value_name})"
