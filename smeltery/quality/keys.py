"""Key quality checks: malformed, duplicate, orphan, missing and hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions import money
from smeltery.functions.columns import Sql, data_fields, concat_matching_names, quoted
from smeltery.functions.keys import KeyFormats, key_shape, build_key_checks
from smeltery.quality.profiles import unpivot_columns, partial_column_aggregates

# Block size used to partition order numbers for gap detection.
NUMBERS_PER_BLOCK = 2**16


def _unpivot_keys(keys: Iterable[str]) -> Sql:
    return unpivot_columns({key: quoted(key) for key in keys}, "key_value")


def profile_invalid_keys(bronze: DataFrame, formats: KeyFormats) -> DataFrame:
    """Group malformed keys by their pattern (``shape``) to help identify the root cause."""
    invalid = {
        key: f"if({check}, NULL, {quoted(key)})"
        for key, check in build_key_checks(formats).items()
    }
    invalid_keys = bronze.selectExpr(unpivot_columns(invalid, "key_value")).dropna()
    key_counts = invalid_keys.groupBy("column_name", "key_value").count()
    return key_counts.groupBy(
        "column_name", F.expr(key_shape("key_value")).alias("shape")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.min("key_value").alias("example"),
    )


def find_key_conflicts(silver: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys and the columns in which their rows differ."""

    def has_conflict(column: Sql) -> Sql:
        return f"min({column}) != max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"

    columns = [field.name for field in data_fields(silver) if field.name != key]
    conflicts = concat_matching_names(
        {name: has_conflict(quoted(name)) for name in columns}
    )
    keyed_df = silver.withColumn("key_value", F.col(quoted(key)).cast("string"))
    by_key = keyed_df.where("key_value IS NOT NULL").groupBy("key_value")
    aggregates = F.count("*").alias("row_count"), F.expr(conflicts).alias(
        "differing_columns"
    )
    return by_key.agg(*aggregates).where(F.col("row_count") > 1)


def find_orphan_keys(sales: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return sales foreign keys with no parent row. ``parents`` maps key columns to tables."""
    references = sales.selectExpr(_unpivot_keys(parents), "order_date", "revenue")
    key_stats = references.groupBy("column_name", "key_value").agg(
        F.count("*").alias("sale_count"),
        money.total("revenue").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    key_dfs = [df.selectExpr(_unpivot_keys([key])) for key, df in parents.items()]
    parent_keys = reduce(DataFrame.union, key_dfs).distinct()
    return key_stats.join(parent_keys, ["column_name", "key_value"], "anti")


def find_order_number_gaps(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing order numbers between the minimum and the maximum.

    Numbers are partitioned into blocks to find the gaps within each block. Finding gaps between
    blocks requires only each block's first and last number.
    """
    numbers = sales.select(
        F.right("order_id", F.lit(8)).cast("bigint").alias("number")
    ).distinct()
    window = Window.partitionBy(F.floor(F.col("number") / NUMBERS_PER_BLOCK)).orderBy(
        "number"
    )
    within_blocks = numbers.withColumns(
        {
            "next": F.lead("number").over(window),
            "previous": F.lag("number").over(window),
        }
    )
    boundaries = within_blocks.where("next IS NULL OR previous IS NULL")
    next_start = F.when(
        F.col("next").isNull(), F.lead("number").over(Window.orderBy("number"))
    )
    between_blocks = boundaries.withColumn("next", next_start)
    gap_size = F.col("next") - F.col("number") - 1
    gaps = within_blocks.union(between_blocks).where(gap_size > 0)
    return gaps.select(
        (F.col("number") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        gap_size.alias("missing_orders"),
    )


def find_hot_keys(
    rows: DataFrame, keys: Iterable[str], share: float = 0.01
) -> DataFrame:
    """Find key values that occur in at least ``share`` of the rows, using frequent-item sketches.

    The estimation error is below a tenth of ``share``, so every such value is found and none below
    half the threshold is reported.
    """
    top_k = round(2 / share)
    capacity = round(40 / share)
    sketches = {
        key: f"approx_top_k_accumulate(string({quoted(key)}), {capacity})"
        for key in keys
    }
    partial_aggregates = partial_column_aggregates(
        rows,
        {
            key: f"count(*) AS seen, {sketch} AS sketch"
            for key, sketch in sketches.items()
        },
    )
    merged_sketch = f"approx_top_k_combine(sketch, {capacity})"
    top_values = partial_aggregates.groupBy("column_name").agg(
        F.sum("seen").alias("total_rows"),
        F.expr(f"approx_top_k_estimate({merged_sketch}, {top_k}) AS top"),
    )
    estimates = top_values.selectExpr(
        "column_name", "inline(top) AS (key_value, estimated_rows)", "total_rows"
    )
    is_frequent = F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share)
    return estimates.where(F.col("key_value").isNotNull() & is_frequent)
