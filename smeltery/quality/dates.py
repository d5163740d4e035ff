"""Profile bronze date formats and measure the impact of parsing month-first dates as day-first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from smeltery.functions import money
from smeltery.functions.columns import quoted
from smeltery.functions.dates import (
    parse_date_with_format,
    is_date_column,
    detect_date_format,
    parse_date,
)
from smeltery.functions.keys import KeyFormats
from smeltery.metrics.revenue import compare_months, monthly_totals
from smeltery.operators.cleaning import filter_valid_rows, deduplicate
from smeltery.operators.joins import join_dimension
from smeltery.quality.profiles import unpivot_columns, union_table_reports
from smeltery.sources.scratch import materialize

DAY_FIRST = "dd/MM/yyyy"
MONTH_FIRST = "MM/dd/yyyy"


def _unpivot_date_columns(bronze: DataFrame) -> DataFrame:
    date_columns = {
        field.name: quoted(field.name)
        for field in bronze.schema
        if is_date_column(field.name) and isinstance(field.dataType, StringType)
    }
    return bronze.selectExpr(unpivot_columns(date_columns, "text"))


def profile_date_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the value count and date range for each date column and format.

    Values are grouped first, so parsing runs once per distinct string rather than once per row.
    """
    value_counts = (
        union_table_reports(tables, _unpivot_date_columns)
        .groupBy("table_name", "column_name", "text")
        .count()
    )
    format_expr = (
        f"coalesce({detect_date_format('text')}, nvl2(text, 'unreadable', 'missing'))"
    )
    parsed_dates = value_counts.selectExpr(
        "*", f"{format_expr} AS date_format", f"{parse_date('text')} AS date"
    )
    return parsed_dates.groupBy("table_name", "column_name", "date_format").agg(
        F.sum("count").alias("value_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def ambiguous_dates(bronze_sales: DataFrame) -> DataFrame:
    """Infer whether each store's slash-separated dates are day-first or month-first.

    Cleaning parses dates as day-first whenever possible. For a month-first store, this assigns
    ``ambiguous_revenue`` to the wrong month.
    """
    slash_date_sales = bronze_sales.where(
        F.col("store_id").isNotNull() & F.col("order_date").contains("/")
    )
    parsed_dates = slash_date_sales.selectExpr(
        "store_id",
        "revenue",
        f"{parse_date_with_format('order_date', DAY_FIRST)} AS day_first",
        f"{parse_date_with_format('order_date', MONTH_FIRST)} AS month_first",
    )
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    day_first_count = F.count_if(day_first.isNotNull() & month_first.isNull())
    month_first_count = F.count_if(month_first.isNotNull() & day_first.isNull())
    likely_order = F.when(day_first_count > month_first_count, "day_first").when(
        day_first_count < month_first_count, "month_first"
    )
    store_stats = parsed_dates.groupBy("store_id").agg(
        day_first_count.alias("day_first_only"),
        month_first_count.alias("month_first_only"),
        F.count_if(day_first != month_first).alias("ambiguous"),
        F.count_if(day_first == month_first).alias("same_both_ways"),
        money.total(F.when(day_first != month_first, F.col("revenue"))).alias(
            "ambiguous_revenue"
        ),
        likely_order.otherwise("undecided").alias("likely_order"),
    )
    return store_stats.where(
        "day_first_only + month_first_only + ambiguous + same_both_ways > 0"
    )


def month_first_restatement(bronze_sales: DataFrame, formats: KeyFormats) -> DataFrame:
    """Compare each month-first store's monthly totals before and after correcting its dates."""
    month_first_stores = ambiguous_dates(bronze_sales).where(
        F.col("likely_order") == "month_first"
    )
    # Drop exact duplicates before a shuffle join. Spark pushes a broadcast join below the distinct automatically.
    sales = filter_valid_rows(bronze_sales, formats).distinct()
    affected_sales = join_dimension(
        sales, month_first_stores.select("store_id"), ["store_id"], "semi"
    )
    reported_date = parse_date("order_date")
    corrected_date = f"coalesce({parse_date_with_format('order_date', MONTH_FIRST)}, {reported_date})"
    exploded_sales = affected_sales.selectExpr(
        "*", f"posexplode(array({reported_date}, {corrected_date})) AS (reading, day)"
    )
    deduplicated_sales = deduplicate(
        exploded_sales.withColumn("order_date", F.col("day")).drop("day")
    )
    totals = materialize(monthly_totals(deduplicated_sales, "reading", "store_id"))
    totals_by_version = (
        totals.where(F.col("reading") == version).drop("reading")
        for version in range(2)
    )
    return compare_months(*totals_by_version, "store_id")
