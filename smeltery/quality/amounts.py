"""Data quality checks for sales amounts: outliers, mismatches and double counting."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions import money
from smeltery.metrics.revenue import compare_months, monthly_totals
from smeltery.operators.joins import join_dimension
from smeltery.operators.ordered import running_total, histogram_quantile, log_bucket
from smeltery.sources.scratch import materialize

# Factors by which a misplaced decimal point can inflate an amount.
DECIMAL_SHIFT_FACTORS = (10, 100, 1000)


def revenue_outliers(sales_df: DataFrame, factor: float = 8) -> DataFrame:
    """Return the sales above ``factor`` times their product's exact median positive revenue."""
    revenue = F.col("revenue")
    median = F.col("median_revenue")
    output_columns = ["order_id", "order_date", "product_id", "store_id", "revenue"]
    positive_df = materialize(sales_df.where(revenue > 0).select(*output_columns))
    histogram_df = positive_df.groupBy("product_id", "revenue").count()
    cumulative_df = running_total(
        histogram_df, ["product_id"], ["revenue"], "count", log_bucket(revenue)
    )
    medians_df = cumulative_df.groupBy("product_id").agg(
        histogram_quantile("revenue", Fraction(1, 2)).alias("median_revenue")
    )
    outliers_df = join_dimension(
        positive_df, medians_df, ["product_id"], "inner"
    ).where(revenue > median * factor)
    return outliers_df.select(
        *output_columns, median, (revenue / median).alias("ratio")
    )


def revenue_mismatches(sales_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Summarize sales whose revenue is not quantity times discounted price, by store and ``fault``.

    ``fault`` is the first matching category: ``zero``, ``sign``, ``discount_ignored`` or
    ``decimal_point``, falling back to ``other``.
    """
    revenue = F.col("revenue")
    gross_amount = F.col("quantity") * F.col("unit_price")
    expected = gross_amount * (1 - F.col("discount"))

    def is_close(left: Column, right: Column) -> Column:
        return F.abs(left - right) <= tolerance

    has_decimal_shift = reduce(
        or_, [is_close(revenue / factor, expected) for factor in DECIMAL_SHIFT_FACTORS]
    )
    fault = (
        F.when(revenue == 0, "zero")
        .when(is_close(-revenue, expected), "sign")
        .when(is_close(revenue, gross_amount), "discount_ignored")
        .when(has_decimal_shift, "decimal_point")
        .otherwise("other")
    )
    mismatched_df = sales_df.where(~is_close(revenue, expected))
    return mismatched_df.groupBy("store_id", fault.alias("fault")).agg(
        F.count("*").alias("sale_count"),
        money.total(revenue).alias("recorded_revenue"),
        money.total(expected).alias("expected_revenue"),
    )


def correction_effects(sales_df: DataFrame, current_orders_df: DataFrame) -> DataFrame:
    """Compare reported monthly totals with totals from only the latest version of each order.

    Silver retains both the original and the corrected order, so the gold tables count both.
    """
    return compare_months(monthly_totals(sales_df), monthly_totals(current_orders_df))
