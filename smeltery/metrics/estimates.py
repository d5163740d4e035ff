"""Approximate metrics computed from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import month_index
from smeltery.metrics.revenue import filter_dated_sales

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sale count and a HyperLogLog sketch of ``buyers`` per store and month."""
    buyer_sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
    by_store_month = filter_dated_sales(sales).groupBy("store_id", "year", "month")
    return by_store_month.agg(F.count("*").alias("sale_count"), buyer_sketch)


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct buyers using only :func:`buyer_sketches`."""
    month_idx = month_index(F.col("year"), F.col("month"))
    trailing_year_window = (
        Window.partitionBy("store_id").orderBy(month_idx).rangeBetween(-11, 0)
    )
    trailing_year_sketch = F.hll_union_agg("buyers").over(trailing_year_window)
    return sketches.select(
        "store_id",
        "year",
        "month",
        "sale_count",
        F.hll_sketch_estimate("buyers").alias("monthly_customers"),
        F.hll_sketch_estimate(trailing_year_sketch).alias("trailing_year_customers"),
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of sale revenue per store and year."""
    percentiles = F.percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = [
        percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        filter_dated_sales(sales)
        .groupBy("store_id", "year")
        .agg(F.count("*").alias("sale_count"), *quantile_cols)
    )
