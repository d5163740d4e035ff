"""Chain-wide revenue metrics over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.entities import LOAD_TIME
from smeltery.functions import money
from smeltery.operators.joins import join_dimension
from smeltery.operators.versions import join_as_of

UNKNOWN = "unknown"
MONTHLY_METRICS_SCHEMA = "year int, month int, monthly_revenue double, prev_month_revenue double, mom_growth_rate double"


def filter_dated_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null ``order_date`` and add ``year`` and ``month`` columns."""
    period_cols = {"year": F.year("order_date"), "month": F.month("order_date")}
    return sales.where(F.col("order_date").isNotNull()).withColumns(period_cols)


def in_year_range(start_year: int, end_year: int) -> Column:
    """Build an inclusive year-range predicate that, unlike one on ``year()``, supports pushdown."""
    return F.col("order_date").between(date(start_year, 1, 1), date(end_year, 12, 31))


def additive_sales_aggregates() -> list[Column]:
    """Return the ``sale_count`` and ``exact_revenue`` aggregates, which can be summed further."""
    return [
        F.count("*").alias("sale_count"),
        F.sum(money.to_decimal_amount("revenue")).alias("exact_revenue"),
    ]


def monthly_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute unrounded :func:`additive_sales_aggregates` by month and optional ``keys``."""
    return (
        filter_dated_sales(sales)
        .groupBy(*keys, "year", "month")
        .agg(*additive_sales_aggregates())
    )


def compare_months(reported: DataFrame, corrected: DataFrame, *keys: str) -> DataFrame:
    """Reconcile reported and corrected :func:`monthly_totals` and compute the overstatement."""
    join_keys = [*keys, "year", "month"]
    reported_totals = reported.toDF(*join_keys, "reported_sales", "reported")
    corrected_totals = corrected.toDF(*join_keys, "corrected_sales", "corrected")
    joined = reported_totals.join(corrected_totals, join_keys, "full").fillna(0)
    return joined.select(
        *join_keys,
        "reported_sales",
        "corrected_sales",
        money.amount(F.col("reported")).alias("reported_revenue"),
        money.amount(F.col("corrected")).alias("corrected_revenue"),
        money.amount(F.col("reported") - F.col("corrected")).alias("overstated_by"),
    )


def with_growth(totals: DataFrame) -> DataFrame:
    """Build the monthly revenue and growth report from :func:`monthly_totals`.

    Each month is compared with the most recent earlier month that has sales. The window holds one
    row per month, so a single partition is sufficient.
    """
    revenue = money.round_to_cents(F.col("exact_revenue"))
    prev_revenue = F.lag(revenue).over(Window.orderBy("year", "month"))
    return totals.select(
        "year",
        "month",
        revenue.cast("double").alias("monthly_revenue"),
        prev_revenue.cast("double").alias("prev_month_revenue"),
        money.rounded_percent_change(revenue, prev_revenue).alias("mom_growth_rate"),
    )


def monthly_metrics(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue and month-over-month percentage growth."""
    return with_growth(monthly_totals(sales))


def revenue_restatements(first_seen_sales: DataFrame) -> DataFrame:
    """Compute each load's change to monthly revenue. Sales must carry their first load time."""
    load_totals = (
        filter_dated_sales(first_seen_sales)
        .groupBy("year", "month", LOAD_TIME)
        .agg(*additive_sales_aggregates())
    )
    cumulative_window = Window.partitionBy("year", "month").orderBy(LOAD_TIME)
    return load_totals.select(
        "year",
        "month",
        LOAD_TIME,
        F.col("sale_count").alias("sales_added"),
        money.amount(F.col("exact_revenue")).alias("revenue_added"),
        money.amount(F.sum("exact_revenue").over(cumulative_window)).alias(
            "revenue_to_date"
        ),
    )


def _customer_summary_aggregates() -> list[Column]:
    return [
        F.sum("sale_count").alias("sale_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        money.amount(F.sum("exact_revenue")).alias("revenue"),
    ]


def revenue_by_segment(sales: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by customer segment as of the sale date.

    ``customer_history`` contains the customer records from every load.
    """
    daily_totals = (
        filter_dated_sales(sales)
        .groupBy("customer_id", "order_date")
        .agg(*additive_sales_aggregates())
    )
    segmented = join_as_of(
        daily_totals, customer_history, "customer_id", "order_date", ["segment"]
    )
    segment_sales = filter_dated_sales(segmented).fillna(UNKNOWN, "segment")
    return segment_sales.groupBy("year", "month", "segment").agg(
        *_customer_summary_aggregates()
    )


def revenue_cube(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales, customers and revenue by year, region and category, with all subtotals.

    ``grain`` is the grouping ID, a bitmask of rolled-up columns: year 4, region 2, category 1.
    """
    facts = join_dimension(
        filter_dated_sales(sales),
        stores.select("store_id", "store_region"),
        ["store_id"],
    )
    facts = join_dimension(
        facts, products.select("product_id", "category"), ["product_id"]
    )
    cube_cols = ["year", "store_region", "category"]
    # The cube expands each row into eight grouping sets, so pre-aggregate by customer first.
    customer_totals = (
        facts.fillna(UNKNOWN, cube_cols[1:])
        .groupBy(*cube_cols, "customer_id")
        .agg(*additive_sales_aggregates())
    )
    cube = customer_totals.cube(*cube_cols).agg(
        F.grouping_id().cast("int").alias("grain"), *_customer_summary_aggregates()
    )
    return cube.select("grain", *cube_cols, "sale_count", "customer_count", "revenue")


def denormalise_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Enrich each sale with customer, product, store and calendar attributes, null if unmatched."""
    date_dim = calendar.withColumnRenamed("calendar_date", "order_date")
    dimensions = [
        customers.select("customer_id", "segment"),
        products.select("product_id", "category", "brand"),
        stores.select("store_id", "store_region"),
        date_dim.select("order_date", "fiscal_period", "is_holiday"),
    ]
    denormalised = sales.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        "revenue",
    )
    for dimension in dimensions:
        join_key, *attributes = dimension.columns
        denormalised = join_dimension(denormalised, dimension, [join_key]).select(
            *denormalised.columns, *attributes
        )
    return denormalised
