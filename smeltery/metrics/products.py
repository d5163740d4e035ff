"""Product metrics and market basket analysis. A basket is the distinct products on one receipt."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions import money
from smeltery.metrics.revenue import (
    UNKNOWN,
    filter_dated_sales,
    additive_sales_aggregates,
)
from smeltery.operators.itemsets import Baskets
from smeltery.operators.ordered import running_total, log_bucket
from smeltery.operators.versions import join_as_of
from smeltery.sources.scratch import materialize


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Keep sales with a positive quantity, excluding refunds and zero-quantity rows."""
    return sales.where(F.col("quantity") > 0)


def product_pairs(sales: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    baskets = Baskets(filter_purchases(sales), "receipt_ref", "product_id")
    pairs = baskets.pairs(min_baskets)
    lift = F.col("count") / F.col("count_a") * baskets.count / F.col("count_b")
    output_cols = (
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        "lift",
    )
    return pairs.withColumn("lift", lift).toDF(*output_cols)


def frequent_product_sets(
    sales: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 5000)
) -> DataFrame:
    """Find all itemsets of two or more products meeting ``min_baskets`` and ``min_support``."""
    baskets = Baskets(filter_purchases(sales), "receipt_ref", "product_id")
    return baskets.frequent_sets(
        max(min_baskets, math.ceil(baskets.count * min_support))
    ).select(
        F.array_join("items", ",").alias("product_ids"),
        F.array_size("items").alias("set_size"),
        F.col("count").alias("basket_count"),
    )


def abc_classes(
    sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Assign yearly ABC classes, with ``a_share`` and ``b_share`` as cumulative revenue cutoffs.

    ``share_ahead`` is the revenue share of higher-revenue products, so ties get the same class.
    Products with zero or negative net revenue contribute no share.
    """
    totals = (
        filter_dated_sales(sales)
        .groupBy("year", "product_id")
        .agg(*additive_sales_aggregates())
    )
    clamped_totals = materialize(totals).withColumn(
        "earned", F.greatest("exact_revenue", F.lit(0))
    )
    revenue_bucket = log_bucket("exact_revenue")
    cumulative = running_total(
        clamped_totals, ["year"], ["exact_revenue"], "earned", revenue_bucket
    )
    share_ahead = F.try_divide(
        F.col("total") - F.col("running"), F.col("total").cast("double")
    )
    return cumulative.select(
        "year",
        "product_id",
        money.amount(F.col("exact_revenue")).alias("revenue"),
        share_ahead.alias("share_ahead"),
        F.when(share_ahead < a_share, "A")
        .when(share_ahead < b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_realisation(sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Compare actual revenue with list-price value per month and category.

    Prices and categories are joined as of the sale date. ``product_history`` covers every load.
    """
    daily_totals = filter_dated_sales(sales).groupBy("product_id", "order_date")
    daily_totals = daily_totals.agg(
        *additive_sales_aggregates(), F.sum("quantity").alias("quantity")
    )
    with_prices = join_as_of(
        daily_totals,
        product_history,
        "product_id",
        "order_date",
        ["list_price", "category"],
    )
    revenue = money.amount(F.sum("exact_revenue"))
    list_value = money.amount(
        F.sum(money.to_decimal_amount("list_price") * F.col("quantity"))
    )
    by_month_category = (
        filter_dated_sales(with_prices)
        .fillna(UNKNOWN, "category")
        .groupBy("year", "month", "category")
    )
    return by_month_category.agg(
        F.sum("quantity").alias("quantity"),
        revenue.alias("revenue"),
        list_value.alias("list_value"),
        F.try_divide(revenue, list_value).alias("realised_share"),
    )


def refund_metrics(sales: DataFrame) -> DataFrame:
    """Compute refund volume and mean days from last purchase to refund per refunded product.

    A refund is unmatched if the customer had not bought the product on or before the refund date.
    Each window partition holds at most one row per day.
    """
    quantity = F.col("quantity").cast("bigint")
    refund_count = F.col("refund_count")
    daily_totals = filter_dated_sales(sales).groupBy(
        "product_id", "customer_id", "order_date"
    )
    daily_totals = daily_totals.agg(
        F.sum(F.greatest(quantity, F.lit(0))).alias("sold"),
        F.sum(F.greatest(-quantity, F.lit(0))).alias("refunded"),
        F.count_if(quantity < 0).alias("refund_count"),
    )
    cumulative_window = Window.partitionBy("product_id", "customer_id").orderBy(
        "order_date"
    )
    last_purchase_date = F.max(F.when(F.col("sold") > 0, F.col("order_date"))).over(
        cumulative_window
    )
    with_refund_lag = daily_totals.withColumn(
        "waited", F.datediff("order_date", last_purchase_date)
    )
    matched_refunds = F.sum(
        F.when(F.col("waited").isNotNull(), refund_count).otherwise(0)
    )
    product_totals = with_refund_lag.groupBy("product_id").agg(
        F.sum("sold").alias("units_sold"),
        F.sum("refunded").alias("units_refunded"),
        F.sum(refund_count).alias("refund_count"),
        (F.sum(refund_count) - matched_refunds).alias("unmatched_refunds"),
        F.try_divide(F.sum(F.col("waited") * refund_count), matched_refunds).alias(
            "mean_days_to_refund"
        ),
    )
    return product_totals.where(refund_count > 0)
