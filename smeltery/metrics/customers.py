"""Customer spend, loyalty, retention and inactivity metrics.

Sales can be heavily skewed towards a catch-all account, so every window partitioned by customer
runs on data pre-aggregated to one row per day, month or year.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions import money
from smeltery.metrics.revenue import (
    filter_dated_sales,
    in_year_range,
    additive_sales_aggregates,
)
from smeltery.operators.joins import join_dimension
from smeltery.operators.ordered import running_total, histogram_quantile, log_bucket
from smeltery.sources.scratch import materialize

BASE_YEAR = 2023
INACTIVE = "Inactive"


@dataclass(frozen=True)
class TierThresholds:
    """The minimum order count for each loyalty tier."""

    gold: int = 15
    silver: int = 8
    bronze: int = 1

    def of(self, order_count: Column) -> Column:
        return (
            F.when(order_count >= self.gold, "Gold")
            .when(order_count >= self.silver, "Silver")
            .when(order_count >= self.bronze, "Bronze")
            .otherwise(INACTIVE)
        )


DEFAULT_TIER_THRESHOLDS = TierThresholds()


def aggregate_orders_and_spend(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute ``order_count``, ``exact_revenue`` and ``last_order_date``, grouped by ``keys``."""
    return sales.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum(money.to_decimal_amount("revenue")).alias("exact_revenue"),
        F.max("order_date").alias("last_order_date"),
    )


def lapsed_customers(
    sales: DataFrame, customers: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Return base-year totals for customers with sales in the base year but none in the next."""
    two_year_sales = sales.where(in_year_range(base_year, base_year + 1))
    # If a customer's last order is in the base year, their totals contain only base-year sales.
    totals = aggregate_orders_and_spend(two_year_sales, "customer_id")
    lapsed = totals.where(F.year("last_order_date") == base_year)
    return lapsed.join(customers, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.col("order_count").alias("base_orders"),
        money.amount(F.col("exact_revenue")).alias("base_revenue"),
        "last_order_date",
    )


def loyalty_metrics(
    sales: DataFrame,
    customers: DataFrame,
    tiers: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Compute order count, spend and loyalty tier for all ``customers``, with or without sales."""
    order_count = F.coalesce("order_count", F.lit(0))
    return customers.join(
        aggregate_orders_and_spend(sales, "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        order_count.alias("order_count"),
        money.amount(F.col("exact_revenue")).alias("total_spend"),
        tiers.of(order_count).alias("tier"),
    )


def linked_account_loyalty_metrics(
    sales: DataFrame,
    clusters: DataFrame,
    tiers: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Compute combined :func:`loyalty_metrics` for customers with multiple linked accounts.

    ``clusters`` maps each account to its ``master_id`` and ``cluster_size``. ``best_account_tier``
    is the highest tier reached by any single account in the cluster.
    """
    linked_accounts = clusters.where(F.col("cluster_size") > 1)
    orders = join_dimension(sales, linked_accounts, ["customer_id"], "inner").groupBy(
        *linked_accounts.columns, "order_id"
    )
    orders = materialize(orders.agg(*additive_sales_aggregates()))
    account_order_counts = orders.groupBy("master_id", "customer_id").count()
    best_tiers = account_order_counts.groupBy("master_id").agg(
        tiers.of(F.max("count")).alias("best_account_tier")
    )
    order_count = F.count_distinct("order_id")
    cluster_metrics = orders.groupBy("master_id").agg(
        F.max("cluster_size").alias("account_count"),
        order_count.alias("order_count"),
        money.amount(F.sum("exact_revenue")).alias("total_spend"),
        tiers.of(order_count).alias("tier"),
    )
    return cluster_metrics.join(best_tiers, "master_id")


def tier_migration(
    sales: DataFrame, tiers: TierThresholds = DEFAULT_TIER_THRESHOLDS
) -> DataFrame:
    """Count customers per tier transition between consecutive years that both have sales."""
    year = F.col("year")
    yearly_orders = filter_dated_sales(sales).groupBy("customer_id", "year")
    yearly_orders = yearly_orders.agg(F.count_distinct("order_id").alias("orders"))
    # Each year is the start of one transition and the end of another.
    year_pairs = yearly_orders.withColumn(
        "from_year", F.explode(F.array(year, year - 1))
    )
    is_from_year = year == F.col("from_year")
    transitions = year_pairs.groupBy("customer_id", "from_year").agg(
        F.max(F.when(is_from_year, F.col("orders"))).alias("before"),
        F.max(F.when(~is_from_year, F.col("orders"))).alias("after"),
    )
    from_tier = tiers.of(F.col("before"))
    to_tier = tiers.of(F.col("after"))
    counts = transitions.groupBy(
        "from_year", from_tier.alias("from_tier"), to_tier.alias("to_tier")
    ).agg(
        F.count("*").alias("customer_count"),
        F.max("before").alias("before"),
        F.max("after").alias("after"),
    )
    year_window = Window.partitionBy("from_year")
    from_tier_total = F.sum("customer_count").over(
        year_window.partitionBy("from_year", "from_tier")
    )
    both_years_have_sales = (F.count("before").over(year_window) > 0) & (
        F.count("after").over(year_window) > 0
    )
    return (
        counts.withColumns(
            {
                "share": F.col("customer_count") / from_tier_total,
                "whole": both_years_have_sales,
            }
        )
        .where("whole")
        .select("from_year", "from_tier", "to_tier", "customer_count", "share")
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    monthly_activity = filter_dated_sales(sales).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("active")
    )
    monthly_activity = monthly_activity.agg(
        F.sum(money.to_decimal_amount("revenue")).alias("exact_revenue")
    )
    cohort_activity = monthly_activity.withColumn(
        "cohort_month", F.min("active").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        F.months_between("active", "cohort_month").cast("int").alias("months_since")
    )
    cohort_totals = cohort_activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"),
        money.amount(F.sum("exact_revenue")).alias("revenue"),
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def find_inactivity_periods(sales: DataFrame, threshold_days: int = 90) -> DataFrame:
    """Find purchase gaps over ``threshold_days``. Open gaps run to the dataset's latest sale."""
    order_dates = materialize(
        filter_dated_sales(sales).select("customer_id", "order_date").distinct()
    )
    max_order_date = order_dates.agg(F.max("order_date")).scalar()
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = order_dates.select(
        "customer_id",
        F.col("order_date").alias("last_order_date"),
        next_order_date.alias("return_date"),
    )
    days_inactive = F.datediff(
        F.coalesce("return_date", max_order_date), "last_order_date"
    )
    return gaps.withColumn("days_away", days_inactive).where(
        F.col("days_away") > threshold_days
    )


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per customer, as of the dataset's latest sale."""
    customer_totals = materialize(
        aggregate_orders_and_spend(filter_dated_sales(sales), "customer_id")
    )
    max_order_date = customer_totals.agg(F.max("last_order_date")).first()[0]
    return customer_totals.select(
        "customer_id",
        F.datediff(F.lit(max_order_date), "last_order_date").alias("recency_days"),
        "order_count",
        money.amount(F.col("exact_revenue")).alias("total_spend"),
    )


def rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to ``num_buckets`` by quantile.

    A score is one plus the number of exact quantiles that the value exceeds. Only those cut points
    are needed, which avoids ranking all customers in a single partition.
    """
    rfm_metrics = compute_rfm_metrics(sales)
    metric_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("total_spend"),
    }
    unpivoted = rfm_metrics.withColumns(metric_exprs).unpivot(
        [], list(metric_exprs), "score", "value"
    )
    histogram = unpivoted.groupBy("score", "value").count()
    quantiles = F.array(
        *[
            histogram_quantile("value", Fraction(i, num_buckets))
            for i in range(1, num_buckets)
        ]
    )
    cumulative = running_total(
        histogram, ["score"], ["value"], "count", log_bucket("value")
    )
    cut_points = dict(cumulative.groupBy("score").agg(quantiles).collect())

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metric_exprs[name] > cut).cast("int")
                for cut in cut_points.get(name, ())
            ),
            F.lit(1),
        )

    return rfm_metrics.withColumns({name: compute_score(name) for name in metric_exprs})
