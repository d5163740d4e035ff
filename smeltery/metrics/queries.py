"""Business report queries that run against a lake or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.entities import CALENDAR, CUSTOMERS, PRODUCTS, SALES, STORES
from smeltery.inputs import open_inputs
from smeltery.metrics import customers, estimates, products, revenue, stores
from smeltery.sources.lake import Lake


def monthly_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving sales changed each month's revenue across loads."""
    return revenue.revenue_restatements(
        open_inputs(spark, data_dir).silver(SALES, keep="first")
    )


def revenue_by_segment_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by customer segment as of the sale date."""
    inputs = open_inputs(spark, data_dir)
    return revenue.revenue_by_segment(inputs.silver(SALES), inputs.accepted(CUSTOMERS))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and customer counts by year, region and category, with all subtotals."""
    inputs = open_inputs(spark, data_dir)
    return revenue.revenue_cube(
        inputs.silver(SALES), *map(inputs.current, (PRODUCTS, STORES))
    )


def sales_star_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a denormalised gold table of all sales for reporting tools."""
    inputs = open_inputs(spark, data_dir)
    dimensions = map(inputs.current, (CUSTOMERS, PRODUCTS, STORES, CALENDAR))
    denormalised = revenue.denormalise_sales(inputs.silver(SALES), *dimensions)
    return Lake.scratch(spark).publish("gold", "sales_star", denormalised)


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per store."""
    return stores.monthly_growth(open_inputs(spark, data_dir).silver(SALES))


def store_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's revenue for every calendar day, with rolling totals."""
    inputs = open_inputs(spark, data_dir)
    return stores.daily_trend(inputs.silver(SALES), inputs.usable(CALENDAR))


def top_products_per_store(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank the top products by revenue for each store and year."""
    inputs = open_inputs(spark, data_dir)
    return stores.top_products(inputs.silver(SALES), inputs.current(PRODUCTS), count)


def revenue_bridge(
    spark: SparkSession, data_dir: str, base_year: int = customers.BASE_YEAR
) -> DataFrame:
    """Break down each store's revenue change by retained, lapsed, won-back and new customers."""
    return stores.revenue_bridge(open_inputs(spark, data_dir).silver(SALES), base_year)


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's average daily revenue on holidays and non-holidays."""
    inputs = open_inputs(spark, data_dir)
    return stores.holiday_uplift(inputs.silver(SALES), inputs.current(CALENDAR))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return customers.cohort_retention(open_inputs(spark, data_dir).silver(SALES))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return customers.rfm_scores(open_inputs(spark, data_dir).silver(SALES))


def loyalty_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between loyalty tiers."""
    return customers.tier_migration(open_inputs(spark, data_dir).usable(SALES))


def customer_lapse_spells(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Find customer inactivity periods longer than the given number of days."""
    return customers.find_inactivity_periods(
        open_inputs(spark, data_dir).usable(SALES), days
    )


def product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Find pairs of products purchased together, with their lift."""
    return products.product_pairs(
        open_inputs(spark, data_dir).accepted(SALES), min_baskets
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products."""
    return products.frequent_product_sets(open_inputs(spark, data_dir).accepted(SALES))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative share of annual revenue."""
    return products.abc_classes(open_inputs(spark, data_dir).silver(SALES))


def list_price_realisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's revenue as a share of list-price value as of the sale date."""
    inputs = open_inputs(spark, data_dir)
    return products.price_realisation(inputs.silver(SALES), inputs.accepted(PRODUCTS))


def product_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to prior purchases and report refund volume and unmatched refunds."""
    return products.refund_metrics(open_inputs(spark, data_dir).silver(SALES))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish buyer sketches per store and month, and estimate active customers from them."""
    sketches = estimates.buyer_sketches(open_inputs(spark, data_dir).silver(SALES))
    published_sketches = Lake.scratch(spark).publish("gold", "buyer_sketches", sketches)
    return estimates.active_customers(published_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale revenue per store and year."""
    return estimates.order_value_quantiles(open_inputs(spark, data_dir).silver(SALES))
