"""Store performance metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from smeltery.functions import money
from smeltery.functions.dates import month_index
from smeltery.metrics.customers import BASE_YEAR, aggregate_orders_and_spend
from smeltery.metrics.revenue import filter_dated_sales, additive_sales_aggregates
from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize


def store_metrics(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute revenue, order count, average order value and revenue rank for all ``stores``.

    Stores without sales get zeros, and stores with equal revenue share a rank. The ranking window
    holds one row per store, so a single partition is sufficient.
    """
    revenue = money.amount(F.col("exact_revenue"))
    order_count = F.coalesce("order_count", F.lit(0))
    totals = stores.join(
        aggregate_orders_and_spend(sales, "store_id"), "store_id", "left"
    ).select(
        "store_id",
        "store_name",
        revenue.alias("total_revenue"),
        order_count.alias("order_count"),
        F.coalesce(F.try_divide(revenue, order_count), F.lit(0.0)).alias(
            "avg_order_value"
        ),
    )
    return totals.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc("total_revenue")))
    )


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compare each store's monthly revenue with its last month with sales and a year earlier."""
    revenue = F.col("monthly_revenue")
    monthly_totals = filter_dated_sales(sales).groupBy("store_id", "year", "month")
    monthly_totals = monthly_totals.agg(money.total("revenue").alias("monthly_revenue"))
    store_window = Window.partitionBy("store_id").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    baseline_cols = {
        "prev_month_revenue": F.lag(revenue).over(store_window),
        "prior_year_revenue": F.max(revenue).over(store_window.rangeBetween(-12, -12)),
    }
    growth_cols = {
        "mom_growth_rate": money.percent_change(revenue, F.col("prev_month_revenue")),
        "yoy_growth_rate": money.percent_change(revenue, F.col("prior_year_revenue")),
    }
    return monthly_totals.withColumns(baseline_cols).withColumns(growth_cols)


def daily_trend(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute daily, 7-day, 28-day and YTD revenue per calendar day for each store with sales.

    Sales on dates missing from the calendar get no row but count towards the totals. The calendar
    is aggregated into one array of distinct dates, and each store's window holds one row per date.
    """
    calendar_dates = calendar.agg(F.collect_set("calendar_date")).scalar()
    date_col = F.col("order_date").alias("calendar_date")
    daily_totals = materialize(
        filter_dated_sales(sales)
        .groupBy("store_id", date_col)
        .agg(*additive_sales_aggregates())
    )
    date_spine = (
        daily_totals.select("store_id")
        .distinct()
        .withColumn("calendar_date", F.explode(calendar_dates))
    )
    store_days = date_spine.withColumn("listed", F.lit(True)).join(
        daily_totals, ["store_id", "calendar_date"], "full"
    )

    def sum_revenue_over(window: WindowSpec) -> Column:
        return money.amount(F.sum("exact_revenue").over(window))

    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("calendar_date"))
    ytd_window = store_window.partitionBy("store_id", F.year("calendar_date"))
    revenue_cols = {
        "revenue": money.amount(F.col("exact_revenue")),
        "revenue_7d": sum_revenue_over(store_window.rangeBetween(-6, 0)),
        "revenue_28d": sum_revenue_over(store_window.rangeBetween(-27, 0)),
        "revenue_ytd": sum_revenue_over(ytd_window),
    }
    return (
        store_days.withColumns(revenue_cols)
        .where("listed")
        .select("store_id", "calendar_date", *revenue_cols)
    )


def top_products(sales: DataFrame, products: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue for each store and year."""
    totals = filter_dated_sales(sales).groupBy("store_id", "year", "product_id")
    totals = totals.agg(
        money.total("revenue").alias("revenue"), F.sum("quantity").alias("units")
    )
    rank_window = Window.partitionBy("store_id", "year").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = totals.withColumn("position", F.row_number().over(rank_window))
    product_names = products.select("product_id", "product_name")
    return join_dimension(
        ranked.where(F.col("position") <= top_n), product_names, ["product_id"]
    ).select(
        "store_id", "year", "position", "product_id", "product_name", "revenue", "units"
    )


def revenue_bridge(sales: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Break down each store's revenue change from the base year to the next by customer movement.

    Customers are ``retained``, ``lapsed``, ``won_back`` after an inactive base year, or ``new`` to
    the store.
    """
    year = F.col("year")
    customer_totals = (
        filter_dated_sales(sales)
        .where(year <= base_year + 1)
        .groupBy("store_id", "customer_id")
    )
    customer_totals = customer_totals.agg(
        F.sum(F.when(year == base_year, money.to_decimal_amount("revenue"))).alias(
            "base"
        ),
        F.sum(F.when(year == base_year + 1, money.to_decimal_amount("revenue"))).alias(
            "next"
        ),
        F.min(year).alias("first_year"),
    )
    in_base_year = F.col("base").isNotNull()
    in_next_year = F.col("next").isNotNull()
    movement = (
        F.when(in_base_year & in_next_year, "retained")
        .when(in_base_year, "lapsed")
        .when(F.col("first_year") < base_year, "won_back")
        .otherwise("new")
    )
    base_revenue = F.zeroifnull(F.sum("base"))
    next_revenue = F.zeroifnull(F.sum("next"))
    by_movement = customer_totals.where(in_base_year | in_next_year).groupBy(
        "store_id", movement.alias("movement")
    )
    return by_movement.agg(
        F.count("*").alias("customer_count"),
        money.amount(base_revenue).alias("base_revenue"),
        money.amount(next_revenue).alias("next_revenue"),
        money.amount(next_revenue - base_revenue).alias("revenue_change"),
    )


def holiday_uplift(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each store's average revenue per holiday and non-holiday, and the percentage uplift.

    Averages include calendar days without sales. Dates missing from the calendar are excluded.
    """
    is_holiday = F.col("is_holiday")
    date_dim = calendar.select(
        F.col("calendar_date").alias("order_date"), is_holiday
    ).dropna()
    holiday_count, non_holiday_count = date_dim.agg(
        F.count_if(is_holiday), F.count_if(~is_holiday)
    ).first()

    def compute_daily_avg(condition: Column, day_count: int) -> Column:
        return F.try_divide(
            money.total(F.when(condition, F.col("revenue"))), F.lit(day_count)
        )

    holiday_avg = compute_daily_avg(is_holiday, holiday_count)
    non_holiday_avg = compute_daily_avg(~is_holiday, non_holiday_count)
    by_store = join_dimension(sales, date_dim, ["order_date"], "inner").groupBy(
        "store_id"
    )
    return by_store.agg(
        holiday_avg.alias("revenue_per_holiday"),
        non_holiday_avg.alias("revenue_per_other_day"),
        money.percent_change(holiday_avg, non_holiday_avg).alias("uplift"),
    )
