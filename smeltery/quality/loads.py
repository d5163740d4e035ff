"""Sales load audits: reloads, reconciliation, arrival delays and distribution drift."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.entities import FILE_NAME, FILE_PATH, LOAD_TIME
from smeltery.functions import money
from smeltery.functions.columns import data_fields, quoted
from smeltery.functions.keys import KeyFormats, keys_are_valid
from smeltery.metrics.revenue import filter_dated_sales, additive_sales_aggregates
from smeltery.operators.cleaning import deduplicate, is_complete, standardise
from smeltery.operators.joins import join_dimension
from smeltery.operators.ordered import running_total, histogram_quantile, log_bucket
from smeltery.sources.scratch import materialize


def audit_reloads(bronze_sales: DataFrame) -> DataFrame:
    """Report each file's load count and the revenue that its duplicate rows would add.

    ``distinct_rows`` is the row count after deduplicating on all columns. ``distinct_data_rows``
    is the count when the audit columns are ignored.
    """
    data_columns = [quoted(field.name) for field in data_fields(bronze_sales)]
    distinct_rows = bronze_sales.groupBy(*map(quoted, bronze_sales.columns))
    distinct_rows = distinct_rows.agg(F.count("*").alias("copies"))
    distinct_data_rows = distinct_rows.groupBy(FILE_PATH, *data_columns).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants")
    )
    duplicate_revenue = money.to_decimal_amount("revenue") * (F.col("copies") - 1)
    file_stats = distinct_data_rows.groupBy(FILE_PATH).agg(
        F.sum("copies").alias("row_count"),
        F.sum("variants").alias("distinct_rows"),
        F.count("*").alias("distinct_data_rows"),
        money.amount(F.sum(duplicate_revenue)).alias("surplus_revenue"),
    )
    loads = bronze_sales.select(FILE_PATH, LOAD_TIME).distinct().groupBy(FILE_PATH)
    loads = loads.agg(
        F.count("*").alias("load_count"),
        F.min(LOAD_TIME).alias("first_loaded"),
        F.max(LOAD_TIME).alias("last_loaded"),
    )
    return loads.join(file_stats, FILE_PATH)


def reconcile_loads(bronze_sales: DataFrame, formats: KeyFormats) -> DataFrame:
    """Break down each load's row count and revenue by bronze-to-gold outcome (``fate``).

    A row is ``incomplete``, ``repeat`` (duplicate), ``rejected`` (invalid key), ``undated`` or
    ``reported``. Duplicates are counted by subtracting a load's first arrivals from its complete
    rows, which avoids ranking them.
    """
    initial_outcome = F.when(F.expr(is_complete(bronze_sales)), "repeat").otherwise(
        "incomplete"
    )
    bronze_totals = bronze_sales.groupBy(LOAD_TIME, initial_outcome.alias("fate")).agg(
        *additive_sales_aggregates()
    )

    outcome = (
        F.when(~F.expr(keys_are_valid(formats)), "rejected")
        .when(F.col("order_date").isNull(), "undated")
        .otherwise("reported")
    )
    deduped = deduplicate(standardise(bronze_sales), keep="first")
    deduped_totals = deduped.groupBy(LOAD_TIME, outcome.alias("fate")).agg(
        *additive_sales_aggregates()
    )
    count = F.col("sale_count")
    revenue = F.col("exact_revenue")
    deltas = F.stack(
        F.lit(2), "fate", count, revenue, F.lit("repeat"), -count, -revenue
    )

    grouped = bronze_totals.union(deduped_totals.select(LOAD_TIME, deltas)).groupBy(
        LOAD_TIME, "fate"
    )
    totals = grouped.agg(
        F.sum(count).alias("row_count"), money.amount(F.sum(revenue)).alias("revenue")
    )
    return totals.where(F.col("row_count") > 0)


def arrival_delays(first_arrivals: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Report each store's delay in days from order to bronze load, with exact percentiles."""
    delay = F.col("delay")
    days = F.datediff(F.col(LOAD_TIME).cast("date"), "order_date")
    # One row per store and delay in days, so the date range bounds each window partition's size.
    histogram = (
        filter_dated_sales(first_arrivals)
        .groupBy("store_id", days.alias("delay"))
        .count()
    )
    cumulative = running_total(
        histogram, ["store_id"], ["delay"], "count", slice_by=None
    )
    return cumulative.groupBy("store_id").agg(
        F.sum("count").alias("sale_count"),
        F.sum(F.when(delay < 0, F.col("count")).otherwise(0)).alias("early_count"),
        F.sum(F.when(delay > late_after_days, F.col("count")).otherwise(0)).alias(
            "late_count"
        ),
        histogram_quantile("delay", Fraction(1, 2)).alias("median_delay"),
        histogram_quantile("delay", Fraction(95, 100)).alias("p95_delay"),
        F.max(delay).alias("max_delay"),
    )


def detect_revenue_drift(
    bronze_sales: DataFrame, significance: float = 0.001, min_distance: float = 0.2
) -> DataFrame:
    """Compare each load's revenue distribution with that of all other loads.

    This detects a feed in the wrong currency or unit, even if each row looks plausible.
    ``distance`` is the Kolmogorov-Smirnov statistic, computed over narrow buckets so that a load's
    window partition has one row per bucket. ``drifted`` is true if the distance is statistically
    significant and at least ``min_distance``, since even seasonal changes are significant in large
    loads. Duplicate rows within a load count once.
    """
    sales = bronze_sales.dropna(subset="revenue").drop(FILE_NAME, FILE_PATH).distinct()
    histogram = materialize(
        sales.groupBy(LOAD_TIME, log_bucket("revenue").alias("band")).count()
    )
    overall_histogram = histogram.groupBy("band").agg(F.sum("count").alias("count"))
    overall = running_total(overall_histogram, [], ["band"], "count", slice_by=None)
    overall = overall.toDF("band", "all_count", "all_running", "all_total")
    per_load = running_total(histogram, [LOAD_TIME], ["band"], "count", slice_by=None)

    n_load = F.col("total")
    n_other = F.col("all_total") - F.col("total")

    def cdf_distance(load_count: Column, overall_count: Column) -> Column:
        return F.abs(
            load_count / n_load - F.try_divide(overall_count - load_count, n_other)
        )

    # The CDF distance peaks just before or just after one of the load's non-empty buckets.
    after = cdf_distance(F.col("running"), F.col("all_running"))
    before = cdf_distance(
        F.col("running") - F.col("count"), F.col("all_running") - F.col("all_count")
    )
    loads = join_dimension(per_load, overall, ["band"], "inner").groupBy(
        LOAD_TIME, "total", "all_total"
    )
    critical_value = F.sqrt(
        math.log(2 / significance) / 2 * (1 / n_load + F.try_divide(F.lit(1), n_other))
    )
    has_drift = (F.col("distance") > critical_value) & (
        F.col("distance") >= min_distance
    )
    return loads.agg(F.max(F.greatest(before, after)).alias("distance")).select(
        LOAD_TIME,
        n_load.alias("row_count"),
        "distance",
        F.coalesce(has_drift, F.lit(False)).alias("drifted"),
    )
