"""Demand models: revenue forecasting and discount response."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions import money
from smeltery.functions.dates import month_index
from smeltery.metrics.products import filter_purchases
from smeltery.metrics.revenue import filter_dated_sales
from smeltery.operators.joins import join_dimension
from smeltery.sources.local import create_local_df
from smeltery.sources.scratch import materialize

HALF_LIFE_MONTHS = 12
DECAY = 0.5 ** (1 / HALF_LIFE_MONTHS)


def forecast_chain_revenue(history: Mapping[int, float], horizon: int) -> list[float]:
    """Forecast chain-wide monthly revenue from ``history``, keyed by month offset (-1, -2, ...).

    Each forecast is based on the same calendar month in earlier years, scaled by the weighted
    median year-over-year growth. Past months are weighted by recency and revenue, so a month with
    only a few sales has little influence.
    """
    history = {month: revenue for month, revenue in history.items() if revenue > 0}

    def get_weights(months: Sequence[int]) -> list[float]:
        latest = max(months, default=0)
        return [history[month] * DECAY ** (latest - month) for month in months]

    yoy_ratios = {m: history[m + 12] / history[m] for m in history if m + 12 in history}
    sorted_months = sorted(yoy_ratios, key=yoy_ratios.get)
    cum_weights = list(accumulate(get_weights(sorted_months)))
    growth = next(
        (
            yoy_ratios[m]
            for m, w in zip(sorted_months, cum_weights)
            if 2 * w >= cum_weights[-1]
        ),
        1.0,
    )
    # Do not extrapolate growth over more years than were observed.
    observed_years = 1 + len(yoy_ratios) / 12

    def forecast_month(month: int) -> float:
        if not (same_months := [m for m in history if (month - m) % 12 == 0]):
            return (
                fmean(list(history.values()), get_weights(list(history)))
                if history
                else 0.0
            )
        years = [min((month - m) // 12, observed_years) for m in same_months]
        log_forecasts = [
            math.log(history[m]) + n * math.log(growth)
            for m, n in zip(same_months, years)
        ]
        return math.exp(fmean(log_forecasts, get_weights(same_months)))

    return [forecast_month(month) for month in range(horizon)]


def forecast_store_revenue(
    sales: DataFrame, start: date, horizon: int = 6
) -> DataFrame:
    """Return forecast and actual revenue per store for ``horizon`` months from ``start``'s month.

    Store-level revenue is too noisy to estimate seasonality, so the chain-wide forecast is
    allocated by each store's recency-weighted share of chain revenue since it opened. The forecast
    uses only sales before the start month.
    """
    start_month = month_index(F.lit(start.year), F.lit(start.month))
    offset = F.col("offset")
    monthly = filter_dated_sales(sales).withColumn(
        "offset", month_index(F.col("year"), F.col("month")) - start_month
    )
    monthly = monthly.groupBy("store_id", offset).agg(
        money.total("revenue").alias("revenue")
    )
    monthly = materialize(monthly)
    history = monthly.where(offset < 0)
    chain_history = dict(history.groupBy(offset).agg(money.total("revenue")).collect())

    months_desc = sorted(chain_history, reverse=True)
    totals = accumulate(chain_history[month] * DECAY**-month for month in months_desc)
    chain_totals = [
        {"opened": month, "of_chain": total}
        for month, total in zip(months_desc, totals)
    ]
    weighted_revenue = F.sum(F.col("revenue") * F.pow(DECAY, -offset)).alias("own")
    store_shares = join_dimension(
        history.groupBy("store_id").agg(
            weighted_revenue, F.min(offset).alias("opened")
        ),
        create_local_df(
            sales.sparkSession, chain_totals, "opened int, of_chain double"
        ),
        ["opened"],
    ).select("store_id", F.try_divide("own", "of_chain").alias("share"))

    forecast = F.posexplode(
        F.lit(forecast_chain_revenue(chain_history, horizon))
    ).alias("offset", "chain")
    month = F.add_months(F.lit(start), offset)
    return (
        store_shares.select("*", forecast)
        .join(monthly, ["store_id", "offset"], "left")
        .select(
            "store_id",
            F.year(month).alias("year"),
            F.month(month).alias("month"),
            F.round(F.greatest(F.col("share") * F.col("chain"), F.lit(0.0)), 2).alias(
                "forecast_revenue"
            ),
            F.zeroifnull("revenue").alias("actual_revenue"),
        )
    )


def fit_discount_response(
    sales: DataFrame, min_sales: int = 10, promo_discount: float = 0.2
) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each product.

    Returns the predicted quantity at zero discount and at ``promo_discount``. Products with fewer
    than ``min_sales`` purchases or only one distinct discount are excluded.
    """
    regr_cols = "quantity", "discount"
    fits = filter_purchases(sales).groupBy("product_id")
    fits = fits.agg(
        F.count("*").alias("sale_count"),
        F.regr_intercept(*regr_cols).alias("base_quantity"),
        (
            F.regr_intercept(*regr_cols) + promo_discount * F.regr_slope(*regr_cols)
        ).alias("promo_quantity"),
        (F.min("discount") < F.max("discount")).alias("varies"),
    )
    return fits.where(F.col("varies") & (F.col("sale_count") >= min_sales)).drop(
        "varies"
    )
