"""Machine learning jobs that train and apply models on a data lake or an extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.entities import CUSTOMERS, SALES
from smeltery.inputs import open_inputs
from smeltery.metrics.customers import BASE_YEAR, linked_account_loyalty_metrics
from smeltery.models import buyers, demand, error_causes, identity, recommendations

# Models are trained on sales before this date. Sales on or after it can serve as a test set.
TRAINING_END_DATE = date(2024, 7, 1)


def lapse_prediction(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Predict churn for a year's buyers and include the actual outcome."""
    return buyers.predict_churn(open_inputs(spark, data_dir).usable(SALES), year)


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment customers by recency, frequency and spend."""
    return buyers.segment_buyers(open_inputs(spark, data_dir).silver(SALES), count)


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = TRAINING_END_DATE
) -> DataFrame:
    """Forecast each store's revenue for six months and include the actual revenue."""
    return demand.forecast_store_revenue(
        open_inputs(spark, data_dir).silver(SALES), start
    )


def discount_response(
    spark: SparkSession, data_dir: str, min_sales: int = 10
) -> DataFrame:
    """Regress purchase quantity on discount for each product."""
    return demand.fit_discount_response(
        open_inputs(spark, data_dir).silver(SALES), min_sales
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = TRAINING_END_DATE
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet purchased."""
    sales = open_inputs(spark, data_dir).usable(SALES)
    return recommendations.recommend(sales.where(F.col("order_date") < before))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or phone numbers."""
    return identity.cluster_accounts(open_inputs(spark, data_dir).accepted(CUSTOMERS))


def linked_account_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's loyalty tier across their linked accounts."""
    inputs = open_inputs(spark, data_dir)
    clusters = identity.cluster_accounts(inputs.accepted(CUSTOMERS))
    return linked_account_loyalty_metrics(inputs.silver(SALES), clusters)


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate accounts using probabilistic record linkage."""
    return identity.find_probable_duplicates(
        open_inputs(spark, data_dir).current(CUSTOMERS)
    )


def error_cause_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster distinct errors by likely root cause."""
    return error_causes.cluster_errors(
        open_inputs(spark, data_dir).table("error_events")
    )
