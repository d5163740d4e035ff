"""Customer models: churn prediction and segmentation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.metrics.customers import BASE_YEAR, compute_rfm_metrics
from smeltery.metrics.revenue import filter_dated_sales, in_year_range
from smeltery.sources.scratch import materialize

SEED = 7


def _log_transform(*columns: str) -> list[Column]:
    """Apply ``ln(1 + x)`` to each column to reduce skew, clipping negative values to zero."""
    return [F.log1p(F.greatest(name, F.lit(0))) for name in columns]


def _build_yearly_features(sales: DataFrame) -> DataFrame:
    """Build year-end features and a next-year churn label for each customer and year."""
    days_left = F.datediff(F.make_date("year", F.lit(12), F.lit(31)), "order_date")
    active_days = sales.select(
        "customer_id", "year", days_left.alias("days_left")
    ).distinct()
    yearly_features = active_days.groupBy("customer_id", "year").agg(
        F.min("days_left").alias("days_since_last"),
        F.count("*").alias("shopping_days"),
        F.count_if(F.col("days_left") < 90).alias("recent_shopping_days"),
    )
    next_active_year = F.lead("year").over(
        Window.partitionBy("customer_id").orderBy("year")
    )
    return yearly_features.withColumn(
        "lapsed", ~next_active_year.eqNullSafe(F.col("year") + 1)
    )


def predict_churn(sales: DataFrame, year: int = BASE_YEAR) -> DataFrame:
    """Return the next-year churn probability and actual outcome for each buyer in ``year``.

    A logistic regression is trained on the previous year's buyers, so sales after ``year`` cannot
    leak into the predictions. Falls back to the smoothed churn rate if either class is missing
    from the training data.
    """
    period_sales = filter_dated_sales(sales.where(in_year_range(year - 1, year + 1)))
    buyers = materialize(
        _build_yearly_features(period_sales).where(F.col("year") <= year)
    )
    features = _log_transform(
        "days_since_last", "shopping_days", "recent_shopping_days"
    )
    train = buyers.where(F.col("year") < year)

    sample_count, churn_count = train.agg(F.count("*"), F.count_if("lapsed")).first()
    probability = F.lit((churn_count + 1) / (sample_count + 2))
    if 0 < churn_count < sample_count:
        labelled = train.select(
            array_to_vector(F.array(features)), F.col("lapsed").cast("double")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            labelled.toDF("features", "label")
        )
        terms = (
            value * weight
            for value, weight in zip(features, model.coefficients.tolist())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    current_buyers = buyers.where(F.col("year") == year)
    return current_buyers.select(
        "customer_id", probability.alias("lapse_probability"), "lapsed"
    )


def segment_buyers(sales: DataFrame, num_segments: int = 5) -> DataFrame:
    """Segment buyers with k-means on standardised log recency, frequency and spend (RFM).

    Segments are numbered from 0 by ascending spend, so labels are comparable between runs.
    """
    rfm = compute_rfm_metrics(sales)
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.lit(0))
    log_rfm = F.array(_log_transform("recency_days", "order_count", "total_spend"))
    features = rfm.withColumn("traits", array_to_vector(log_rfm))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    model = KMeans(k=num_segments, seed=SEED, maxIter=100, tol=0.01).fit(features)

    centroid_spend = [centroid[2] for centroid in model.clusterCenters()]
    clusters_by_spend = F.lit(
        sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    )
    segment = (F.array_position(clusters_by_spend, F.col("prediction")) - 1).cast("int")
    return model.transform(features).select(*rfm.columns, segment.alias("segment"))
