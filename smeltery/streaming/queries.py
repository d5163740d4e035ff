"""Queries that replay an extract through a streaming job and return its final table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.config.specs import TableSpec
from smeltery.entities import AUDIT_COLUMNS, CUSTOMERS, LOAD_TIME, SALES, Entity
from smeltery.inputs import Extract
from smeltery.plans.queries import TRIAL_LOAD_TIME
from smeltery.plans.transformations import Cleaner
from smeltery.sources.lake import Lake
from smeltery.streaming import alerts, layers
from smeltery.streaming.job import StreamJob
from smeltery.streaming.replay import CsvReplaySource, ReplaySource, replay_feeds


def _replay_loads(
    extract: Extract, entity: Entity, job_factory: Callable[..., StreamJob]
) -> DataFrame:
    source = ReplaySource(extract.bronze(entity), together=LOAD_TIME)
    cleaner = Cleaner.of(TableSpec.default(entity))
    return replay_feeds(
        job_factory(Lake.scratch(extract.spark), source.stream(), cleaner), source
    )


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming sales file exactly once into an initially empty bronze table."""
    source = CsvReplaySource(Extract(spark, data_dir).landed_lines(SALES.file_name))
    lake = Lake.scratch(spark)
    spec = TableSpec.default(SALES)
    spec.bronze(lake).create(SALES.bronze_schema)
    bronze_df = replay_feeds(
        layers.bronze_job(lake, spec, source.inbox, TRIAL_LOAD_TIME), source
    )
    return bronze_df.select(*SALES.columns, *AUDIT_COLUMNS)


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate streaming sales, with no limit on how late a duplicate can arrive."""
    return _replay_loads(Extract(spark, data_dir), SALES, layers.silver_sales_job)


def stream_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly revenue and growth as sales arrive."""
    return _replay_loads(Extract(spark, data_dir), SALES, layers.monthly_metrics_job)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each customer from exports that may arrive out of order."""
    return _replay_loads(Extract(spark, data_dir), CUSTOMERS, layers.customers_job)


def stream_loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's current loyalty tier and the date each tier was reached."""
    return _replay_loads(Extract(spark, data_dir), SALES, layers.loyalty_job)


def stream_error_bursts(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = timedelta(minutes=5),
    min_errors: int = 3,
) -> DataFrame:
    """Detect error bursts per job in the stream of error events."""
    source = ReplaySource(
        Extract(spark, data_dir).table("error_events"), together="ts_utc"
    )
    job = alerts.error_bursts_job(Lake.scratch(spark), source.stream(), gap, min_errors)
    return replay_feeds(job, source)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each failed run, including any associated errors."""
    extract = Extract(spark, data_dir)
    run_source = ReplaySource(extract.table("run_log"), together="end_time")
    error_source = ReplaySource(extract.table("error_events"), together="ts_utc")
    job = alerts.failure_alerts_job(
        Lake.scratch(spark), run_source.stream(), error_source.stream()
    )
    return replay_feeds(job, run_source, error_source)
