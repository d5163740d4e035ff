"""Monitoring reports computed from the logs in a data lake or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.inputs import open_inputs
from smeltery.monitoring import errors, runs


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run with its status, duration and errors."""
    inputs = open_inputs(spark, data_dir)
    return runs.run_summary(inputs.table("run_log"), inputs.table("error_events"))


def job_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's daily run count, failure rate and run durations."""
    return runs.daily_health(open_inputs(spark, data_dir).table("run_log"))


def table_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag silver loads whose row pass rate is well below the recent baseline."""
    return runs.pass_rate_trend(open_inputs(spark, data_dir).run_log())


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of failed runs and its time to recovery."""
    return runs.failure_streaks(open_inputs(spark, data_dir).table("run_log"))


def cluster_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's peak number of concurrent runs and its busy time."""
    return runs.cluster_concurrency(open_inputs(spark, data_dir).table("run_log"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors that differ only in quoted names and numbers."""
    return errors.error_signatures(open_inputs(spark, data_dir).table("error_events"))
