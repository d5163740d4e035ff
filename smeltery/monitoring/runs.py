"""Job and cluster health metrics. Runs may be heavily skewed towards one job or cluster."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.instants import HOUR, seconds_between, time_bucket, utc_day
from smeltery.functions.log_text import json_integer
from smeltery.monitoring.errors import deduplicate_errors
from smeltery.operators.ordered import (
    with_preceding_sums,
    running_total,
    histogram_quantile,
    log_bucket,
)
from smeltery.plans.runlog import FAILED, FAILURE_STATUSES, SUCCESS

JOB_KEYS = ["pipeline_name", "environment"]
RUN_KEYS = ["run_id", *JOB_KEYS]


def aggregate_runs(events: DataFrame) -> DataFrame:
    """Aggregate step-level events into one row per run."""
    return events.groupBy(*RUN_KEYS).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.bool_or(F.col("status").isin(*FAILURE_STATUSES)).alias("failed"),
        F.coalesce(F.max("cluster_id"), F.lit("unknown")).alias("cluster_id"),
        F.count_if(F.col("status") == SUCCESS).alias("steps_done"),
    )


def run_summary(events: DataFrame, errors: DataFrame) -> DataFrame:
    """Summarise each run's status, duration and errors.

    Runs that appear only in ``errors`` get the status ``UNLOGGED``.
    """
    run_errors = deduplicate_errors(errors, *RUN_KEYS, "ts_utc", "stage").groupBy(
        *RUN_KEYS
    )
    run_errors = run_errors.agg(
        F.count("*").alias("error_count"),
        F.max(F.struct("ts_utc", "stage"))["stage"].alias("last_error_stage"),
    )
    status = (
        F.when(F.col("failed"), FAILED)
        .when(~F.col("failed"), SUCCESS)
        .otherwise("UNLOGGED")
    )
    runs = aggregate_runs(events.distinct()).join(run_errors, RUN_KEYS, "full")
    return runs.select(
        *RUN_KEYS,
        status.alias("status"),
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").alias("duration_seconds"),
        F.zeroifnull("steps_done").alias("steps_done"),
        F.zeroifnull("error_count").alias("error_count"),
        "last_error_stage",
    )


def daily_health(events: DataFrame) -> DataFrame:
    """Compute run counts, failures and durations per job and UTC day.

    The exact median and maximum durations cover successful runs only.
    """
    daily_keys = [*JOB_KEYS, "run_date"]
    timing_cols = {
        "run_date": utc_day("start_time"),
        "seconds": F.when(~F.col("failed"), seconds_between("start_time", "end_time")),
    }
    by_duration = (
        aggregate_runs(events).withColumns(timing_cols).groupBy(*daily_keys, "seconds")
    )
    histogram = by_duration.agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failures"),
        F.count("seconds").alias("timed"),
    )
    cumulative = running_total(
        histogram, daily_keys, ["seconds"], "timed", log_bucket("seconds")
    )
    return cumulative.groupBy(*daily_keys).agg(
        F.sum("runs").alias("run_count"),
        F.sum("failures").alias("failed_runs"),
        (F.sum("failures") / F.sum("runs")).alias("failure_rate"),
        histogram_quantile("seconds", Fraction(1, 2)).alias("median_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def pass_rate_trend(
    run_log: DataFrame, lookback_loads: int = 5, min_ratio: float = 0.8
) -> DataFrame:
    """Compare each silver load's row pass rate with a baseline from the table's recent loads."""
    count_cols = ["records_before", "records_after"]
    rows_in, rows_out = map(F.col, count_cols)
    steps = run_log.where(F.col("status") == SUCCESS).withColumns(
        {name: json_integer(F.col("info_json"), name) for name in count_cols}
    )
    # Apply this inside the aggregates, since a filter would make Spark parse the JSON again.
    is_valid = F.col("table_name").isNotNull() & (rows_in >= 0) & (rows_out >= 0)
    table_keys = [*JOB_KEYS, "table_name"]
    loads = steps.groupBy(*table_keys, "run_id").agg(
        F.min(F.when(is_valid, F.col("start_time"))).alias("start_time"),
        *[F.max(F.when(is_valid, F.col(name))).alias(name) for name in count_cols],
    )
    decimal_cols = {
        f"wide_{name}": F.col(name).cast("decimal(20,0)") for name in count_cols
    }
    with_baseline = with_preceding_sums(
        loads.where(rows_in.isNotNull()).withColumns(decimal_cols),
        group=table_keys,
        order=["start_time", "run_id"],
        sums=dict(zip(("recent_before", "recent_after"), decimal_cols)),
        depth=lookback_loads,
        slice_by=time_bucket("start_time", HOUR),
    )
    pass_rate = F.try_divide(rows_out, rows_in)
    baseline_rate = F.try_divide(
        F.col("recent_after").cast("double"), F.col("recent_before")
    )
    return with_baseline.select(
        *loads.columns,
        pass_rate.alias("kept_share"),
        baseline_rate.alias("usual_share"),
        F.coalesce(pass_rate < baseline_rate * min_ratio, F.lit(False)).alias(
            "is_drop"
        ),
    )


def failure_streaks(events: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failed runs and when it recovered.

    Runs are grouped by their number of preceding successes, which is the same for a failure streak
    and the successful run that ends it.
    """
    failed = F.col("failed")
    runs = aggregate_runs(events).select(
        *RUN_KEYS, "start_time", failed, (~failed).cast("int").alias("good")
    )
    hour_bucket = time_bucket("start_time", HOUR)
    cumulative = running_total(
        runs, JOB_KEYS, ["start_time", "run_id"], "good", hour_bucket
    )
    first_failure = F.min(F.when(failed, F.struct("start_time", "run_id")))
    streaks = cumulative.groupBy(
        *JOB_KEYS, (F.col("running") - F.col("good")).alias("streak")
    ).agg(
        first_failure["run_id"].alias("first_run_id"),
        first_failure["start_time"].alias("failed_from"),
        F.count_if(failed).alias("failed_runs"),
        F.max(F.when(~failed, F.col("start_time"))).alias("recovered_at"),
    )
    return (
        streaks.where(F.col("failed_runs") > 0)
        .withColumn("recovery_seconds", seconds_between("failed_from", "recovered_at"))
        .drop("streak")
    )


def cluster_concurrency(events: DataFrame) -> DataFrame:
    """Compute each cluster's peak concurrency, when it was first reached, and total busy time.

    Uses a sweep line: starts count +1 and ends -1, so the running total is the number of active
    runs. Busy time is the sum of the timestamps at which that total falls to zero, minus the sum
    of those at which it rises from zero.
    """
    runs = aggregate_runs(events).where(F.col("end_time") > F.col("start_time"))
    endpoints = F.stack(F.lit(2), "start_time", F.lit(1), "end_time", F.lit(-1)).alias(
        "at", "step"
    )
    by_timestamp = runs.select("cluster_id", endpoints).groupBy("cluster_id", "at")
    changes = by_timestamp.agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts")
    )
    sweep = running_total(
        changes, ["cluster_id"], ["at"], "change", time_bucket("at", HOUR)
    )

    active_runs = F.col("running")
    idle_change = (active_runs - F.col("change") > 0).cast("int") - (
        active_runs > 0
    ).cast("int")
    busy_micros = F.sum((F.unix_micros("at") * idle_change).cast("decimal(20,0)"))
    peak = F.min(F.struct((-active_runs).alias("rank"), "at"))
    return sweep.groupBy("cluster_id").agg(
        F.sum("starts").alias("run_count"),
        F.max(active_runs).alias("peak_runs"),
        peak["at"].alias("peak_at"),
        (busy_micros.cast("double") / 1e6).alias("busy_seconds"),
    )
