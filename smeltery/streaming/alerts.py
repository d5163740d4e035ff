"""Streaming log alerts: detect error bursts and correlate failures with their errors."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.instants import to_micros, time_bucket
from smeltery.monitoring.runs import JOB_KEYS, RUN_KEYS
from smeltery.plans.runlog import FAILURE_STATUSES
from smeltery.sources.keyed import PARTITION_COLUMN, KeyedTable
from smeltery.sources.lake import Lake
from smeltery.sources.table import ProgressMarkers
from smeltery.streaming.job import MicroBatch, StreamJob, deduplicate_stream

# Time range covered by each partition of the alert tables.
PARTITION_SPAN = timedelta(days=7)

_BURST_SCHEMA = """pipeline_name string, environment string, burst_start timestamp,
    burst_end timestamp, error_count bigint"""
_ALERT_SCHEMA = """run_id string, pipeline_name string, environment string, failed_at timestamp,
    error_at timestamp, stage string, error_type string"""


def merge_error_intervals(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each job's error intervals that overlap or are at most ``gap`` apart."""
    job_window = Window.partitionBy(*JOB_KEYS).orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.unix_micros("burst_start") - F.unix_micros(
        max_previous_end
    ) > to_micros(gap)
    sessionized_df = intervals_df.withColumn("opens", exceeds_gap).withColumn(
        "episode", F.count_if("opens").over(job_window)
    )
    sessions_df = sessionized_df.groupBy(*JOB_KEYS, "episode").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("error_count").alias("error_count"),
    )
    return sessions_df.drop("episode")


def error_bursts_job(
    lake: Lake,
    errors_df: DataFrame,
    gap: timedelta = timedelta(minutes=5),
    min_errors: int = 3,
) -> StreamJob:
    """Track error bursts per job: ``min_errors`` or more errors, each within ``gap`` of the last.

    A second table stores all error sessions (episodes), including those below the threshold,
    because a late error may merge them. Both tables are partitioned by the week a session ends, and
    each batch recomputes only the affected weeks. Errors in the same ``gap``-sized time bucket
    always share a session and are pre-aggregated, so a job's window partition has at most two rows
    per bucket in those weeks.
    """
    sessions, bursts = (
        KeyedTable(
            lake.table("log", name), JOB_KEYS, time_bucket("burst_end", PARTITION_SPAN)
        )
        for name in ("live_error_episodes", "live_error_bursts")
    )
    sessions.create(_BURST_SCHEMA)
    bursts.create(_BURST_SCHEMA)

    def update_sessions(batch_df: DataFrame, markers: ProgressMarkers) -> None:
        base = sessions.table.version()
        grouped = batch_df.groupBy(*JOB_KEYS, time_bucket("ts_utc", gap))
        intervals_df = grouped.agg(
            F.min("ts_utc").alias("burst_start"),
            F.max("ts_utc").alias("burst_end"),
            F.count("*").alias("error_count"),
        ).select(sessions.read().columns)
        batch_weeks = {
            week
            for (week,) in intervals_df.select(_explode_weeks(gap)).distinct().collect()
        }
        # A session that starts in one of these weeks may end in a later one.
        later_df = sessions.table.read(base).where(
            F.col(PARTITION_COLUMN) > min(batch_weeks, default=None)
        )
        overlap_df = later_df.select(
            PARTITION_COLUMN, _explode_weeks(timedelta(0))
        ).where(F.col("week").isin(batch_weeks))
        weeks = sorted(
            batch_weeks
            | {
                week
                for (week,) in overlap_df.select(PARTITION_COLUMN).distinct().collect()
            }
        )
        merged_df = sessions.placed(
            merge_error_intervals(intervals_df.union(sessions.read(weeks)), gap)
        )
        sessions.table.replace_partitions(
            merged_df, weeks, {**markers, "weeks": str(weeks)}, base
        )

    def process_batch(batch: MicroBatch) -> None:
        batch.once(sessions.table, partial(update_sessions, batch.rows))
        weeks = json.loads(sessions.table.mark("weeks"))
        bursts_df = bursts.placed(
            sessions.read(weeks).where(F.col("error_count") >= min_errors)
        )
        bursts.table.replace_partitions(bursts_df, weeks, None, bursts.table.version())

    return StreamJob(
        deduplicate_stream(errors_df.select(*RUN_KEYS, "stage", "ts_utc")),
        process_batch,
        bursts.read,
    )


def _explode_weeks(margin: timedelta) -> Column:
    """Explode an error interval, padded by ``margin``, into one row per ``week`` it overlaps."""
    start = F.col("burst_start") - F.lit(margin)
    end = F.col("burst_end") + F.lit(margin)
    weeks = F.sequence(
        time_bucket(start, PARTITION_SPAN), time_bucket(end, PARTITION_SPAN)
    )
    return F.explode(weeks).alias("week")


def _explode_time_slots(timestamp: Column | str, lookback: timedelta) -> Column:
    """Explode a timestamp into each bucket (``slot``) where a failure's lookback could include it."""
    bucket = time_bucket(timestamp, lookback)
    return F.explode(F.array(bucket, bucket + 1)).alias("slot")


def join_failures_to_errors(
    failures_df: DataFrame, errors_df: DataFrame, lookback: timedelta
) -> DataFrame:
    """Left join each failure to errors from the same run within the preceding ``lookback``.

    The join key includes a time bucket, so only events that are close in time are compared, even
    for runs with many events.
    """
    bucketed_errors_df = errors_df.select(
        "*", _explode_time_slots("error_at", lookback)
    ).alias("cause")
    elapsed_micros = F.unix_micros("failed_at") - F.unix_micros("error_at")
    join_conditions = [
        F.col("failure.run_id") == F.col("cause.run_id"),
        time_bucket("failed_at", lookback) == F.col("slot"),
        elapsed_micros.between(0, to_micros(lookback)),
    ]
    joined_df = failures_df.alias("failure").join(
        bucketed_errors_df, join_conditions, "left"
    )
    return joined_df.select("failure.*", "error_at", "stage", "error_type")


def failure_alerts_job(
    lake: Lake,
    run_events_df: DataFrame,
    errors_df: DataFrame,
    lookback: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Alert on each failure immediately, and update the alert when matching errors arrive.

    A stream-stream outer join would require a watermark and delay unmatched failures. Instead, both
    streams are appended to an event history table, and each batch recomputes the alerts for the
    affected runs and time buckets.
    """
    history = lake.table("log", "live_alert_evidence")
    table = lake.table("log", "live_failure_alerts")
    week = time_bucket("failed_at", PARTITION_SPAN)
    alerts = KeyedTable(table, [*RUN_KEYS, "failed_at"], week).create(_ALERT_SCHEMA)
    failure_events_df = run_events_df.where(
        F.col("status").isin(*FAILURE_STATUSES)
    ).select(
        *RUN_KEYS,
        F.coalesce("end_time", "start_time").alias("at"),
        F.lit(True).alias("is_failure"),
    )
    error_events_df = errors_df.selectExpr(
        "run_id", "ts_utc AS at", "stage", "error_type", "false is_failure"
    )
    # Store epoch microseconds, because Parquet has no statistics for Spark's default timestamp type.
    events_df = failure_events_df.unionByName(error_events_df, True).withColumn(
        "at", F.unix_micros("at")
    )

    def process_batch(batch: MicroBatch) -> None:
        min_micros, max_micros = batch.rows.agg(F.min("at"), F.max("at")).first()
        if min_micros is None:
            return
        batch.once(history, partial(history.append, batch.rows))
        event_micros = F.col("at")
        lookback_micros = to_micros(lookback)
        in_range_df = history.read().where(
            event_micros.between(
                min_micros - lookback_micros, max_micros + lookback_micros
            )
        )
        event_time = F.timestamp_micros(event_micros)
        affected_keys_df = batch.rows.select(
            "run_id", _explode_time_slots(event_time, lookback)
        ).distinct()
        failures_df = (
            in_range_df.where(F.col("is_failure") & (event_micros >= min_micros))
            .withColumn("slot", time_bucket(event_time, lookback))
            .join(affected_keys_df, ["run_id", "slot"], "semi")
        )
        candidate_errors_df = in_range_df.where(~F.col("is_failure"))
        alerts_df = join_failures_to_errors(
            failures_df.select(*RUN_KEYS, event_time.alias("failed_at")),
            candidate_errors_df.select(
                "run_id", event_time.alias("error_at"), "stage", "error_type"
            ),
            lookback,
        )
        batch.once(table, partial(alerts.upsert, alerts_df))

    return StreamJob(deduplicate_stream(events_df), process_batch, alerts.read)
