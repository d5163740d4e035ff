"""Deduplication and aggregation of error events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.log_text import signature


def error_id(errors: DataFrame) -> Column:
    """Return a SHA-256 hash of the whole row, shared only by exact duplicates."""
    json_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timeZone": "UTC",
    }
    return F.sha2(F.to_json(F.struct(*errors.columns), json_options), 256).alias(
        "error_id"
    )


def deduplicate_errors(errors: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per error, using a row hash to avoid shuffling long tracebacks."""
    return errors.select(error_id(errors), *columns).distinct()


def error_type() -> Column:
    return F.coalesce(F.nullif("error_type", F.lit("")), F.lit("unknown")).alias(
        "error_type"
    )


def error_signatures(errors: DataFrame) -> DataFrame:
    """Aggregate errors by type and message, with quoted names and numbers masked."""
    masked = signature(F.col("error_message")).alias("signature")
    deduplicated = deduplicate_errors(
        errors, error_type(), masked, "run_id", "pipeline_name", "ts_utc"
    )
    return deduplicated.groupBy("error_type", "signature").agg(
        F.count("*").alias("error_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.count_distinct("pipeline_name").alias("job_count"),
        F.min("ts_utc").alias("first_seen"),
        F.max("ts_utc").alias("last_seen"),
    )
