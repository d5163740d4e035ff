"""Build small DataFrames from driver-side data, such as log entries."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from ``records``.

    Unlike calling ``createDataFrame`` on a list, this needs no Python worker. Keys not in the
    schema are ignored, and missing keys become null.
    """
    records_json = json.dumps(records, default=_to_string)
    parsed = F.from_json(
        F.lit(records_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame without starting a Python worker."""
    return spark.read.schema(schema).parquet()


def _to_string(value: object) -> str:
    return value.isoformat() if isinstance(value, datetime) else str(value)
