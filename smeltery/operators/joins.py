"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.columns import all_of, quoted, struct_of
from smeltery.sources.scratch import materialize


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(estimated_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially large, skewed fact table to a derived dimension with one row per key.

    A dimension known to be small is broadcast to avoid shuffling the facts. Otherwise it is
    materialized first, then broadcast if its actual size allows.

    If it is still too large, adaptive query execution (AQE) splits skewed keys across tasks. AQE
    skips this when either side ends in an aggregation, or when a downstream step could reuse the
    join's partitioning. Materializing the dimension prevents the first case, and joining on a
    struct of the keys prevents the second.
    """
    if not fits_broadcast(dim_df):
        dim_df = materialize(dim_df)
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), list(keys), how)

    key_cols = list(map(quoted, keys))
    key_struct = F.expr(struct_of(keys))
    keyed_dim_df = (
        dim_df.dropna(subset=key_cols).withColumn("_key", key_struct).drop(*keys)
    )
    joined_df = fact_df.withColumn("_key", key_struct).join(keyed_dim_df, "_key", how)
    return joined_df.select(
        *key_cols, *map(quoted, joined_df.drop("_key", *keys).columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. Only the left side's key columns are returned."""
    right_aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        all_of(f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
