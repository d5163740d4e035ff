"""DataFrame helpers for joining results to input rows while preserving the caller's columns."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def left_join_lookup(df: DataFrame, key: Column | str, lookup: DataFrame) -> DataFrame:
    """Left join ``lookup`` to ``df`` on ``key``. The lookup's first column is its unique join key.

    Pass a lookup that is read from storage, so Spark knows its size and only broadcasts it within
    the broadcast threshold. For larger lookups, adaptive execution splits skewed keys across tasks.
    """
    lookup_key, *value_columns = lookup.columns
    join_key = unique_column_name(df, "_key")
    keyed = df.withColumn(join_key, F.col(key) if isinstance(key, str) else key).drop(
        *value_columns
    )
    return keyed.join(
        lookup.withColumnRenamed(lookup_key, join_key), join_key, "left"
    ).drop(join_key)


def filter_preserving_columns(
    df: DataFrame, filter_fn: Callable[[DataFrame], DataFrame], reads: Collection[str]
) -> DataFrame:
    """Apply ``filter_fn`` and return the resulting rows with exactly the original columns.

    Columns not listed in ``reads`` are temporarily renamed so the filter cannot overwrite them.
    """
    aliases = [
        name if name in reads else f"_other_{index}"
        for index, name in enumerate(df.columns)
    ]
    return filter_fn(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``id`` and ``text`` for rows with a non-null ``doc_id``. Null text becomes empty."""
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("id"), text_or_empty().alias("text")
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
