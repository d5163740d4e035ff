"""Operators for versioned records: latest rows, change feeds, SCD Type 2 history, as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.entities import LOAD_TIME
from smeltery.functions.columns import (
    data_fields,
    concat_matching_names,
    quoted,
    struct_of,
)
from smeltery.operators.joins import join_dimension


def current_rows(rows: DataFrame, keys: Sequence[str], **also: Column) -> DataFrame:
    """Return the latest row per key by load time, with the extra aggregates in ``also``.

    Ties within a load are broken by the greatest values in column order, with nulls lowest. Using
    ``max`` lets each task reduce a hot key to one row before the shuffle, and gives the same result
    however the loads are batched or repeated.
    """
    data_cols = [field.name for field in data_fields(rows) if field.name not in also]
    value_cols = [name for name in [LOAD_TIME, *data_cols] if name not in keys]
    latest_aggs = [
        F.expr(f"max({struct_of(value_cols)}).{name} AS {name}")
        for name in map(quoted, value_cols)
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in also.items()]
    latest_df = rows.groupBy(*map(quoted, keys)).agg(*latest_aggs, *extra_aggs)
    return latest_df.selectExpr(*map(quoted, [*data_cols, *also, LOAD_TIME]))


def build_change_feed(rows: DataFrame, loads_df: DataFrame, key: str) -> DataFrame:
    """Derive the inserts, updates and deletes between consecutive full snapshots.

    ``loads_df`` must list the load time of every snapshot, since one with no valid rows deletes
    everything. Window partitions hold at most one row per load.
    """
    data_cols = [field.name for field in data_fields(rows)]
    load_window = Window.orderBy(LOAD_TIME)
    load_times_df = loads_df.select(LOAD_TIME).distinct()
    load_times_df = load_times_df.withColumn(
        "next_load", F.lead(LOAD_TIME).over(load_window)
    )
    snapshots_df = join_dimension(
        current_rows(rows, [key, LOAD_TIME]), load_times_df, [LOAD_TIME]
    )

    key_window = load_window.partitionBy(key)
    row_struct = F.expr(struct_of(data_cols))
    snapshots_df = snapshots_df.select(
        LOAD_TIME,
        "next_load",
        row_struct.alias("row"),
        F.when(
            F.lag("next_load").over(key_window) == F.col(LOAD_TIME),
            F.lag(row_struct).over(key_window),
        ).alias("before"),
        F.lead(LOAD_TIME)
        .over(key_window)
        .eqNullSafe(F.col("next_load"))
        .alias("stays"),
    )

    current, previous = F.col("row"), F.col("before")
    change_conditions = {
        name: f"NOT row.{quoted(name)} <=> before.{quoted(name)}" for name in data_cols
    }
    changed_cols = F.when(previous.isNull(), "").otherwise(
        F.expr(concat_matching_names(change_conditions))
    )
    upsert_action = F.when(previous.isNull(), "insert").when(
        current != previous, "update"
    )
    delete_action = F.when(~F.col("stays"), "delete")
    events = F.stack(
        F.lit(2),
        LOAD_TIME,
        upsert_action,
        changed_cols,
        "next_load",
        delete_action,
        F.lit(""),
    )
    return (
        snapshots_df.select(
            "row", events.alias(LOAD_TIME, "change_type", "changed_columns")
        )
        .where(F.col("change_type").isNotNull())
        .select(LOAD_TIME, "row.*", "change_type", "changed_columns")
    )


def build_scd2_history(
    rows: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with a numbered version and validity range per tracked change.

    A key missing from a load does not close its version. Window partitions hold at most one row
    per load.
    """
    key_window = Window.partitionBy(key).orderBy(LOAD_TIME)
    tracked_struct = F.expr(struct_of(tracked_cols))
    versions_df = (
        current_rows(rows, [key, LOAD_TIME])
        .withColumn(
            "opens", ~tracked_struct.eqNullSafe(F.lag(tracked_struct).over(key_window))
        )
        .where("opens")
    )
    valid_to = F.lead(LOAD_TIME).over(key_window)
    return versions_df.select(
        key,
        F.row_number().over(key_window).alias("version"),
        *map(quoted, tracked_cols),
        F.col(LOAD_TIME).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def join_as_of(
    daily_df: DataFrame,
    loads_df: DataFrame,
    key: str,
    date_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from each key's latest load on or before the row's date.

    ``daily_df`` must have one row per key and date. The inputs are unioned and values are
    forward-filled per key. Window partitions hold at most two rows per date, and no date is
    compared against multiple loads.
    """
    latest_agg = F.expr(f"max({struct_of([LOAD_TIME, *columns])}) AS _loaded")
    changes_df = loads_df.groupBy(
        key, F.col(LOAD_TIME).cast("date").alias(date_col)
    ).agg(latest_agg)
    is_daily_row = F.col("_loaded").isNull()
    key_window = Window.partitionBy(key).orderBy(date_col, is_daily_row)
    events_df = daily_df.unionByName(changes_df, allowMissingColumns=True)
    filled_df = events_df.withColumn(
        "_known", F.last("_loaded", ignorenulls=True).over(key_window)
    )
    value_cols = [f"_known.{quoted(name)}" for name in columns]
    return filled_df.where(is_daily_row).select(
        *map(quoted, daily_df.columns), *value_cols
    )
