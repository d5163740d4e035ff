"""Streaming jobs that incrementally update the bronze, silver and gold tables.

Each bronze micro-batch is cleaned with the table's configured transformation and merged into the
affected partitions, so the tables are the jobs' only state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.config.specs import TableSpec
from smeltery.entities import CUSTOMERS, LOAD_TIME, SALES
from smeltery.metrics.customers import DEFAULT_TIER_THRESHOLDS, TierThresholds
from smeltery.metrics.revenue import MONTHLY_METRICS_SCHEMA
from smeltery.operators.cleaning import split_by_validity
from smeltery.operators.merge import merge_into
from smeltery.operators.versions import current_rows
from smeltery.plans.bronze import FILES_PER_BATCH, BronzeLoader
from smeltery.plans.transformations import Cleaner
from smeltery.session import run_concurrently
from smeltery.sources.files import watch_files
from smeltery.sources.keyed import KeyedTable, key_range_partition
from smeltery.sources.lake import Lake
from smeltery.sources.local import create_empty_df
from smeltery.sources.scratch import staged
from smeltery.streaming.job import MicroBatch, StreamJob
from smeltery.upkeep.sales import (
    MonthlyRefresh,
    add_unseen_sales,
    partition_by_order_range,
)

# Number of trailing customer ID digits ignored when assigning a range partition.
CUSTOMER_RANGE_DIGITS = 4

_LOYALTY_STATUS_SCHEMA = """customer_id string, order_count bigint, tier string, silver_since date,
    gold_since date, earliest_orders array<struct<order_date: date, order_id: string>>"""


def _customer_keyed_table(lake: Lake, schema: str, name: str) -> KeyedTable:
    partition_expr = key_range_partition(CUSTOMERS.key, CUSTOMER_RANGE_DIGITS)
    return KeyedTable(lake.table(schema, name), [CUSTOMERS.key], partition_expr)


def bronze_job(
    lake: Lake, spec: TableSpec, folder: str, load_time: str | None = None
) -> StreamJob:
    """Ingest a table's CSV files into bronze as they arrive in a folder.

    The stream only discovers files. The batch loader reads them and records them in its ledger,
    so batch and streaming loads can alternate without ingesting a file twice. ``load_time``
    defaults to the time of each batch.
    """
    loader = BronzeLoader(lake, spec)
    new_files_df = watch_files(lake.spark, folder, FILES_PER_BATCH)
    return StreamJob(
        new_files_df,
        lambda batch: loader.load(batch.rows, load_time),
        loader.table.read,
    )


def silver_sales_job(lake: Lake, bronze: DataFrame, cleaner: Cleaner) -> StreamJob:
    """Append complete, deduplicated sales to silver, quarantining those with malformed keys."""
    empty_dfs = split_by_validity(
        cleaner.checked(create_empty_df(lake.spark, bronze.schema)).drop(LOAD_TIME)
    )
    targets = [
        partition_by_order_range(lake.table(schema, "live_sales")).create(
            empty_df.schema
        )
        for schema, empty_df in zip(("silver", "quarantine"), empty_dfs)
    ]

    def process_batch(batch: MicroBatch) -> None:
        with staged(cleaner.checked(batch.rows).drop(LOAD_TIME)) as checked_df:
            writes = zip(targets, split_by_validity(checked_df))
            run_concurrently(
                lake.spark, [partial(add_unseen_sales, *args) for args in writes]
            )

    return StreamJob(bronze, process_batch, targets[0].read)


def customers_job(lake: Lake, bronze: DataFrame, cleaner: Cleaner) -> StreamJob:
    """Maintain the latest valid record for each customer."""
    target = _customer_keyed_table(lake, "silver", "live_customers")
    get_latest_records = partial(current_rows, keys=target.keys)
    target.create(
        get_latest_records(
            cleaner.usable(create_empty_df(lake.spark, bronze.schema))
        ).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        merge_into(target, cleaner.usable(batch.rows), get_latest_records)

    return StreamJob(bronze, process_batch, target.read)


def monthly_metrics_job(lake: Lake, bronze: DataFrame, cleaner: Cleaner) -> StreamJob:
    """Add new sales to the monthly totals and recompute the report, including earlier months."""
    refresh = MonthlyRefresh.within(lake, cleaner, prefix="live_")
    report = refresh.report.create(MONTHLY_METRICS_SCHEMA)
    return StreamJob(bronze, lambda batch: refresh.add(batch.rows), report.read)


def loyalty_job(
    lake: Lake,
    bronze: DataFrame,
    cleaner: Cleaner,
    tiers: TierThresholds = DEFAULT_TIER_THRESHOLDS,
) -> StreamJob:
    """Maintain each customer's order count, tier, and the dates they reached Silver and Gold.

    A second table tracks each order's earliest date and first batch. A customer's row stores only
    their earliest orders, up to the Gold threshold, so its size is bounded regardless of volume.
    """
    order_keys = [CUSTOMERS.key, SALES.key]
    orders = partition_by_order_range(lake.table("silver", "live_order_dates"))
    target = _customer_keyed_table(lake, "gold", "live_loyalty_tiers").create(
        _LOYALTY_STATUS_SCHEMA
    )

    def deduplicate_orders(df: DataFrame) -> DataFrame:
        min_exprs = [F.min(name).alias(name) for name in ("order_date", "first_batch")]
        return df.groupBy(order_keys).agg(*min_exprs)

    def process_batch(batch: MicroBatch) -> None:
        sales_df = cleaner.usable(batch.rows).withColumn(
            "first_batch", F.lit(batch.number)
        )
        with staged(deduplicate_orders(sales_df)) as batch_orders_df:
            merge_into(orders, batch_orders_df, deduplicate_orders)
            new_orders_df = orders.read().where(F.col("first_batch") == batch.number)
            customer_ids_df = batch_orders_df.select(CUSTOMERS.key).distinct()
            existing_df = target.read(target.partitions_of(batch_orders_df)).join(
                customer_ids_df, CUSTOMERS.key, "semi"
            )
            counts_df = existing_df.select(CUSTOMERS.key, "order_count")
            counts_df = counts_df.union(new_orders_df.select(CUSTOMERS.key, F.lit(1)))
            dates_df = batch_orders_df.select(
                CUSTOMERS.key, "order_date", SALES.key
            ).dropna()
            dates_df = dates_df.union(
                existing_df.select(CUSTOMERS.key, F.inline("earliest_orders"))
            )
            batch.once(
                target.table,
                partial(
                    target.upsert, _compute_loyalty_status(counts_df, dates_df, tiers)
                ),
            )

    return StreamJob(
        bronze, process_batch, lambda: target.read().drop("earliest_orders")
    )


def _compute_loyalty_status(
    counts_df: DataFrame, dates_df: DataFrame, tiers: TierThresholds
) -> DataFrame:
    """Compute each customer's loyalty status from partial order counts and observed order dates."""
    orders_df = dates_df.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("order_date")
    )
    # Spark pushes this window limit down to each task before the shuffle.
    order_rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    )
    first_orders_df = orders_df.withColumn("place", order_rank).where(
        F.col("place") <= tiers.gold
    )
    earliest_orders = F.sort_array(F.collect_list(F.struct("order_date", "order_id")))
    tier_dates_df = first_orders_df.groupBy("customer_id").agg(
        F.get(earliest_orders, tiers.silver - 1)["order_date"].alias("silver_since"),
        F.get(earliest_orders, tiers.gold - 1)["order_date"].alias("gold_since"),
        earliest_orders.alias("earliest_orders"),
    )
    totals_df = counts_df.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count")
    )
    tiered_df = totals_df.withColumn("tier", tiers.of(F.col("order_count")))
    return tiered_df.join(tier_dates_df, "customer_id", "left")
