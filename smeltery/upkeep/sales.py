"""Incrementally apply new sales loads to existing tables."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.entities import LOAD_TIME, SALES
from smeltery.functions.columns import quoted, required_fields
from smeltery.metrics.revenue import monthly_totals, with_growth
from smeltery.operators.joins import join_null_safe
from smeltery.operators.merge import merge_into
from smeltery.operators.versions import current_rows
from smeltery.plans.transformations import Cleaner
from smeltery.sources.keyed import KeyedTable, key_range_partition
from smeltery.sources.lake import Lake
from smeltery.sources.scratch import staged
from smeltery.sources.table import ProgressMarkers, Table

# Audit column in an incremental silver table: the number of the step that inserted the row.
STEP_COLUMN = "ctrl_step"
# Orders whose IDs differ only in this many trailing digits share a partition.
ORDER_RANGE_DIGITS = 5


def _get_unprocessed_loads(
    bronze_df: DataFrame, table: Table
) -> tuple[DataFrame, int, ProgressMarkers]:
    """Return a table's pending bronze rows, their count, and the progress marker to commit.

    The marker stores the processed row count per load date. Any date whose count has changed is
    reprocessed, so late-arriving loads are detected regardless of their timestamp.
    """
    processed_counts = json.loads(table.mark("rows_per_load_day", "{}"))
    load_date = F.left(LOAD_TIME, F.lit(len("yyyy-MM-dd")))
    current_counts = dict(bronze_df.groupBy(load_date).count().collect())
    changed_counts = {
        day: count
        for day, count in current_counts.items()
        if processed_counts.get(day) != count
    }
    # The direct comparison allows predicate pushdown, so the scan can skip older files.
    pending_df = bronze_df.where(
        (F.col(LOAD_TIME) >= min(changed_counts, default=""))
        & load_date.isin(list(changed_counts))
    )
    return (
        pending_df,
        sum(changed_counts.values()),
        {"rows_per_load_day": json.dumps(processed_counts | current_counts)},
    )


def partition_by_order_range(table: Table) -> KeyedTable:
    """Wrap a sales table as a keyed table, range-partitioned by order number."""
    return KeyedTable(
        table, [SALES.key], key_range_partition(SALES.key, ORDER_RANGE_DIGITS)
    )


def get_orders_table(lake: Lake) -> KeyedTable:
    return partition_by_order_range(lake.table("silver", "orders"))


def merge_orders(orders: KeyedTable, bronze_df: DataFrame, cleaner: Cleaner) -> int:
    """Upsert new loads into a table with one row per order, so corrections replace originals.

    The table stores each order's ``first_loaded`` time alongside its latest load time. The merge
    is idempotent, and a run with no new loads writes nothing. Returns the number of bronze rows
    processed.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return current_rows(df, orders.keys, first_loaded=F.min("first_loaded"))

    pending_df, row_count, marks = _get_unprocessed_loads(bronze_df, orders.table)
    if row_count or not orders.table.exists():
        updates_df = cleaner.usable(pending_df).withColumn(
            "first_loaded", F.col(LOAD_TIME)
        )
        merge_into(orders, updates_df, get_latest_records, marks)
    return row_count


def add_unseen_sales(
    target: KeyedTable, sales: DataFrame, marks: ProgressMarkers | None = None
) -> int:
    """Append the sales that are not already in the target, and return the number inserted.

    ``sales`` must already be deduplicated and is read twice. Only the target partitions that it
    maps to are scanned for duplicates.
    """
    base_version = target.create(sales.schema).table.version()
    join_keys = [field.name for field in required_fields(sales)]
    existing_df = target.read(target.partitions_of(sales)).select(
        *map(quoted, join_keys)
    )
    new_sales_df = join_null_safe(sales, existing_df, join_keys, "anti")
    return target.table.append(
        target.placed(new_sales_df), marks, based_on=base_version
    )


@dataclass(frozen=True)
class MonthlyRefresh:
    """Incrementally refreshes the monthly report from new loads.

    ``silver`` and ``totals`` track progress separately, so a failure between writes loses no data.
    """

    silver: KeyedTable
    totals: Table
    report: Table
    cleaner: Cleaner

    @classmethod
    def within(cls, lake: Lake, cleaner: Cleaner, prefix: str = "") -> MonthlyRefresh:
        return cls(
            partition_by_order_range(lake.table("silver", f"{prefix}counted_sales")),
            lake.table("gold", f"{prefix}monthly_totals"),
            lake.table("gold", f"{prefix}monthly_metrics"),
            cleaner,
        )

    def run(self, bronze_df: DataFrame) -> int:
        """Process the loads since the last run, and return the number of sales inserted."""
        pending_df, _, marks = _get_unprocessed_loads(bronze_df, self.silver.table)
        return self.add(pending_df, marks)

    def add(self, batch_df: DataFrame, marks: ProgressMarkers | None = None) -> int:
        """Process a batch of bronze rows, and return the number of sales inserted."""
        step = self.silver.table.mark("step", 0) + 1
        with staged(
            self.cleaner.valid(batch_df).withColumn(STEP_COLUMN, F.lit(step))
        ) as sales_df:
            inserted_count = add_unseen_sales(
                self.silver, sales_df, {**(marks or {}), "step": step}
            )

        base_version = self.totals.version()
        totals_df = monthly_totals(
            self.silver.read().where(
                F.col(STEP_COLUMN) > base_version.marks.get("step", 0)
            )
        )
        if base_version.number:
            sum_exprs = [
                F.sum(column).alias(column)
                for column in ("sale_count", "exact_revenue")
            ]
            totals_df = (
                totals_df.union(self.totals.read(base_version))
                .groupBy("year", "month")
                .agg(*sum_exprs)
            )
        self.totals.overwrite(totals_df, {"step": step}, based_on=base_version)
        self.report.overwrite(with_growth(self.totals.read()))
        return inserted_count
