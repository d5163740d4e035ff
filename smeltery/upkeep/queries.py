"""Queries that run the table maintenance jobs on an extract in a scratch lake.

Queries that update an existing table first seed it from the extract's earlier loads.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.config.specs import TableSpec
from smeltery.entities import CUSTOMERS, ENTITIES, LOAD_TIME, SALES, STORES, Entity
from smeltery.functions import money
from smeltery.functions.columns import align_to_schema
from smeltery.inputs import Extract, open_inputs
from smeltery.metrics.revenue import filter_dated_sales
from smeltery.operators import versions
from smeltery.operators.cleaning import clean
from smeltery.plans.gold import publish_gold
from smeltery.plans.queries import (
    CONTROL_COLUMNS,
    ENVIRONMENT,
    TRIAL_LOAD_TIME,
    seed_bronze,
)
from smeltery.plans.silver import refine_silver, refine_table
from smeltery.plans.transformations import Cleaner, load_transformations
from smeltery.session import run_concurrently
from smeltery.sources.files import restore_csv_files
from smeltery.sources.lake import Lake
from smeltery.streaming.layers import silver_sales_job
from smeltery.streaming.replay import ReplaySource, replay_feeds
from smeltery.upkeep import erasure, exports, quarantine, rollback, sales

MERGE_START_TIME = "2024-07-01 00:00:00"
REFRESH_START_TIME = "2024-10-01 00:00:00"


def _upsert_orders(
    lake: Lake, bronze: DataFrame, cleaner: Cleaner, new_from: str
) -> DataFrame:
    orders_table = sales.get_orders_table(lake)
    sales.merge_orders(orders_table, bronze.where(F.col(LOAD_TIME) < new_from), cleaner)
    sales.merge_orders(orders_table, bronze, cleaner)
    return orders_table.read()


def sales_upsert(
    spark: SparkSession, data_dir: str, new_from: str = MERGE_START_TIME
) -> DataFrame:
    """Upsert loads at or after ``new_from`` into a table with one row per order, and return it."""
    bronze_df = Extract(spark, data_dir).bronze(SALES)
    cleaner = Cleaner.of(TableSpec.default(SALES))
    orders_df = _upsert_orders(Lake.scratch(spark), bronze_df, cleaner, new_from)
    return orders_df.withColumnRenamed(LOAD_TIME, "last_loaded")


def monthly_metrics_incremental(
    spark: SparkSession, data_dir: str, new_from: str = REFRESH_START_TIME
) -> DataFrame:
    """Refresh the monthly report with loads at or after ``new_from``, and compare to prior totals."""
    bronze_df = Extract(spark, data_dir).bronze(SALES)
    refresh = sales.MonthlyRefresh.within(
        Lake.scratch(spark), Cleaner.of(TableSpec.default(SALES))
    )
    refresh.run(bronze_df.where(F.col(LOAD_TIME) < new_from))
    totals_before_df = refresh.totals.read().toDF(
        "year", "month", "sales_before", "exact_before"
    )
    refresh.run(bronze_df)

    month_keys = ["year", "month"]
    report_df = refresh.report.read()
    return (
        report_df.join(refresh.totals.read(), month_keys)
        .join(totals_before_df, month_keys, "left")
        .select(
            *report_df.columns,
            money.round_to_cents(F.col("exact_before"))
            .cast("double")
            .alias("revenue_before"),
            (F.col("sale_count") - F.zeroifnull("sales_before")).alias("sales_added"),
        )
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and return quarantined sales whose keys have repairable typos."""
    lake = Lake.scratch(spark)
    spec = TableSpec.default(SALES)
    silver_table = spec.silver(lake)
    quarantine_table = spec.quarantine(lake)
    valid_df, rejected_df = clean(
        Extract(spark, data_dir).bronze(SALES), spec.key_formats
    )
    run_concurrently(
        spark,
        [
            lambda: silver_table.overwrite(valid_df),
            lambda: quarantine_table.overwrite(rejected_df),
        ],
    )
    return quarantine.replay(quarantine_table, silver_table, spec.key_formats)


def customers_full_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the customer table to the latest export, and return the action taken for each key."""
    bronze_df = Extract(spark, data_dir).bronze(CUSTOMERS)
    is_latest = exports.is_in_latest_load(bronze_df)
    key = CUSTOMERS.key
    key_formats = CUSTOMERS.key_formats
    table = Lake.scratch(spark).table("silver", "customers_snapshot")
    table.overwrite(
        exports.get_current_snapshot(bronze_df.where(~is_latest), key, key_formats)
    )
    return exports.sync_with_export(table, bronze_df.where(is_latest), key, key_formats)


def silver_overwrite_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver customers with the landed export, which adds a ``newsletter`` column."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    table = TableSpec.default(CUSTOMERS).silver(lake)
    existing_df = extract.silver(CUSTOMERS)
    table.overwrite(existing_df)
    restore_csv_files(extract.landed_lines(CUSTOMERS.file_name), lake.raw_folder)
    new_columns = {"newsletter": "boolean"}
    exports.replace_from_files(
        table, [lake.raw_folder], CUSTOMERS, TRIAL_LOAD_TIME, new_columns
    )
    return align_to_schema(
        table.read(), {**dict(existing_df.drop(LOAD_TIME).dtypes), **new_columns}
    )


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the inserts, updates and deletes between successive customer exports."""
    inputs = open_inputs(spark, data_dir)
    changes_df = versions.build_change_feed(
        inputs.usable(CUSTOMERS), inputs.bronze(CUSTOMERS), CUSTOMERS.key
    )
    return Lake.scratch(spark).publish("silver", "customer_changes", changes_df)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer's city and segment."""
    customers_df = open_inputs(spark, data_dir).usable(CUSTOMERS)
    history_df = versions.build_scd2_history(
        customers_df, CUSTOMERS.key, ["city", "segment"]
    )
    return Lake.scratch(spark).publish("silver", "customer_history", history_df)


def _write_entity_tables(lake: Lake, extract: Extract, *entities: Entity) -> None:
    """Write the bronze, silver and quarantine tables for each entity."""
    specs = [TableSpec.default(entity) for entity in entities]
    seed_bronze(lake, extract, specs)
    run_concurrently(
        lake.spark, [partial(refine_table, lake, Cleaner.of(spec)) for spec in specs]
    )


def customer_erasure(
    spark: SparkSession, data_dir: str, anonymous: str = erasure.ANONYMOUS_ACCOUNT
) -> DataFrame:
    """Apply erasure requests; return the remaining row count and revenue per table and customer."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark, catalog="spark_catalog")
    specs = list(map(TableSpec.default, ENTITIES))
    requests_df = extract.table("erasure_requests")
    _write_entity_tables(lake, extract, SALES, CUSTOMERS)
    publish_gold(lake, specs, ENVIRONMENT, only=erasure.CUSTOMER_METRICS)
    erasure.erase_customers(lake, specs, requests_df, ENVIRONMENT, anonymous=anonymous)

    tables = {
        f"gold_{name}": lake.table("gold", name) for name in erasure.CUSTOMER_METRICS
    }
    for spec in map(TableSpec.default, (SALES, CUSTOMERS)):
        layers = {
            "bronze": spec.bronze,
            "silver": spec.silver,
            "quarantine": spec.quarantine,
        }
        tables |= {
            f"{layer}_{spec.name}": get_table(lake)
            for layer, get_table in layers.items()
        }

    def aggregate_by_customer(table_name: str) -> DataFrame:
        df = tables[table_name].read()
        amount_columns = {"revenue", *CONTROL_COLUMNS.values()}.intersection(df.columns)
        return df.groupBy(F.lit(table_name).alias("table_name"), "customer_id").agg(
            F.count("*").alias("row_count"),
            money.total(amount_columns.pop() if amount_columns else F.lit(0)).alias(
                "revenue"
            ),
        )

    return reduce(DataFrame.union, map(aggregate_by_customer, tables))


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-01 00:00:00",
    end: str = "2024-06-01 00:00:00",
) -> DataFrame:
    """Roll back a period's sales loads; return affected sale counts and corrected metrics by month."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    specs = list(map(TableSpec.default, ENTITIES))
    report_table = lake.table("gold", "monthly_metrics")
    _write_entity_tables(lake, extract, SALES, CUSTOMERS, STORES)
    publish_gold(lake, specs, ENVIRONMENT)
    revenue_before_df = report_table.read().selectExpr(
        "year", "month", "monthly_revenue AS revenue_before"
    )
    rollback.roll_back_loads(lake, specs, SALES.name, start, end, ENVIRONMENT)

    is_rolled_back = rollback.loaded_between(start, end)
    grouped_sales = extract.usable(SALES).groupBy(*SALES.columns)
    flagged_df = grouped_sales.agg(
        F.every(is_rolled_back).alias("gone"), F.some(is_rolled_back).alias("hit")
    )
    month_keys = ["year", "month"]
    impact_df = (
        filter_dated_sales(flagged_df)
        .groupBy(month_keys)
        .agg(
            F.count_if("gone").alias("sales_removed"),
            F.count_if(F.col("hit") & ~F.col("gone")).alias("sales_kept"),
        )
    )
    return impact_df.join(revenue_before_df, month_keys).join(
        report_table.read(), month_keys, "left"
    )


def user_transformation_run(
    spark: SparkSession,
    data_dir: str,
    module: str = "smeltery.examples.paid_sales",
    name: str = "transform_paid_sales",
) -> DataFrame:
    """Run a custom sales transformation in four processing modes; return monthly totals for each."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    spec = replace(TableSpec.default(SALES), transformation=name)
    transformations = load_transformations(module)
    seed_bronze(lake, extract, [spec])
    refine_silver(lake, [spec], ENVIRONMENT, transformations=transformations)
    bronze_df = spec.bronze(lake).read()
    cleaner = Cleaner.of(spec, transformations)

    def run_refresh() -> DataFrame:
        refresh = sales.MonthlyRefresh.within(lake, cleaner)
        refresh.run(bronze_df.where(F.col(LOAD_TIME) < REFRESH_START_TIME))
        refresh.run(bronze_df)
        return refresh.silver.read()

    source = ReplaySource(bronze_df, together=LOAD_TIME)
    results_by_mode = {
        "batch": spec.silver(lake).read(),
        "stream": replay_feeds(
            silver_sales_job(lake, source.stream(), cleaner), source
        ),
    }
    run_upsert = partial(_upsert_orders, lake, bronze_df, cleaner, MERGE_START_TIME)
    results_by_mode["refresh"], results_by_mode["upsert"] = run_concurrently(
        spark, [run_refresh, run_upsert]
    )

    def aggregate_by_month(mode: str) -> DataFrame:
        month_keys = F.year("order_date").alias("year"), F.month("order_date").alias(
            "month"
        )
        sum_exprs = [
            money.total(column).alias(column) for column in ("revenue", "gross_amount")
        ]
        grouped_sales = results_by_mode[mode].groupBy(
            F.lit(mode).alias("route"), *month_keys
        )
        return grouped_sales.agg(F.count("*").alias("sale_count"), *sum_exprs)

    return reduce(DataFrame.union, map(aggregate_by_month, results_by_mode))
