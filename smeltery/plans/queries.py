"""Dry runs of the layer jobs: each runs on an extract in a scratch lake and returns its output.

Use these to preview the effect of a job or a configuration change without modifying a real lake.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from smeltery.config import documents
from smeltery.config.specs import TableSpec, load_specs
from smeltery.entities import (
    AUDIT_COLUMNS,
    CALENDAR,
    CUSTOMERS,
    DEFAULT_SOURCE,
    ENTITIES,
    PRODUCTS,
    SALES,
    STORES,
    Entity,
)
from smeltery.errors import JobRefused
from smeltery.functions import money
from smeltery.functions.columns import data_fields, quoted, align_to_schema
from smeltery.functions.log_text import json_integer
from smeltery.inputs import Extract, open_inputs
from smeltery.metrics import customers, revenue, stores
from smeltery.operators.cleaning import clean
from smeltery.plans import runlog
from smeltery.plans.all_layers import run_all_layers
from smeltery.plans.bronze import BronzeLoader, load_bronze
from smeltery.plans.environment import (
    get_config_table,
    load_table_specs,
    prepare_environment,
)
from smeltery.plans.gold import publish_gold
from smeltery.plans.silver import refine_silver
from smeltery.session import run_concurrently
from smeltery.sources.files import list_files, restore_csv_files, restore_documents
from smeltery.sources.lake import Lake
from smeltery.sources.local import create_local_df
from smeltery.streaming.replay import NUM_REPLAY_BATCHES, CsvReplaySource

ENVIRONMENT = "dev"
# A fixed load time keeps dry runs reproducible.
TRIAL_LOAD_TIME = "2025-02-10 02:00:00"

# The control total column used to reconcile each gold table with its sources.
CONTROL_COLUMNS = {
    "monthly_metrics": "monthly_revenue",
    "lapsed_customers": "base_revenue",
    "store_metrics": "total_revenue",
    "loyalty_metrics": "total_spend",
}


def seed_bronze(lake: Lake, extract: Extract, specs: Iterable[TableSpec]) -> None:
    """Seed each missing bronze table from the extract table with the same name."""
    available_tables = {entity.bronze_name for entity in ENTITIES}
    for spec in specs:
        if (
            spec.has_bronze
            and spec.bronze_table in available_tables
            and not spec.bronze(lake).exists()
        ):
            extract.share(spec.bronze_table, spec.bronze(lake))


def _create_configured_lake(
    extract: Extract, source: str
) -> tuple[Lake, list[TableSpec]]:
    lake = Lake.scratch(extract.spark)
    extract.share("config_entries", get_config_table(lake))
    specs = load_table_specs(lake, source)
    seed_bronze(lake, extract, specs)
    return lake, specs


def environment_prep(
    spark: SparkSession, data_dir: str, environment: str = ENVIRONMENT
) -> DataFrame:
    """Set up the layers, sync the config table with the config files, and return the table.

    If the files are rejected, the stored configuration is left unchanged.
    """
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    extract.share("config_entries", get_config_table(lake))
    restore_documents(extract.table("config_files"), lake.config_folder)
    with suppress(JobRefused):
        prepare_environment(lake, lake.config_folder, environment)
    return get_config_table(lake).read()


def raw_to_bronze(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Ingest the landed files for every configured table and return a load summary per table."""
    extract = Extract(spark, data_dir)
    lake, specs = _create_configured_lake(extract, source)
    specs = [spec for spec in specs if spec.has_bronze]

    def count_bronze_rows(spec: TableSpec) -> int:
        table = spec.bronze(lake)
        return table.read().count() if table.exists() else 0

    lines_df = extract.landed_lines(*[spec.file_name for spec in specs])
    count_tasks = [partial(count_bronze_rows, spec) for spec in specs]
    _, *counts_before = run_concurrently(
        spark, [partial(restore_csv_files, lines_df, lake.raw_folder), *count_tasks]
    )
    load_results = load_bronze(lake, specs, ENVIRONMENT, TRIAL_LOAD_TIME)
    summary = [
        {
            "table_name": spec.name,
            "target": spec.bronze_name,
            "files_loaded": load_results[spec.name].files,
            "rows_before": rows_before,
            "rows_appended": load_results[spec.name].rows,
            "rows_after": rows_after,
            "new_columns": ",".join(sorted(load_results[spec.name].new_columns)),
        }
        for spec, rows_before, rows_after in zip(
            specs, counts_before, run_concurrently(spark, count_tasks)
        )
    ]
    schema = """table_name string, target string, files_loaded bigint, rows_before bigint,
        rows_appended bigint, rows_after bigint, new_columns string"""
    return create_local_df(spark, summary, schema)


def bronze_sales_append(
    spark: SparkSession,
    data_dir: str,
    load_time: str = TRIAL_LOAD_TIME,
    extra_columns: Iterable[str] = ("channel", "coupon_code"),
) -> DataFrame:
    """Append the landed sales files to bronze sales and return both existing and new rows.

    ``extra_columns`` lists the additional file columns to load as strings and include in the result.
    """
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    spec = TableSpec.default(SALES)
    seed_bronze(lake, extract, [spec])
    restore_csv_files(extract.landed_lines(spec.file_name), lake.raw_folder)
    extra_types = dict.fromkeys(extra_columns, "string")
    BronzeLoader(lake, spec, extra_types).load(
        list_files(spark, lake.raw_folder), load_time
    )
    return align_to_schema(
        spec.bronze(lake).read(), {**SALES.columns, **extra_types, **AUDIT_COLUMNS}
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Clean every configured table and return its status and record counts from the run log."""
    lake, specs = _create_configured_lake(Extract(spark, data_dir), source)
    with suppress(JobRefused):
        refine_silver(lake, specs, ENVIRONMENT)
    count_columns = [
        json_integer(F.col("info_json"), name).alias(name)
        for name in ("records_before", "records_after", "records_rejected")
    ]
    return (
        runlog.run_log_table(lake).read().select("table_name", "status", *count_columns)
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold tables from silver and return each table's row count and control total."""
    extract = Extract(spark, data_dir)
    lake = Lake.scratch(spark)
    specs = {
        entity.name: TableSpec.default(entity) for entity in (SALES, CUSTOMERS, STORES)
    }

    def seed_silver(entity: Entity) -> None:
        specs[entity.name].silver(lake).overwrite(extract.silver(entity))

    run_concurrently(
        spark, [partial(seed_silver, entity) for entity in (SALES, CUSTOMERS, STORES)]
    )
    publish_gold(lake, list(specs.values()), ENVIRONMENT)

    def compute_control_totals(name: str, amount_column: str) -> DataFrame:
        aggregates = F.count("*").alias("row_count"), money.total(amount_column).alias(
            "control_total"
        )
        return (
            lake.table("gold", name)
            .read()
            .agg(F.lit(name).alias("table_name"), *aggregates)
        )

    totals_df = reduce(
        DataFrame.union,
        [compute_control_totals(*item) for item in CONTROL_COLUMNS.items()],
    )
    status_df = runlog.run_log_table(lake).read().select("table_name", "status")
    return status_df.join(totals_df, "table_name")


def _run_all_layers(
    lake: Lake,
    extract: Extract,
    source: str,
    environment: str,
    run_id: str | None = None,
) -> bool:
    """Seed a lake from the extract and run every layer. Return False if any is misconfigured."""
    extract.share("config_entries", get_config_table(lake))
    config_files_df = extract.table("config_files")

    def seed_tables() -> None:
        specs = load_specs(
            documents.flatten(documents.get_loadable_files(config_files_df)), source
        )
        seed_bronze(lake, extract, specs or load_table_specs(lake, source))

    restore_config = partial(restore_documents, config_files_df, lake.config_folder)
    restore_files = partial(
        restore_csv_files, extract.table("landing_lines"), lake.raw_folder
    )
    run_concurrently(lake.spark, [seed_tables, restore_config, restore_files])
    try:
        run_all_layers(
            lake,
            lake.config_folder,
            source,
            environment,
            load_time=TRIAL_LOAD_TIME,
            run_id=run_id,
        )
    except JobRefused:
        return False
    return True


def raw_to_gold(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Run every layer and return the monthly report, which is empty if a layer is misconfigured."""
    lake = Lake.scratch(spark)
    if not _run_all_layers(lake, Extract(spark, data_dir), source, ENVIRONMENT):
        return create_local_df(spark, [], revenue.MONTHLY_METRICS_SCHEMA)
    return lake.table("gold", "monthly_metrics").read()


def catalog_layers_run(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
    run_id: str = "nightly-0042",
    environment: str = "uat",
) -> DataFrame:
    """Run every layer on catalog tables and return each table's row count and run log entry.

    Schema names get a dedicated prefix so that a dry run never modifies real tables.
    """
    lake, tables = Lake.scratch(spark, catalog="spark_catalog"), []
    if _run_all_layers(lake, Extract(spark, data_dir), source, environment, run_id):
        for spec in load_table_specs(lake, source):
            tables.append(("bronze", spec.bronze_table, spec.name, spec.bronze_schema))
            tables.append(("silver", spec.silver_table, spec.name, spec.silver_schema))
        tables += [("gold", name, name, "gold") for name in CONTROL_COLUMNS]

    def summarize_table(
        layer: str, name: str, logged_as: str, schema: str
    ) -> dict[str, object]:
        row_count = spark.table(
            f"{quoted(lake.schema_prefix + schema)}.{quoted(name)}"
        ).count()
        return {
            "layer": layer,
            "table_name": name,
            "logged_as": logged_as,
            "row_count": row_count,
        }

    summaries = run_concurrently(
        spark, [partial(summarize_table, *table) for table in tables]
    )
    schema = "layer string, table_name string, logged_as string, row_count bigint"
    log_df = runlog.run_log_table(lake).read()
    steps_df = log_df.selectExpr(
        "substring_index(pipeline_name, '_to_', -1) AS layer",
        "table_name AS logged_as",
        *("run_id", "environment", "status", "records_processed"),
    )
    return (
        create_local_df(spark, summaries, schema)
        .join(steps_df, ["layer", "logged_as"])
        .drop("logged_as")
    )


def bronze_type_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files in batches as a new source; return final column types and stats."""
    lake = Lake.scratch(spark)
    specs = [
        replace(TableSpec.default(entity), source="new_source") for entity in ENTITIES
    ]
    replay_source = CsvReplaySource(
        Extract(spark, data_dir).landed_lines(*[spec.file_name for spec in specs])
    )
    for batch_index in range(NUM_REPLAY_BATCHES):
        replay_source.deliver(batch_index)
        load_bronze(
            lake, specs, ENVIRONMENT, TRIAL_LOAD_TIME, folder=replay_source.inbox
        )

    def profile_column(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        numeric_value = F.nanvl(value.cast("double"), F.lit(None))
        total = (
            F.sum(numeric_value)
            if isinstance(field.dataType, NumericType)
            else F.lit(None)
        )
        name_and_type = F.lit(field.name), F.lit(field.dataType.simpleString())
        counts = F.count(value), F.count_if(value.isNull())
        return F.struct(*name_and_type, *counts, total.cast("double"))

    schema = """table_name string, column_name string, stored_type string, value_count bigint,
        null_count bigint, value_sum double"""
    profile_df = create_local_df(spark, [], schema)
    for spec in specs:
        if fields := data_fields(bronze_df := spec.bronze(lake).read()):
            summary_df = bronze_df.agg(
                F.array(*map(profile_column, fields)).alias("columns")
            )
            profile_df = profile_df.union(
                summary_df.select(F.lit(spec.name), F.inline("columns"))
            )
    return profile_df


def _run_silver_job(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = Lake.scratch(spark)
    spec = TableSpec.default(entity)
    seed_bronze(lake, Extract(spark, data_dir), [spec])
    refine_silver(lake, [spec], ENVIRONMENT)
    return spec.silver(lake).read()


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job for sales; return complete, deduplicated rows with all three IDs valid."""
    return _run_silver_job(spark, data_dir, SALES)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job for customers and return the table."""
    return _run_silver_job(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job for products and return the table."""
    return _run_silver_job(spark, data_dir, PRODUCTS)


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job for stores (no key format constraint) and return the table."""
    return _run_silver_job(spark, data_dir, STORES)


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job for the calendar (keyed by date) and return the table."""
    return _run_silver_job(spark, data_dir, CALENDAR)


def quarantine_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the sales that fail key validation, with the failing column names."""
    table = TableSpec.default(SALES).quarantine(Lake.scratch(spark))
    table.overwrite(
        clean(Extract(spark, data_dir).bronze(SALES), SALES.key_formats).rejected
    )
    return table.read()


def gold_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly revenue with month-over-month growth."""
    metrics_df = revenue.monthly_metrics(open_inputs(spark, data_dir).silver(SALES))
    return Lake.scratch(spark).publish("gold", "monthly_metrics", metrics_df)


def gold_lapsed_customers(
    spark: SparkSession, data_dir: str, base_year: int = customers.BASE_YEAR
) -> DataFrame:
    """Write and return the customers who purchased in the base year but not the following year."""
    inputs = open_inputs(spark, data_dir)
    lapsed_df = customers.lapsed_customers(
        inputs.silver(SALES), inputs.current(CUSTOMERS), base_year
    )
    return Lake.scratch(spark).publish("gold", "lapsed_customers", lapsed_df)


def gold_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each store's revenue, order count, average order value and rank."""
    inputs = open_inputs(spark, data_dir)
    metrics_df = stores.store_metrics(inputs.silver(SALES), inputs.current(STORES))
    return Lake.scratch(spark).publish("gold", "store_metrics", metrics_df)


def gold_loyalty_metrics(
    spark: SparkSession,
    data_dir: str,
    tiers: customers.TierThresholds = customers.DEFAULT_TIER_THRESHOLDS,
) -> DataFrame:
    """Write and return each customer's order count, spend and loyalty tier."""
    inputs = open_inputs(spark, data_dir)
    metrics_df = customers.loyalty_metrics(
        inputs.silver(SALES), inputs.current(CUSTOMERS), tiers
    )
    return Lake.scratch(spark).publish("gold", "loyalty_metrics", metrics_df)


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append legacy run events to the run log and return the log."""
    table = runlog.run_log_table(Lake.scratch(spark))
    table.append(runlog.to_run_log(Extract(spark, data_dir).table("run_log")))
    return table.read()


def error_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append raw error events to the error log and return the log."""
    table = runlog.error_log_table(Lake.scratch(spark))
    table.append(runlog.to_error_log(Extract(spark, data_dir).table("error_events")))
    return table.read()
