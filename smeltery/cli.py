"""Command-line interface: ``python -m smeltery COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from smeltery import inputs
from smeltery.config.specs import TableSpec, get_spec_by_name
from smeltery.entities import DEFAULT_SOURCE, SALES
from smeltery.errors import ConfigError, JobFailed
from smeltery.metrics.customers import BASE_YEAR
from smeltery.plans.all_layers import run_all_layers
from smeltery.plans.bronze import load_bronze
from smeltery.plans.environment import load_table_specs, prepare_environment
from smeltery.plans.gold import publish_gold
from smeltery.plans.runlog import SUCCESS, RunLog, error_log_table, run_log_table
from smeltery.plans.silver import refine_silver
from smeltery.plans.transformations import (
    TRANSFORMATIONS,
    Cleaner,
    load_transformations,
)
from smeltery.session import applied, build_session
from smeltery.sources.lake import Lake
from smeltery.sources.table import TARGET_FILE_BYTES, Table
from smeltery.streaming.live import LIVE_JOBS
from smeltery.upkeep import erasure, exports, quarantine, rollback, sales

QUERY_PACKAGES = (
    "plans config upkeep quality metrics monitoring streaming models".split()
)
MEGABYTE = 1024**2

Query = Callable[[SparkSession, str], DataFrame]
Options = argparse.Namespace


def discover_queries() -> dict[str, Query]:
    """Find all public ``(spark, data_dir)`` functions in the packages' ``queries`` modules."""
    return {
        name: function
        for package in QUERY_PACKAGES
        for name, function in vars(
            importlib.import_module(f"smeltery.{package}.queries")
        ).items()
        if inspect.isfunction(function)
        and function.__module__.endswith(".queries")
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _specs(lake: Lake, options: Options) -> list[TableSpec]:
    if not (specs := load_table_specs(lake, options.source)):
        raise ConfigError(f"No table is configured for the source {options.source}")
    return specs


def _resolve_table(lake: Lake, qualified_name: str) -> Table:
    schema, _, name = qualified_name.partition(".")
    return lake.table(schema, name)


def _run_with_logging(
    lake: Lake, options: Options, table: str, task: Callable[[], int | None]
) -> None:
    log = RunLog(lake, options.command.replace("-", "_"), options.env, options.run_id)
    with log.stage(f"processing_{table}", table=table):
        row_count = task()
    log.log_run(SUCCESS, row_count, {"table": table})


def _build_sales_cleaner(lake: Lake, options: Options) -> Cleaner:
    return Cleaner.of(
        get_spec_by_name(_specs(lake, options), SALES.name), options.transformations
    )


def _options_to_kwargs(options: Options, *names: str) -> dict[str, object]:
    """Return ``run_id`` and the named options as keyword arguments."""
    return {name: getattr(options, name) for name in ("run_id", *names)}


def prepare(lake: Lake, options: Options) -> None:
    """Create the layers and load the configuration files."""
    prepare_environment(
        lake,
        options.config or lake.config_folder,
        options.env,
        **_options_to_kwargs(options),
    )


def bronze(lake: Lake, options: Options) -> None:
    """Append the newly landed CSV files to the bronze tables."""
    kwargs = _options_to_kwargs(options, "load_time", "types")
    load_bronze(
        lake, _specs(lake, options), options.env, folder=options.raw_folder, **kwargs
    )


def silver(lake: Lake, options: Options) -> None:
    """Clean every configured table and overwrite its silver and quarantine tables."""
    kwargs = _options_to_kwargs(options, "resume", "transformations")
    refine_silver(lake, _specs(lake, options), options.env, **kwargs)


def gold(lake: Lake, options: Options) -> None:
    """Rebuild the four gold tables."""
    publish_gold(
        lake,
        _specs(lake, options),
        options.env,
        **_options_to_kwargs(options, "base_year"),
    )


def run_all(lake: Lake, options: Options) -> None:
    """Run prepare, bronze, silver and gold in order."""
    names = "raw_folder", "load_time", "types", "resume", "transformations", "base_year"
    config_dir = options.config or lake.config_folder
    run_all_layers(
        lake,
        config_dir,
        options.source,
        options.env,
        **_options_to_kwargs(options, *names),
    )


def refresh(lake: Lake, options: Options) -> None:
    """Update gold.monthly_metrics from the new sales loads alone."""

    def refresh_metrics() -> int:
        cleaner = _build_sales_cleaner(lake, options)
        return sales.MonthlyRefresh.within(lake, cleaner).run(
            cleaner.spec.bronze(lake).read()
        )

    _run_with_logging(lake, options, SALES.name, refresh_metrics)


def merge_orders(lake: Lake, options: Options) -> None:
    """Merge the new sales loads into silver.orders, which keeps one row per order."""

    def upsert_orders() -> int:
        cleaner = _build_sales_cleaner(lake, options)
        orders = sales.get_orders_table(lake)
        return sales.merge_orders(orders, cleaner.spec.bronze(lake).read(), cleaner)

    _run_with_logging(lake, options, SALES.name, upsert_orders)


def withdraw(lake: Lake, options: Options) -> None:
    """Roll back a configured table's bronze loads in a time range and update downstream layers."""
    load_range = options.table, options.start, options.end
    kwargs = _options_to_kwargs(options, "transformations", "base_year")
    rollback.roll_back_loads(
        lake, _specs(lake, options), *load_range, options.env, **kwargs
    )


def erase(lake: Lake, options: Options) -> None:
    """Erase customers in config.erasure_requests; print old directories that retain their data."""
    specs = _specs(lake, options)
    requests_df = inputs.erasure_requests(lake).read()
    kwargs = _options_to_kwargs(options, "base_year")
    for path in erasure.erase_customers(
        lake, specs, requests_df, options.env, **kwargs
    ):
        print(path)


def sync_export(lake: Lake, options: Options) -> None:
    """Sync silver.<table>_snapshot with a configured table's latest full export."""
    spec = get_spec_by_name(_specs(lake, options), options.table)
    target = lake.table("silver", f"{spec.name}_snapshot")
    bronze_df = spec.mark_optional(spec.bronze(lake).read())

    def sync_snapshot() -> int:
        if spec.primary_key is None:
            raise ConfigError(f"{spec.name} has no primary key column")
        latest_df = bronze_df.where(exports.is_in_latest_load(bronze_df))
        actions_df = exports.sync_with_export(
            target, latest_df, spec.primary_key, spec.key_formats
        )
        return actions_df.where("action != 'unchanged'").count()

    _run_with_logging(lake, options, spec.name, sync_snapshot)


def replay_quarantine(lake: Lake, options: Options) -> None:
    """Repair malformed keys in a configured table's quarantine and move those rows to silver."""
    spec = get_spec_by_name(_specs(lake, options), options.table)
    tables = spec.quarantine(lake), spec.silver(lake)
    _run_with_logging(
        lake,
        options,
        spec.name,
        lambda: quarantine.replay(*tables, spec.key_formats).count(),
    )


def stream(lake: Lake, options: Options) -> None:
    """Run a streaming job on all available data, or with --every until it is stopped."""
    checkpoint = f"{lake.root}/checkpoints/{options.source}_{options.job}"
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )

    def run_stream() -> None:
        job = LIVE_JOBS[options.job](
            lake, _specs(lake, options), options.transformations
        )
        job.start(checkpoint, **trigger).awaitTermination()

    _run_with_logging(lake, options, options.job, run_stream)


def compact(lake: Lake, options: Options) -> None:
    """Compact a table's small files into fewer, larger files."""
    table = _resolve_table(lake, options.table)
    _run_with_logging(
        lake,
        options,
        options.table,
        lambda: table.compact(options.target_mb * MEGABYTE),
    )


def superseded(lake: Lake, options: Options) -> None:
    """Print the directories that a table no longer references."""
    for path in _resolve_table(lake, options.table).superseded():
        print(path)


def show(lake: Lake, options: Options) -> None:
    """Print the first rows of a table."""
    log_tables = {"log.run_log": run_log_table, "log.error_log": error_log_table}
    table = (
        log_tables[options.table](lake)
        if options.table in log_tables
        else _resolve_table(lake, options.table)
    )
    table.read().show(options.rows, truncate=False)


def query(lake: Lake, options: Options) -> None:
    """Run a query on a lake or an extract, then print the first rows or save the full result."""
    settings = {
        inputs.SOURCE_SETTING: options.source,
        inputs.CATALOG_SETTING: options.catalog or "",
        inputs.PREFIX_SETTING: options.schema_prefix,
    }
    with applied(lake.spark, settings):
        result_df = discover_queries()[options.name](lake.spark, lake.root)
    if options.publish:
        _resolve_table(lake, options.publish).overwrite(result_df)
    elif options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(options.rows, truncate=False)


def extract(lake: Lake, options: Options) -> None:
    """Copy the lake's inputs and logs into an extract that any job can be tested against."""
    inputs.save_extract(inputs.LakeInputs(lake, options.source), options.folder)


def _column_types(text: str) -> dict[str, str]:
    return dict(pair.strip().split("=") for pair in text.lower().split(","))


_ARGUMENTS = {
    "root": {"help": "the lake's root folder"},
    "--env": {"default": "dev", "help": "the environment named in the logs"},
    "--source": {"default": DEFAULT_SOURCE, "help": "the configured source to work on"},
    "--catalog": {
        "help": "keep the tables in this catalog, not in folders under the root"
    },
    "--run-id": {"help": "the id under which to log (default: a fresh one)"},
    "--schema-prefix": {
        "default": "",
        "help": "put before the schema names in the catalog",
    },
    "--config": {"help": "the folder of YAML files (default: ROOT/conf)"},
    "--raw-folder": {"help": "where to look for new files (default: ROOT/raw)"},
    "--transformations": {
        "type": load_transformations,
        "default": TRANSFORMATIONS,
        "help": "a module or .py file with transformations of your own",
    },
    "--load-time": {"help": "as 'YYYY-MM-DD hh:mm:ss' (default: now, in UTC)"},
    "--types": {
        "type": _column_types,
        "help": "of new columns, as 'revenue=double,zip=string'",
    },
    "--resume": {
        "action": "store_true",
        "help": "pass over silver tables that are up to date",
    },
    "--base-year": {
        "type": int,
        "default": BASE_YEAR,
        "help": "the year customers lapse from",
    },
    "--every": {"help": "the time between batches, such as '1 minute'"},
    "--target-mb": {"type": int, "default": TARGET_FILE_BYTES // MEGABYTE},
    "--rows": {"type": int, "default": 20},
    "--out": {"help": "a new folder for the whole result, as Parquet"},
    "--publish": {"help": "the table, as SCHEMA.NAME, to replace by the result"},
    "table": {"help": "a stored table as SCHEMA.NAME, or a configured one by its name"},
    "start": {"help": "the first load time, or day, to withdraw"},
    "end": {"help": "the first load time, or day, to keep again"},
    "folder": {"help": "a folder that holds no extract yet"},
    "job": {"choices": list(LIVE_JOBS)},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
}
_COMMON_ARGS = ("root", "--env", "--source", "--catalog", "--schema-prefix", "--run-id")
_LOAD_ARGS = ("--raw-folder", "--load-time", "--types")
_COMMANDS = {
    prepare: ("--config",),
    bronze: _LOAD_ARGS,
    silver: ("--resume", "--transformations"),
    gold: ("--base-year",),
    run_all: ("--config", *_LOAD_ARGS, "--resume", "--transformations", "--base-year"),
    refresh: ("--transformations",),
    merge_orders: ("--transformations",),
    withdraw: ("table", "start", "end", "--transformations", "--base-year"),
    erase: ("--base-year",),
    sync_export: ("table",),
    replay_quarantine: ("table",),
    stream: ("job", "--every", "--transformations"),
    compact: ("table", "--target-mb"),
    superseded: ("table",),
    show: ("table", "--rows"),
    query: ("name", "--rows", "--out", "--publish"),
    extract: ("folder",),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "smeltery", description="Refine sales files on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for argument in (*_COMMON_ARGS, *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    spark = build_session(f"smeltery {options.command}")
    try:
        options.action(
            Lake(spark, options.root, options.catalog, options.schema_prefix), options
        )
    except (JobFailed, ConfigError, FileNotFoundError, AnalysisException) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
