"""Streaming jobs configured to read from and write to lake tables.

Each job writes to its own ``live_...`` tables, so batch jobs can run concurrently with it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from smeltery.config.specs import TableSpec, get_spec_by_name
from smeltery.entities import CUSTOMERS, SALES
from smeltery.plans.bronze import inferred_columns
from smeltery.plans.runlog import error_log_table, run_log_table
from smeltery.plans.transformations import Cleaner, Transformations
from smeltery.sources.lake import Lake
from smeltery.streaming import alerts, layers
from smeltery.streaming.job import StreamJob

TableSpecs = Sequence[TableSpec]


def _build_bronze_sales_job(
    lake: Lake, specs: TableSpecs, _: Transformations
) -> StreamJob:
    return layers.bronze_job(lake, get_spec_by_name(specs, SALES.name), lake.raw_folder)


def _make_bronze_consumer_factory(
    table_name: str, job_factory: Callable[..., StreamJob]
) -> Callable[..., StreamJob]:
    def build_job(
        lake: Lake, specs: TableSpecs, transformations: Transformations
    ) -> StreamJob:
        spec = get_spec_by_name(specs, table_name)
        bronze_table = spec.bronze(lake)
        # Drop optional columns: if an inferred type was widened, older files still use the old type.
        columns_to_drop = (
            inferred_columns(bronze_table.version()) if spec.columns else ()
        )
        return job_factory(
            lake,
            bronze_table.stream().drop(*columns_to_drop),
            Cleaner.of(spec, transformations),
        )

    return build_job


def _build_error_bursts_job(lake: Lake, *_: object) -> StreamJob:
    return alerts.error_bursts_job(lake, error_log_table(lake).stream())


def _build_failure_alerts_job(lake: Lake, *_: object) -> StreamJob:
    log_streams = run_log_table(lake).stream(), error_log_table(lake).stream()
    return alerts.failure_alerts_job(lake, *log_streams)


LIVE_JOBS = {
    "bronze-sales": _build_bronze_sales_job,
    "silver-sales": _make_bronze_consumer_factory(SALES.name, layers.silver_sales_job),
    "monthly-metrics": _make_bronze_consumer_factory(
        SALES.name, layers.monthly_metrics_job
    ),
    "loyalty-tiers": _make_bronze_consumer_factory(SALES.name, layers.loyalty_job),
    "customers": _make_bronze_consumer_factory(CUSTOMERS.name, layers.customers_job),
    "error-bursts": _build_error_bursts_job,
    "failure-alerts": _build_failure_alerts_job,
}
