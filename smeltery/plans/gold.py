"""Silver to gold: build the four business metric tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from smeltery.config.specs import TableSpec, get_spec_by_name
from smeltery.entities import CUSTOMERS, SALES, STORES, Entity
from smeltery.functions.columns import align_to_schema
from smeltery.metrics import customers, revenue, stores
from smeltery.operators.versions import current_rows
from smeltery.plans.runlog import SUCCESS, RunLog
from smeltery.session import run_concurrently
from smeltery.sources.lake import Lake
from smeltery.sources.table import Table


def publish_gold(
    lake: Lake,
    specs: Sequence[TableSpec],
    environment: str,
    base_year: int = customers.BASE_YEAR,
    tiers: customers.TierThresholds = customers.DEFAULT_TIER_THRESHOLDS,
    *,
    only: Collection[str] | None = None,
    resume: bool = False,
    run_id: str | None = None,
) -> None:
    """Rebuild the gold tables from the silver sales, customers and stores tables.

    Each table is overwritten atomically and its row count is logged. ``only`` selects the tables to
    rebuild. With ``resume``, tables already built from the current silver versions are skipped.
    """
    log = RunLog(lake, "silver_to_gold", environment, run_id)

    def get_silver_table(entity: Entity) -> Table:
        return get_spec_by_name(specs, entity.name).silver(lake)

    def read_dimension(entity: Entity, name_column: str) -> DataFrame:
        """Return the current row per key, adding the name column if the source lacks it."""
        current_df = current_rows(get_silver_table(entity).read(), [entity.key])
        return align_to_schema(
            current_df, {**dict(current_df.dtypes), name_column: "string"}
        )

    def publish_table(
        name: str, build_metric: Callable[[], DataFrame], lineage: str
    ) -> None:
        table = lake.table("gold", name)
        if not (resume and table.mark("built_from") == lineage):
            log.log_run(
                SUCCESS,
                table.overwrite(build_metric(), {"built_from": lineage}),
                {"table": name},
            )

    with log.stage("gold_tables"):
        versions = [
            get_silver_table(entity).version().number
            for entity in (SALES, CUSTOMERS, STORES)
        ]
        lineage = f"versions {versions} for {base_year} and {tiers}"
        sales_df = get_silver_table(SALES).read()
        customers_df = read_dimension(CUSTOMERS, "customer_name")
        metric_builders = {
            "monthly_metrics": partial(revenue.monthly_metrics, sales_df),
            "lapsed_customers": partial(
                customers.lapsed_customers, sales_df, customers_df, base_year
            ),
            "store_metrics": lambda: stores.store_metrics(
                sales_df, read_dimension(STORES, "store_name")
            ),
            "loyalty_metrics": partial(
                customers.loyalty_metrics, sales_df, customers_df, tiers
            ),
        }
        write_tasks = [
            partial(publish_table, name, metric_builders[name], lineage)
            for name in only or metric_builders
        ]
        run_concurrently(lake.spark, write_tasks)
