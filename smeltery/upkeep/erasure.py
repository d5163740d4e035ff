"""Process customer erasure requests while preserving revenue totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.config.specs import TableSpec, get_spec_by_name
from smeltery.entities import CUSTOMER_ID_PATTERN, CUSTOMERS, SALES
from smeltery.functions.keys import is_full_match, repair_key
from smeltery.metrics.customers import BASE_YEAR
from smeltery.metrics.revenue import additive_sales_aggregates
from smeltery.operators.joins import join_dimension
from smeltery.plans.gold import publish_gold
from smeltery.plans.runlog import SUCCESS, RunLog
from smeltery.session import run_concurrently
from smeltery.sources.lake import Lake
from smeltery.sources.scratch import staged
from smeltery.sources.table import Table

ANONYMOUS_ACCOUNT = "C000000"
# Placeholder for a malformed ID. It is deliberately invalid too, so the row stays out of silver.
ERASED = "ERASED"
CUSTOMER_METRICS = "lapsed_customers", "loyalty_metrics"


def get_valid_request_ids(
    requests_df: DataFrame, anonymous: str = ANONYMOUS_ACCOUNT
) -> DataFrame:
    """Return distinct IDs that are valid after repair as ``_meant``, excluding the anonymous account."""
    repaired_df = requests_df.selectExpr(f"{repair_key('customer_id')} AS _meant")
    valid_df = repaired_df.where(is_full_match("_meant", CUSTOMER_ID_PATTERN)).where(
        F.col("_meant") != anonymous
    )
    return valid_df.distinct().withColumn("_erased", F.lit(True))


def without_customers(marked: DataFrame) -> DataFrame:
    return marked.where("_erased IS NULL")


def anonymised(marked: DataFrame, anonymous: str = ANONYMOUS_ACCOUNT) -> DataFrame:
    is_valid_id = F.expr(is_full_match("customer_id", CUSTOMER_ID_PATTERN))
    replacement_id = F.when(
        F.col("_erased"), F.when(is_valid_id, anonymous).otherwise(ERASED)
    )
    return marked.withColumn("customer_id", F.coalesce(replacement_id, "customer_id"))


def erase_customers(
    lake: Lake,
    specs: Sequence[TableSpec],
    requests_df: DataFrame,
    environment: str,
    *,
    anonymous: str = ANONYMOUS_ACCOUNT,
    base_year: int = BASE_YEAR,
    run_id: str | None = None,
) -> list[str]:
    """Apply erasure requests, keyed by ``customer_id``, to bronze, silver, quarantine and gold.

    IDs are matched after repairing typos on both sides. Matching customer rows are deleted, and
    their sales are reassigned to the ``anonymous`` account. Tables with no matches are not
    rewritten, so the job is safe to rerun after an interruption. It raises ``ArithmeticError`` if
    the revenue for any store and month has changed.

    Overwriting a catalog table deletes its old files. Path-based tables retain theirs, so the
    superseded folders are returned: erasure is complete only once their owner deletes them. Raw
    landing files and the tables of the incremental and streaming jobs are not modified.
    """
    log = RunLog(lake, "customer_erasure", environment, run_id)
    with log.stage("erasing"), staged(
        get_valid_request_ids(requests_df, anonymous)
    ) as request_ids_df:
        sales_spec = get_spec_by_name(specs, SALES.name)
        customers_spec = get_spec_by_name(specs, CUSTOMERS.name)
        rules = (customers_spec, without_customers), (
            sales_spec,
            partial(anonymised, anonymous=anonymous),
        )
        rules_by_table = {
            table: rule
            for spec, rule in rules
            for table in (spec.bronze(lake), spec.silver(lake), spec.quarantine(lake))
        }

        def erase_from_table(table: Table) -> int:
            base_version = table.version()
            df = table.read(base_version)
            keyed_df = df.withColumn("_meant", F.expr(repair_key("customer_id")))
            marked_df = join_dimension(keyed_df, request_ids_df, ["_meant"])
            if match_count := marked_df.where("_erased").count():
                table.overwrite(
                    rules_by_table[table](marked_df).drop("_meant", "_erased"),
                    based_on=base_version,
                )
            return match_count

        with staged(
            _compute_control_totals(sales_spec.silver(lake))
        ) as totals_before_df:
            match_counts = run_concurrently(
                lake.spark,
                [partial(erase_from_table, table) for table in rules_by_table],
            )
            if mismatch := totals_before_df.subtract(
                _compute_control_totals(sales_spec.silver(lake))
            ).first():
                raise ArithmeticError(
                    f"Erasure has changed the totals {mismatch.asDict()}"
                )

    publish_gold(
        lake,
        specs,
        environment,
        base_year,
        only=CUSTOMER_METRICS,
        resume=True,
        run_id=log.run_id,
    )
    log.log_run(SUCCESS, sum(match_counts))
    tables = [*rules_by_table, *(lake.table("gold", name) for name in CUSTOMER_METRICS)]
    return [folder for table in tables for folder in table.superseded()]


def _compute_control_totals(silver_sales: Table) -> DataFrame:
    month = F.trunc("order_date", "month").alias("month")
    return (
        silver_sales.read().groupBy("store_id", month).agg(*additive_sales_aggregates())
    )
