"""Roll back bad loads and recompute the downstream tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.config.specs import TableSpec, get_spec_by_name
from smeltery.entities import LOAD_TIME
from smeltery.metrics.customers import BASE_YEAR
from smeltery.plans.bronze import LOAD_TIME_FORMAT
from smeltery.plans.gold import publish_gold
from smeltery.plans.runlog import SUCCESS, RunLog
from smeltery.plans.silver import refine_table
from smeltery.plans.transformations import TRANSFORMATIONS, Cleaner, Transformations
from smeltery.sources.lake import Lake


def loaded_between(start: str, end: str) -> Column:
    """Return a predicate for load times in ``[start, end)``, given as ISO dates or timestamps."""
    start_time, end_time = (
        datetime.fromisoformat(bound).strftime(LOAD_TIME_FORMAT)
        for bound in (start, end)
    )
    return (F.col(LOAD_TIME) >= start_time) & (F.col(LOAD_TIME) < end_time)


def roll_back_loads(
    lake: Lake,
    specs: Sequence[TableSpec],
    table: str,
    start: str,
    end: str,
    environment: str,
    *,
    transformations: Transformations = TRANSFORMATIONS,
    base_year: int = BASE_YEAR,
    run_id: str | None = None,
) -> None:
    """Delete a table's bronze loads in ``[start, end)``, then refresh silver, quarantine and gold.

    A row that also appears in another load is retained, with its latest remaining load time.
    Rolled-back files stay in the ingestion ledger, so they are re-ingested only if replaced.
    Up-to-date tables are not rewritten, so the job is safe to rerun after an interruption.
    """
    log = RunLog(lake, "load_rollback", environment, run_id)
    with log.stage(f"processing_{table}", table=table, start=start, end=end):
        cleaner = Cleaner.of(get_spec_by_name(specs, table), transformations)
        bronze_table = cleaner.spec.bronze(lake)
        in_rollback_range = loaded_between(start, end)
        base_version = bronze_table.version()
        if (
            deleted_count := bronze_table.read(base_version)
            .where(in_rollback_range)
            .count()
        ):
            bronze_table.overwrite(
                bronze_table.read(base_version).where(~in_rollback_range),
                based_on=base_version,
            )
        refine_table(lake, cleaner, resume=True)
    publish_gold(lake, specs, environment, base_year, resume=True, run_id=log.run_id)
    log.log_run(SUCCESS, deleted_count, {"table": table, "start": start, "end": end})
