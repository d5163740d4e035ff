"""End-to-end pipeline that runs every layer."""

from __future__ import annotations

from collections.abc import Mapping

from smeltery.metrics.customers import BASE_YEAR
from smeltery.plans.bronze import load_bronze
from smeltery.plans.environment import load_table_specs, prepare_environment
from smeltery.plans.gold import publish_gold
from smeltery.plans.runlog import new_run_id
from smeltery.plans.silver import refine_silver
from smeltery.plans.transformations import TRANSFORMATIONS, Transformations
from smeltery.sources.lake import Lake


def run_all_layers(
    lake: Lake,
    config_folder: str,
    source: str,
    environment: str,
    *,
    raw_folder: str | None = None,
    load_time: str | None = None,
    types: Mapping[str, str] | None = None,
    resume: bool = False,
    transformations: Transformations = TRANSFORMATIONS,
    base_year: int = BASE_YEAR,
    run_id: str | None = None,
) -> None:
    """Load the configuration, then process one source from raw files to gold tables.

    All four jobs log under the same ``run_id``, which is generated if omitted. The first failure
    raises ``JobFailed`` and skips the remaining jobs. Reruns are safe because no file is loaded
    twice and every downstream table is overwritten.
    """
    run_id = run_id or new_run_id()
    prepare_environment(lake, config_folder, environment, run_id=run_id)
    specs = load_table_specs(lake, source)
    load_bronze(
        lake, specs, environment, load_time, types, folder=raw_folder, run_id=run_id
    )
    refine_silver(
        lake,
        specs,
        environment,
        resume=resume,
        transformations=transformations,
        run_id=run_id,
    )
    publish_gold(lake, specs, environment, base_year, run_id=run_id)
