"""Bronze to silver: clean each table using its configured transformation and key formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.config.specs import TableSpec
from smeltery.errors import ConfigError
from smeltery.operators.cleaning import FAILED_COLUMNS, REPLAYED, with_repaired_keys
from smeltery.plans.runlog import SUCCESS, RunLog
from smeltery.plans.transformations import TRANSFORMATIONS, Cleaner, Transformations
from smeltery.session import run_concurrently
from smeltery.sources.lake import Lake
from smeltery.sources.storage import Storage
from smeltery.sources.table import ProgressMarkers


def refine_silver(
    lake: Lake,
    specs: Sequence[TableSpec],
    environment: str,
    *,
    resume: bool = False,
    transformations: Transformations = TRANSFORMATIONS,
    run_id: str | None = None,
) -> None:
    """Overwrite each spec's silver and quarantine tables in order, and log the row counts.

    The job stops at the first table that fails. With ``resume``, it skips tables already built from
    the current bronze version and configuration. Once a table's quarantine has been replayed, this
    job also repairs its malformed keys so that a rebuild does not undo the replay.
    """
    log = RunLog(lake, "bronze_to_silver", environment, run_id)
    for spec in specs:
        with log.stage(f"processing_{spec.name}", table=spec.name):
            counts = refine_table(lake, Cleaner.of(spec, transformations), resume)
        if counts:
            table_names = {
                "bronze_table": spec.bronze_name,
                "silver_table": spec.silver_name,
            }
            log.log_run(
                SUCCESS,
                counts["records_after"],
                {"table": spec.name, **table_names, **counts},
            )


def refine_table(
    lake: Lake, cleaner: Cleaner, resume: bool = False
) -> dict[str, int] | None:
    """Rebuild one silver table and its quarantine. Return the row counts, or None if skipped."""
    spec = cleaner.spec
    bronze_table = spec.bronze(lake)
    silver_table = spec.silver(lake)
    quarantine_table = spec.quarantine(lake)
    version = bronze_table.version()
    if not version.number:
        raise ConfigError(f"There is no table {spec.bronze_name}")
    lineage = f"version {version.number} of {spec}"
    if (
        resume
        and silver_table.mark("built_from")
        == quarantine_table.mark("built_from")
        == lineage
    ):
        return None

    bronze_df = bronze_table.read(version)
    _check_key_formats(bronze_df, spec)
    input_df = (
        with_repaired_keys(bronze_df, spec.key_formats)
        if quarantine_table.mark(REPLAYED)
        else bronze_df
    )
    checked_df = cleaner.checked(input_df)
    # count() reads only Parquet footers. An Observation on the scan would double-count retries.
    input_count, (valid_count, rejected_count) = run_concurrently(
        lake.spark,
        [
            bronze_df.count,
            lambda: _write_silver_and_quarantine(
                lake, spec, checked_df, {"built_from": lineage}
            ),
        ],
    )
    return {
        "records_before": input_count,
        "records_after": valid_count,
        "records_rejected": rejected_count,
    }


def _write_silver_and_quarantine(
    lake: Lake, spec: TableSpec, checked_df: DataFrame, markers: ProgressMarkers
) -> tuple[int, int]:
    """Write valid rows to silver and rejected rows to quarantine in one pass; return the counts."""
    observation = Observation()
    flagged_df = checked_df.withColumn("_valid", F.col(FAILED_COLUMNS).isNull())
    count_exprs = F.expr("count_if(_valid) AS valid"), F.expr(
        "count_if(NOT _valid) AS rejected"
    )
    with lake.staging_folder() as folder:
        flagged_df.observe(observation, *count_exprs).write.parquet(
            f"{folder}/rows", partitionBy="_valid"
        )
        valid_path, rejected_path = partition_paths = [
            f"{folder}/rows/_valid={flag}" for flag in ("true", "false")
        ]
        for path in partition_paths:
            Storage(lake.spark, folder).make_folder(path)
        silver_schema = checked_df.drop(FAILED_COLUMNS).schema
        spec.silver(lake).overwrite_from(
            valid_path, silver_schema, markers, keep_columns=True
        )
        spec.quarantine(lake).overwrite_from(rejected_path, checked_df.schema, markers)
    return observation.get["valid"], observation.get["rejected"]


def _check_key_formats(bronze_df: DataFrame, spec: TableSpec) -> None:
    """Fail fast on a missing key column or invalid regex, even if no row would trigger the rule."""
    java_pattern = getattr(bronze_df.sparkSession._jvm, "java.util.regex.Pattern")
    for name, pattern in spec.key_formats.items():
        if name not in bronze_df.columns:
            raise ConfigError(f"{spec.bronze_name} has no key column {name!r}")
        try:
            java_pattern.compile(pattern or "")
        except IllegalArgumentException as error:
            raise ConfigError(
                f"The pattern {pattern!r} of {name} is invalid"
            ) from error
