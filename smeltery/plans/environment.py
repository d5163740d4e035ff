"""Lake setup and configuration loading."""

from __future__ import annotations

from pyspark.sql import functions as F

from smeltery.config import documents
from smeltery.config.specs import TableSpec, load_specs
from smeltery.errors import ConfigError, DuplicateKeys
from smeltery.operators.merge import full_sync
from smeltery.plans.runlog import SUCCESS, RunLog, error_log_table
from smeltery.sources.files import read_documents
from smeltery.sources.lake import Lake
from smeltery.sources.scratch import staged
from smeltery.sources.table import Table


def get_config_table(lake: Lake) -> Table:
    return lake.table("config", "config_entries")


def load_table_specs(lake: Lake, source: str) -> list[TableSpec]:
    """Load a source's table specs from the configuration table, sorted by name."""
    return load_specs(get_config_table(lake).read(), source)


def prepare_environment(
    lake: Lake, config_folder: str, environment: str, *, run_id: str | None = None
) -> None:
    """Create the layers, then sync the configuration table with the files in ``config_folder``.

    A malformed file or duplicate setting fails the job, and files with no settings are ignored.
    In both cases the table is left unchanged.
    """
    log = RunLog(lake, "environment_prep", environment, run_id)
    with log.stage("create_layers"):
        lake.create_layers()
        error_log_table(lake)
        config_table = get_config_table(lake).create(documents.ENTRY_SCHEMA)

    with log.stage("load_config", folder=config_folder):
        documents_df = read_documents(lake.spark, config_folder)
        with staged(documents.get_loadable_files(documents_df)) as config_files_df:
            file_count = documents.require_well_formed(config_files_df)
            try:
                full_sync(
                    config_table,
                    documents.flatten(config_files_df),
                    documents.ENTRY_KEY,
                )
            except DuplicateKeys as error:
                raise ConfigError(
                    f"A setting is stated more than once. {error}"
                ) from error

    user = lake.spark.range(1, numPartitions=1).select(F.current_user()).first()[0]
    log.log_run(SUCCESS, file_count, {"folder": config_folder, "user": user})
