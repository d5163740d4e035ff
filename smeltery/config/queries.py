"""Reports on the configuration of a lake or an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.config import documents, specs
from smeltery.config.documents import ENTRY_KEY
from smeltery.errors import ConfigError, DuplicateKeys
from smeltery.inputs import open_inputs
from smeltery.operators.merge import unchanged_diff, plan_full_sync


def config_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each config file's validation status and its source and table counts."""
    return documents.validate_config_files(
        open_inputs(spark, data_dir).table("config_files")
    )


def config_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the config files would change each stored entry.

    If the files fail validation, every entry is reported as unchanged.
    """
    inputs = open_inputs(spark, data_dir)
    stored_df = inputs.table("config_entries")
    parsed_df = documents.get_loadable_files(inputs.table("config_files"))
    try:
        documents.require_well_formed(parsed_df)
        actions_df = plan_full_sync(stored_df, documents.flatten(parsed_df), ENTRY_KEY)
    except (ConfigError, DuplicateKeys):
        actions_df = unchanged_diff(stored_df, ENTRY_KEY)
    return actions_df.select(
        *ENTRY_KEY,
        "action",
        F.col("old.key_value").alias("old_value"),
        F.col("new.key_value").alias("new_value"),
    )


def config_table_specs(
    spark: SparkSession, data_dir: str, catalog: str = "lake"
) -> DataFrame:
    """List every configured table with its qualified names and missing settings."""
    return specs.describe_tables(
        open_inputs(spark, data_dir).table("config_entries"), catalog
    )


def config_key_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every configured key column with the pattern that it must match."""
    return specs.extract_key_rules(open_inputs(spark, data_dir).table("config_entries"))
