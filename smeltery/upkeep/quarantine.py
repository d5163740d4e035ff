"""Repair and reprocess quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.columns import quoted, required_fields
from smeltery.functions.keys import KeyFormats
from smeltery.operators.cleaning import (
    FAILED_COLUMNS,
    REPLAYED,
    deduplicate,
    is_repairable,
    with_repaired_keys,
)
from smeltery.operators.joins import join_null_safe
from smeltery.sources.scratch import materialize, staged
from smeltery.sources.table import Table


def replay(
    quarantine_table: Table, silver_table: Table, key_formats: KeyFormats
) -> DataFrame:
    """Repair typos in quarantined keys and move the rows that then pass validation into silver.

    Returns each recovered row with its ``source_rows`` and its ``outcome``: ``inserted`` or
    ``already_present``. Silver is written first, so an interruption loses no data and a retry
    finds those rows already present. Subsequent silver job runs apply the same repairs.
    """
    quarantine_version = quarantine_table.version()
    silver_version = silver_table.version()
    quarantined_df = quarantine_table.read(quarantine_version)
    can_repair = F.expr(is_repairable(key_formats))
    repaired_df = with_repaired_keys(
        quarantined_df.where(can_repair).drop(FAILED_COLUMNS), key_formats
    )
    join_keys = [field.name for field in required_fields(repaired_df)]

    with staged(deduplicate(repaired_df, count_as="source_rows")) as recovered_df:
        # Silver is the large side, so reduce it with a semi join before the left join.
        silver_df = silver_table.read(silver_version).select(*map(quoted, join_keys))
        existing_df = join_null_safe(
            silver_df, recovered_df.select(silver_df.columns), join_keys, "semi"
        )
        existing_df = existing_df.distinct().withColumn(
            "outcome", F.lit("already_present")
        )
        joined_df = join_null_safe(recovered_df, existing_df, join_keys, "left")
        outcomes_df = materialize(joined_df.fillna({"outcome": "inserted"}))

    if not outcomes_df.isEmpty():
        inserts_df = outcomes_df.where(F.col("outcome") == "inserted").drop(
            "source_rows", "outcome"
        )
        silver_table.append(inserts_df, based_on=silver_version)
        quarantine_table.overwrite(
            quarantined_df.where(~can_repair),
            {REPLAYED: 1},
            based_on=quarantine_version,
        )
    return outcomes_df.select(*map(quoted, join_keys), "source_rows", "outcome")
