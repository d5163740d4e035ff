"""Keyed tables whose upserts rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from smeltery.sources.scratch import staged
from smeltery.sources.table import ProgressMarkers, Table, as_struct

PARTITION_COLUMN = "ctrl_partition"
MAX_KEY_PARTITIONS = 4096


def key_range_partition(key: str, digits: int) -> Column:
    """Return a partition ID that ignores the key's last ``digits``, to co-locate a load's keys."""
    number = F.regexp_replace(F.col(key).cast("string"), "[^0-9]", "")
    prefix = F.ltrim(F.left(number, F.length(number) - digits), F.lit("0"))
    return F.pmod(F.xxhash64(prefix), F.lit(MAX_KEY_PARTITIONS))


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by an expression derived from its keys.

    ``partition`` must be a non-null integer with cardinality low enough to collect on the driver.
    Keys must not be null.
    """

    table: Table
    keys: Sequence[str]
    partition: Column

    def create(self, schema: StructType | str) -> KeyedTable:
        """Create an empty table if it does not exist."""
        columns = [*as_struct(schema), StructField(PARTITION_COLUMN, IntegerType())]
        self.table.create(StructType(columns), PARTITION_COLUMN)
        return self

    def placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION_COLUMN, self.partition.cast("int"))

    def partitions_of(self, df: DataFrame) -> list[int]:
        return [
            value
            for (value,) in self.placed(df)
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        ]

    def read(self, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.table.read()
        if partitions is not None:
            df = df.where(F.col(PARTITION_COLUMN).isin(list(partitions)))
        return df.drop(PARTITION_COLUMN)

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: ProgressMarkers | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``source_df`` with ``merge_fn(existing, new)``."""
        base = self.table.version()
        observation = Observation()
        partitions_metric = F.collect_set(self.partition.cast("int")).alias("touched")
        with staged(source_df.observe(observation, partitions_metric)) as updates_df:
            affected_partitions = list(observation.get["touched"])
            merged_df = self.placed(
                merge_fn(self.read(affected_partitions), updates_df)
            )
            self.table.replace_partitions(merged_df, affected_partitions, marks, base)

    def upsert(self, df: DataFrame, marks: ProgressMarkers | None = None) -> None:
        """Replace all rows with matching keys and insert rows with new keys."""

        def replace_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            update_keys = updates_df.select(*self.keys).distinct()
            return existing_df.join(update_keys, list(self.keys), "anti").unionByName(
                updates_df
            )

        self.merge(df, replace_by_key, marks)
