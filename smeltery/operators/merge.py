"""Merging new rows into stored tables: full syncs and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.errors import DuplicateKeys
from smeltery.functions.columns import quoted, struct_of
from smeltery.sources.keyed import KeyedTable
from smeltery.sources.scratch import materialize
from smeltery.sources.table import ProgressMarkers, Table


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    counts_df = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("row_count"))
    return counts_df.where(F.col("row_count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeys` with an example if any key is duplicated."""
    if duplicate := find_duplicate_keys(df, keys).first():
        raise DuplicateKeys(f"Keys must be unique, but found {duplicate.asDict()}")


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two snapshots, returning the ``old`` row, ``new`` row and ``action`` for every key.

    The action is ``insert``, ``delete``, ``update`` or ``unchanged``. Keys must be unique on both
    sides. Value comparison is null-safe, but null keys never match.
    """
    row_struct = F.expr(struct_of(old_df.columns))
    before_df = old_df.select(*map(quoted, keys), row_struct.alias("old"))
    after_df = new_df.select(*map(quoted, keys), row_struct.alias("new"))
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("update")
    )
    return before_df.join(after_df, list(keys), "full").withColumn("action", action)


def unchanged_diff(target_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a diff in :func:`compare_snapshots` format with every row marked ``unchanged``."""
    row_struct = F.expr(struct_of(target_df.columns))
    action = F.lit("unchanged").alias("action")
    return target_df.select(
        *map(quoted, keys), row_struct.alias("old"), row_struct.alias("new"), action
    )


def plan_full_sync(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the actions that sync the target to the source, in :func:`compare_snapshots` format.

    An empty source is treated as a failed export and produces no changes.
    """
    if source_df.isEmpty():
        return unchanged_diff(target_df, keys)
    require_unique(source_df, keys)
    return compare_snapshots(target_df, source_df, keys)


def full_sync(table: Table, source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the updates, inserts and deletes that sync the table to the source; return the diff.

    The write is atomic. It is skipped if there are no changes or the source is empty.
    """
    version = table.version()
    diff_df = materialize(compare_snapshots(table.read(version), source_df, keys))
    action_types = {
        action for (action,) in diff_df.select("action").distinct().collect()
    }
    if action_types <= {"delete"}:
        return unchanged_diff(table.read(version), keys)
    require_unique(diff_df.where(F.col("action") != "delete"), keys)
    if action_types != {"unchanged"}:
        synced_df = diff_df.where(F.col("action") != "delete").select("new.*")
        table.overwrite(synced_df, based_on=version)
    return diff_df


def merge_into(
    target: KeyedTable,
    source_df: DataFrame,
    reduce_by_key: Callable[[DataFrame], DataFrame],
    markers: ProgressMarkers | None = None,
) -> None:
    """Upsert rows into a table with one row per key, rewriting only the affected partitions.

    ``reduce_by_key`` must return one row per key with the same columns as its input.
    """

    def merge_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return reduce_by_key(existing_df.unionByName(new_df, allowMissingColumns=True))

    if target.table.exists():
        target.merge(source_df, merge_rows, markers)
    else:
        initial_df = reduce_by_key(source_df)
        target.create(initial_df.schema).table.overwrite(
            target.placed(initial_df), markers
        )
