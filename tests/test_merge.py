"""Tests for full syncs, upserts and record versioning."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from smeltery.errors import DuplicateKeys
from smeltery.operators.merge import full_sync, merge_into
from smeltery.operators.versions import (
    join_as_of,
    build_change_feed,
    current_rows,
    build_scd2_history,
)
from smeltery.sources.keyed import KeyedTable, key_range_partition
from smeltery.sources.lake import Lake
from tests.samples import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    frame,
    collect_sorted_tuples,
    values,
)

KEY_VALUE_SCHEMA = "id int, value string"
LOAD_SCHEMA = f"{KEY_VALUE_SCHEMA}, ctrl_timestamp string"
EXISTING_ROWS = [(1, "a"), (2, "b"), (3, None), (4, "d")]


@pytest.fixture
def table(spark, lake):
    target = lake.table("silver", "t")
    target.overwrite(frame(spark, KEY_VALUE_SCHEMA, EXISTING_ROWS))
    return target


def test_full_sync_makes_target_match_source(spark, table):
    rows = [(1, "A"), (2, None), (3, None), (5, "e")]
    actions_df = full_sync(table, frame(spark, KEY_VALUE_SCHEMA, rows), ["id"])
    expected = ["update", "update", "unchanged", "delete", "insert"]
    assert collect_sorted_tuples(actions_df, "id", "action") == list(
        enumerate(expected, start=1)
    )
    assert collect_sorted_tuples(table.read()) == rows


@pytest.mark.parametrize("rows", [EXISTING_ROWS, []], ids=["equal", "empty"])
def test_full_sync_skips_write_for_unchanged_or_empty_source(spark, table, rows):
    actions_df = full_sync(table, frame(spark, KEY_VALUE_SCHEMA, rows), ["id"])
    assert values(actions_df, "action") == ["unchanged"] * 4
    assert table.version().number == 1


def test_full_sync_rejects_duplicate_source_keys(spark, table):
    with pytest.raises(DuplicateKeys, match="'id': 7"):
        full_sync(table, frame(spark, KEY_VALUE_SCHEMA, [(7, "x"), (7, "x")]), ["id"])
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


@pytest.mark.parametrize("catalog", [None, "spark_catalog"])
def test_upserts_replace_all_rows_of_a_key(spark, catalog):
    table, expected = Lake.scratch(spark, catalog).table("silver", "t"), []
    target = KeyedTable(table, ["id"], F.col("id") % 2).create(KEY_VALUE_SCHEMA)
    for rows in (
        [],
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d")],
        [],
        [(3, "e")],
        [(2, "f")],
    ):
        target.upsert(frame(spark, KEY_VALUE_SCHEMA, rows))
        expected = sorted([row for row in expected if row[0] not in dict(rows)] + rows)
        assert collect_sorted_tuples(target.read()) == expected
    table.compact()
    assert collect_sorted_tuples(table.read(), "id", "value") == expected


def test_merge_rewrites_only_affected_partitions(spark, lake):
    def get_max_per_key(df):
        return df.groupBy("id").agg(F.max("value").alias("value"))

    target = KeyedTable(
        lake.table("silver", "t"), ["id"], key_range_partition("id", digits=1)
    )
    initial_df = spark.range(100).selectExpr("id", "1 AS value")
    updates_df = spark.range(98, 101).selectExpr("id", "int(id % 2 * 2) AS value")
    merge_into(target, initial_df, get_max_per_key)
    files_before = set(target.read().inputFiles())
    merge_into(target, updates_df, get_max_per_key)
    files_after = set(target.read().inputFiles())
    assert (len(files_before & files_after), len(files_after - files_before)) == (9, 2)
    assert collect_sorted_tuples(target.read()) == collect_sorted_tuples(
        get_max_per_key(initial_df.union(updates_df))
    )


def test_current_rows_picks_latest_load_and_breaks_ties_by_max_value(spark):
    rows = [(1, "z", MONDAY), (1, None, TUESDAY), (1, "a", TUESDAY), (1, "B", TUESDAY)]
    assert collect_sorted_tuples(
        current_rows(frame(spark, LOAD_SCHEMA, rows), ["id"])
    ) == [(1, "a", TUESDAY)]


def test_change_feed_deletes_and_reinserts_key_missing_from_one_snapshot(spark):
    rows = [
        (1, "a", MONDAY),
        (1, "a", WEDNESDAY),
        (2, "b", TUESDAY),
        (2, None, WEDNESDAY),
    ]
    loads_df = frame(spark, LOAD_SCHEMA, rows)
    assert collect_sorted_tuples(build_change_feed(loads_df, loads_df, "id")) == [
        (MONDAY, 1, "a", "insert", ""),
        (TUESDAY, 1, "a", "delete", ""),
        (TUESDAY, 2, "b", "insert", ""),
        (WEDNESDAY, 1, "a", "insert", ""),
        (WEDNESDAY, 2, None, "update", "value"),
    ]


def test_scd2_creates_new_version_when_value_reverts(spark):
    loads_df = frame(
        spark, LOAD_SCHEMA, [(1, "a", MONDAY), (1, "b", TUESDAY), (1, "a", WEDNESDAY)]
    )
    assert collect_sorted_tuples(build_scd2_history(loads_df, "id", ["value"])) == [
        (1, 1, "a", MONDAY, TUESDAY, False),
        (1, 2, "b", TUESDAY, WEDNESDAY, False),
        (1, 3, "a", WEDNESDAY, None, True),
    ]


def test_as_of_join_uses_latest_load_on_or_before_date(spark):
    loads_df = frame(
        spark, LOAD_SCHEMA, [(1, "a", TUESDAY), (1, None, WEDNESDAY), (2, "b", MONDAY)]
    )
    dates_df = frame(
        spark, "id int, day date", [(1, date(2024, 4, day)) for day in (1, 2, 9)]
    )
    joined_rows = collect_sorted_tuples(
        join_as_of(dates_df, loads_df, "id", "day", ["value"])
    )
    assert [value for _, _, value in joined_rows] == [None, "a", None]
