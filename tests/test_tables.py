"""Test path-based tables, catalog tables, logs, and scratch storage."""

from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from smeltery.errors import ConfigError, WriteConflict
from smeltery.session import run_concurrently
from smeltery.sources.lake import LAYERS, Lake
from smeltery.sources.scratch import materialize, staged
from smeltery.sources.storage import Storage
from tests.samples import frame, collect_sorted_tuples, values
from tests.stops import SimulatedCrash, stop_before_publication


@pytest.fixture(params=[None, "spark_catalog"])
def any_lake(request, spark):
    return Lake.scratch(spark, request.param)


def collect_stream(source, tmp_path):
    rows = []
    writer = source.stream().writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(collect_sorted_tuples(batch_df))
    )
    checkpoint = str(tmp_path / "checkpoint")
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
    return rows


def test_append_adds_new_columns_and_fills_missing_ones_with_null(spark, any_lake):
    table = any_lake.table("bronze", "t")
    table.append(frame(spark, "a int, b string", [(1, "x")]))
    assert table.append(frame(spark, "c double, A int", [(0.5, 2), (1.5, 3)])) == 2
    stored_df = any_lake.table("bronze", "t").read()
    assert stored_df.columns == ["a", "b", "c"]
    assert collect_sorted_tuples(stored_df) == [
        (1, "x", None),
        (2, None, 0.5),
        (3, None, 1.5),
    ]


def test_append_rejects_column_type_mismatch(spark, any_lake):
    with pytest.raises(TypeError, match="a:string"):
        any_lake.table("bronze", "t").create("a int").append(
            frame(spark, "a string", [("x",)])
        )


def test_overwrite_replaces_rows_and_optionally_keeps_existing_columns(spark, any_lake):
    table = any_lake.table("silver", "t")
    table.overwrite(frame(spark, "a int, b string", [(1, "x")]))
    table.overwrite(frame(spark, "c int, a string", [(3, "two")]), keep_columns=True)
    assert collect_sorted_tuples(table.read()) == [("two", None, 3)]
    table.overwrite(table.read().select("c"))
    assert collect_sorted_tuples(table.read()) == [(3,)]


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, any_lake, write):
    table = any_lake.table("silver", "t")
    table.overwrite(spark.range(2), {"step": 1})
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('staged'), id) AS id"
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df, {"step": 2})
    assert (values(table.read(), "id"), table.mark("step")) == ([0, 1], 1)


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_write_based_on_stale_version_raises_conflict(spark, any_lake, write):
    table = any_lake.table("silver", "t").create("id bigint")
    stale_version = table.version()
    any_lake.table("silver", "t").append(spark.range(1))
    with pytest.raises(WriteConflict):
        getattr(table, write)(spark.range(5, 6), based_on=stale_version)
    assert values(table.read(), "id") == [0]


def test_concurrent_log_appends_are_all_committed(spark, any_lake):
    logs = [any_lake.log("t", "id bigint") for _ in range(8)]
    run_concurrently(
        spark,
        [partial(log.append, spark.range(n, n + 1)) for n, log in enumerate(logs)],
    )
    assert values(logs[0].read(), "id") == list(range(8))


def test_failed_log_append_is_not_visible_to_readers(spark, lake, tmp_path):
    log = lake.log("t", "id bigint")
    log.append(spark.range(1))
    with patch.object(Storage, "move", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        log.append(spark.range(5, 6))
    assert collect_stream(log, tmp_path) == collect_sorted_tuples(log.read()) == [(0,)]


def test_stream_reads_only_committed_appends_exactly_once(spark, lake, tmp_path):
    table = lake.table("bronze", "t")
    table.append(spark.range(2))
    with stop_before_publication(0), pytest.raises(SimulatedCrash):
        table.append(spark.range(5, 6))
    table.compact()
    with patch.object(Storage, "move", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        table.append(spark.range(2, 3))
    reopened = lake.table("bronze", "t")
    assert (
        collect_stream(reopened, tmp_path)
        == collect_sorted_tuples(reopened.read())
        == [(0,), (1,), (2,)]
    )


def test_compaction_preserves_rows_and_retains_superseded_files(spark, lake):
    table = lake.table("bronze", "t")
    table.append(frame(spark, "a int", [(1,), (1,), (None,)]))
    table.append(frame(spark, "b int", [(2,), (3,)]))
    original_df = table.read()
    table.compact()
    assert table.file_count() == 1
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(original_df)
    assert len(table.superseded()) == 2


def test_compaction_skips_large_files(spark, lake):
    table = lake.table("bronze", "t")
    table.append(spark.range(100_000, numPartitions=1))
    (large_file_folder,) = table.version().folders
    table.append(spark.range(4, numPartitions=4))
    table.compact(target_bytes=100_000)
    assert large_file_folder in table.version().folders
    assert (table.file_count(), table.read().count()) == (2, 100_004)


def test_reading_a_missing_table_fails(lake):
    with pytest.raises(FileNotFoundError):
        lake.table("gold", "absent").read()


@pytest.mark.parametrize("name", ["", "..", "a/b", "_versions", "a.b"])
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ConfigError):
        lake.table("bronze", name)


def test_catalog_lake_supports_existing_managed_tables(spark):
    lake = Lake.scratch(spark, catalog="spark_catalog")
    lake.create_layers()
    assert all(
        spark.catalog.databaseExists(lake.schema_prefix + layer) for layer in LAYERS
    )

    name = f"{lake.schema_prefix}silver.grown"
    table = lake.table("silver", "grown")
    frame(spark, "a int, part string", [(1, "x")]).write.saveAsTable(
        name, partitionBy="part"
    )
    table.append(frame(spark, "b int, part string", [(2, "y")]), {"step": 1})
    assert collect_sorted_tuples(spark.table(name), "a", "part", "b") == [
        (None, "y", 2),
        (1, "x", None),
    ]
    table.append(table.read())
    table.compact()
    assert (spark.table(name).count(), table.file_count(), table.mark("step")) == (
        4,
        2,
        1,
    )
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 2
    assert spark.catalog.getTable(name).tableType == "MANAGED"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )
    paths_before = set(checkpoint_dir.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before
