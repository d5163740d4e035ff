"""Tests for the bronze, silver and gold jobs, including failure recovery."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from smeltery.config.specs import TableSpec
from smeltery.entities import (
    AUDIT_COLUMNS,
    CUSTOMERS,
    LOAD_TIME,
    SALES,
    TYPE_MASKS,
    STORES,
)
from smeltery.errors import JobFailed, JobRefused, WriteConflict
from smeltery.operators.cleaning import checked_rows, clean
from smeltery.plans.bronze import BronzeLoader, LoadResult, load_bronze
from smeltery.plans.gold import publish_gold
from smeltery.plans.runlog import error_log_table, run_log_table
from smeltery.plans.silver import refine_silver
from smeltery.sources.csv_files import open_csv_files
from smeltery.sources.files import list_files
from smeltery.sources.lake import Lake
from tests.samples import (
    MONDAY,
    TUESDAY,
    bronze_sales,
    frame,
    sale,
    collect_sorted_tuples,
    values,
    write_files,
)
from tests.stops import SimulatedCrash, stop_before_publication

SALES_SPEC, CUSTOMERS_SPEC, STORES_SPEC = map(
    TableSpec.default, (SALES, CUSTOMERS, STORES)
)


def test_bronze_ingests_each_file_once_and_evolves_schema(lake, tmp_path):
    file_contents = {
        "raw/a/sales.csv": "id,due_date\n1,2024-01-02",
        "raw/a/other.csv": "id\n9",
    }
    first_path, _ = write_files(tmp_path, file_contents)
    load_results = load_bronze(lake, [SALES_SPEC], "dev", MONDAY)
    assert load_results == {"sales": LoadResult(1, 1, ["id", "due_date"])}

    (second_path,) = write_files(
        tmp_path, {"raw/b/sales.csv": "Tip,DUE_DATE,id\n0.5,02/01/2024,x"}
    )
    assert load_bronze(lake, [SALES_SPEC], "dev", TUESDAY) == {
        "sales": LoadResult(1, 1, ["tip"])
    }
    assert load_bronze(lake, [SALES_SPEC], "dev") == {"sales": LoadResult(0, 0, [])}

    bronze_df = SALES_SPEC.bronze(lake).read()
    assert bronze_df.drop(TYPE_MASKS).columns == [
        *AUDIT_COLUMNS,
        "id",
        "due_date",
        "tip",
    ]
    assert collect_sorted_tuples(bronze_df.drop(TYPE_MASKS)) == [
        ("sales.csv", first_path, MONDAY, "1", "2024-01-02", None),
        ("sales.csv", second_path, TUESDAY, "x", "02/01/2024", 0.5),
    ]


@pytest.mark.parametrize("runs", [["a", "b", "c"], ["c", "ab"], ["abc"]], ids="-".join)
def test_type_widening_is_lossless_for_any_file_order_and_batching(
    spark, lake, tmp_path, runs
):
    file_contents = {
        "a": "amount,code,seen,late\n10,007,2024-01-02,",
        "b": "amount,code,seen,late\n12.5,1.50,2024-01-03 04:05:06,",
        "c": "amount,code,late\n3000000000,x,TRUE",
    }
    for run in runs:
        write_files(
            tmp_path, {f"raw/{name}/sales.csv": file_contents[name] for name in run}
        )
        BronzeLoader(lake, SALES_SPEC).load(list_files(spark, lake.raw_folder))
    bronze_df = SALES_SPEC.bronze(lake).read().select("amount", "code", "seen", "late")
    assert [dtype for _, dtype in bronze_df.dtypes] == [
        "double",
        "string",
        "timestamp",
        "boolean",
    ]
    assert collect_sorted_tuples(
        bronze_df.withColumn("seen", bronze_df.seen.cast("string"))
    ) == [
        (10.0, "007", "2024-01-02 00:00:00", None),
        (12.5, "1.50", "2024-01-03 04:05:06", None),
        (3e9, "x", None, True),
    ]


@pytest.mark.parametrize(
    ("source", "files_per_batch"), [("retail", 1), ("retail", 3), ("web", 2)]
)
def test_silver_does_not_depend_on_the_batch_size(
    spark, lake, tmp_path, source, files_per_batch
):
    file_contents = [
        "store_id\n1",
        "store_id,store_name\n2,x\n2,y",
        "store_id,store_name\n3,x\n3,y",
    ]
    write_files(
        tmp_path, {f"raw/{n}/stores.csv": text for n, text in enumerate(file_contents)}
    )
    spec = replace(STORES_SPEC, source=source)
    BronzeLoader(lake, spec, None, files_per_batch).load(
        list_files(spark, lake.raw_folder)
    )
    refine_silver(lake, [spec], "dev")
    expected = [(2, "x"), (2, "y"), (3, "x"), (3, "y")]
    assert (
        collect_sorted_tuples(spec.silver(lake).read(), "store_id", "store_name")
        == expected
    )


def test_declared_type_overrides_inference(lake, tmp_path):
    write_files(tmp_path, {"raw/sales.csv": "coupon,quantity,revenue\n007,007,10"})
    load_bronze(lake, [SALES_SPEC], "dev", types={"coupon": "string", "absent": "int"})
    bronze_df = SALES_SPEC.bronze(lake).read().drop(*AUDIT_COLUMNS)
    assert (
        collect_sorted_tuples(bronze_df) == [("007", 7, 10.0)]
        and ("revenue", "double") in bronze_df.dtypes
    )


def test_catalog_load_is_not_repeated_after_crash_before_commit_marker(spark, tmp_path):
    write_files(tmp_path, {"sales.csv": "order_id\n1"})
    lake = Lake.scratch(spark, "spark_catalog")
    files_df = list_files(spark, str(tmp_path))
    failing_loader = BronzeLoader(lake, SALES_SPEC)
    with patch.object(
        failing_loader.table, "_record", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        failing_loader.load(files_df)
    BronzeLoader(lake, SALES_SPEC).load(files_df)
    assert values(SALES_SPEC.bronze(lake).read(), "order_id") == ["1"]


def test_overwritten_file_is_reloaded(lake, tmp_path):
    for text in ("id\n1", "id\n22"):
        write_files(tmp_path, {"raw/sales.csv": text})
        load_bronze(lake, [SALES_SPEC], "dev")
    assert values(SALES_SPEC.bronze(lake).read(), "id") == [1, 22]


@pytest.mark.parametrize("publication", range(4))
def test_rows_are_loaded_exactly_once_after_crash_at_any_commit(
    spark, lake, tmp_path, publication
):
    write_files(tmp_path, {f"raw/{n}/sales.csv": f"id\n{n}\n{n}" for n in range(3)})
    failing_loader = BronzeLoader(lake, SALES_SPEC, files_per_batch=2)
    with stop_before_publication(publication), pytest.raises(SimulatedCrash):
        failing_loader.load(list_files(spark, lake.raw_folder))
    write_files(tmp_path, {"raw/late/sales.csv": "id\n3"})
    load_bronze(lake, [SALES_SPEC], "dev")
    assert values(SALES_SPEC.bronze(lake).read(), "id") == [0, 0, 1, 1, 2, 2, 3]


def test_loader_appends_nothing_on_write_conflict(spark, lake, tmp_path, monkeypatch):
    write_files(tmp_path, {"raw/sales.csv": "id\n1"})
    files_df = list_files(spark, lake.raw_folder)

    def open_after_concurrent_load(*args):
        monkeypatch.undo()
        BronzeLoader(lake, SALES_SPEC).load(files_df)
        return open_csv_files(*args)

    monkeypatch.setattr(
        "smeltery.plans.bronze.open_csv_files", open_after_concurrent_load
    )
    with pytest.raises(WriteConflict):
        BronzeLoader(lake, SALES_SPEC).load(files_df)
    assert values(SALES_SPEC.bronze(lake).read(), "id") == [1]


@pytest.fixture
def loaded_lake(spark, lake):
    SALES_SPEC.bronze(lake).append(
        bronze_sales(spark, sale(1), sale(1), sale(2, product_id="?"))
    )
    stores_df = frame(
        spark, "store_id bigint, ctrl_timestamp string", [(1, MONDAY), (2, MONDAY)]
    )
    STORES_SPEC.bronze(lake).append(stores_df)
    return lake


def test_silver_is_idempotent_and_logs_record_counts(loaded_lake):
    for _ in range(2):
        refine_silver(loaded_lake, [SALES_SPEC], "dev")
    assert values(SALES_SPEC.silver(loaded_lake).read(), "order_id") == ["0RD00000001"]
    assert values(SALES_SPEC.quarantine(loaded_lake).read(), "failed_columns") == [
        "product_id"
    ]
    first_info, second_info = values(run_log_table(loaded_lake).read(), "info_json")
    assert first_info == second_info
    assert (
        '"records_before": 3, "records_after": 1, "records_rejected": 1' in first_info
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"transformation": "transform_missing"},
        {"bronze_table": "absent"},
        {"silver_schema": None},
        {"key_formats": {"absent": None}},
        {"key_formats": {"order_id": "a)(b"}},
    ],
    ids=str,
)
def test_silver_fails_fast_on_misconfigured_table(loaded_lake, fault):
    with pytest.raises(JobRefused):
        refine_silver(loaded_lake, [replace(SALES_SPEC, **fault), STORES_SPEC], "dev")
    assert not STORES_SPEC.silver(loaded_lake).exists()
    assert values(error_log_table(loaded_lake).read(), "stage") == ["processing_sales"]
    assert values(run_log_table(loaded_lake).read(), "status") == ["FAILED"]


def test_resume_reprocesses_only_incomplete_or_stale_tables(spark, loaded_lake):
    specs = [SALES_SPEC, STORES_SPEC]

    def get_silver_versions():
        return [spec.silver(loaded_lake).version().number for spec in specs]

    with pytest.raises(JobRefused):
        refine_silver(
            loaded_lake, [SALES_SPEC, replace(STORES_SPEC, transformation=None)], "dev"
        )
    refine_silver(loaded_lake, specs, "dev", resume=True)
    assert get_silver_versions() == [1, 1]
    SALES_SPEC.bronze(loaded_lake).append(bronze_sales(spark, sale(3)))
    refine_silver(loaded_lake, specs, "dev", resume=True)
    assert get_silver_versions() == [2, 1]


def test_custom_transformation_is_resolved_by_name(loaded_lake):
    custom_transformations = {
        "open_stores": lambda bronze_df, formats: clean(
            bronze_df.where("store_id > 1"), formats
        )
    }
    spec = replace(STORES_SPEC, transformation="open_stores")
    refine_silver(loaded_lake, [spec], "dev", transformations=custom_transformations)
    assert values(spec.silver(loaded_lake).read(), "store_id") == [2]


def test_silver_and_quarantine_share_single_bronze_scan(spark, loaded_lake):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def count_and_validate(bronze_df, formats):
        return checked_rows(bronze_df.mapInArrow(count_rows, bronze_df.schema), formats)

    refine_silver(
        loaded_lake,
        [SALES_SPEC],
        "dev",
        transformations={"transform_sales": count_and_validate},
    )
    assert rows_scanned.value == 3


def test_gold_publishes_four_metric_tables(spark, lake):
    sales = [
        sale(1, order_date="2023-11-05", customer_id="C000002", revenue=4.0),
        sale(2, order_date="2023-11-06", customer_id="C000002", revenue=-4.0),
        sale(3, order_date="2024-01-31", revenue=10.0),
        sale(4, order_date="2024-02-01", revenue=15.0, store_id=2),
        sale(5, order_date="soon", revenue=5.0),
    ]
    SALES_SPEC.silver(lake).overwrite(clean(bronze_sales(spark, *sales), {}).valid)
    ids_df = spark.range(1, 4).selectExpr("id", f"'{MONDAY}' AS {LOAD_TIME}")
    STORES_SPEC.silver(lake).overwrite(ids_df.withColumnRenamed("id", "store_id"))
    CUSTOMERS_SPEC.silver(lake).overwrite(
        ids_df.selectExpr("'C00000' || id AS customer_id", "*")
    )
    publish_gold(lake, [SALES_SPEC, CUSTOMERS_SPEC, STORES_SPEC], "dev")

    def read_gold_rows(table_name, *columns):
        return collect_sorted_tuples(lake.table("gold", table_name).read(), *columns)

    assert read_gold_rows("monthly_metrics") == [
        (2023, 11, 0.0, None, None),
        (2024, 1, 10.0, 0.0, None),
        (2024, 2, 15.0, 10.0, 50.0),
    ]
    assert read_gold_rows("lapsed_customers", "customer_id", "base_orders") == [
        ("C000002", 2)
    ]
    ranks = read_gold_rows(
        "store_metrics", "store_id", "avg_order_value", "revenue_rank"
    )
    assert ranks == [(1, 15.0 / 4, 1), (2, 15.0, 1), (3, 0.0, 3)]
    assert read_gold_rows("loyalty_metrics") == [
        ("C000001", 3, 30.0, "Bronze"),
        ("C000002", 2, 0.0, "Bronze"),
        ("C000003", 0, 0.0, "Inactive"),
    ]
    assert values(run_log_table(lake).read(), "records_processed") == [1, 3, 3, 3]


def test_gold_fails_and_logs_error_when_silver_is_missing(lake):
    with pytest.raises(JobFailed, match="no table"):
        publish_gold(lake, [SALES_SPEC, CUSTOMERS_SPEC, STORES_SPEC], "dev")
    assert values(error_log_table(lake).read(), "stage") == ["gold_tables"]
