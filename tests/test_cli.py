"""End-to-end CLI tests, from CSV files on disk to reports. All input data is synthetic."""

import json
import shutil
from pathlib import Path

import pytest

from smeltery.cli import discover_queries, main
from smeltery.examples import paid_sales
from smeltery.sources.lake import Lake
from tests.awkward import RETAIL_CONFIG
from tests.samples import bronze_sales, sale, collect_sorted_tuples, values, write_files

SALES_HEADER = (
    "order_id,order_date,customer_id,product_id,store_id,quantity,unit_price,discount,revenue,"
    "receipt_ref"
)
FILES = {
    "conf/retail.yml": RETAIL_CONFIG.read_text(),
    "raw/week 1/sales.csv": f"""{SALES_HEADER}
0RD00000001,31/12/2023,C000001,P0001,1,2,5.0,0.0,10.0,r1
0RD00000002,"January 05, 2024",C000002,P0001,1,3,5.0,0.0,15.0,r2
ORD00000003,2024-01-06,C000002,P0001,1,1,5.0,0.0,5.0,r3
""",
    "raw/week 2/sales.csv": f"""{SALES_HEADER},channel
0RD00000002,2024-01-05,C000002,P0001,1,3,5.0,0.0,15.0,r2,web
0RD00000004,2024-01-07,C000002,P0001,1,,5.0,0.0,5.0
""",
    "raw/customers.csv": "customer_id,customer_name\nC000001,Ada\nC000002,Bo",
    "raw/products.csv": "product_id,product_name\nP0001,Bar",
    "raw/stores.csv": "store_id,store_name\n1,Quay",
    "raw/calendar.csv": "calendar_date,is_holiday\n2023-12-31,true",
}
EXPECTED_MONTHLY_METRICS = [(2023, 12, 10.0, None, None), (2024, 1, 15.0, 10.0, 50.0)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    lake_dir = tmp_path_factory.mktemp("lake")
    write_files(lake_dir, FILES)
    assert main(["run-all", str(lake_dir), "--types", "store_id=bigint"]) == 0
    return str(lake_dir)


@pytest.fixture
def stored(spark, root):
    return lambda name: Lake(spark, root).table(*name.split(".")).read()


def test_run_all_populates_every_layer(stored):
    assert stored("bronze.bronze_sales").count() == 5
    assert ("store_id", "bigint") in stored("bronze.bronze_sales").dtypes
    assert values(stored("silver.silver_sales"), "channel") == [None, "web"]
    assert values(stored("quarantine.retail_sales"), "order_id") == ["ORD00000003"]
    assert (
        collect_sorted_tuples(stored("gold.monthly_metrics"))
        == EXPECTED_MONTHLY_METRICS
    )
    assert values(stored("gold.lapsed_customers"), "customer_name") == ["Ada"]


def test_jobs_are_idempotent(root, stored):
    for command in (
        ["prepare"],
        ["bronze"],
        ["silver", "--resume"],
        ["gold"],
        ["refresh"],
    ):
        assert main([*command, root]) == 0
    assert stored("bronze.bronze_sales").count() == 5
    assert (
        collect_sorted_tuples(stored("gold.monthly_metrics"))
        == EXPECTED_MONTHLY_METRICS
    )


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("merge-orders", "silver.orders", 2),
        ("sync-export customers", "silver.customers_snapshot", 2),
        ("withdraw sales 2020-01-01 2020-02-01", "bronze.bronze_sales", 5),
        ("erase", "silver.silver_customers", 2),
        ("compact bronze.bronze_sales", "bronze.bronze_sales", 5),
        ("stream bronze-sales", "bronze.bronze_sales", 5),
        ("stream silver-sales", "silver.live_sales", 2),
        ("stream monthly-metrics", "gold.live_monthly_metrics", 2),
        ("stream loyalty-tiers", "gold.live_loyalty_tiers", 2),
        ("stream customers", "silver.live_customers", 2),
        ("stream error-bursts", "log.live_error_bursts", 0),
        ("stream failure-alerts", "log.live_failure_alerts", 0),
        ("query customer_rfm --publish gold.rfm", "gold.rfm", 2),
        ("query late_arrivals --publish gold.delays", "gold.delays", 1),
        ("query csv_malformed_lines --publish quarantine.lines", "quarantine.lines", 1),
        ("query config_file_check --publish config.files", "config.files", 1),
        ("query cluster_peak_load --publish log.load", "log.load", 1),
    ],
)
def test_command_produces_expected_row_count(root, stored, command, table, rows):
    subcommand, *args = command.split()
    assert main([subcommand, root, *args]) == 0
    assert stored(table).count() == rows


def test_silver_rebuild_preserves_replayed_rows(spark, root, tmp_path):
    lake_copy = str(shutil.copytree(root, tmp_path / "lake"))
    for command in (["replay-quarantine", lake_copy, "sales"], ["silver", lake_copy]):
        assert main(command) == 0
        lake = Lake(spark, lake_copy)
        assert "0RD00000003" in values(
            lake.table("silver", "silver_sales").read(), "order_id"
        )
        assert lake.table("quarantine", "retail_sales").read().isEmpty()


def test_custom_transformations_run_on_catalog_tables_with_shared_run_id(
    spark, tmp_path
):
    config = FILES["conf/retail.yml"].replace(
        ": transform_sales", ": transform_paid_sales"
    )
    write_files(tmp_path, {**FILES, "conf/retail.yml": config})
    spark.sql("CREATE SCHEMA own_bronze")
    existing_df = bronze_sales(spark, sale(8, quantity=4), sale(9, quantity=-1))
    existing_df.write.saveAsTable("own_bronze.bronze_sales")
    lake_args = [str(tmp_path), "--catalog", "spark_catalog", "--schema-prefix", "own_"]
    run_args = ["--run-id", "r7", "--transformations", paid_sales.__file__]
    assert main(["run-all", *lake_args, *run_args]) == 0
    assert values(spark.table("own_silver.silver_sales"), "gross_amount") == [
        10.0,
        15.0,
        40.0,
    ]
    assert values(spark.table("own_gold.monthly_metrics"), "monthly_revenue") == [
        10.0,
        10.0,
        15.0,
    ]
    steps = set(
        collect_sorted_tuples(spark.table("own_log.run_log"), "run_id", "pipeline_name")
    )
    assert len(steps) == 4 and {run_id for run_id, _ in steps} == {"r7"}

    assert main(["merge-orders", *lake_args]) == 1
    failures_df = spark.table("own_log.run_log").where("status = 'FAILED'")
    assert values(failures_df, "pipeline_name") == ["merge_orders"]


def test_query_on_extract_matches_lake_results(spark, root, tmp_path):
    extract_dir = str(tmp_path / "extract")
    output_dir = str(tmp_path / "out")
    assert main(["extract", root, extract_dir]) == 0
    assert main(["query", extract_dir, "raw_to_gold", "--out", output_dir]) == 0
    assert (
        collect_sorted_tuples(spark.read.parquet(output_dir))
        == EXPECTED_MONTHLY_METRICS
    )


def test_tables_and_reports_can_be_printed(root, capsys):
    assert main(["show", root, "gold.store_metrics"]) == 0
    assert "Quay" in capsys.readouterr().out
    assert main(["show", root, "log.run_log", "--rows", "100"]) == 0
    assert "silver_to_gold" in capsys.readouterr().out
    assert main(["query", root, "table_yield_trend"]) == 0
    assert "|0.4 " in capsys.readouterr().out


def test_source_supports_custom_table_names_and_columns(spark, tmp_path):
    def make_table_config(name, primary_key):
        return {
            "name": name,
            "bronze_target_schema": "bronze",
            "bronze_table_name": name.title(),
            "silver_target_schema": "refined",
            "silver_table_name": f"Good_{name.title()}",
            "transformation_function": f"transform_{name}",
            "primary_key_column": primary_key,
        }

    primary_keys = {
        "sales": "order_id",
        "customers": "customer_id",
        "stores": "store_id",
    }
    tables = [make_table_config(name, key) for name, key in primary_keys.items()]
    files = {
        "conf/web.json": json.dumps({"source": {"web": {"tables": tables}}}),
        "raw/sales.csv": "order_id,Order_Date,store_id,customer_id,revenue\n1,2023-05-06,S1,7,2",
        "raw/customers.csv": "customer_id,age\n7,31",
        "raw/stores.csv": "store_id,city\nS1,Northby",
    }
    write_files(tmp_path, files)
    catalog_args = ["--catalog", "spark_catalog", "--schema-prefix", "web_"]
    assert main(["run-all", str(tmp_path), "--source", "web", *catalog_args]) == 0
    assert spark.table("web_refined.Good_Sales").count() == 1
    assert collect_sorted_tuples(spark.table("web_gold.store_metrics")) == [
        ("S1", None, 2.0, 1, 2.0, 1)
    ]
    assert main(["silver", str(tmp_path), "--source", "retail"]) == 1


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    write_files(tmp_path, {"conf/bad.yml": "tables: []"})
    assert main(["run-all", str(tmp_path)]) == 1
    assert "bad.yml: no_source" in capsys.readouterr().err


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}`" not in query_docs
    ] == []
