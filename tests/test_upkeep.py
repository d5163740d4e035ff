"""Test that incremental jobs are idempotent and give the same results when resumed after a crash."""

import pyarrow.parquet as pq
import pytest

from smeltery.config.specs import TableSpec
from smeltery.entities import CUSTOMERS, LOAD_TIME, SALES, STORES
from smeltery.operators.cleaning import clean
from smeltery.plans.gold import publish_gold
from smeltery.plans.silver import refine_silver
from smeltery.plans.transformations import Cleaner
from smeltery.sources.lake import Lake
from smeltery.upkeep import exports, quarantine
from smeltery.upkeep.erasure import erase_customers
from smeltery.upkeep.rollback import roll_back_loads
from smeltery.upkeep.sales import MonthlyRefresh, merge_orders, get_orders_table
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

KEY_FORMATS = SALES.key_formats
SPECS = [TableSpec.default(entity) for entity in (SALES, CUSTOMERS, STORES)]
CLEANER = Cleaner.of(SPECS[0])


def test_merge_upserts_corrected_order_idempotently(spark, lake):
    orders = get_orders_table(lake)
    merge_orders(orders, bronze_sales(spark, sale(1), sale(2)), CLEANER)
    correction = sale(2, revenue=4.0, ctrl_timestamp=TUESDAY)
    for _ in range(2):
        merge_orders(orders, bronze_sales(spark, sale(1), sale(2), correction), CLEANER)
        assert collect_sorted_tuples(
            orders.read(), "order_id", "revenue", "first_loaded", LOAD_TIME
        ) == [
            ("0RD00000001", 10.0, MONDAY, MONDAY),
            ("0RD00000002", 4.0, MONDAY, TUESDAY),
        ]


def test_merge_without_new_loads_is_noop(spark, lake):
    orders = get_orders_table(lake)
    bronze_df = bronze_sales(spark, sale(1))
    merge_orders(orders, bronze_df, CLEANER)
    version_before = orders.table.version()
    assert merge_orders(orders, bronze_df, CLEANER) == 0
    assert orders.table.version() == version_before


@pytest.mark.parametrize("publication", range(3))
def test_resumed_refresh_counts_late_and_duplicate_sales_once(spark, lake, publication):
    first_load = [sale(1), sale(2, order_date="2024-04-01"), sale(3, order_date="soon")]
    second_load = [
        sale(1, order_date="07/03/2024"),
        sale(3, order_date="later"),
        sale(4),
    ]
    bronze_df = bronze_sales(
        spark, *first_load, *[{**row, LOAD_TIME: TUESDAY} for row in second_load]
    )
    assert (
        MonthlyRefresh.within(lake, CLEANER).run(bronze_sales(spark, *first_load)) == 3
    )
    with stop_before_publication(publication), pytest.raises(SimulatedCrash):
        MonthlyRefresh.within(lake, CLEANER).run(bronze_df)

    refresh = MonthlyRefresh.within(lake, CLEANER)
    refresh.run(bronze_df)
    assert refresh.run(bronze_df) == 0
    assert refresh.silver.read().count() == 4
    expected = [(2024, 3, 20.0, None, None), (2024, 4, 10.0, 20.0, -50.0)]
    assert collect_sorted_tuples(refresh.report.read()) == expected


@pytest.mark.parametrize("publication", range(2))
def test_resumed_quarantine_replay_moves_each_row_once(spark, lake, publication):
    malformed_rows = (
        sale(1, customer_id="c000001"),
        sale(2, product_id="POOO1"),
        sale(3, product_id="?"),
    )
    valid_df, rejected_df = clean(
        bronze_sales(spark, sale(1), *malformed_rows), KEY_FORMATS
    )
    silver_table = lake.table("silver", "sales")
    quarantine_table = lake.table("quarantine", "sales")
    silver_table.overwrite(valid_df)
    quarantine_table.overwrite(rejected_df)
    with stop_before_publication(publication), pytest.raises(SimulatedCrash):
        quarantine.replay(quarantine_table, silver_table, KEY_FORMATS)

    quarantine.replay(quarantine_table, silver_table, KEY_FORMATS)
    assert quarantine.replay(quarantine_table, silver_table, KEY_FORMATS).isEmpty()
    assert values(silver_table.read(), "order_id") == ["0RD00000001", "0RD00000002"]
    assert values(quarantine_table.read(), "order_id") == ["0RD00000003"]


def test_export_with_different_schema_replaces_all_rows(spark, lake, tmp_path):
    table = lake.table("silver", "customers")
    table.overwrite(
        frame(spark, "customer_id string, phone string", [("C000001", "555 0100")])
    )
    export_files = write_files(
        tmp_path, {"c.csv": "Points,customer_id\n5,C000002\n,C000003\n7,c4"}
    )
    assert exports.replace_from_files(table, export_files, CUSTOMERS, MONDAY) == 1
    assert collect_sorted_tuples(table.read(), "customer_id", "phone", "points") == [
        ("C000002", None, 5)
    ]


def test_out_of_order_load_is_processed(spark, lake):
    orders = get_orders_table(lake)
    refresh = MonthlyRefresh.within(lake, CLEANER)
    loads = [sale(1, ctrl_timestamp=TUESDAY), sale(2, ctrl_timestamp=MONDAY)]
    for bronze_df in (bronze_sales(spark, loads[0]), bronze_sales(spark, *loads)):
        assert merge_orders(orders, bronze_df, CLEANER) == refresh.run(bronze_df) == 1
    assert values(orders.read(), "order_id") == ["0RD00000001", "0RD00000002"]
    assert values(refresh.report.read(), "monthly_revenue") == [20.0]


def populate_layers(lake, *sales):
    """Populate bronze, silver and gold from the given sales, two synthetic customers and one store."""
    customer_rows = [
        ("C000001", "Ada", MONDAY),
        ("c000001", "Ada", MONDAY),
        ("C000002", "Bo", MONDAY),
    ]
    bronze_dfs = [
        bronze_sales(lake.spark, *sales),
        frame(
            lake.spark,
            f"customer_id string, customer_name string, {LOAD_TIME} string",
            customer_rows,
        ),
        frame(lake.spark, f"store_id bigint, {LOAD_TIME} string", [(1, MONDAY)]),
    ]
    for spec, df in zip(SPECS, bronze_dfs):
        spec.bronze(lake).append(df)
    refine_silver(lake, SPECS, "dev")
    publish_gold(lake, SPECS, "dev")


def test_rollback_preserves_sales_also_present_in_other_loads(lake):
    populate_layers(
        lake, sale(1), sale(1, ctrl_timestamp=TUESDAY), sale(2, ctrl_timestamp=TUESDAY)
    )
    tables = (
        SPECS[0].bronze(lake),
        SPECS[0].silver(lake),
        lake.table("gold", "monthly_metrics"),
    )
    for _ in range(2):
        roll_back_loads(lake, SPECS, "sales", TUESDAY, "2024-04-03", "dev")
        assert [table.version().number for table in tables] == [2, 2, 2]
    assert collect_sorted_tuples(tables[1].read(), "order_id", LOAD_TIME) == [
        ("0RD00000001", MONDAY)
    ]
    assert values(tables[2].read(), "monthly_revenue") == [10.0]


def test_erasure_removes_customer_from_all_catalog_data_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), "spark_catalog", "erasure_")
    populate_layers(
        lake, sale(1, order_date="2023-01-01"), sale(2, customer_id="COOOOO1")
    )
    requests_df = frame(spark, "customer_id string", [(" c000001",), (None,)])
    assert erase_customers(lake, SPECS, requests_df, "dev") == []
    assert values(SPECS[0].bronze(lake).read(), "customer_id") == ["C000000", "ERASED"]
    file_contents = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")]
    )
    assert (
        "'Bo'" in file_contents
        and "'Ada'" not in file_contents
        and "C000001" not in file_contents.upper()
    )
