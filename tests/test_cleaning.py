"""Tests for the bronze-to-silver cleaning rules."""

from datetime import UTC, date, datetime

from smeltery.entities import LOAD_TIME, SALES
from smeltery.functions.columns import OPTIONAL
from smeltery.operators.cleaning import (
    clean,
    drop_incomplete,
    deduplicate,
    parse_dates,
    validate_keys,
)
from tests.samples import (
    MONDAY,
    NAN,
    TUESDAY,
    bronze_sales,
    frame,
    sale,
    collect_sorted_tuples,
    values,
)


def test_drop_incomplete_drops_null_and_nan_but_keeps_empty_strings(spark):
    rows = [(1, "", 0.0), (2, None, 1.0), (3, "a", NAN), (4, "a", None)]
    assert values(
        drop_incomplete(frame(spark, "id int, a string, b double", rows)), "id"
    ) == [1]


def test_date_columns_are_detected_by_name_and_type(spark):
    day = date(2024, 3, 4)
    timestamp = datetime(2024, 3, 4, 23, tzinfo=UTC)
    schema = "DATE string, last_update timestamp, due_date date, update_count int, note string"
    df = frame(spark, schema, [("04/03/2024", timestamp, day, 7, "04/03/2024")])
    assert collect_sorted_tuples(parse_dates(df)) == [(day, day, day, 7, "04/03/2024")]
    assert parse_dates(df).columns == df.columns


def test_reloaded_rows_are_duplicates_unless_whole_rows_are_compared(spark):
    bronze_df = bronze_sales(spark, sale(), sale(), sale(ctrl_timestamp=TUESDAY))
    assert values(deduplicate(bronze_df), LOAD_TIME) == [TUESDAY]
    assert values(deduplicate(bronze_df, "first"), LOAD_TIME) == [MONDAY]
    counts_df = deduplicate(bronze_df, whole_row=True, count_as="copies")
    assert collect_sorted_tuples(counts_df, LOAD_TIME, "copies") == [
        (MONDAY, 2),
        (TUESDAY, 1),
    ]


def test_clean_deduplicates_across_date_formats_and_keeps_unparseable_dates_as_null(
    spark,
):
    raw_dates = ["2024-03-07", "07/03/2024", "March 07, 2024", "soon", "later", None]
    bronze_df = bronze_sales(
        spark, *[sale(order_date=raw_date) for raw_date in raw_dates]
    )
    assert values(clean(bronze_df, SALES.key_formats).valid, "order_date") == [
        None,
        date(2024, 3, 7),
    ]


def test_validate_keys_splits_rows_and_reports_failed_columns(spark):
    invalid_rows = sale(2, customer_id=None), sale(
        order_id="ORD00000003", product_id="P0001\n"
    )
    valid_df, rejected_df = validate_keys(
        bronze_sales(spark, sale(1), *invalid_rows), SALES.key_formats
    )
    assert values(valid_df, "order_id") == ["0RD00000001"]
    assert values(rejected_df, "failed_columns") == [
        "customer_id",
        "order_id,product_id",
    ]


def test_validate_keys_skips_keys_without_a_pattern(spark):
    valid_df, rejected_df = validate_keys(
        bronze_sales(spark, sale(order_id="?")), {"order_id": None}
    )
    assert (valid_df.count(), rejected_df.count()) == (1, 0)


def test_optional_columns_are_excluded_from_null_checks_and_deduplication(spark):
    rows = [(1, None, MONDAY), (1, "2024-01-02", TUESDAY), (2, None, MONDAY)]
    bronze_df = frame(spark, "id int, ship_date string, ctrl_timestamp string", rows)
    cleaned_df = clean(bronze_df.withMetadata("ship_date", {OPTIONAL: True}), {}).valid
    assert collect_sorted_tuples(cleaned_df) == [
        (1, date(2024, 1, 2), TUESDAY),
        (2, None, MONDAY),
    ]
