"""Test that data quality reports detect injected errors."""

from random import Random

from smeltery.entities import LOAD_TIME, SALES
from smeltery.quality import amounts, dates, keys, loads
from tests.samples import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    bronze_sales,
    sale,
    collect_sorted_tuples,
)


def test_revenue_drift_flags_only_the_load_in_cents(spark):
    rng = Random(1)
    rows = [
        sale(revenue=rng.lognormvariate(2, 1) * factor, ctrl_timestamp=load_time)
        for load_time, size, factor in [
            (MONDAY, 500, 1),
            (TUESDAY, 500, 1),
            (WEDNESDAY, 20, 100),
        ]
        for _ in range(size)
    ]
    drift_flags = collect_sorted_tuples(
        loads.detect_revenue_drift(bronze_sales(spark, *rows)), LOAD_TIME, "drifted"
    )
    assert drift_flags == [(MONDAY, False), (TUESDAY, False), (WEDNESDAY, True)]


def test_revenue_drift_ignores_small_differences_despite_duplicates_or_large_loads(
    spark,
):
    rng = Random(2)
    load_specs = [(MONDAY, 6000, 1), (TUESDAY, 6000, 1.25), (WEDNESDAY, 4, 1)]
    rows = [
        sale(revenue=rng.lognormvariate(2, 1) * factor, ctrl_timestamp=load_time)
        for load_time, size, factor in load_specs
        for _ in range(size)
    ]
    drift_df = loads.detect_revenue_drift(bronze_sales(spark, *rows, *rows[-4:] * 100))
    assert collect_sorted_tuples(drift_df.drop("distance")) == [
        (load_time, size, False) for load_time, size, _ in load_specs
    ]


def test_revenue_drift_does_not_flag_a_single_load(spark):
    assert collect_sorted_tuples(
        loads.detect_revenue_drift(bronze_sales(spark, sale()))
    ) == [(MONDAY, 1, None, False)]


def test_revenue_mismatches_are_classified_by_fault(spark):
    expected_faults = {
        -9: "sign",
        0: "zero",
        7: "other",
        10: "discount_ignored",
        90: "decimal_point",
    }
    sales_df = bronze_sales(
        spark, *[sale(discount=0.1, revenue=value) for value in [9.0, *expected_faults]]
    )
    assert (
        dict(
            collect_sorted_tuples(
                amounts.revenue_mismatches(sales_df), "recorded_revenue", "fault"
            )
        )
        == expected_faults
    )


def test_restatement_affects_only_stores_with_month_first_dates(spark):
    store_dates = [
        (1, "01/31/2024"),
        (1, "01/02/2024"),
        (2, "31/01/2024"),
        (2, "01/02/2024"),
    ]
    bronze_df = bronze_sales(
        spark,
        *[
            sale(store_id=store_id, order_date=raw_date)
            for store_id, raw_date in store_dates
        ]
    )
    restated_df = dates.month_first_restatement(bronze_df, SALES.key_formats)
    assert collect_sorted_tuples(restated_df, "store_id", "month", "overstated_by") == [
        (1, 1, -10.0),
        (1, 2, 10.0),
    ]


def test_finds_order_number_gaps_within_and_between_blocks(spark, monkeypatch):
    monkeypatch.setattr(keys, "NUMBERS_PER_BLOCK", 10)
    sales_df = bronze_sales(spark, *map(sale, [3, 3, 5, 9, 10, 25, 61, 62]))
    gaps_df = keys.find_order_number_gaps(sales_df)
    assert collect_sorted_tuples(gaps_df) == [
        (4, 4, 1),
        (6, 8, 3),
        (11, 24, 14),
        (26, 60, 35),
    ]
