"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from smeltery.definitions import build_sql_definition
from smeltery.entities import ENTITIES
from smeltery.metrics.queries import (
    approx_active_customers,
    approx_order_value_quantiles,
)
from smeltery.quality import profiles
from smeltery.quality.keys import find_hot_keys
from smeltery.quality.queries import approx_column_cardinality, approx_hot_keys
from tests.compare import fetch_sql_rows
from tests.samples import collect_sorted_tuples

SALES_SUBQUERY = f"({build_sql_definition('dated_sales')})"


@pytest.fixture(params=["awkward_extract", "large_extract"])
def extract(request):
    return request.getfixturevalue(request.param)


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_active_customers_are_within_five_percent(spark, extract):
    exact_sql = f"""
        WITH months AS (
            SELECT store_id, year, month, count(*) AS sales, list(DISTINCT customer_id) AS buyers
            FROM {SALES_SUBQUERY} GROUP BY ALL)
        SELECT store_id, year, month, sales, len(buyers), list_unique(flatten(list(buyers) OVER (
            PARTITION BY store_id ORDER BY year * 12 + month RANGE 11 PRECEDING)))
        FROM months ORDER BY ALL"""
    expected = [
        (*row[:4], approx_estimate(row[4]), approx_estimate(row[5]))
        for row in fetch_sql_rows(exact_sql, extract)
    ]
    assert collect_sorted_tuples(approx_active_customers(spark, extract)) == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, extract):
    amounts_sql = f"SELECT store_id, year, list_sort(list(revenue)) FROM {SALES_SUBQUERY} GROUP BY ALL"
    exact = sorted(fetch_sql_rows(amounts_sql, extract))
    actual = collect_sorted_tuples(approx_order_value_quantiles(spark, extract))
    for row, (store, year, amounts) in zip(actual, exact, strict=True):
        assert row[:3] == (store, year, len(amounts))
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * len(amounts) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_cardinalities_are_within_five_percent(spark, extract):
    column_queries = [
        f"""SELECT '{entity.name}', '{name}', count({name}), count(DISTINCT {name})
            FROM {entity.bronze_name} WHERE CAST({name} AS VARCHAR) <> 'nan'"""
        for entity in ENTITIES
        for name in entity.columns
    ]
    exact = sorted(fetch_sql_rows(" UNION ALL ".join(column_queries), extract))
    actual = collect_sorted_tuples(approx_column_cardinality(spark, extract))
    assert actual == [(*row[:3], approx_estimate(row[3])) for row in exact]


def test_cardinality_includes_empty_columns(spark, empty_extract):
    cardinality_df = approx_column_cardinality(spark, empty_extract)
    column_count = sum(len(entity.columns) for entity in ENTITIES)
    assert (
        collect_sorted_tuples(cardinality_df, "value_count", "distinct_estimate")
        == [(0, 0)] * column_count
    )


def test_detects_all_hot_keys_and_excludes_infrequent_keys(spark, extract):
    counts_sql = """
        SELECT name, value, count(*) FROM (
            UNPIVOT (SELECT customer_id, product_id, store_id::VARCHAR store_id FROM bronze_sales)
            ON COLUMNS(*))
        GROUP BY ALL"""
    exact = {
        (name, value): row_count
        for name, value, row_count in fetch_sql_rows(counts_sql, extract)
    }
    [(total,)] = fetch_sql_rows("SELECT count(*) FROM bronze_sales", extract)
    hot_keys = {row[:2]: row[2:] for row in approx_hot_keys(spark, extract).collect()}
    assert {
        key for key, row_count in exact.items() if row_count >= 0.01 * total
    } <= hot_keys.keys()
    for key, counts in hot_keys.items():
        assert exact[key] >= 0.005 * total
        assert counts == (pytest.approx(exact[key], abs=0.005 * total), total)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(profiles, "TASKS_PER_LANE", 3)
    key_expr = "CASE WHEN id < 3000 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id % 3 = 1 THEN id END"
    hot_keys_df = find_hot_keys(
        spark.range(300_000, numPartitions=8).selectExpr(f"{key_expr} AS key"), ["key"]
    )
    expected = {
        "-1": pytest.approx(3000, abs=300),
        "-2": pytest.approx(99_000, abs=300),
    }
    assert (
        dict(collect_sorted_tuples(hot_keys_df, "key_value", "estimated_rows"))
        == expected
    )
