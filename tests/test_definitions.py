"""Check every query that has a SQL definition against the result of that SQL in DuckDB."""

import pytest

from smeltery.cli import discover_queries
from smeltery.definitions import build_sql_definition, has_sql_definition
from tests.compare import assert_same_rows, run_sql

QUERIES = discover_queries()
# SQL definitions are named after their output, which does not always match the job name.
DEFINITION_NAME_OVERRIDES = {
    "raw_to_bronze": "bronze_load_summary",
    "bronze_to_silver": "silver_job_outcomes",
    "silver_to_gold": "gold_control_totals",
    "raw_to_gold": "monthly_metrics_after_load",
    "user_transformation_run": "paid_sales_by_route",
    "stream_silver_sales": "distinct_sales",
    "stream_monthly_metrics": "gold_monthly_metrics",
    "stream_customer_upsert": "current_customers",
    "stream_loyalty_tiers": "loyalty_tiers",
    "stream_error_bursts": "error_bursts",
    "stream_failure_alerts": "failure_alerts",
}
DEFINITION_NAMES = {
    name: name for name in QUERIES if has_sql_definition(name)
} | DEFINITION_NAME_OVERRIDES
LAYER_JOBS = [
    name
    for name in DEFINITION_NAMES
    if QUERIES[name].__module__ == "smeltery.plans.queries"
]


def assert_matches_sql_definition(spark, query_name, extract_dir):
    expected = run_sql(build_sql_definition(DEFINITION_NAMES[query_name]), extract_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[query_name](spark, extract_dir), expected)


@pytest.mark.parametrize("name", DEFINITION_NAMES)
def test_query_matches_sql_definition_on_edge_cases(spark, awkward_extract, name):
    assert_matches_sql_definition(spark, name, awkward_extract)


@pytest.mark.parametrize("name", LAYER_JOBS)
def test_layer_job_matches_sql_definition_on_sample_data(spark, sample_extract, name):
    assert_matches_sql_definition(spark, name, sample_extract)


def test_streaming_ingest_matches_batch_load_except_for_load_time(
    spark, awkward_extract
):
    bronze_df = QUERIES["stream_raw_to_bronze"](spark, awkward_extract)
    actual_df = bronze_df.drop("ctrl_timestamp")
    expected = run_sql(build_sql_definition("landed_sales"), awkward_extract)
    assert_same_rows(actual_df, expected.select(actual_df.columns))
    assert bronze_df.select("ctrl_filepath", "ctrl_timestamp").distinct().count() == 3
