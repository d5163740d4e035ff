"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from smeltery.config.specs import TableSpec
from smeltery.entities import SALES
from smeltery.inputs import Extract
from smeltery.metrics import revenue
from smeltery.metrics.queries import top_products_per_store
from smeltery.monitoring.queries import job_daily_health
from smeltery.operators.cleaning import clean
from smeltery.operators.joins import join_dimension
from smeltery.plans.transformations import Cleaner
from smeltery.quality.queries import ambiguous_dates
from smeltery.sources.csv_files import open_csv_files
from tests.samples import bronze_sales, sale, write_files


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_cleaning_shuffles_once_and_only_after_all_filters(
    spark, sample_extract, plan_of
):
    for output_df in clean(
        Extract(spark, sample_extract).bronze(SALES), SALES.key_formats
    ):
        post_shuffle, pre_shuffle = plan_of(output_df).split("Exchange")
        assert "Filter" not in post_shuffle
        assert (
            "HashAggregate" in pre_shuffle
            and "PushedFilters: [IsNotNull" in pre_shuffle
        )


def test_deduplication_with_extra_column_uses_hash_aggregate_before_shuffle(
    spark, plan_of
):
    bronze_df = bronze_sales(spark, sale()).selectExpr(
        "*", "receipt_ref || '!' AS channel"
    )
    checked_df = Cleaner.of(TableSpec.default(SALES)).checked(bronze_df)
    first_stage = plan_of(checked_df).split("Exchange")[-1]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_date_filter_does_not_reparse_dates(spark, sample_extract, plan_of):
    plan = plan_of(
        revenue.monthly_metrics(Extract(spark, sample_extract).silver(SALES))
    )
    assert plan.count("MMMM dd, yyyy") == 1
    assert "Python" not in plan


def test_scans_prune_unused_columns(spark, sample_extract, plan_of):
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(ambiguous_dates(spark, sample_extract))
    )
    assert read_schemas == ["struct<order_date:string,store_id:bigint,revenue:double>"]
    assert "additional_info" not in plan_of(job_daily_health(spark, sample_extract))


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_extract, plan_of):
    plan = plan_of(top_products_per_store(spark, sample_extract))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_join_dimension_uses_skew_join_when_broadcast_is_disabled(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id"
    )
    totals_df = (
        join_dimension(fact_df, fact_df.groupBy("key").count(), ["key"])
        .groupBy("key", "count")
        .max("id")
    )
    assert len(totals_df.collect()) == 33_334
    assert "SortMergeJoin(skew=true)" in plan_of(totals_df)


def test_csv_lines_are_not_shuffled(spark, tmp_path, plan_of):
    with open_csv_files(spark, write_files(tmp_path, {"t.csv": "a\n1"})) as files:
        plan = plan_of(files.read(dict.fromkeys(files.columns(), "int")))
    assert "Exchange" not in plan.split("BroadcastExchange")[0]
