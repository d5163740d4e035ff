"""Test streaming jobs with late-arriving data and mid-batch crashes."""

from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from smeltery.config.specs import TableSpec
from smeltery.entities import SALES
from smeltery.inputs import EXTRACT_SCHEMAS
from smeltery.metrics.customers import TierThresholds
from smeltery.plans.bronze import load_bronze
from smeltery.plans.transformations import Cleaner
from smeltery.streaming import alerts, layers
from tests.samples import (
    make_arrow_table,
    sale,
    collect_sorted_tuples,
    values,
    write_files,
)
from tests.stops import stop_before_publication

RUN_METADATA = {"run_id": "r1", "pipeline_name": "load", "environment": "dev"}
CLEANER = Cleaner.of(TableSpec.default(SALES))


class Inbox:
    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / f"inbox_{table}"
        self._schema = EXTRACT_SCHEMAS[table]
        self._folder.mkdir()
        self.stream = spark.readStream.schema(self._schema).parquet(str(self._folder))

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self._schema, rows), self._folder / f"{uuid4()}.parquet"
        )


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def sales(spark, tmp_path):
    return Inbox(spark, tmp_path, "bronze_sales")


@pytest.fixture
def errors(spark, tmp_path):
    return Inbox(spark, tmp_path, "error_events")


def at(minute):
    return datetime(2024, 11, 1, tzinfo=UTC) + timedelta(minutes=minute)


def error(minute):
    return {**RUN_METADATA, "ts_utc": at(minute), "stage": f"minute {minute}"}


def crash_and_resume(job, checkpoint, publication):
    with stop_before_publication(publication), pytest.raises(StreamingQueryException):
        job.catch_up(checkpoint)
    job.catch_up(checkpoint)


def test_sales_are_written_to_silver_or_quarantine_exactly_once(
    lake, sales, checkpoint
):
    job = layers.silver_sales_job(lake, sales.stream, CLEANER)
    sales.deliver(sale(1), sale(1), sale(2, product_id="?"))
    crash_and_resume(job, checkpoint, publication=1)
    sales.deliver(sale(1, order_date="07/03/2024"), sale(2, product_id="?"), sale(3))
    job.catch_up(checkpoint)
    assert values(job.result(), "order_id") == ["0RD00000001", "0RD00000003"]
    assert values(lake.table("quarantine", "live_sales").read(), "order_id") == [
        "0RD00000002"
    ]


def test_late_sale_updates_growth_for_following_month(lake, sales, checkpoint):
    job = layers.monthly_metrics_job(lake, sales.stream, CLEANER)
    sales.deliver(sale(1))
    job.catch_up(checkpoint)
    sales.deliver(sale(1), sale(2, order_date="2021-01-01", revenue=40.0))
    crash_and_resume(job, checkpoint, publication=1)
    assert collect_sorted_tuples(job.result()) == [
        (2021, 1, 40.0, None, None),
        (2024, 3, 10.0, 40.0, -75.0),
    ]


def test_earlier_date_for_existing_order_updates_tier_dates(lake, sales, checkpoint):
    job = layers.loyalty_job(
        lake, sales.stream, CLEANER, TierThresholds(gold=3, silver=2)
    )
    sales.deliver(*[sale(day, order_date=f"2024-03-0{day}") for day in (2, 3, 4, 5)])
    job.catch_up(checkpoint)
    assert collect_sorted_tuples(job.result()) == [
        ("C000001", 4, "Gold", date(2024, 3, 3), date(2024, 3, 4))
    ]
    sales.deliver(sale(5, order_date="2024-03-01"), sale(6, order_date="soon"))
    crash_and_resume(job, checkpoint, publication=0)
    assert collect_sorted_tuples(job.result()) == [
        ("C000001", 5, "Gold", date(2024, 3, 2), date(2024, 3, 3))
    ]


def test_late_error_merges_two_sessions_into_one_burst(lake, errors, checkpoint):
    job = alerts.error_bursts_job(lake, errors.stream)
    errors.deliver(error(0), error(1), error(11), error(12), error(17.01))
    job.catch_up(checkpoint)
    assert job.result().isEmpty()
    errors.deliver(error(6), error(1))
    crash_and_resume(job, checkpoint, publication=1)
    (burst,) = job.result().toArrow().to_pylist()
    assert (burst["burst_start"], burst["burst_end"], burst["error_count"]) == (
        at(0),
        at(12),
        5,
    )


def test_burst_extends_into_next_week_without_rewriting_other_weeks(
    lake, errors, checkpoint
):
    job = alerts.error_bursts_job(lake, errors.stream)
    week_boundary = 6 * 24 * 60
    errors.deliver(
        *map(
            error,
            [*range(-50_000, -49_997), *range(week_boundary - 6, week_boundary - 3)],
        )
    )
    job.catch_up(checkpoint)
    files_before = set(job.result().inputFiles())
    for minute in (week_boundary + 1, week_boundary - 11):
        errors.deliver(error(minute))
        job.catch_up(checkpoint)
    assert values(job.result(), "error_count") == [3, 5]
    assert len(files_before.intersection(job.result().inputFiles())) == 1


def test_late_errors_update_unmatched_failure_alert(
    spark, lake, errors, checkpoint, tmp_path
):
    runs = Inbox(spark, tmp_path, "run_log")
    job = alerts.failure_alerts_job(lake, runs.stream, errors.stream)
    runs.deliver(
        {**RUN_METADATA, "start_time": at(0), "end_time": at(15), "status": "FAILURE"}
    )
    job.catch_up(checkpoint)
    assert values(job.result(), "stage") == [None]
    errors.deliver(error(4.99), error(5), error(15), error(15.01))
    crash_and_resume(job, checkpoint, publication=1)
    assert values(job.result(), "stage") == ["minute 15", "minute 5"]


def test_alternating_batch_and_streaming_loads_ingest_each_file_once(
    lake, checkpoint, tmp_path
):
    spec = TableSpec.default(SALES)
    write_files(tmp_path, {"raw/a b/sales.csv": "id\n1"})
    load_bronze(lake, [spec], "dev")
    write_files(tmp_path, {"raw/c/sales.csv": "id\n2"})
    layers.bronze_job(lake, spec, lake.raw_folder).catch_up(checkpoint)
    assert load_bronze(lake, [spec], "dev")["sales"].rows == 0
    assert values(spec.bronze(lake).read(), "id") == [1, 2]
