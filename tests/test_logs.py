"""Tests for the run log, error log and log text functions."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from smeltery.errors import JobFailed
from smeltery.functions import log_text
from smeltery.plans.runlog import (
    CLUSTER_ID_SETTING,
    RunLog,
    error_log_table,
    run_log_table,
)
from tests.samples import evaluate_expression, collect_sorted_tuples


def test_log_run_writes_record_count_and_details(lake, configure):
    configure(CLUSTER_ID_SETTING, "c7")
    RunLog(lake, "load", "prod", run_id="r1").log_run(
        "FAILURE", 12, {"table": "é", "n": 1}
    )
    (row,) = run_log_table(lake).read().collect()
    assert row[:4] == ("r1", "load", "prod", "c7")
    assert (row.status, row.table_name, row.records_processed) == ("FAILED", "é", 12)
    assert json.loads(row.info_json) == {"table": "é", "n": 1}
    assert row.start_time <= row.end_time


def test_failed_stage_is_recorded_in_both_logs_with_cause(lake):
    def convert():
        try:
            int("x")
        except ValueError as cause:
            raise KeyError("quantity") from cause

    log = RunLog(lake, "load", "dev")
    with pytest.raises(JobFailed), log.stage("convert", table="sales"):
        convert()
    (error,) = error_log_table(lake).read().collect()
    assert len(error) == 16
    assert (error.stage, error.error_type, error.cluster_id) == (
        "convert",
        "KeyError",
        "unknown",
    )
    assert (error.file, error.function) == (__file__, "convert")
    assert (
        "ValueError" in error.cause_traceback
        and "ValueError" in error.context_traceback
    )
    assert json.loads(error.extra_ctx) == {"table": "sales"}
    assert collect_sorted_tuples(run_log_table(lake).read(), "run_id", "status") == [
        (error.run_id, "FAILED")
    ]


def test_log_error_handles_missing_exception_and_non_json_context(lake):
    RunLog(lake, "load", "dev").log_error(
        "read", "Odd", "", "r" * 20_001, extra_ctx={(1, 2): 3}
    )
    (error,) = error_log_table(lake).read().collect()
    assert (error.error_message, error.traceback, error.file, error.line) == (None,) * 4
    assert error.record == "r" * 20_000 + "...<truncated>"
    assert "(1, 2)" in error.extra_ctx


def test_truncate_counts_characters_not_bytes(spark):
    expected = {None: None, "😀😀": "😀😀", "😀😀😀": "😀😀...<truncated>"}
    assert (
        evaluate_expression(spark, log_text.truncate(F.col("text"), 2), list(expected))
        == expected
    )


def test_flat_python_literals_convert_to_equivalent_json(spark):
    rng = Random(1)

    def generate_text():
        return "".join(
            rng.choices("ab'\"\\\n\t{}[]:, é😀\x00\u200b", k=rng.randrange(6))
        )

    def generate_details():
        keys = [generate_text() for _ in range(rng.randrange(3))] + ["table"]
        return {
            key: rng.choice([generate_text(), rng.randrange(-9, 2**70)]) for key in keys
        }

    expected = {
        repr(entry): entry for entry in [{}, *(generate_details() for _ in range(400))]
    }
    json_expr = log_text.literal_to_json(F.col("text"))
    actual = evaluate_expression(spark, json_expr, list(expected))
    assert {source: json.loads(result) for source, result in actual.items()} == expected
    tables = evaluate_expression(
        spark, log_text.json_text(F.col("text"), "table"), list(actual.values())
    )
    for source, table in tables.items():
        parsed_value = json.loads(source).get("table")
        assert table == (parsed_value if isinstance(parsed_value, str) else None)


def test_literal_to_json_returns_null_for_unsupported_input(spark):
    inputs = [
        None,
        "",
        "None",
        "{'a': 1",
        "{'a': 1.5}",
        "{'a': None}",
        "{'a': {}}",
        "{a: 1}",
        "{}x",
    ]
    assert evaluate_expression(
        spark, log_text.literal_to_json(F.col("text")), inputs
    ) == dict.fromkeys(inputs)


def test_json_integer_extracts_only_64_bit_integers(spark):
    expected = {
        '{"n": -5}': -5,
        '{"n": "5"}': None,
        f'{{"n": {2**63}}}': None,
        '{"an": 5}': None,
    }
    assert (
        evaluate_expression(
            spark, log_text.json_integer(F.col("text"), "n"), list(expected)
        )
        == expected
    )
