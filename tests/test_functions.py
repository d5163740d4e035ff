"""Tests for date, key, money and timestamp column expressions."""

from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from smeltery.entities import CUSTOMER_ID_PATTERN
from smeltery.functions import money
from smeltery.functions.columns import sql_literal, quoted, align_to_schema
from smeltery.functions.dates import detect_date_format, parse_date
from smeltery.functions.instants import seconds_between, utc_day
from smeltery.functions.keys import key_shape, is_full_match, repair_key
from tests.awkward import DATE_FORMATS
from tests.samples import NAN, evaluate_expression, frame, collect_sorted_tuples


def test_parse_date_uses_first_valid_format(spark):
    expected = {
        "31/01/2024": date(2024, 1, 31),
        "01/02/2024": date(2024, 2, 1),
        "01/31/2024": date(2024, 1, 31),
        "January/05/2024": date(2024, 1, 5),
        "2024-02-29": date(2024, 2, 29),
        "29-02-2024": date(2024, 2, 29),
        "mARCH 07, 2024": date(2024, 3, 7),
        "0001-01-01": date(1, 1, 1),
    }
    assert evaluate_expression(spark, parse_date("text"), list(expected)) == expected


def test_parse_date_returns_null_for_invalid_input(spark):
    inputs = [
        None,
        "",
        "junk",
        "Mar 07, 2024",
        "1/2/2024",
        " 2024-01-01",
        "2024-01-01\n",
    ]
    inputs += [
        "2024-01-01 10:00:00",
        "2024/01/01",
        "31/02/2024",
        "05/06/24",
        "2023-02-29",
    ]
    inputs += ["02-13-2024", "00/01/2024", "٠١/01/2024", "May 32, 2024", "+2024-01-01"]
    assert evaluate_expression(spark, parse_date("text"), inputs) == dict.fromkeys(
        inputs
    )


def test_parse_date_matches_strptime_for_all_formats(spark):
    def parse_with_strptime(text):
        for date_format in DATE_FORMATS:
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                continue

    days = [date(2023, 1, 1) + timedelta(offset) for offset in range(731)]
    inputs = [day.strftime(date_format) for day in days for date_format in DATE_FORMATS]
    expected = {text: parse_with_strptime(text) for text in inputs}
    assert evaluate_expression(spark, parse_date("text"), inputs) == expected


def test_date_format_precedence_is_configurable(spark):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy", "yyyyMMdd"]
    expected = dict(zip(["01/02/2024", "13/02/2024", "20240213"], formats))
    assert (
        evaluate_expression(spark, detect_date_format("text", formats), list(expected))
        == expected
    )


def test_parse_date_rejects_unsupported_format():
    with pytest.raises(ValueError, match="yy"):
        parse_date("text", ["dd/MM/yy"])


@pytest.mark.parametrize(
    "pattern",
    [CUSTOMER_ID_PATTERN, f"^{CUSTOMER_ID_PATTERN}$", f"{CUSTOMER_ID_PATTERN}|none"],
)
def test_key_must_fully_match_pattern(spark, pattern):
    malformed = [
        None,
        "",
        "C1",
        "c000001",
        "C000001x",
        " C000001",
        "C000001\n",
        "C00000١",
    ]
    actual = evaluate_expression(
        spark, is_full_match("text", pattern), ["C000001", *malformed]
    )
    assert actual == {"C000001": True, **dict.fromkeys(malformed, False)}


def test_key_shapes_have_one_symbol_per_character(spark):
    expected = {"0Rd 1\n": "9Aa_9_", "": "", "é😀_٣": "????"}
    assert evaluate_expression(spark, key_shape("text"), list(expected)) == expected


def test_repair_key_fixes_only_common_typos(spark):
    expected = {"\tord0o1 \r\n": "0RD001", "C 1": "C 1", "ç1": "ç1"}
    assert evaluate_expression(spark, repair_key("text"), list(expected)) == expected


def test_money_totals_are_exact_regardless_of_partitioning(spark):
    rng = Random(1)
    amounts = [Decimal(rng.randrange(-(10**13), 10**13)) / 1000 for _ in range(2000)]
    df = frame(spark, "amount double", [(float(amount),) for amount in amounts])
    expected = float(sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP))
    for num_partitions in (1, 7):
        assert (
            df.repartition(num_partitions).agg(money.total("amount")).first()[0]
            == expected
        )


def test_money_totals_round_half_away_from_zero_and_treat_missing_as_zero(spark):
    df = frame(
        spark, "id int, amount double", [(1, 1.005), (2, -1.005), (3, NAN), (4, None)]
    )
    totals_df = df.groupBy("id").agg(money.total("amount"))
    assert collect_sorted_tuples(totals_df) == [
        (1, 1.01),
        (2, -1.01),
        (3, 0.0),
        (4, 0.0),
    ]


def test_money_totals_round_once_and_treat_overflow_as_zero(spark):
    expected = {1.00496: 1.0, 4.0e15: 4.0e15, float("inf"): 0.0, -1e300: 0.0}
    df = frame(spark, "amount double", [(amount,) for amount in expected])
    assert dict(df.groupBy("amount").agg(money.total("amount")).collect()) == expected


def test_percent_change_is_rounded_half_up_once(spark):
    expected = {
        "200.01 200": 0.01,
        "-200.01 -200": 0.01,
        "200009999.99 2e8": 0.0,
        "5 0": None,
    }
    expected |= {"199.99 200": -0.01, "1 -3": -133.33}
    current, base = (
        F.split("text", " ")[index].cast("decimal(31,2)") for index in range(2)
    )
    assert (
        evaluate_expression(
            spark, money.rounded_percent_change(current, base), list(expected)
        )
        == expected
    )


def test_timestamp_functions_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    start = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    df = frame(
        spark, "a timestamp, b timestamp", [(start, start + timedelta(seconds=1.5))]
    )
    result_df = df.select(utc_day("a"), utc_day("b"), seconds_between("a", "b"))
    assert collect_sorted_tuples(result_df) == [
        (date(1969, 12, 31), date(1970, 1, 1), 1.5)
    ]


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's `a`.b \\d ${spark.master}"
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text
    name = "it's `a`.b"
    assert (
        spark.range(1).select(F.lit(5).alias(name)).selectExpr(quoted(name)).first()[0]
        == 5
    )


def test_align_to_schema_casts_and_adds_missing_columns(spark):
    df = align_to_schema(spark.range(1), {"absent": "date", "id": "string"})
    assert df.dtypes == [("absent", "date"), ("id", "string")]
    assert collect_sorted_tuples(df) == [(None, "0")]
