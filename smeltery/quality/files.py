"""Checks for landed CSV files, given as rows of ``file_path``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions import csv_text
from smeltery.functions.columns import Sql
from smeltery.operators.joins import join_dimension
from smeltery.sources.files import file_name


def _filter_csv_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("file_path").endswith(".csv"))


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header line and its count of non-blank data lines."""
    header_expr = "min_by(line_text, line_no)"
    return lines_df.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        F.expr(header_expr).alias("header"),
        F.expr(
            f"count_if({_is_non_blank('line_text')}) - int({_is_non_blank(header_expr)})"
        ).alias("data_lines"),
    )


def _is_non_blank(line: Sql) -> Sql:
    return f"NOT {csv_text.is_blank(line)}"


def _extract_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    joined_df = join_dimension(
        lines_df.where(_is_non_blank("line_text")), headers_df, ["file_path"], "inner"
    )
    return joined_df.where("line_no > header_no")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each CSV file."""
    lines_df = _filter_csv_lines(lines_df)
    headers_df = _extract_headers(lines_df)
    column_stats_df = (
        _extract_data_lines(lines_df, headers_df.select("file_path", "header_no"))
        .selectExpr(
            "file_path",
            f"posexplode({csv_text.split_fields('line_text')}) AS (at, field)",
        )
        .withColumn("text", F.expr(csv_text.unquote("field")))
        .groupBy("file_path", "at")
        .agg(
            F.expr(f"bit_and({csv_text.fitting_types('text')}) AS fits"),
            F.expr("count_if(text != '') AS filled"),
        )
    )
    names_expr = f"posexplode({csv_text.split_fields('header')}) AS (at, name)"
    columns_df = headers_df.selectExpr("file_path", "data_lines", names_expr)
    return columns_df.join(column_stats_df, ["file_path", "at"], "left").selectExpr(
        "file_path",
        "at + 1 AS position",
        f"{csv_text.unquote('name')} AS column_name",
        f"{csv_text.narrowest_type('fits')} AS inferred_type",
        "zeroifnull(filled) AS value_count",
        "data_lines - zeroifnull(filled) AS null_count",
    )


def detect_schema_drift(
    lines_df: DataFrame, table_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report added, missing and reordered columns in each ``<table>.csv`` relative to its table."""
    table_info = F.coalesce(
        *[
            F.when(
                file_name("file_path") == f"{name}.csv",
                F.struct(
                    F.lit(name).alias("name"), F.lit(list(columns)).alias("columns")
                ),
            )
            for name, columns in table_columns.items()
        ]
    )
    matched_lines_df = lines_df.where(
        file_name("file_path").isin([f"{name}.csv" for name in table_columns])
    )
    header_names = F.array_distinct(F.expr(csv_text.parse_header("header")))
    files_df = _extract_headers(matched_lines_df).select(
        "file_path", table_info.alias("table"), header_names.alias("names")
    )
    actual = F.col("names")
    expected = F.col("table.columns")

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return files_df.select(
        "file_path",
        F.col("table.name").alias("table_name"),
        format_difference(actual, expected).alias("added_columns"),
        format_difference(expected, actual).alias("missing_columns"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the CSV data lines that have fewer or more fields than their file's header."""
    lines_df = _filter_csv_lines(lines_df)
    field_counts_df = _extract_headers(lines_df).selectExpr(
        "file_path", "header_no", f"{csv_text.field_count('header')} AS expected_fields"
    )
    actual = F.col("found_fields")
    expected = F.col("expected_fields")
    problem = (
        F.when(actual < expected, "too_few").otherwise("too_many").alias("problem")
    )
    return (
        _extract_data_lines(lines_df, field_counts_df)
        .withColumn("found_fields", F.expr(csv_text.field_count("line_text")))
        .where(actual != expected)
        .select("file_path", "line_no", "line_text", expected, actual, problem)
    )
