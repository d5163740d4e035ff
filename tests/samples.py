"""Helpers for building small test tables and files. All people, orders and logs are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from smeltery.entities import SALES
from smeltery.inputs import EXTRACT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
NAN = float("nan")
MONDAY, TUESDAY, WEDNESDAY = (f"2024-04-0{day} 02:00:00" for day in (1, 2, 3))

Rows = Sequence[Mapping | tuple]


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    types = {
        name: ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [dict(zip(types, row)) if isinstance(row, tuple) else row for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def frame(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def evaluate_expression(
    spark: SparkSession, expression, texts: Sequence[str | None]
) -> dict:
    """Evaluate an expression over the ``text`` column and map each input text to its result."""
    df = frame(spark, "text string", [(text,) for text in texts])
    select = df.selectExpr if isinstance(expression, str) else df.select
    return dict(select("text", expression).collect())


def sale(number: int = 1, **changes) -> dict:
    return {
        "order_id": f"0RD{number:08}",
        "order_date": "2024-03-07",
        "customer_id": "C000001",
        "product_id": "P0001",
        "store_id": 1,
        "quantity": 1,
        "unit_price": 10.0,
        "discount": 0.0,
        "revenue": 10.0,
        "receipt_ref": "r1",
        "ctrl_filename": "sales.csv",
        "ctrl_filepath": "/landing/sales.csv",
        "ctrl_timestamp": MONDAY,
        **changes,
    }


def bronze_sales(spark: SparkSession, *sales: Mapping) -> DataFrame:
    return frame(spark, SALES.bronze_schema, sales)


def write_files(base_dir: Path, files: Mapping[str, str]) -> list[str]:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return [str(base_dir / name) for name in files]


def write_extract(extract_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write a Parquet extract with the given rows, leaving all other tables empty."""
    for name, schema in EXTRACT_SCHEMAS.items():
        table = make_arrow_table(schema, tables.get(name, []))
        # Parquet statistics exclude NaN, which makes DuckDB assume the column has no NaN values.
        pq.write_table(table, extract_dir / f"{name}.parquet", write_statistics=False)
    return str(extract_dir)
