"""A module of transformations, as ``--transformations`` takes one.

To use it, set ``transformation_function: transform_paid_sales`` for the sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.keys import KeyFormats
from smeltery.operators.cleaning import checked_rows


def transform_paid_sales(bronze_df: DataFrame, key_formats: KeyFormats) -> DataFrame:
    """Apply standard cleaning, drop refunds and zero-quantity sales, and add the gross amount."""
    paid_df = checked_rows(bronze_df, key_formats).where("quantity > 0")
    return paid_df.withColumn("gross_amount", F.col("quantity") * F.col("unit_price"))
