"""Running totals, exact quantiles and trailing sums over groups too large for one task.

A window function processes each group in a single task. These operators split each group into
ordered slices, such as hours or value buckets. Slices are processed in parallel, and only a few
summary rows per slice go through a group-wide window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.columns import quoted

BANDS_PER_DOUBLING = 8


def log_bucket(value: Column | str) -> Column:
    """Map a number to a log-scale bucket about 9% wide. About 1,000 cover all 64-bit values."""
    magnitude = F.floor(F.log2(F.abs(value).cast("double") + 1) * BANDS_PER_DOUBLING)
    return F.signum(value).cast("bigint") * magnitude


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    weight_col: str,
    slice_by: Column | None,
) -> DataFrame:
    """Add the group's ``total`` weight and the ``running`` weight up to each row, including ties.

    ``slice_by`` must be non-decreasing in ``order``. Pass None only when the group size has a known
    bound.
    """
    if slice_by is None:
        group_window = Window.partitionBy(*group)
        running_sum = F.sum(weight_col).over(group_window.orderBy(*order))
        return df.withColumns(
            {"running": running_sum, "total": F.sum(weight_col).over(group_window)}
        )

    # A struct join key is never null, so null groups match and Spark adds no null filter to one
    # side. Such a filter would prevent shuffle reuse between the two uses of ``df``.
    sliced_df = df.withColumn("_slice", F.struct(*group, slice_by.alias("_number")))
    slice_totals_df = (
        sliced_df.groupBy("_slice")
        .agg(F.sum(weight_col).alias("_weight"))
        .select("*", "_slice.*")
    )
    offsets_df = running_total(
        slice_totals_df, group, ["_number"], "_weight", slice_by=None
    )
    slice_running_sum = F.sum(weight_col).over(
        Window.partitionBy("_slice").orderBy(*order)
    )
    return (
        sliced_df.withColumn("_within", slice_running_sum)
        .join(
            offsets_df.selectExpr("_slice", "running - _weight AS _before", "total"),
            "_slice",
        )
        .selectExpr(*map(quoted, df.columns), "_before + _within AS running", "total")
    )


def histogram_quantile(value_col: str, quantile: Fraction) -> Column:
    """Build an aggregate for the value at 1-based ascending rank ``ceil(quantile * n)``.

    Apply it to the :func:`running_total` of a histogram of the values.
    """
    reaches_quantile = (
        F.col("running") * quantile.denominator >= F.col("total") * quantile.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))


def with_preceding_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    depth: int,
    slice_by: Column,
) -> DataFrame:
    """Add sums over the ``depth`` preceding rows. ``sums`` maps output names to input columns.

    Most window frames lie within one slice. Only the first rows of a slice depend on the last rows
    of earlier slices, so only those boundary rows are sorted across the group.
    ``order`` must be unique within a group.
    """

    def with_sums(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols).orderBy(*order).rowsBetween(-depth, -1)
        )
        return input_df.withColumns(
            {name: F.sum(column).over(window) for name, column in sums.items()}
        )

    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    flagged_df = df.withColumn("_slice", slice_by).withColumns(
        {
            "_head": F.lag(F.lit(False), depth, True).over(slice_window),
            "_tail": F.lead(F.lit(False), depth, True).over(slice_window),
        }
    )
    interior_df = with_sums(flagged_df, *group, "_slice").where(~F.col("_head"))
    boundary_df = with_sums(
        flagged_df.where(F.col("_head") | F.col("_tail")), *group
    ).where("_head")
    return interior_df.unionByName(boundary_df).select(*df.columns, *sums)
