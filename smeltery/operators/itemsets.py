"""Frequent itemset mining with exact support counts.

Avoids self-joins by storing each basket as one row of distinct items. Basket size is therefore
bounded by the catalogue regardless of input row count, and identical baskets are processed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import join_dimension
from smeltery.session import get_shuffle_partitions
from smeltery.sources.scratch import materialize

# Baskets with more items than this are split across tasks.
WIDE_BASKET = 64
_MASK_BITS = 63


class Baskets:
    """Distinct baskets, materialized as sorted ``items`` with their frequency in ``copies``."""

    def __init__(self, rows: DataFrame, basket_col: str, item: str):
        items_by_basket = rows.select(basket_col, item).distinct().groupBy(basket_col)
        baskets_df = items_by_basket.agg(
            F.sort_array(F.collect_list(item)).alias("items")
        )
        distinct_df = baskets_df.groupBy("items").agg(F.count("*").alias("copies"))
        derived_cols = {
            "width": F.array_size("items"),
            "id": F.monotonically_increasing_id(),
        }
        self._rows = materialize(distinct_df.withColumns(derived_cols))
        self.count, self._widest = self._rows.agg(
            F.zeroifnull(F.sum("copies")), F.zeroifnull(F.max("width"))
        ).first()

    def pairs(self, min_count: int) -> DataFrame:
        """Return item pairs ``a < b`` with ``count >= min_count``, plus ``count_a``, ``count_b``.

        Fewer than ``min_count`` baskets cannot make a pair frequent on their own, so the largest
        few, such as a catch-all receipt, are never exploded into pairs. Instead, a per-item bitmask
        records membership in them, and shared bits are added to the pair counts from other baskets.
        """
        masks = self._masks_of_widest(min(min_count - 1, _MASK_BITS))
        unmasked_df = self._rows.where(~F.col("id").isin(list(masks)))
        suffixes_df = self._spread_tails(unmasked_df)
        occurrences_df = suffixes_df.select(
            F.col("item").alias("a"), F.explode("items").alias("b"), "copies"
        )
        pairs_df = occurrences_df.groupBy("a", "b").agg(F.sum("copies").alias("count"))

        mask_exprs = [
            F.when(F.col("id") == basket_id, mask) for basket_id, mask in masks.items()
        ]
        item_stats = self._rows.withColumn("item", F.explode("items")).groupBy("item")
        item_stats = item_stats.agg(
            F.sum("copies"), F.bit_or(F.coalesce(*mask_exprs, F.lit(0).cast("bigint")))
        )
        for side in "ab":
            pairs_df = pairs_df.join(
                item_stats.toDF(side, f"count_{side}", f"mask_{side}"), side
            )
        pair_count = F.col("count") + F.bit_count(
            F.col("mask_a").bitwiseAND(F.col("mask_b"))
        )
        frequent_df = pairs_df.where(pair_count >= min_count)
        return frequent_df.select(
            "a", "b", pair_count.alias("count"), "count_a", "count_b"
        )

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return every sorted set of two or more ``items`` with ``count >= min_count``.

        Itemsets grow by one item per iteration. For each frequent prefix of a basket, an iteration
        keeps only the suffix items that were themselves frequent after that prefix.
        """
        prefix = F.array("a").alias("prefix")
        item = F.col("b").alias("item")
        levels = [materialize(self.pairs(min_count).select(prefix, item, "count"))]
        paired_items_df = levels[0].select(
            F.explode(F.array_append("prefix", F.col("item"))).alias("item")
        )
        suffixes_df = self._spread_tails(self._reduced_to(paired_items_df.distinct()))
        projected_df = suffixes_df.select(
            F.array("item").alias("prefix"), "items", "copies"
        )
        extended_prefix = F.array_append("prefix", F.col("item"))
        can_extend = F.array_size("items") > 1
        while True:
            extensions_df = (
                levels[-1].groupBy("prefix").agg(F.collect_list("item").alias("items"))
            )
            extensions_df = extensions_df.where(can_extend).withColumnRenamed(
                "items", "followers"
            )
            if extensions_df.isEmpty():
                break
            joined_df = join_dimension(
                projected_df.where(can_extend), extensions_df, ["prefix"], "inner"
            )
            candidates_df = joined_df.withColumn(
                "items", F.array_intersect("items", "followers")
            )
            candidates_df = candidates_df.drop("followers")
            grouped = self._spread_tails(candidates_df).groupBy(
                extended_prefix.alias("prefix"), "items"
            )
            projected_df = materialize(grouped.agg(F.sum("copies").alias("copies")))
            counts = projected_df.withColumn("item", F.explode("items")).groupBy(
                "prefix", "item"
            )
            counts = counts.agg(F.sum("copies").alias("count"))
            levels.append(materialize(counts.where(F.col("count") >= min_count)))
        return reduce(DataFrame.union, levels).select(
            extended_prefix.alias("items"), "count"
        )

    def _reduced_to(self, items_df: DataFrame) -> DataFrame:
        """Prune baskets to the given items and keep those with more than two remaining."""
        exploded_df = self._rows.where("width > 2").selectExpr(
            "id", "copies", "explode(items) AS item"
        )
        grouped = join_dimension(exploded_df, items_df, ["item"], "semi").groupBy(
            "id", "copies"
        )
        return grouped.agg(F.expr("sort_array(collect_list(item)) AS items")).where(
            "size(items) > 2"
        )

    def _spread_tails(self, baskets_df: DataFrame) -> DataFrame:
        """Return one row per ``item`` except the last, with ``items`` set to the suffix after it.

        Wide baskets are chunked and repartitioned across tasks before their suffixes are built.
        """
        size = F.array_size("items")
        chunk_starts = F.explode(F.sequence(F.lit(0), size - 2, F.lit(WIDE_BASKET)))
        chunks_df = baskets_df.where(size > 1).withColumn("first", chunk_starts)
        if self._widest > WIDE_BASKET:
            chunks_df = chunks_df.repartition(
                get_shuffle_partitions(chunks_df.sparkSession), "items", "first"
            )
        chunk_items = F.posexplode(
            F.slice("items", F.col("first") + 1, WIDE_BASKET)
        ).alias("at", "item")
        suffix = F.slice("items", F.col("first") + F.col("at") + 2, size)
        exploded_df = chunks_df.select("*", chunk_items).where(
            F.col("first") + F.col("at") + 1 < size
        )
        return exploded_df.withColumn("items", suffix)

    def _masks_of_widest(self, max_bits: int) -> dict[int, int]:
        """Assign bitmasks to the widest baskets: one bit per occurrence, up to ``max_bits`` total."""
        if self._widest <= WIDE_BASKET or max_bits < 1:
            return {}
        wide_df = self._rows.where(
            (F.col("width") > WIDE_BASKET) & (F.col("copies") <= max_bits)
        )
        masks, used_bits = {}, 0
        for basket_id, copies in (
            wide_df.orderBy(F.desc("width")).select("id", "copies").take(max_bits)
        ):
            if used_bits + copies <= max_bits:
                masks[basket_id] = ((1 << copies) - 1) << used_bits
                used_bits += copies
        return masks
