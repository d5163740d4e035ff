"""Product recommendations using collaborative filtering on purchase history."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.metrics.products import filter_purchases
from smeltery.models.buyers import SEED
from smeltery.operators.joins import join_dimension
from smeltery.operators.ordered import running_total, log_bucket
from smeltery.sources.scratch import materialize

RANK = 16
REGULARISATION = 0.2
ALS_ITERATIONS = 6
PAIRS_PER_BLOCK = 100_000
# Maximum number of buyers and products that a task scores in one batch.
BUYERS_PER_PART = 1024
PRODUCTS_PER_PART = 4096


def recommend(sales: DataFrame, count: int = 10) -> DataFrame:
    """Recommend the top ``count`` unpurchased products per buyer using implicit-feedback ALS.

    Interactions are binary (purchased or not), so a catch-all account has at most one row per
    product and cannot dominate the model.
    """
    pairs = materialize(
        filter_purchases(sales).select("customer_id", "product_id").distinct()
    )
    users = _index_keys(pairs, "customer_id", "user")
    items = _index_keys(pairs, "product_id", "item")
    interactions = join_dimension(
        join_dimension(pairs, users, ["customer_id"]), items, ["product_id"]
    )
    rank_window = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    ranked = _generate_candidates(interactions, count).withColumn(
        "position", F.row_number().over(rank_window)
    )
    top_items = join_dimension(
        ranked.where(F.col("position") <= count), items, ["item"]
    )
    return join_dimension(top_items, users, ["user"]).select(
        "customer_id", "position", "product_id", "score"
    )


def _index_keys(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Map each distinct key to a 1-based index, since ALS requires integer IDs."""
    keys = rows.select(
        key, F.xxhash64(key).alias("draw"), F.lit(1).alias("one")
    ).distinct()
    indexed = running_total(keys, [], ["draw", key], "one", F.shiftright("draw", 54))
    return materialize(indexed.select(key, F.col("running").cast("int").alias(name)))


def _l2_norm() -> Column:
    return F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))


def _generate_candidates(interactions: DataFrame, count: int) -> DataFrame:
    """Return ``(user, item, score)`` rows that include each user's top ``count`` unpurchased items.

    A score is bounded by the product of the user and item factor norms. Items are partitioned by
    descending norm and the first partition is scored for every user. Later partitions are pruned
    when their upper bound cannot improve the user's top results.
    """
    ratings = interactions.select("user", "item", F.lit(1.0).alias("rating"))
    if not (rating_count := ratings.count()):
        return ratings.withColumnRenamed("rating", "score")
    # ALS shuffles data between every pair of blocks, so cap the block count at the core count.
    num_cores = interactions.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(math.ceil(rating_count / PAIRS_PER_BLOCK), num_cores)
    als = ALS(
        rank=RANK, regParam=REGULARISATION, maxIter=ALS_ITERATIONS, implicitPrefs=True
    )
    model = als.setSeed(SEED).setNumBlocks(num_blocks).fit(ratings)

    items = model.itemFactors.withColumns({"order": -_l2_norm(), "one": F.lit(1)})
    items = running_total(
        items, [], ["order", "id"], "one", log_bucket(F.col("order") * 1e9)
    )
    partition = F.expr(f"int((running - 1) div {PRODUCTS_PER_PART}) AS part")
    items = materialize(
        items.select(partition, "id", "features", (-F.col("order")).alias("norm"))
    )
    histories = ratings.groupBy("user").agg(F.collect_list("item").alias("owned"))
    users = materialize(
        histories.join(model.userFactors.toDF("user", "features"), "user")
    )

    candidates = _top_unpurchased_items(
        users.withColumn("part", F.lit(0)), items, count
    )
    max_norms = [
        norm for _, norm in sorted(items.groupBy("part").agg(F.max("norm")).collect())
    ]
    if len(max_norms) == 1:
        return candidates
    candidates = materialize(candidates)
    thresholds = candidates.groupBy("user").agg(
        F.when(F.count("*") == count, F.min("score")).alias("bar")
    )
    user_bounds = users.withColumn("norm", _l2_norm()).join(thresholds, "user", "left")
    pruned_norms = F.filter(
        F.lit(max_norms[1:]), lambda norm: 1.001 * norm * F.col("norm") < F.col("bar")
    )
    remaining_partitions = F.array_remove(
        F.sequence(F.lit(0), len(max_norms) - 1 - F.array_size(pruned_norms)), 0
    )
    user_partitions = user_bounds.select(
        *users.columns, F.explode(remaining_partitions).alias("part")
    )
    return candidates.union(_top_unpurchased_items(user_partitions, items, count))


def _top_unpurchased_items(users: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unpurchased items for each user and item partition (``part``)."""

    def score_batch(users_pdf: pd.DataFrame, items_pdf: pd.DataFrame) -> pd.DataFrame:
        users_pdf = users_pdf.sort_values("user")
        items_pdf = items_pdf.sort_values("id")
        scores = (
            np.stack(list(users_pdf["features"]))
            @ np.stack(list(items_pdf["features"])).T
        )
        buyer_idx = np.repeat(np.arange(len(users_pdf)), users_pdf["owned"].map(len))
        purchased_idx = pd.Index(items_pdf["id"]).get_indexer(
            np.concatenate(list(users_pdf["owned"]))
        )
        scores[buyer_idx[purchased_idx >= 0], purchased_idx[purchased_idx >= 0]] = (
            -np.inf
        )
        top_idx = np.argpartition(-scores, min(count, len(items_pdf)) - 1)[:, :count]
        row_idx, col_idx = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_idx, 1))
        )
        return pd.DataFrame(
            {
                "user": users_pdf["user"].to_numpy()[row_idx],
                "item": items_pdf["id"].to_numpy()[top_idx[row_idx, col_idx]],
                "score": scores[row_idx, top_idx[row_idx, col_idx]],
            }
        )

    user_batches = materialize(
        users.withColumn("group", F.expr(f"user div {BUYERS_PER_PART}"))
    )
    batch_keys = user_batches.selectExpr("part AS wanted", "group AS by").distinct()
    item_batches = items.join(batch_keys, F.col("part") == F.col("wanted")).groupBy(
        "wanted", "by"
    )
    cogrouped = user_batches.groupBy("part", "group").cogroup(item_batches)
    return cogrouped.applyInPandas(score_batch, "user int, item int, score double")
