"""Connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import join_dimension
from smeltery.sources.scratch import materialize, staged
from smeltery.workers import ship_library

EDGES_PER_TASK = 1_000_000


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the component's minimum id.

    Roots themselves get no row. In each iteration, every task contracts about ``edges_per_task``
    edges. The large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), then merge components across tasks. They shorten a path of any length in few
    iterations and never add edges. Only the latest iteration's edges are kept in scratch space.
    """
    ship_library(pairs_df.sparkSession)
    endpoints = F.greatest(*pairs_df.columns).alias("node"), F.least(
        *pairs_df.columns
    ).alias("root")
    with ExitStack() as current_stack:
        edges_df = current_stack.enter_context(
            staged(pairs_df.select(*endpoints).where("node != root").distinct())
        )
        while (num_tasks := math.ceil(edges_df.count() / edges_per_task)) > 1:
            with current_stack.pop_all() as previous_stack:
                partitioned_df = edges_df.repartitionByRange(num_tasks, "root", "node")
                edges_df = previous_stack.enter_context(
                    staged(_contract_within_partitions(partitioned_df).distinct())
                )
                if _is_star_forest(edges_df):
                    return materialize(edges_df)
                edges_df = previous_stack.enter_context(staged(_large_star(edges_df)))
                edges_df = current_stack.enter_context(
                    staged(_small_star(edges_df).distinct())
                )
        return materialize(_contract_within_partitions(edges_df.coalesce(1)))


def assign_clusters(members_df: DataFrame, key: str, edges_df: DataFrame) -> DataFrame:
    """Add ``master_id``, the minimum id in each member's component, and ``cluster_size``."""
    roots_df = connected_components(edges_df).toDF(key, "master_id")
    sizes_df = roots_df.groupBy("master_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_df = members_df.join(roots_df, key, "left").withColumn(
        "master_id", F.coalesce("master_id", key)
    )
    result_df = join_dimension(clustered_df, sizes_df, ["master_id"]).fillna(
        {"cluster_size": 1}
    )
    return result_df.select(*members_df.columns, "master_id", "cluster_size")


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce in-memory edges to one from each non-root id to its component's minimum id."""
    codes, ids = pd.factorize(np.concatenate([left, right]), sort=True)
    edges = codes.reshape(2, -1)
    parent = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parent != np.arange(len(ids))
    return ids[is_non_root], ids[parent[is_non_root]]


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = join_dimension(
        edges_df, _min_neighbours(edges_df).toDF("root", "least"), ["root"]
    )
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_dimension(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.select(node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    roles_by_id = edges_df.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    counts_df = roles_by_id.agg(
        F.expr("count_if(role = 'node') AS roots"), F.count("*").alias("links")
    )
    return counts_df.where("roots > 0 AND links > 1").isEmpty()


def _contract_within_partitions(edges_df: DataFrame) -> DataFrame:
    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if pdfs := list(batches):
            nodes, roots = local_connected_components(*pd.concat(pdfs).to_numpy().T)
            yield pd.DataFrame({"node": nodes, "root": roots})

    return edges_df.mapInPandas(contract_partition, edges_df.schema)
