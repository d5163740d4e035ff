"""Exact near-duplicate search over embeddings using dual-tree traversal of a cover tree.

The upper levels of each label's tree are built and traversed with DataFrames, one level at a time,
until every node is a *cell* small enough for a single task. Node pairs entirely beyond the distance
threshold are pruned, and pairs entirely within it are resolved without shuffling their vectors, so
a dense cluster of near-duplicates has linear cost. The remaining cell pairs are traversed in tasks.

Distance bounds cannot prune uniformly distributed high-dimensional vectors. On such data, any exact
search is quadratic in the rows per label; here that work runs as matrix products of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.cover_tree import (
    ROOT_RADIUS,
    DISTANCE_TOLERANCE,
    CoverTree,
    compute_tree_order,
    cosine_to_distance,
    dual_traversal,
)
from smeltery.llm.frames import left_join_lookup
from smeltery.operators.graph import connected_components
from smeltery.session import eager_shuffle_cleanup
from smeltery.sources.scratch import materialize
from smeltery.workers import ship_library

MAX_CELL_VECTORS = 2048
MAX_CHILD_CENTRES = 16

_TREE_SCHEMA = (
    "ids array<bigint>, weights array<bigint>, levels array<int>, points array<double>"
)
_TREE_FIELDS = "ids", "weights", "levels", "points"
# Each row adds `partners` to a point's neighbor count and defines an edge from `id` to `other`.
_NEIGHBOR_SCHEMA = "id bigint, partners bigint, other bigint"


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    cell_vectors: int = MAX_CELL_VECTORS,
) -> DataFrame:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``min_cosine``.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the minimum
    ``vec_id`` in the connected component) and ``kept`` (whether ``vec_id`` equals
    ``component_id``). Similarity is computed in double precision.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions are not compared. Identical vectors are
    linked, including duplicate rows. A row with a null id is linked normally but never supplies the
    component id. Empty input returns an empty DataFrame.
    """
    if not -1 <= min_cosine <= 1 or cell_vectors < 1:
        raise ValueError(
            "The cosine lies between -1 and 1, and a cell holds a vector at least"
        )
    spark = vectors.sparkSession
    ship_library(spark)
    with eager_shuffle_cleanup(spark):
        points, cell_pairs, resolved = _partition_into_cells(
            _distinct_points(vectors), min_cosine, cell_vectors
        )
        neighbors = materialize(
            resolved.unionByName(_search_cells(points, cell_pairs, min_cosine))
        )
        roots = connected_components(neighbors.select("id", "other"))
        neighbor_counts = neighbors.groupBy("id").agg(
            F.sum("partners").alias("partners")
        )
        with_roots = left_join_lookup(
            points.select("id", "least", "weight"), "id", roots
        )
        with_roots = with_roots.withColumn("root", F.coalesce("root", "id"))
        component_ids = materialize(
            with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
        )
        # A point counts as its own neighbor, unless rounding puts its self-similarity below 1.
        n_links = (F.greatest("partners", "weight") - 1).alias("n_links")
        with_components = left_join_lookup(
            with_roots.join(neighbor_counts, "id", "left"), "root", component_ids
        )
        lookup = materialize(
            with_components.select("id", n_links, "component_id").where("n_links > 0")
        )
    linked = left_join_lookup(
        vectors, F.when(_is_valid_embedding(), _point_id()), lookup
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
    )
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _point_id() -> Column:
    return F.xxhash64("label", F.array_size("embedding"), "embedding")


def _norm(vector: Column | str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _distance(left: Column | str, right: Column | str) -> Column:
    return _norm(F.zip_with(left, right, lambda x, y: x - y))


def _divide_vector(vector: Column, divisor: Column) -> Column:
    return F.zip_with(
        vector, F.array_repeat(divisor, F.array_size(vector)), lambda x, y: x / y
    )


def _distinct_points(vectors: DataFrame) -> DataFrame:
    """Return each distinct ``vector``, L2-normalised and assigned to its tree's root ``node``.

    Each point has an ``id``, its row count as ``weight``, and its minimum ``vec_id`` as ``least``.
    """
    grouped = vectors.where(_is_valid_embedding()).groupBy("label", "embedding")
    distinct = grouped.agg(F.count("*").alias("weight"), F.min("vec_id").alias("least"))
    embedding = F.col("embedding").cast("array<double>")
    # Divide by the largest absolute value first to avoid overflow or underflow when squaring.
    scaled = _divide_vector(
        embedding, F.greatest(F.array_max(embedding), -F.array_min(embedding))
    )
    return distinct.select(
        _point_id().alias("id"),
        "weight",
        "least",
        scaled.alias("vector"),
        F.xxhash64("label", F.array_size("embedding")).alias("node"),
    ).withColumn("vector", _divide_vector(F.col("vector"), _norm("vector")))


def _partition_into_cells(
    points: DataFrame, min_cosine: float, cell_vectors: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return points assigned to cells, candidate cell pairs (``a``, ``b``) and resolved neighbors.

    For each point, ``scale`` is the radius of its node, ``partners`` is the total weight of the
    neighbors resolved so far, and ``other`` is the id of one point it is connected to through them.
    """
    initial_columns = {
        "scale": F.lit(ROOT_RADIUS),
        "partners": F.lit(0).cast("bigint"),
        "other": F.col("id"),
    }
    points = materialize(points.withColumns(initial_columns))
    nodes = materialize(points.groupBy("node").agg(F.count("*").alias("size")))
    pairs = nodes.selectExpr("node AS a", "node AS b")
    node_edges = points.select("id", "partners", "other").limit(0)
    max_distance = float(cosine_to_distance(min_cosine))
    for level in count():
        if nodes.where(F.col("size") > cell_vectors).isEmpty():
            break
        points = materialize(
            _assign_to_children(
                points, _sample_centres(points, nodes, level, cell_vectors)
            )
        )
        nodes = materialize(_compute_node_stats(points))
        child_pairs = materialize(
            _expand_child_pairs(pairs, nodes).where(
                F.col("closest") <= max_distance + DISTANCE_TOLERANCE
            )
        )
        all_in_range = F.col("furthest") <= max_distance - DISTANCE_TOLERANCE
        pairs = child_pairs.where(~all_in_range).select("a", "b")
        increments = child_pairs.where(all_in_range).select(F.inline("gains"))
        node_edges = node_edges.union(increments.select("id", F.lit(0), "other"))
        points = _accumulate_neighbors(points, increments)
    resolved = points.where("partners > 0").select("id", "partners", "other")
    return points, pairs, resolved.union(node_edges)


def _sample_centres(
    points: DataFrame, nodes: DataFrame, level: int, cell_vectors: int
) -> DataFrame:
    """Sample child ``centres`` for each ``node`` and flag oversized nodes in ``splits``."""
    needs_split = F.col("size") > cell_vectors
    num_centres = F.least(
        F.ceil(2 * F.col("size") / cell_vectors), F.lit(MAX_CHILD_CENTRES)
    )
    sample_hash = F.xxhash64("id", F.lit(level))
    bucket = F.when(needs_split, F.pmod(sample_hash, num_centres)).otherwise(0)
    with_sizes = points.join(nodes.select("node", "size"), "node")
    sampled = with_sizes.groupBy("node", needs_split.alias("splits"), bucket).agg(
        F.min_by(F.struct("id", "vector"), sample_hash).alias("centre")
    )
    centres = F.collect_list("centre").alias("centres")
    return materialize(sampled.groupBy("node", "splits").agg(centres))


def _assign_to_children(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each point to a child node based on its nearest centre.

    For each centre, points within half the parent's radius form a child with half that radius. The
    remaining points form a separate child that keeps the parent's radius. The centre itself goes in
    the latter, because a cell holding only the centre would have to be paired with all other cells.
    """

    def build_sort_key(centre: Column) -> Column:
        distance = _distance("vector", centre.vector)
        return F.struct(
            distance.alias("gap"),
            F.xxhash64("id", centre.id),
            centre.id.alias("centre"),
        )

    nearest = F.array_min(F.transform("centres", build_sort_key))
    assigned = points.join(centres, "node").withColumn("nearest", nearest)
    distance = F.col("nearest.gap")
    is_covered = F.col("splits") & (distance > 0) & (distance <= F.col("scale") / 2)
    return assigned.select(
        *(
            "id",
            "weight",
            "least",
            "vector",
            "partners",
            "other",
            "nearest.gap",
            "nearest.centre",
        ),
        F.col("node").alias("parent"),
        F.xxhash64("node", "nearest.centre", is_covered).alias("node"),
        F.when(is_covered, F.col("scale") / 2).otherwise(F.col("scale")).alias("scale"),
    )


def _compute_node_stats(points: DataFrame) -> DataFrame:
    nodes = points.groupBy("node", "parent", "centre").agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.max("gap").alias("radius"),
        F.min("id").alias("member"),
    )
    return nodes.join(points.selectExpr("id AS centre", "vector"), "centre")


def _expand_child_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Expand node pairs into child pairs with ``closest`` and ``furthest`` distance bounds.

    ``gains`` holds each side's neighbor count increment, used if the pair is entirely in range.
    """

    def build_increment(node: Column, neighbor: Column) -> Column:
        fields = {
            "node": node.node,
            "id": node.member,
            "other": neighbor.member,
            "gain": neighbor.weight,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    node_structs = nodes.select("parent", F.struct("*"))
    x = F.col("x")
    y = F.col("y")
    expanded = pairs.join(node_structs.toDF("a", "x"), "a").join(
        node_structs.toDF("b", "y"), "b"
    )
    unique_pairs = expanded.where("a != b OR x.node <= y.node")
    return unique_pairs.withColumn("gap", _distance(x.vector, y.vector)).select(
        x.node.alias("a"),
        y.node.alias("b"),
        (F.col("gap") - x.radius - y.radius).alias("closest"),
        (F.col("gap") + x.radius + y.radius).alias("furthest"),
        F.array_distinct(F.array(build_increment(x, y), build_increment(y, x))).alias(
            "gains"
        ),
    )


def _accumulate_neighbors(points: DataFrame, increments: DataFrame) -> DataFrame:
    totals = increments.groupBy("node").agg(
        F.sum("gain").alias("gain"), F.min("id").alias("hub")
    )
    return left_join_lookup(points, "node", materialize(totals)).withColumns(
        {
            "partners": F.col("partners") + F.coalesce("gain", F.lit(0)),
            "other": F.coalesce(F.when(F.col("partners") == 0, F.col("hub")), "other"),
        }
    )


def _search_cells(points: DataFrame, pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Build each cell's cover tree once, then traverse the candidate cell pairs."""
    cells = points.select("node", "id", "weight", "vector").groupBy("node")
    trees = materialize(cells.applyInArrow(_build_tree, f"node bigint, {_TREE_SCHEMA}"))
    tree_structs = trees.select("node", F.struct(*_TREE_FIELDS))
    tree_pairs = pairs.join(tree_structs.toDF("a", "left"), "a").join(
        tree_structs.toDF("b", "right"), "b"
    )
    return tree_pairs.mapInArrow(
        partial(_traverse_tree_pairs, min_cosine), _NEIGHBOR_SCHEMA
    )


def _build_tree(cell: pa.Table) -> pa.Table:
    cell = cell.sort_by("id")
    points = cell["vector"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    order, levels = compute_tree_order(points)
    columns = (
        cell["id"].to_numpy()[order],
        cell["weight"].to_numpy()[order],
        levels,
        points[order],
    )
    list_arrays = [
        pa.ListArray.from_arrays([0, values.size], values.ravel()) for values in columns
    ]
    return pa.table([cell["node"][:1], *list_arrays], ["node", *_TREE_FIELDS])


def _deserialize_tree(tree: pa.StructScalar) -> CoverTree:
    ids, weights, levels, points = (
        tree[name].values.to_numpy() for name in _TREE_FIELDS
    )
    return CoverTree(ids, weights, levels, points.reshape(len(ids), -1))


def _traverse_tree_pairs(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, *trees in zip(batch["a"], batch["b"], batch["left"], batch["right"]):
            left, right = map(_deserialize_tree, trees)
            left_counts, right_counts, (src_ids, dst_ids) = dual_traversal(
                left, right, min_cosine
            )
            results = [(src_ids, np.zeros_like(src_ids), dst_ids)]
            # For a cell paired with itself, the left counts already cover both directions.
            for tree, neighbor_counts in [(left, left_counts), (right, right_counts)][
                : 1 if a == b else 2
            ]:
                has_neighbors = neighbor_counts > 0
                results.append(
                    (
                        tree.ids[has_neighbors],
                        neighbor_counts[has_neighbors],
                        tree.ids[has_neighbors],
                    )
                )
            yield pa.record_batch(list(np.hstack(results)), ["id", "partners", "other"])
