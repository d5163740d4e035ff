"""Cover trees and dual-tree traversal for a bounded number of unit vectors.

Each level of a cover tree has centres that cover all points within the level's radius. The radius
halves at each level, and a centre remains a centre on all deeper levels. Two trees are traversed
together, and a node pair is resolved as soon as the distance between its centres and its two
covering radii show that either all or none of its point pairs are within the distance threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import concat_ranges
from smeltery.operators.graph import local_connected_components

# The maximum distance between two unit vectors.
ROOT_RADIUS = 2.0
# At this level every point is a centre, regardless of its distance to other points.
MAX_LEVEL = 8
# Larger than the rounding error of a distance, so borderline pairs are never resolved by bounds.
DISTANCE_TOLERANCE = 1e-6


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def compute_tree_order(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in tree order and the level at which each becomes a centre.

    In tree order, a node is a contiguous range from its centre up to the next centre of that level.
    """
    order, levels = [], []

    def build_subtree(members: np.ndarray, level: int, centre_level: int) -> None:
        if len(members) == 1 or level == MAX_LEVEL - 1:
            order.extend(members)
            levels.extend([centre_level] + [MAX_LEVEL] * (len(members) - 1))
            return
        member_points = points[members]
        uncovered = np.ones(len(members), bool)
        min_cosine = 1 - (ROOT_RADIUS / 2 ** (level + 1)) ** 2 / 2
        for centre in range(len(members)):
            if uncovered[centre]:
                within_radius = (
                    member_points[centre:] @ member_points[centre] >= min_cosine
                )
                covered = centre + np.flatnonzero(within_radius & uncovered[centre:])
                uncovered[covered] = False
                build_subtree(
                    members[covered], level + 1, level + 1 if centre else centre_level
                )

    build_subtree(np.arange(len(points)), 0, 0)
    return np.array(order), np.array(levels, np.int32)


@dataclass(frozen=True)
class Nodes:
    """A subset of one level's nodes, as ranges of ``sizes`` points starting at ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    weights: np.ndarray

    def where(self, selection: np.ndarray) -> Nodes:
        return Nodes(*(values[selection] for values in vars(self).values()))


@dataclass(frozen=True)
class CoverTree:
    """Points sorted by :func:`compute_tree_order`, each with an id and a weight (vector count)."""

    ids: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    points: np.ndarray

    def children(self, nodes: Nodes | None, level: int) -> tuple[Nodes, np.ndarray]:
        """Return the children of ``nodes`` at ``level``, with the index of each child's parent."""
        centres = np.flatnonzero(self.levels <= level)
        sizes = np.diff(centres, append=len(self.ids))
        parents = np.zeros(1, int)
        if nodes:
            first_child = np.searchsorted(centres, nodes.centres)
            counts = np.searchsorted(centres, nodes.centres + nodes.sizes) - first_child
            child_indices = concat_ranges(first_child, counts)
            parents = np.repeat(np.arange(len(counts)), counts)
            centres = centres[child_indices]
            sizes = sizes[child_indices]
        members = concat_ranges(centres, sizes)
        starts = np.cumsum(sizes) - sizes
        distances = np.linalg.norm(
            self.points[members] - self.points[np.repeat(centres, sizes)], axis=1
        )
        weights = np.add.reduceat(self.weights[members], starts)
        return (
            Nodes(centres, sizes, np.maximum.reduceat(distances, starts), weights),
            parents,
        )


def dual_traversal(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all left-right point pairs with a cosine similarity of at least ``min_cosine``.

    Returns the total neighbor weight of each left point, the same for each right point, and a
    two-row edge list of ids with the same connected components as the full set of matching pairs.
    """
    left_totals = np.zeros(len(left.ids), np.int64)
    right_totals = np.zeros(len(right.ids), np.int64)
    edges = np.empty((2, 0), np.int64)
    candidate_mask = np.ones((1, 1), bool)
    a = b = None
    for level in range(MAX_LEVEL + 1):
        (a, parents_a), (b, parents_b) = left.children(a, level), right.children(
            b, level
        )
        cosines = left.points[a.centres] @ right.points[b.centres].T
        matched, unresolved = _settle(
            a, b, cosines, candidate_mask[parents_a][:, parents_b], min_cosine
        )
        edge_lists = [
            edges,
            [left.ids[a.centres[matched[0]]], right.ids[b.centres[matched[1]]]],
            _accumulate_neighbors(
                left, left_totals, a, matched[0], b.weights[matched[1]]
            ),
            _accumulate_neighbors(
                right, right_totals, b, matched[1], a.weights[matched[0]]
            ),
        ]
        edges = np.array(local_connected_components(*np.hstack(edge_lists)))
        if not unresolved.size:
            break
        (rows, i), (columns, j) = (
            np.unique(side, return_inverse=True) for side in unresolved
        )
        a = a.where(rows)
        b = b.where(columns)
        candidate_mask = np.zeros((len(rows), len(columns)), bool)
        candidate_mask[i, j] = True
    return left_totals, right_totals, edges


def _settle(
    a: Nodes,
    b: Nodes,
    cosines: np.ndarray,
    candidate_mask: np.ndarray,
    min_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate node pairs that fully match and those that are still unresolved."""
    threshold = cosine_to_distance(min_cosine)
    # Prune using each left radius and the largest right radius first, to avoid most square roots.
    upper_bound = threshold + DISTANCE_TOLERANCE + a.radii + b.radii.max()
    i, j = pairs = np.array(
        np.nonzero(candidate_mask & (cosines >= (1 - upper_bound**2 / 2)[:, None]))
    )
    distance = cosine_to_distance(cosines[i, j])
    margin = a.radii[i] + b.radii[j] + DISTANCE_TOLERANCE
    is_leaf_pair = (a.sizes[i] == 1) & (b.sizes[j] == 1)
    all_match = np.where(
        is_leaf_pair, cosines[i, j] >= min_cosine, distance + margin <= threshold
    )
    return (
        pairs[:, all_match],
        pairs[:, ~is_leaf_pair & ~all_match & (distance - margin <= threshold)],
    )


def _accumulate_neighbors(
    tree: CoverTree,
    totals: np.ndarray,
    nodes: Nodes,
    matched: np.ndarray,
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Add weights to ``totals`` for points in ``matched`` nodes; return point-to-centre edges."""
    increments = np.bincount(matched, weights, len(nodes.sizes)).astype(np.int64)
    matched_nodes = nodes.where(increments > 0)
    members = concat_ranges(matched_nodes.centres, matched_nodes.sizes)
    totals[members] += np.repeat(increments[increments > 0], matched_nodes.sizes)
    return [
        tree.ids[members],
        np.repeat(tree.ids[matched_nodes.centres], matched_nodes.sizes),
    ]
