import numpy as np
import pytest

from smeltery.llm.cover_tree import (
    MAX_LEVEL,
    ROOT_RADIUS,
    CoverTree,
    compute_tree_order,
    dual_traversal,
)
from smeltery.llm.embeddings import link_embeddings
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    brute_force_connected_components,
    with_conflicting_columns,
)
from tests.samples import collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, label int, embedding array<double>"
    )


def generate_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors around five centroids, with noise ranging from tiny to large."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(5, dimensions))[rng.integers(0, 5, count)]
    noise_scale = rng.choice([1e-4, 0.02, 0.3, 1.5], (count, 1))
    points = centroids + noise_scale * rng.normal(size=(count, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points, ids):
    order, levels = compute_tree_order(points[ids])
    return CoverTree(ids[order], ids[order] % 3 + 1, levels, points[ids][order])


def test_each_level_covers_all_points_within_half_the_parent_radius():
    tree = build_cover_tree(generate_clustered_vectors(1, 400, 3), np.arange(400))
    nodes = None
    for level in range(MAX_LEVEL + 1):
        nodes, _ = tree.children(nodes, level)
        assert (
            nodes.sizes.sum() == 400
            and nodes.radii.max() <= ROOT_RADIUS / 2**level + 1e-9
        )
    assert len(nodes.centres) == 400


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.9999])
def test_dual_traversal_matches_brute_force(dimensions, min_cosine):
    points = generate_clustered_vectors(2, 300, dimensions)
    left = build_cover_tree(points, np.arange(120))
    right = build_cover_tree(points, np.arange(120, 300))
    left_counts, right_counts, links = dual_traversal(left, right, min_cosine)
    adjacency = points @ points.T >= min_cosine
    assert (left_counts == adjacency[left.ids][:, right.ids] @ right.weights).all()
    assert (right_counts == adjacency[right.ids][:, left.ids] @ left.weights).all()
    roots = brute_force_connected_components(
        range(300), lambda a, b: a < 120 <= b and adjacency[a, b]
    )
    assert dict(links.T.tolist()) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.mark.parametrize(
    ("dimensions", "cell_vectors"), [(4, 12), (64, 60), (16, 2048)]
)
def test_links_match_brute_force(spark, dimensions, cell_vectors):
    points = generate_clustered_vectors(3, 500, dimensions)
    points = np.vstack([points, points[[0] * 40 + [7]]])
    labels = (np.arange(len(points)) % 4 == 1).astype(int)
    adjacency = (points @ points.T >= 0.93) & (labels[:, None] == labels)
    roots = brute_force_connected_components(
        range(len(points)), lambda a, b: adjacency[a, b]
    )
    rows = [
        (n, int(labels[n]), (point * (1 + n % 2)).tolist())
        for n, point in enumerate(points)
    ]
    linked_df = link_embeddings(
        make_embeddings_df(spark, rows), 0.93, cell_vectors=cell_vectors
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()
    ]
    assert (
        collect_sorted_tuples(linked_df, "vec_id", "n_links", "component_id", "kept")
        == expected
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    expected = [
        ((None, 1, [1.0, 0.0]), 4, 1),
        ((1, 1, [1.0, -0.0]), 4, 1),
        ((1, 1, [1.0, -0.0]), 4, 1),
        ((2, 1, [1e300, 1e299]), 4, 1),
        ((3, 1, [1e-300, 0.0]), 4, 1),
        ((4, 1, [1.0, 0.0, 0.0]), 0, 4),
        ((5, 2, [1.0, 0.0]), 0, 5),
        ((6, None, [1.0, 0.0]), 0, 6),
        ((7, None, [1.0, 0.0]), 0, 7),
        *[((n, 1, vector), 0, n) for n, vector in enumerate(invalid_vectors * 2, 8)],
    ]
    linked_df = link_embeddings(
        with_conflicting_columns(
            make_embeddings_df(spark, [row[0] for row in expected])
        )
    )
    actual = collect_sorted_tuples(linked_df, "vec_id", "n_links", "component_id")
    assert actual == [
        (row[0], n_links, component_id) for row, n_links, component_id in expected
    ]
    assert_conflicting_columns_preserved(linked_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).collect() == []
