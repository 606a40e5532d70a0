import math

import numpy as np
import pytest

from tests.support import assert_same_rows
from tillwise.llm.kd_tree import KdTree, ShellIterator, squared_distance_lower_bounds
from tillwise.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.000, abs=1e-3)


def test_shell_iterator_yields_each_point_once_per_target_by_increasing_distance():
    points = np.random.default_rng(0).normal(size=(1000, 4))
    targets = np.array([[0.3] * 4, [-2.0] * 4])
    distances = np.square(points - targets[:, None]).sum(axis=2)
    shells = ShellIterator(KdTree(points, 5), points, targets)
    visit_counts = np.zeros(distances.shape, int)
    for squared_radius in 1.2 ** np.arange(-20, 30):
        for target_indices, point_indices, in_shell in shells.widen(
            np.full(2, squared_radius)
        ):
            visit_counts[np.ix_(target_indices, point_indices)] += in_shell
        assert (visit_counts == (distances <= squared_radius)).all()
        assert (
            np.where(visit_counts, math.inf, distances).min(axis=1)
            >= shells.floors() - 1e-12
        ).all()
        assert (shells.floors() > squared_radius).all()
    assert visit_counts.all() and np.isinf(shells.floors()).all()


def test_lower_bounds_never_exceed_true_distances_far_from_origin():
    points = 1e7 + np.random.default_rng(3).normal(size=(200, 64))
    assert (
        squared_distance_lower_bounds(points, points)
        <= np.square(points - points[:, None]).sum(axis=2)
    ).all()


def test_radius_search_visits_all_leaves_in_range_and_prunes_most_others():
    points = np.random.default_rng(1).normal(size=(2000, 3))
    tree = KdTree(points[:500], 6)
    _, containing_leaves = tree.leaves_within(points, np.full(len(points), -1.0))
    _, visited_leaves = tree.leaves_within(points[:1], np.array([0.2]))
    assert set(
        containing_leaves[np.square(points - points[0]).sum(axis=1) <= 0.2]
    ) <= set(visited_leaves)
    assert visited_leaves[0] == containing_leaves[0] and len(visited_leaves) < 32


def test_recall_across_many_shards_with_one_third_duplicate_vectors(table):
    vectors = np.random.default_rng(2).normal(size=(3000, 64))
    vectors[::3] = vectors[0]
    vectors[1:900:3] = vectors[1] + vectors[1:900:3] / 20
    items = table(list(enumerate(vectors.tolist())), SCHEMA)
    result = nearest_neighbours(
        items.filter("vec_id % 50 = 0"), items, shard_rows=100, sample_rows=128
    ).collect()

    assert len(result) == 600
    hits = 0
    for query_id in range(0, 3000, 50):
        distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        neighbours = [row for row in sorted(result) if row.query_id == query_id]
        assert [row.distance for row in neighbours] == sorted(
            distances[row.vec_id] for row in neighbours
        )
        assert query_id % 3 or [row.vec_id for row in neighbours] == expected_ids
        hits += len({row.vec_id for row in neighbours} & set(expected_ids))
    assert hits / 600 >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (1, [1.0, -1.0]),
        (3, [4.0, 4.0]),
        (3, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (*row, "clash", 1.5)
        for row in [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)]
    ]
    items = table(rows, f"{SCHEMA}, id string, distance double")
    result = nearest_neighbours(items.filter("vec_id = 0 OR vec_id >= 100"), items)
    assert_same_rows(result, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 5.0)])


def test_empty_items_or_queries_return_no_rows(table):
    empty_df = table([], SCHEMA)
    single_row_df = table([(0, [1.0])], SCHEMA)
    assert nearest_neighbours(single_row_df, empty_df).isEmpty()
    assert nearest_neighbours(empty_df, single_row_df).isEmpty()
