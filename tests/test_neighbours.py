"""Test dense and sparse top-k joins against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest
from tillwise.neighbours.metrics import METRICS
from tillwise.neighbours.tiles import top_k_in_tile
from tillwise.sources.storage import checkpoint

POINT_SCHEMA = "id bigint, vec array<double>"
MEASURES = {
    "l2": (1, lambda a, b: np.linalg.norm(a - b)),
    "farthest": (-1, lambda a, b: np.linalg.norm(a - b)),
    "inner_product": (-1, lambda a, b: a @ b),
    "cosine": (-1, lambda a, b: a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1)),
}


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return clustered points, a third of which are identical, plus a zero vector."""
    rng = np.random.default_rng(0)
    clustered = 5 * rng.normal(size=(6, 4))[rng.integers(6, size=120)] + rng.normal(
        size=(120, 4)
    )
    return rng.permutation(
        np.vstack([clustered, np.tile(clustered[0], (60, 1)), np.zeros(4)])
    )


def reference_top_k(scores: dict, k: int, sign: int = -1) -> list[tuple]:
    """Return (query_id, rank, neighbour_id, score) for the top k neighbours of each query."""
    top_k = {
        query_id: sorted(
            candidates.items(), key=lambda p: (round(sign * p[1], 9), p[0])
        )[:k]
        for query_id, candidates in scores.items()
    }
    return [
        (query_id, rank, *pair)
        for query_id, pairs in top_k.items()
        for rank, pair in enumerate(pairs, 1)
    ]


def nearest(points: np.ndarray, metric: str, k: int, is_excluded) -> list[tuple]:
    sign, score_fn = MEASURES[metric]
    scores = {
        i: {
            j: float(score_fn(a, b))
            for j, b in enumerate(points)
            if not is_excluded(i, j)
        }
        for i, a in enumerate(points)
    }
    return reference_top_k(scores, k, sign)


@pytest.mark.parametrize("metric", ["l2", "farthest"])
def test_wide_tile_top_k_is_exact_with_ties_and_prunes_candidates(metric, monkeypatch):
    points = np.random.default_rng(11).integers(4, size=(3001, 5)).astype(float)
    points_table = pa.table({"id": range(len(points)), "vec": points.tolist()})
    widths, original_partition = [], np.partition
    monkeypatch.setattr(
        np,
        "partition",
        lambda a, *args, **kwargs: widths.append(a.shape[1])
        or original_partition(a, *args, **kwargs),
    )
    result = top_k_in_tile(
        10, METRICS[metric], True, points_table.slice(0, 200), points_table
    )
    costs = METRICS[metric].sign * np.linalg.norm(points[:200, None] - points, axis=2)
    np.fill_diagonal(costs, np.inf)
    assert (
        result["neighbour_id"].to_pylist()
        == np.argsort(costs.round(9), kind="stable")[:, :10].ravel().tolist()
    )
    assert max(widths) < len(points) / 4
