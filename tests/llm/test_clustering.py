import hashlib
import math

import numpy as np
import pytest

from tests.support import collect_sorted_rows
from tillwise.llm import clustering, queries
from tillwise.llm.clustering import CodedVectors, assign_clusters, fit_centroids
from tillwise.sources.tables import load

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(
    rows: list[tuple], n_clusters: int, dimension: int, n_iterations: int, seed: int
):
    """Run k-means in pure Python and return the centroids and (id, cluster, distance) for every valid row."""
    points = [
        (key, [math.floor(1024 * x) for x in vector])
        for key, vector in rows
        if vector
        and len(vector) == dimension
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        points, key=lambda row: (row[0] is None, sha256_hex(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in sorted_by_hash[:n_clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(n_iterations):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[find_nearest_centroid(point)[0]].append(point)
        centroids = [
            [sum(xs) // len(members) for xs in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return centroids, [(key, *find_nearest_centroid(point)) for key, point in points]


@pytest.mark.parametrize(
    "rounds, partitions, block_rows", [(0, 1, 1000), (3, 5, 7), (50, 2, 1000)]
)
def test_clusters_match_reference_kmeans(
    table, monkeypatch, rounds, partitions, block_rows
):
    monkeypatch.setattr(clustering, "_BLOCK_ROWS", block_rows)
    vectors = [
        *np.random.default_rng(0).normal(size=(80, 3)).tolist(),
        *[[-0.5, 0.25, 1e5]] * 40,
        [0.0] * 3,
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [1.0, -math.inf, 2.0],
    ]
    rows = [
        *enumerate(vectors + invalid_vectors),
        (0, vectors[0]),
        (0, vectors[1]),
        (None, vectors[2]),
    ]
    df = table(
        [(*row, "clash") for row in rows], f"{VECTOR_SCHEMA}, cluster string"
    ).repartition(partitions)
    centroids, expected = reference_kmeans(rows, 6, 3, rounds, seed=1)

    model = fit_centroids(df, 6, 3, rounds, seed=1)
    assert model.centroids.tolist() == centroids
    actual = (
        assign_clusters(df, model).select("vec_id", "cluster", "distance").collect()
    )
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert model.sizes == [
        sum(cluster == i for _, cluster, _ in expected) for i in range(6)
    ]


def test_report_matches_reference_kmeans_on_skewed_data(spark, untidy_dir):
    rows = load(spark, untidy_dir, "embeddings").select("vec_id", "embedding").collect()
    centroids, assignments = reference_kmeans(rows, 8, 64, 10, seed=3)
    inertias = [
        sum(distance for _, cluster, distance in assignments if cluster == i)
        for i in range(8)
    ]
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (key, i, distance, inertias[i], sum(inertias), digests[i])
        for key, i, distance in assignments
    ]
    assert collect_sorted_rows(queries.embedding_clusters(spark, untidy_dir)) == sorted(
        expected
    )


def test_ties_break_by_lowest_cluster_id_and_empty_cluster_keeps_centroid(table):
    df = table([(1, [1.0]), (2, [1.0])], VECTOR_SCHEMA)
    model = fit_centroids(df, 8, 1)
    assert (model.centroids.tolist(), model.sizes) == ([[1024], [1024]], [2, 0])
    assert (
        collect_sorted_rows(assign_clusters(df, model), "cluster", "distance")
        == [(0, 0)] * 2
    )


def test_totals_are_exact_beyond_64_bits_and_distance_overflow_raises():
    large_vectors = CodedVectors.of(np.array([[2**62]] * 4 + [[2**62 + 2**31]] * 4))
    assert large_vectors.totals(np.array([[2**62]])).tolist() == [
        [2**65 + 2**33, 8, 2**64]
    ]
    with pytest.raises(OverflowError, match="smaller scale"):
        large_vectors.nearest(np.array([[0]]))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_clusters_without_valid_vectors(spark, table, tmp_path, rows):
    table(rows, VECTOR_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []
