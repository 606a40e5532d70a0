"""Approximate Euclidean nearest neighbour search using low-dimensional stable projections (Sun et al., 2014).

Under m Gaussian projections, the squared projected distance between two vectors is their squared distance times a
chi-square variable with m degrees of freedom. A query therefore scans a kd-tree in order of increasing projected
distance, computes the exact distance to each candidate, and stops once the squared projected distance exceeds the
chi-square quantile times its squared k-th best distance. For any data distribution, each true neighbour is then found
with at least the quantile's probability.

The upper levels of the tree partition the table into cells, and each task builds the lower levels for one shard of a
cell. A query first searches one shard of its own cell, then only the shards that the stopping test cannot prune.
Within a shard, queries expand their shells of projected distance in batches, so each leaf is verified with a single
matrix multiplication.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tillwise.config import require
from tillwise.functions.hashing import uniform, uniform_index
from tillwise.llm import ragged
from tillwise.llm.kd_tree import KdTree, ShellIterator, squared_distance_lower_bounds
from tillwise.llm.tasks import with_arrow_columns
from tillwise.operators.ordered import top_k_per_group
from tillwise.session import parallelism
from tillwise.sources.files import small_table
from tillwise.sources.storage import stage

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, distance double"
_SAMPLE_ROWS_PER_CELL = 16
_LEAF_ROWS = 256
_SEARCH_BATCH_SIZE = 512
_QUERY_BLOCK_SIZE = 4096
_ROUTING_BATCH_SIZE = 64


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile by bisection on the series expansion of the incomplete gamma function."""

    def cdf(x: float) -> float:
        shapes = (degrees_of_freedom / 2 + n for n in range(1000))
        return sum(
            math.exp(shape * math.log(x / 2) - x / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _required_tree_depth(n_rows: int, max_leaf_rows: int) -> int:
    """Return the number of binary splits needed for every leaf to hold at most `max_leaf_rows` rows."""
    return (math.ceil(n_rows / max_leaf_rows) - 1).bit_length()


class _TopKNeighbours:
    """Running top-k `rows` and `distances` per query. Empty slots hold `sentinel`, at the query's search radius."""

    def __init__(self, radii: np.ndarray, k: int, sentinel: int):
        self.rows = np.full((len(radii), k), sentinel)
        self.distances = np.repeat(radii[:, None], k, axis=1)

    @property
    def radii(self) -> np.ndarray:
        return self.distances[:, -1]

    def admit(
        self, query_idx: np.ndarray, rows: np.ndarray, distances: np.ndarray
    ) -> None:
        updated = np.unique(query_idx)
        k = self.rows.shape[1]
        query_idx = np.append(updated.repeat(k), query_idx)
        rows = np.append(self.rows[updated], rows)
        distances = np.append(self.distances[updated], distances)
        order = np.lexsort((rows, distances, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.rows[updated], self.distances[updated] = (
            rows[top_k_idx],
            distances[top_k_idx],
        )


@dataclass(frozen=True)
class _SearchParams:
    """Search parameters sent to each task: the projection matrix, stopping-test quantile and neighbour options."""

    projection: np.ndarray
    quantile: float
    k: int
    exclude_self: bool

    def reach(self, projected: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
        """Return the stopping threshold on squared projected distance, with a rounding tolerance for equal vectors."""
        return self.quantile * np.square(radius) + 1e-24 * np.square(projected).sum(
            axis=-1
        )

    def cells(
        self, routing_tree: KdTree, vectors: pa.Array, radii: pa.Array | None = None
    ) -> list[pa.Array]:
        """Return each vector's own cell, followed by the cells that cannot be pruned at its search radius."""
        projected = _vectors_to_matrix(vectors) @ self.projection
        thresholds = (
            np.full(len(vectors), -1.0)
            if radii is None
            else self.reach(projected, radii.to_numpy())
        )
        row_idx, cell_ids = routing_tree.leaves_within(projected, thresholds)
        return [ragged.lists(ragged.counts_to_offsets(np.bincount(row_idx)), cell_ids)]

    def shard(self, queries: pa.Table, items: pa.Table) -> pa.Table:
        """Search one shard and return each query's k nearest items within its search radius."""
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(items):
            items = items.sort_by("id")
            ids = items["id"].to_numpy()
            vectors = _vectors_to_matrix(items["vec"])
            points = vectors @ self.projection
            tree = KdTree(points, _required_tree_depth(len(points), _LEAF_ROWS))
            for batch in queries.combine_chunks().to_batches(_SEARCH_BATCH_SIZE):
                shells = ShellIterator(
                    tree, points, _vectors_to_matrix(batch["vec"]) @ self.projection
                )
                top_k = self._nearest(batch, shells, ids, vectors)
                is_filled = top_k.rows < len(ids)
                query_ids = batch["id"].to_numpy().repeat(is_filled.sum(axis=1))
                results.append(
                    (query_ids, ids[top_k.rows[is_filled]], top_k.distances[is_filled])
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "distance"],
        )

    def _nearest(
        self,
        batch: pa.RecordBatch,
        shells: ShellIterator,
        ids: np.ndarray,
        vectors: np.ndarray,
    ) -> _TopKNeighbours:
        """Verify candidates in successive shells until every query satisfies the stopping test.

        Lower bounds from a matrix multiplication prune most rows. Exact distances are computed from vector
        differences only for the few rows that could improve a query's top k.
        """
        query_ids = batch["id"].to_numpy()
        queries = _vectors_to_matrix(batch["vec"])
        top_k = _TopKNeighbours(batch["radius"].to_numpy(), self.k, len(ids))
        frontiers = shells.first_frontiers(self.k + 1)
        while True:
            lower_bounds = shells.floors()
            thresholds = self.reach(queries @ self.projection, top_k.radii)
            is_active = (lower_bounds <= thresholds) & (lower_bounds < math.inf)
            if not is_active.any():
                return top_k
            frontiers = np.where(
                is_active, frontiers.clip(lower_bounds, thresholds), -1
            )
            for leaf_queries, leaf_rows, mask in shells.widen(frontiers):
                mask &= squared_distance_lower_bounds(
                    queries[leaf_queries], vectors[leaf_rows]
                ) <= np.square(top_k.radii[leaf_queries, None])
                query_idx, row_idx = (
                    indices[positions]
                    for indices, positions in zip(
                        (leaf_queries, leaf_rows), np.nonzero(mask)
                    )
                )
                if self.exclude_self:
                    not_self = query_ids[query_idx] != ids[row_idx]
                    query_idx = query_idx[not_self]
                    row_idx = row_idx[not_self]
                top_k.admit(
                    query_idx,
                    row_idx,
                    np.sqrt(
                        np.square(vectors[row_idx] - queries[query_idx]).sum(axis=1)
                    ),
                )
            frontiers *= 2


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        col(key).cast("long").alias("id"),
        col(vector).cast("array<double>").alias("vec"),
    )
    is_finite = forall("vec", lambda x: F.abs(x) < math.inf)
    return vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vec", lambda x: x != 0)
    )


def _deduplicate_by_id(df: DataFrame, dimension: int) -> DataFrame:
    return (
        df.filter(size("vec") == dimension).groupBy("id").agg(F.min("vec").alias("vec"))
    )


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _search_shards(
    queries: DataFrame, items: DataFrame, params: _SearchParams
) -> DataFrame:
    """Cogroup queries with their target shards and search them. Hot shards are replicated once per query block."""
    block_counts = queries.groupBy("cell").agg(
        ceil(count("*") / F.max("parts") / _QUERY_BLOCK_SIZE).alias("blocks")
    )
    block_id = uniform_index(col("blocks"), "block", "id")
    salted_queries = queries.join(broadcast(block_counts), "cell").withColumn(
        "block", block_id
    )
    replicated_items = items.join(broadcast(block_counts), "cell").withColumn(
        "block", _explode_range("blocks")
    )
    group_keys = ["cell", "part", "block"]
    n_partitions = parallelism(queries.sparkSession)
    left = (
        salted_queries.select(*group_keys, "id", "vec", "radius")
        .repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
    )
    right = (
        replicated_items.select(*group_keys, "id", "vec")
        .repartition(n_partitions, *group_keys)
        .groupBy(*group_keys)
    )
    schema = "query_id long, vec_id long, distance double"
    return left.cogroup(right).applyInArrow(
        lambda query_block, shard: params.shard(query_block, shard), schema
    )


def nearest_neighbours(
    queries: DataFrame,
    items: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    exclude_self: bool = True,
    projections: int = 24,
    confidence: float = 0.98,
    sample_rows: int = 65_536,
    shard_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate k nearest items as (query_id, rank, vec_id, distance), with exact distances.

    `confidence` is a lower bound on the expected recall. The upper levels of the tree are fitted on at most
    `sample_rows` items, which also limits the number of cells. A cell with more than `shard_rows` items is
    hash-partitioned into shards, so all items remain searchable.

    Keys must be integers. With `exclude_self`, a query skips the item with the same key. Ties are broken by the lower
    key. Rows with a null key are dropped, as are vectors that are null, all zero, contain a null or non-finite value,
    or do not have the most common item dimension. Duplicate keys are deduplicated, keeping the lexicographically
    smallest vector. If there are fewer than k items, each query gets all of them. Empty input returns no rows, and
    other columns are ignored.
    """
    require(
        k >= 1 and 0 < confidence < 1,
        "k must be positive and the confidence between 0 and 1",
    )
    require(1 <= projections <= 256, "use between 1 and 256 projections")
    valid_items = _filter_valid_vectors(items, key, vector)
    most_common = (
        valid_items.groupBy(size("vec").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    if most_common is None:
        return small_table(items.sparkSession, [], _RESULT_SCHEMA)
    dimension = most_common["size"]
    projection = np.random.default_rng(seed).standard_normal((dimension, projections))
    params = _SearchParams(
        projection, chi_square_quantile(confidence, projections), k, exclude_self
    )

    # Identical vectors tie for every query, so only their k + 1 lowest keys can appear in the results.
    points = stage(
        top_k_per_group(
            _deduplicate_by_id(valid_items, dimension), ["vec"], ["id"], k + 1
        ).drop("rank")
    )
    n_items = points.count()
    sample_key = uniform(seed, "id")
    oversampled = points.filter(sample_key * n_items < 2 * sample_rows + 64)
    projected = with_arrow_columns(
        oversampled,
        lambda vectors: [list(_vectors_to_matrix(vectors) @ projection)],
        "vec array<double>",
        "vec",
    )
    sample = _vectors_to_matrix(
        projected.orderBy(sample_key).limit(sample_rows).toArrow()["vec"]
    )
    routing_tree = KdTree(
        sample,
        min(
            _required_tree_depth(n_items, shard_rows),
            _required_tree_depth(len(sample), _SAMPLE_ROWS_PER_CELL),
        ),
    )

    def route_to_cells(df: DataFrame, *radius_cols: str) -> DataFrame:
        find_cells = partial(params.cells, routing_tree)
        with_cells = with_arrow_columns(
            df,
            find_cells,
            "cell array<int>",
            "vec",
            *radius_cols,
            chunk=_ROUTING_BATCH_SIZE * dimension,
        )
        return with_cells.withColumn("cell", explode("cell"))

    routed_items = stage(route_to_cells(points))
    shard_counts = broadcast(
        routed_items.groupBy("cell").agg(ceil(count("*") / shard_rows).alias("parts"))
    )
    shard_id = uniform_index(col("parts"), "part", "id")
    sharded_items = routed_items.join(shard_counts, "cell").withColumn("part", shard_id)
    routed_queries = route_to_cells(
        _deduplicate_by_id(_filter_valid_vectors(queries, key, vector), dimension)
    )
    first_pass_queries = stage(
        routed_queries.join(shard_counts, "cell", "left")
        .fillna({"parts": 1})
        .withColumn("part", shard_id)
    )
    first_pass_results = stage(
        _search_shards(
            first_pass_queries.withColumn("radius", lit(math.inf)),
            sharded_items,
            params,
        )
    )

    radii = (
        first_pass_results.groupBy("query_id")
        .agg(when(count("*") == k, F.max("distance")))
        .toDF("id", "radius")
    )
    bounded_queries = first_pass_queries.select(
        "id", "vec", struct("cell", "part").alias("home")
    ).join(radii, "id", "left")
    candidate_cells = route_to_cells(
        bounded_queries.fillna({"radius": math.inf}), "radius"
    ).join(shard_counts, "cell")
    second_pass_queries = candidate_cells.withColumn(
        "part", _explode_range("parts")
    ).filter(struct("cell", "part") != col("home"))
    results = first_pass_results.unionByName(
        _search_shards(stage(second_pass_queries), sharded_items, params)
    )
    ranked = top_k_per_group(results, ["query_id"], ["distance", "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "distance")
