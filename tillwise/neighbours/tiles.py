"""Cogroup queries and items into tiles of bounded size and select each query's top k neighbours."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    rint,
    sequence,
)
from pyspark.sql.types import StructType

from tillwise.functions.hashing import uniform_index
from tillwise.functions.vectors import offsets_to_row_indices, to_ragged
from tillwise.neighbours.metrics import COSTS_PER_BATCH, DECIMALS, Metric, add_tolerance
from tillwise.operators.ordered import top_k_per_group
from tillwise.operators.relational import Keys, hint_build_side
from tillwise.session import parallelism
from tillwise.sources.storage import stage

TILE_ROWS = 32_768
# A tile below the minimum isn't worth the task overhead; one above the maximum would make its cell a straggler.
_FEWEST_COSTS_PER_TILE = 2**21
_MOST_COSTS_PER_TILE = 2**26
_ID_BYTES = 128
_COLUMN_GROUPS_PER_RANK = 32


def excluded_pairs(
    queries: pa.Table, items: pa.Table, exclude_self: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and item row indices of a tile's excluded pairs."""
    rows = [np.zeros(0, int)]
    ids = [pa.array([], items["id"].type)]
    if exclude_self:
        rows.append(np.arange(len(queries)))
        ids.append(queries["id"].combine_chunks().cast(items["id"].type))
    if "excluded" in queries.column_names:
        excluded_ids, offsets = to_ragged(queries["excluded"])
        rows.append(offsets_to_row_indices(offsets))
        ids.append(excluded_ids.cast(items["id"].type))
    columns = (
        pc.index_in(pa.concat_arrays(ids), items["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    return np.concatenate(rows)[columns >= 0], columns[columns >= 0]


def to_neighbour_table(
    queries: pa.Table, items: pa.Table, best_items: np.ndarray, best_costs: np.ndarray
) -> pa.Table:
    """Build (id, rank, neighbour_id, cost) rows from each query's best item indices, where -1 means no match."""
    rows, ranks = np.nonzero(best_items >= 0)
    return pa.table(
        {
            "id": queries["id"].take(rows),
            "rank": (ranks + 1).astype(np.int32),
            "neighbour_id": items["id"].take(best_items[rows, ranks]),
            # Tied costs may differ by floating-point error; the running maximum keeps them monotonic.
            "cost": np.maximum.accumulate(best_costs, axis=1)[rows, ranks],
        }
    )


def kth_cost_upper_bound(costs: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest cost: the k-th smallest of its column-group minima."""
    n_groups = _COLUMN_GROUPS_PER_RANK * k
    if (group_size := costs.shape[1] // n_groups) > 1:
        costs = np.fmin.reduce(
            costs[:, : group_size * n_groups].reshape(len(costs), group_size, n_groups),
            axis=1,
        )
    return np.partition(costs, k - 1, axis=1)[:, k - 1]


def top_k_in_tile(
    k: int, metric: Metric, exclude_self: bool, queries: pa.Table, items: pa.Table
) -> pa.Table:
    """Return each query's top k items by rounded cost, then id. Items above a query's optional `bound` are pruned."""
    best_items = np.full((len(queries), k), -1)
    best_costs = np.full((len(queries), k), np.inf)
    if len(queries) and len(items):
        items = items.sort_by("id")
        tile = metric.tile_costs(queries, items)
        excluded = np.sort(
            np.dot([len(items), 1], excluded_pairs(queries, items, exclude_self))
        )
        batch_size = max(1, COSTS_PER_BATCH // len(items))
        for start in range(0, len(queries), batch_size):
            costs = tile.of_rows(slice(start, start + batch_size))
            offset = start * len(items)
            lo, hi = np.searchsorted(excluded, [offset, offset + costs.size])
            costs.flat[excluded[lo:hi] - offset] = np.inf

            kth = tile.to_cost(kth_cost_upper_bound(costs, min(k, len(items))))
            if "bound" in queries.column_names:
                kth = np.minimum(
                    kth,
                    queries["bound"]
                    .slice(start, batch_size)
                    .fill_null(np.inf)
                    .to_numpy(),
                )
            rows, columns = np.divmod(
                np.flatnonzero(costs < tile.from_cost(add_tolerance(kth[:, None]))),
                len(items),
            )
            exact_costs = (
                tile.precise(rows + start, columns)
                if tile.precise
                else costs[rows, columns]
            )
            # Candidates are already ordered by query and id, so the stable sort breaks ties by id.
            order = np.lexsort((exact_costs.round(DECIMALS), rows))
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            top_k_idx = order[ranks < k]
            output_idx = rows[top_k_idx] + start, ranks[ranks < k]
            best_items[output_idx] = columns[top_k_idx]
            best_costs[output_idx] = exact_costs[top_k_idx]
    return to_neighbour_table(queries, items, best_items, best_costs)


def neighbour_schema(queries: DataFrame, items: DataFrame) -> str:
    return f"id {dict(queries.dtypes)['id']}, rank int, neighbour_id {dict(items.dtypes)['id']}, cost double"


def merge_tile_results(
    tile_results: DataFrame, k: int, by: Keys = ("id",)
) -> DataFrame:
    """Merge per-tile results into each query's overall top k."""
    top_k = top_k_per_group(
        tile_results, by, [rint(col("cost") * 10**DECIMALS), "neighbour_id"], k
    )
    return top_k.withColumn(
        "cost", F.max("cost").over(Window.partitionBy(*by).orderBy("rank"))
    )


def with_bounds(queries: DataFrame, neighbours: DataFrame, k: int) -> DataFrame:
    """Add `bound`: the query's k-th best cost so far, or null if it has fewer than k neighbours."""
    return queries.join(
        neighbours.filter(col("rank") == k).selectExpr("id", "cost AS bound"),
        "id",
        "left",
    )


class Tiles(NamedTuple):
    """Hash-partitions each cell's items into parts and its queries into shards; a tile is one (part, shard) pair.

    `work` maps a tile's queries and items to rows of `schema`. If `exclude`, a DataFrame of (id, neighbour_id), is set,
    each query gets an `excluded` array of its excluded items in that tile.
    """

    work: Callable[[pa.Table, pa.Table], pa.Table]
    schema: str | StructType
    exclude: DataFrame | None = None
    part_rows: int = TILE_ROWS
    shard_rows: int = TILE_ROWS

    def against_all(
        self, queries: DataFrame, items: DataFrame, n_queries: int, n_items: int
    ) -> DataFrame:
        """Run a brute-force search, treating all items as one cell that every query probes."""
        cores = parallelism(queries.sparkSession)
        parts = max(1, math.ceil(n_items / self.part_rows))
        target_shards = min(cores, n_queries * n_items / _FEWEST_COSTS_PER_TILE) / parts
        shards = math.ceil(max(1, n_queries / self.shard_rows, target_shards))
        plan = {"cell": lit(0), "parts": lit(parts), "shards": lit(shards)}
        sides = self._cut(queries.withColumns(plan), items.withColumns(plan), n_items)
        tiled = (
            side.withColumn("tile", col("part") * shards + col("shard"))
            for side in sides
        )
        return self.in_buckets(*tiled, tasks=min(parts * shards, 4 * cores))

    def in_cells(
        self, probes: DataFrame, items: DataFrame, cell_sizes: DataFrame
    ) -> DataFrame:
        """Search within cells. `probes` and `items` need a `cell` column; `cell_sizes` gives every cell's `size`."""
        parts = ceil(col("size") / self.part_rows)
        shards_per_probe = greatest(
            lit(1 / self.shard_rows), col("size") / parts / _MOST_COSTS_PER_TILE
        )
        shards = ceil(col("count") * shards_per_probe)
        probed_cells = probes.groupBy("cell").count().join(cell_sizes, "cell")
        plan = stage(
            probed_cells.select("cell", parts.alias("parts"), shards.alias("shards"))
        )
        sides = self._cut(probes.join(plan, "cell"), items.join(plan, "cell"))
        tiled = (
            side.withColumn("tile", array("cell", "part", "shard")) for side in sides
        )
        return self._meet(
            *(
                side.repartition(parallelism(items.sparkSession), "tile")
                for side in tiled
            )
        )

    def in_buckets(self, probes: DataFrame, items: DataFrame, tasks: int) -> DataFrame:
        """Search within the `tile` numbers already assigned to both sides. The caller must keep the tiles small."""
        sides = (
            side.withColumn("tile", col("tile").cast("int")) for side in (probes, items)
        )
        return self._meet(*(side.repartitionById(tasks, "tile") for side in sides))

    def _cut(
        self, probes: DataFrame, items: DataFrame, n_items: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        items = items.withColumn("part", uniform_index(col("parts"), "part", "id"))
        probes = probes.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        if self.exclude is not None:
            # Attach only the exclusions that fall in each tile, so even a very long history fits in memory.
            item_parts = items.selectExpr("id AS neighbour_id", "cell", "part")
            item_parts = (
                item_parts
                if n_items is None
                else hint_build_side(item_parts, n_items, _ID_BYTES)
            )
            exclusions = self.exclude.join(item_parts, "neighbour_id")
            per_tile = exclusions.groupBy("id", "cell", "part").agg(
                collect_set("neighbour_id").alias("excluded")
            )
            probes = probes.join(per_tile, ["id", "cell", "part"], "left")
        probes = probes.withColumn("shard", uniform_index(col("shards"), "shard", "id"))
        return probes, items.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )

    def _meet(self, probes: DataFrame, items: DataFrame) -> DataFrame:
        tile_fn = self.work

        def search_tile(tile_probes: pa.Table, tile_items: pa.Table) -> pa.Table:
            return tile_fn(tile_probes, tile_items)

        # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides come from the same DataFrame.
        by_tile = (side.toDF(*side.columns).groupBy("tile") for side in (probes, items))
        return (
            next(by_tile).cogroup(next(by_tile)).applyInArrow(search_tile, self.schema)
        )
