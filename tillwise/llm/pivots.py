"""Find all pairs of 64-bit fingerprints within a given Hamming distance, using pivot distance tables.

Each row of the table holds one fingerprint's distances to a set of reference fingerprints, the pivots. By the triangle
inequality, the rows of two fingerprints within distance d differ by at most d in every coordinate. Pairs with a
larger difference are pruned, and the remaining candidates are verified.

Pivot distances also provide the blocking keys that determine which rows are compared in a task. In addition to the
pivots drawn from all bits, there are d + 2 pivot families whose set bits lie in disjoint bit masks. A close pair
differs in at most d masks, so its coordinates, taken relative to the distance from zero, are equal in at least two
families. Those coordinates are hashed into cell keys, so blocking produces no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwise.config import require
from tillwise.llm import ragged
from tillwise.operators.relational import join_group_values

_PIVOTS = np.random.default_rng(0).integers(2**64, size=48, dtype=np.uint64)
_PIVOTS_PER_FAMILY = 10
# Number of leading coordinates used to group rows, so that whole groups of pairs can be pruned at once.
_GROUPED = 6
# Stride of the composite (group, coordinate) key. Must fit a distance of 0 to 64 plus the search range around it.
_SPACING = 128
_PAIR_BATCH_SIZE = 1 << 14
_ROW_BATCH_SIZE = 1 << 16


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ _PIVOTS).view(np.int8)


def _range_search(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ragged.expand_ranges(
        np.searchsorted(keys, low), np.searchsorted(keys, high, "right")
    )


def generate_candidate_pairs(
    distances: np.ndarray,
    group_ids: np.ndarray,
    left_groups: np.ndarray,
    right_groups: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs from left_groups[i] and right_groups[i] that differ by at most `radius` in every coordinate.

    Groups are split one coordinate at a time, and only subgroup pairs within the radius are expanded further. The
    search is depth-first to limit the number of pairs held in memory. Requires left_groups[i] <= right_groups[i].
    """
    levels = []
    for coordinate in distances.T[:_GROUPED]:
        keys, group_ids, sizes = np.unique(
            group_ids * _SPACING + coordinate, return_inverse=True, return_counts=True
        )
        levels.append((keys, sizes))
    sorted_rows = np.argsort(group_ids)
    levels.append((group_ids[sorted_rows] * _SPACING, np.ones_like(sorted_rows)))

    stack = [(0, left_groups, right_groups)]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > _PAIR_BATCH_SIZE:
            stack += [
                (depth, *halves)
                for halves in zip(np.array_split(a, 2), np.array_split(b, 2))
            ]
        elif depth == len(levels):
            a, b = sorted_rows[a], sorted_rows[b]
            within_radius = np.abs(distances[a] - distances[b]).max(axis=1) <= radius
            yield a[within_radius], b[within_radius]
        else:
            keys, sizes = levels[depth]
            pair_idx, left_child = _range_search(
                keys, a * _SPACING, (a + 1) * _SPACING - 1
            )
            centre = b[pair_idx] * _SPACING + keys[left_child] % _SPACING
            match_idx, right_child = _range_search(
                keys, centre - radius, centre + radius
            )
            left_child = left_child[match_idx]
            is_valid_pair = (left_child < right_child) | (
                (left_child == right_child) & (sizes[left_child] > 1)
            )
            stack.append(
                (depth + 1, left_child[is_valid_pair], right_child[is_valid_pair])
            )


def _find_pairs_in_tiles(
    tiles: pa.RecordBatch, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield verified pairs between each tile's `left` and `right` lists, or within `left` if `right` is empty."""
    sides = pa.concat_arrays([tiles["left"], tiles["right"]])
    fingerprints = sides.flatten().to_numpy()
    sizes = ragged.lengths(sides)
    bits = fingerprints.view(np.uint64)
    group_ids = ragged.offsets_to_row_indices(ragged.counts_to_offsets(sizes))
    left_groups = np.arange(len(tiles))
    right_groups = np.where(
        sizes[len(tiles) :] > 0, left_groups + len(tiles), left_groups
    )
    for a, b in generate_candidate_pairs(
        compute_pivot_distances(bits), group_ids, left_groups, right_groups, radius
    ):
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= radius
        a = fingerprints[a[is_match]]
        b = fingerprints[b[is_match]]
        yield pa.record_batch({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _assign_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return one (fingerprint, cell) row per fingerprint and pair of pivot families."""
    bit_masks = [
        sum(1 << bit for bit in range(first_bit, 64, radius + 2))
        for first_bit in range(radius + 2)
    ]
    fingerprint = col("fingerprint")
    family_hashes = {}
    for family_idx, bit_mask in enumerate(bit_masks):
        pivots = (
            (_PIVOTS[:_PIVOTS_PER_FAMILY] & np.uint64(bit_mask)).view(np.int64).tolist()
        )
        coordinates = [
            bit_count(fingerprint.bitwiseXOR(pivot)) - bit_count(fingerprint)
            for pivot in pivots
        ]
        family_hashes[f"family_{family_idx}"] = xxhash64(lit(family_idx), *coordinates)
    cells = array(
        *[xxhash64(*family_pair) for family_pair in combinations(family_hashes, 2)]
    )
    return fingerprints.withColumns(family_hashes).select(
        "fingerprint", explode(cells).alias("cell")
    )


def _build_tiles(cells: DataFrame, tile_rows: int) -> DataFrame:
    """Hash each cell into buckets of about `tile_rows` rows and build one tile per bucket and per pair of buckets."""
    multi_row_cells = cells.groupBy("cell").count().filter(col("count") > 1)
    n_buckets = ceil(col("count") / tile_rows)
    replicated = join_group_values(cells, multi_row_cells, ["cell"], "inner").select(
        "cell",
        "fingerprint",
        pmod(xxhash64("fingerprint"), n_buckets).alias("part"),
        explode(sequence(lit(0), n_buckets - 1)).alias("other"),
    )
    is_left = col("part") <= col("other")
    tiles = replicated.groupBy(
        "cell", least("part", "other"), greatest("part", "other")
    ).agg(
        collect_list(when(is_left, col("fingerprint"))).alias("left"),
        collect_list(when(~is_left, col("fingerprint"))).alias("right"),
    )
    return tiles.select("left", "right")


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 2048
) -> DataFrame:
    """Return all pairs (a, b), a < b, of the distinct longs in `fingerprint` within Hamming distance `max_distance`."""
    require(0 <= max_distance <= 14, "the bit distance must lie between 0 and 14")

    def search_partition(batches):
        for batch in batches:
            sizes = ragged.lengths(batch["left"]) + ragged.lengths(batch["right"])
            for chunk in ragged.iter_chunks(
                ragged.counts_to_offsets(sizes), _ROW_BATCH_SIZE
            ):
                yield from _find_pairs_in_tiles(batch[chunk], max_distance)

    tiles = _build_tiles(
        _assign_cells(fingerprints.select("fingerprint"), max_distance), tile_rows
    )
    return tiles.mapInArrow(search_partition, "a long, b long").distinct()
