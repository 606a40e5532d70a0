"""Bagged uplift trees (Rzepakowski and Jaroszewicz 2012), trained level by level from histograms.

Each level takes one pass: tasks aggregate their rows by tree, node, feature, bin and arm, and Spark merges the
partial aggregates. Splits are chosen from a histogram whose size depends on the hyperparameters, not the row count.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.config import require
from tillwise.functions.hashing import (
    build_inverse_cdf_table,
    poisson_cdf,
    seeded_hash,
    sample_from_table,
)
from tillwise.functions.vectors import to_matrix
from tillwise.models.saving import Fitted
from tillwise.models.trees import MISSING, HeapTrees, bin_edges, traverse_tree
from tillwise.sources.storage import checkpoint

NUM_BINS = 32
_MAX_CELLS_PER_PASS = 2**22


def _feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, replacing nulls with `MISSING`.

    With no features, the array holds a single constant and the forest predicts the average treatment effect.
    """
    feature_exprs = [
        f"coalesce(cast(`{name}` as double), {MISSING}D)" for name in features
    ] or ["0D"]
    return expr(f"array({', '.join(feature_exprs)})")


@dataclass(frozen=True)
class UpliftForest(Fitted):
    features: list[str]
    trees: HeapTrees

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "uplift",
            self.trees.total(_feature_array(self.features)) / len(self.trees.leaf),
        )


def _euclidean_divergence(means: np.ndarray) -> np.ndarray:
    return (means[..., 1] - means[..., 0]) ** 2


def _kl_divergence(means: np.ndarray) -> np.ndarray:
    control, treated = np.moveaxis(means.clip(1e-6, 1 - 1e-6), -1, 0)
    return treated * np.log(treated / control) + (1 - treated) * np.log(
        (1 - treated) / (1 - control)
    )


# Each function expects the control and treated means, in that order, along the last axis.
DIVERGENCES = {"euclidean": _euclidean_divergence, "kl": _kl_divergence}


class _SplitRule(NamedTuple):
    divergence: Callable[[np.ndarray], np.ndarray]
    max_features: int
    min_leaf: int
    min_arm: int
    shrinkage: float
    random: np.random.Generator

    def choose(
        self, counts: np.ndarray, outcome_sums: np.ndarray, parent_means: np.ndarray
    ) -> tuple[int, int, np.ndarray] | None:
        """Find a node's best split from its histogram, indexed by feature, bin and arm.

        Return the feature index, the last bin of the left child and both children's arm means, or None if no
        valid split has a positive gain.
        """

        def sum_by_side(histogram: np.ndarray) -> np.ndarray:
            left = histogram.cumsum(axis=1)[:, :-1]
            return np.stack([left, histogram.sum(axis=1, keepdims=True) - left])

        arm_sizes = sum_by_side(counts)
        child_sizes = arm_sizes.sum(axis=-1)
        means = (
            sum_by_side(outcome_sums) + self.shrinkage * parent_means
        ) / np.maximum(arm_sizes + self.shrinkage, 1e-12)
        split_divergence = (child_sizes * self.divergence(means)).sum(
            axis=0
        ) / np.maximum(child_sizes.sum(axis=0), 1)

        feature_mask = self.random.permutation(len(counts))[:, None] < self.max_features
        meets_min_sizes = (child_sizes >= self.min_leaf).all(axis=0) & (
            arm_sizes >= self.min_arm
        ).all(axis=(0, -1))
        gain = np.where(
            feature_mask & meets_min_sizes,
            split_divergence - self.divergence(parent_means),
            0,
        )
        feature_idx, bin_idx = np.unravel_index(gain.argmax(), gain.shape)
        return (
            (feature_idx, bin_idx, means[:, feature_idx, bin_idx])
            if gain[feature_idx, bin_idx] > 0
            else None
        )


def _compute_histogram(
    df: DataFrame,
    edges: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
    level: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return bootstrap-weighted counts and outcome sums, indexed by tree, node, feature, bin and arm."""
    num_trees = len(split_features)
    num_features = len(edges)
    cells_per_node = num_features * NUM_BINS * 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, outcome_sums = np.zeros((2, num_trees, cells_per_node << level))
        poisson_table = build_inverse_cdf_table(poisson_cdf(1.0))
        for batch in batches:
            x = to_matrix(batch["x"])
            y = batch["y"].to_numpy().repeat(num_features)
            bins = np.column_stack(
                [
                    np.searchsorted(feature_edges, values)
                    for feature_edges, values in zip(edges, x.T)
                ]
            )
            cell_offsets = (np.arange(num_features) * NUM_BINS + bins) * 2 + batch[
                "w"
            ].to_numpy()[:, None]
            for tree, row_weights in enumerate(
                sample_from_table(
                    poisson_table, batch["lottery"].to_numpy(), num_trees
                ).T
            ):
                cell_indices = (
                    traverse_tree(x, split_features[tree], thresholds[tree], level)[
                        :, None
                    ]
                    * cells_per_node
                    + cell_offsets
                ).ravel()
                weights = row_weights.repeat(num_features)
                counts[tree] += np.bincount(
                    cell_indices, weights, cells_per_node << level
                )
                outcome_sums[tree] += np.bincount(
                    cell_indices, weights * y, cells_per_node << level
                )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonzero_cells,
                "n": counts.flat[nonzero_cells],
                "y": outcome_sums.flat[nonzero_cells],
            }
        )

    partial_df = df.mapInArrow(aggregate_partition, "cell bigint, n double, y double")
    histogram = (
        partial_df.groupBy("cell")
        .agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
        .toArrow()
    )
    counts, outcome_sums = np.zeros((2, num_trees, 2**level, num_features, NUM_BINS, 2))
    counts.flat[histogram["cell"].to_numpy()] = histogram["n"].to_numpy()
    outcome_sums.flat[histogram["cell"].to_numpy()] = histogram["y"].to_numpy()
    return counts, outcome_sums


def _grow_trees(
    df: DataFrame, edges: np.ndarray, trees: int, depth: int, rule: _SplitRule
) -> HeapTrees:
    split_features = np.zeros((trees, 2**depth), dtype=np.int64)
    thresholds = np.full((trees, 2**depth), np.inf)
    arm_means = np.zeros((trees, 2 ** (depth + 1), 2))
    for level in range(depth):
        counts, outcome_sums = _compute_histogram(
            df, edges, split_features, thresholds, level
        )
        if level == 0:
            arm_means[:, 1] = outcome_sums[:, 0, 0].sum(axis=1) / np.maximum(
                counts[:, 0, 0].sum(axis=1), 1
            )
        for tree, offset in np.ndindex(trees, 2**level):
            node = 2**level + offset
            child_means = arm_means[tree, node]
            if split := rule.choose(
                counts[tree, offset], outcome_sums[tree, offset], arm_means[tree, node]
            ):
                feature_idx, bin_idx, child_means = split
                split_features[tree, node] = feature_idx
                thresholds[tree, node] = edges[feature_idx, bin_idx]
            arm_means[tree, [2 * node, 2 * node + 1]] = child_means
    leaf_effects = arm_means[:, 2**depth :, 1] - arm_means[:, 2**depth :, 0]
    return HeapTrees(
        split_features.tolist(), thresholds.tolist(), leaf_effects.tolist()
    )


def fit_uplift_forest(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    *,
    trees: int = 10,
    depth: int = 5,
    max_features: int = 10,
    min_leaf: int = 100,
    min_arm: int = 10,
    shrinkage: float = 10,
    criterion: str = "euclidean",
    seed: int = 0,
) -> UpliftForest:
    """Fit an uplift forest whose splits maximise the divergence between the treatment and control arms.

    `criterion` is "euclidean", or "kl" for a binary outcome. Each node considers `max_features` random features,
    and its arm means are shrunk towards its parent's with a prior weight of `shrinkage` customers. Each child
    needs at least `min_leaf` customers, including `min_arm` in each arm.
    Bin edges and histograms are computed from all rows with non-null `w` and `y`, without subsampling.
    """
    require(
        criterion in DIVERGENCES,
        f"unknown criterion {criterion!r}; choose from {sorted(DIVERGENCES)}",
    )
    require(
        trees > 0 and 0 < depth <= 12,
        "a forest needs at least one tree and a depth from 1 to 12",
    )
    labeled_df = df.dropna(subset=["w", "y"])
    train_df = checkpoint(
        labeled_df.select(
            key, "w", col("y").cast("double"), _feature_array(features).alias("x")
        )
    )
    edges = bin_edges(train_df, "x", NUM_BINS)
    if len(edges) == 0:
        raise ValueError("an uplift forest can't be fitted on an empty table")

    rule = _SplitRule(
        DIVERGENCES[criterion],
        max_features,
        min_leaf,
        min_arm,
        shrinkage,
        np.random.default_rng(seed),
    )
    # Train large forests in batches of trees to bound the histogram size.
    trees_per_batch = max(1, _MAX_CELLS_PER_PASS // (2**depth * len(edges) * NUM_BINS))
    tree_batches = []
    for batch_start in range(0, trees, trees_per_batch):
        seeded_df = train_df.select(
            "w",
            "y",
            "x",
            seeded_hash(f"{seed}:bag:{batch_start}", key).alias("lottery"),
        )
        tree_batches.append(
            _grow_trees(
                seeded_df, edges, min(trees_per_batch, trees - batch_start), depth, rule
            )
        )
    return UpliftForest(list(features), HeapTrees.together(tree_batches))
