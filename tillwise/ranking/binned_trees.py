"""Histogram-based regression trees, grown level by level on features binned to one byte each.

Histogram size depends on the tree's hyperparameters, not on the data size. Below the root, only the smaller child of
each node is aggregated; its sibling's histogram is obtained by subtraction from the parent's.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillwise.functions.vectors import to_matrix
from tillwise.models.trees import HeapTrees, traverse_tree
from tillwise.operators.totals import array_total

NUM_BINS = 32


def bin_features(features_col: str, edges: np.ndarray) -> Column:
    @arrow_udf("binary")
    def feature_bins(rows: pa.Array) -> pa.Array:
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, to_matrix(rows).T)]
        ).astype(np.uint8)
        return pa.Array.from_buffers(
            pa.binary(len(edges)), len(bins), [None, pa.py_buffer(bins)]
        ).cast(pa.binary())

    return feature_bins(features_col)


def bin_matrix(rows: pa.Array, width: int) -> np.ndarray:
    fixed_width = rows.cast(pa.binary(width))
    return np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(rows) * width,
        fixed_width.offset * width,
    ).reshape(-1, width)


class BinnedTree(NamedTuple):
    """A single tree in the `HeapTrees` layout with bin indices as thresholds; the last bin means no split."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.leaf[
            traverse_tree(bins, self.feature, self.cut, len(self.leaf).bit_length() - 1)
        ]


def to_value_thresholds(tree: BinnedTree, edges: np.ndarray) -> HeapTrees:
    thresholds = np.pad(edges, ((0, 0), (0, 1)), constant_values=np.inf)[
        tree.feature, tree.cut
    ]
    return HeapTrees(
        [tree.feature.tolist()], [thresholds.tolist()], [tree.leaf.tolist()]
    )


def _build_histograms(
    feature: np.ndarray,
    cut: np.ndarray,
    level: int,
    counted: np.ndarray,
    width: int,
    batch: pa.RecordBatch,
) -> np.ndarray:
    """Return row counts and target sums by parent, feature and bin, for each parent's `counted` child at this level."""
    size = len(counted) * width * NUM_BINS
    sums = np.zeros((2, size))
    for raw_bins, raw_targets in zip(
        batch["bins"].to_pylist(), batch["targets"].to_pylist()
    ):
        bins = np.frombuffer(raw_bins, np.uint8).reshape(-1, width)
        parent, child = np.divmod(traverse_tree(bins, feature, cut, level), 2)
        rows = np.flatnonzero(child == counted[parent])
        flat_indices = (
            (parent[rows, None] * width + np.arange(width)) * NUM_BINS + bins[rows]
        ).ravel()
        sums += [
            np.bincount(flat_indices, weight, size)
            for weight in (None, np.frombuffer(raw_targets)[rows].repeat(width))
        ]
    return sums.reshape(2, len(counted), width, NUM_BINS)


def grow_tree(
    examples: DataFrame,
    num_partitions: int,
    feature_mask: np.ndarray,
    depth: int,
    min_leaf: int,
    learning_rate: float,
) -> BinnedTree:
    """Grow a tree, splitting each node for the largest squared error reduction among the features in `feature_mask`.

    `examples` is a persisted DataFrame with `num_partitions` partitions. Each row packs the `bins` and `targets` of
    many documents as bytes.
    """
    feature = np.zeros(2**depth, int)
    cut = np.full(2**depth, NUM_BINS - 1)
    histograms, smaller_child = None, np.zeros(1, int)
    for level in range(depth):
        histogram_fn = partial(
            _build_histograms, feature, cut, level, smaller_child, len(feature_mask)
        )
        level_hists = array_total(
            examples,
            histogram_fn,
            (2, len(smaller_child), len(feature_mask), NUM_BINS),
            num_partitions,
        )
        if level:
            left_hists = np.where(
                smaller_child[:, None, None], histograms - level_hists, level_hists
            )
            level_hists = np.stack(
                [left_hists, histograms - left_hists], axis=2
            ).reshape(2, 2**level, len(feature_mask), NUM_BINS)
        histograms = level_hists
        cumulative = level_hists.cumsum(axis=-1)

        counts, totals = np.stack(
            [cumulative, cumulative[..., -1:] - cumulative], axis=-1
        )
        means = np.where(counts > 0, totals / np.maximum(counts, 1), 0)
        split_scores = (means * totals).sum(axis=-1)
        is_valid_split = feature_mask[:, None] & (counts >= min_leaf).all(axis=-1)
        # Round so that equal gains tie regardless of the order in which partitions were summed.
        gains = (
            np.where(is_valid_split, split_scores - split_scores[..., -1:], 0)
            .round(10)
            .reshape(2**level, -1)
        )
        nodes = np.arange(2**level)
        best_splits = nodes, *np.divmod(
            np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), NUM_BINS - 1),
            NUM_BINS,
        )
        feature[2**level + nodes], cut[2**level + nodes] = best_splits[1:]
        smaller_child = counts[best_splits].argmin(axis=1)
    return BinnedTree(feature, cut, learning_rate * means[best_splits].ravel())
