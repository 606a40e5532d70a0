"""LambdaMART (Burges 2010): regression trees boosted on NDCG-weighted pairwise gradients.

Features are binned to one byte each and materialized once as `QueryPacks`. Each tree then takes one scan of the packs
and a few scans of its cached sample; features are never shuffled or written again.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, desc, posexplode, try_divide

from tillwise.functions.columns import or_zero
from tillwise.functions.vectors import from_matrix, to_matrix
from tillwise.models.saving import Fitted
from tillwise.models.trees import HeapTrees, bin_edges, traverse_tree
from tillwise.operators.ordered import top_k_per_group
from tillwise.ranking.binned_trees import (
    NUM_BINS,
    bin_features,
    grow_tree,
    to_value_thresholds,
)
from tillwise.ranking.metrics import discount, gain, ideal_dcg
from tillwise.ranking.packs import QueryPacks
from tillwise.ranking.scaling import scale_within_group
from tillwise.session import parallelism


@dataclass(frozen=True)
class LambdaMart(Fitted):
    dimension: int
    trees: HeapTrees

    def transform(self, df: DataFrame) -> DataFrame:
        scaled = scale_within_group(df, ["query_id"], "features", self.dimension)
        return scaled.withColumn("score", self.trees.total("features"))


def _staged_ndcg(
    docs: DataFrame, trees: HeapTrees, depth: int, k: int = 10
) -> list[float]:
    """Return the mean NDCG@k after each boosting round, scoring the documents in a single pass."""
    tree_arrays = [
        tuple(map(np.array, tree))
        for tree in zip(trees.feature, trees.threshold, trees.leaf)
    ]

    @arrow_udf("array<double>")
    def cumulative_scores(rows: pa.Array) -> pa.Array:
        x = to_matrix(rows)
        tree_scores = [
            leaf[traverse_tree(x, feature, threshold, depth)]
            for feature, threshold, leaf in tree_arrays
        ]
        return from_matrix(np.column_stack(tree_scores).cumsum(axis=1))

    repartitioned = docs.repartitionByRange(
        parallelism(docs.sparkSession), "query_id", "doc_id"
    )
    staged_scores = posexplode(cumulative_scores("features")).alias("tree", "score")
    scored = repartitioned.select("query_id", "doc_id", "label", staged_scores)
    top_docs = top_k_per_group(
        scored, ["query_id", "tree"], [desc("score"), "doc_id"], k
    )
    dcg = top_docs.groupBy("query_id", "tree").agg(
        F.sum(gain() * discount()).alias("dcg")
    )
    by_tree = dcg.join(ideal_dcg(docs, k), "query_id").groupBy("tree")
    ndcg_by_tree = dict(
        by_tree.agg(avg(or_zero(try_divide("dcg", "ideal_dcg")))).collect()
    )
    return [ndcg_by_tree.get(tree, 0.0) for tree in range(len(tree_arrays))]


def fit_lambdamart(
    train: DataFrame,
    valid: DataFrame,
    dimension: int,
    num_trees: int = 100,
    depth: int = 5,
    min_leaf: int = 8,
    learning_rate: float = 0.5,
    row_fraction: float = 0.6,
    feature_fraction: float = 0.9,
    seed: int = 0,
) -> tuple[LambdaMart, list[float]]:
    """Fit `num_trees` trees and return the model truncated at its best iteration, with the validation history.

    The history is the mean NDCG@10 on `valid` after each tree. Features must be scaled within queries.
    """
    edges = bin_edges(train, "features", NUM_BINS)
    # The epsilon keeps values in the same bin when they differ only by floating-point error from scaling.
    edges = edges + 1e-9 if len(edges) else np.zeros((dimension, NUM_BINS - 1))
    docs = train.select(
        "query_id", "doc_id", "label", bin_features("features", edges).alias("bins")
    )
    packs = QueryPacks.of(docs, dimension)
    rng = np.random.default_rng(seed)
    fitted_trees = []
    for _ in range(num_trees):
        # Lost cache partitions are recomputed from the packs.
        examples = packs.examples(
            row_fraction, 2 * int(rng.integers(2**63)) + 1
        ).persist()
        feature_mask = rng.permutation(dimension) < max(
            1, int(feature_fraction * dimension)
        )
        tree = grow_tree(
            examples, packs.buckets, feature_mask, depth, min_leaf, learning_rate
        )
        examples.unpersist()
        packs = packs.with_tree(tree)
        fitted_trees.append(to_value_thresholds(tree, edges))
    history = _staged_ndcg(valid, HeapTrees.together(fitted_trees), depth)
    return (
        LambdaMart(
            dimension, HeapTrees.together(fitted_trees[: np.argmax(history) + 1])
        ),
        history,
    )
