"""Compact summaries that approximate the other blocks of a very long ranking.

Pairwise terms are smooth in the partner's score, so documents that share a label and a narrow score cell can be
replaced by a few weighted proxy points at the cell's Chebyshev nodes, with a relative error of about 1e-13. The
weights are derived from moments that Spark can aggregate, as in the fast multipole method (Fong and Darve 2009).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from tillwise.functions.columns import floor_div
from tillwise.functions.vectors import to_matrix, vector_sum
from tillwise.ranking.metrics import discount
from tillwise.sources.storage import checkpoint

_CELL_WIDTH = 4.0
_NUM_CHEBYSHEV_NODES = 24
# Beyond this score difference, the sigmoid is constant and the softplus is linear to double precision.
_SATURATION_THRESHOLD = 40.0


class Partners(NamedTuple):
    """Documents or proxy points. Each represents `weight` documents whose rank discounts sum to `discount`."""

    label: np.ndarray
    score: np.ndarray
    rank: np.ndarray
    weight: np.ndarray
    discount: np.ndarray

    @classmethod
    def joined(cls, *parts: "Partners") -> "Partners":
        return cls(*map(np.concatenate, zip(*parts)))

    def as_rows(self) -> "Partners":
        """Reshape to column vectors, so broadcasting gives one row per document and one column per partner."""
        return Partners(*(values[:, None] for values in self))


def _block_moments(ranked: DataFrame) -> DataFrame:
    """Compute unweighted and discount-weighted Chebyshev moments of the scores per block, label and score cell."""
    cell = rint(col("score") / _CELL_WIDTH)
    angle = acos(2 * (col("score") / _CELL_WIDTH - cell))
    polynomials = ", ".join(
        f"cos({degree} * angle)" for degree in range(_NUM_CHEBYSHEV_NODES)
    )
    return (
        ranked.withColumns({"cell": cell, "angle": angle, "discount": discount()})
        .withColumn("polynomials", expr(f"array({polynomials})"))
        .groupBy("query_id", "n_docs", "block", "label", "cell")
        .agg(
            vector_sum("polynomials", _NUM_CHEBYSHEV_NODES).alias("plain"),
            vector_sum("polynomials", _NUM_CHEBYSHEV_NODES, "discount").alias(
                "discounted"
            ),
            F.sum("score").alias("scores"),
            F.max("score").alias("top"),
        )
    )


def aggregate_other_block_moments(ranked: DataFrame, block_docs: int) -> DataFrame:
    """For each query and block, collect the moments of all other blocks into `others`.

    The other blocks are covered by the siblings along the block's path in a binary tree over the ranking. Each sibling
    ranks entirely before or after the block, and its cells that are far enough from the boundary to saturate are
    merged into one null cell. The summary size is therefore logarithmic in the query length.
    """
    tree_height = length(F.bin(floor_div(col("n_docs") - 1, block_docs)))
    moments_by_level = (
        checkpoint(_block_moments(ranked))
        .withColumn("level", explode(sequence(lit(0), tree_height - 1)))
        .withColumn("node", expr("shiftright(block, level)"))
    )
    # The boundary between two siblings is the maximum score in the right sibling's first block.
    boundaries = moments_by_level.groupBy("query_id", col("block").alias("split")).agg(
        F.max("top").alias("border")
    )
    is_near = (
        F.abs(col("cell") * _CELL_WIDTH - col("border"))
        <= _SATURATION_THRESHOLD + _CELL_WIDTH
    )
    node_moments = (
        moments_by_level.withColumn("split", expr("shiftleft(node | 1, level)"))
        .join(boundaries, ["query_id", "split"])
        .groupBy(
            "query_id",
            "level",
            "node",
            "label",
            when(is_near, col("cell")).alias("cell"),
        )
        .agg(
            vector_sum("plain", _NUM_CHEBYSHEV_NODES).alias("plain"),
            vector_sum("discounted", _NUM_CHEBYSHEV_NODES).alias("discounted"),
            F.sum("scores").alias("scores"),
        )
    )
    summary = struct(
        "label",
        "cell",
        (col("node") % 2 == 0).alias("ahead"),
        "plain",
        "discounted",
        "scores",
    )
    return (
        moments_by_level.selectExpr("query_id", "block", "level", "node ^ 1 AS node")
        .distinct()
        .join(node_moments, ["query_id", "level", "node"])
        .groupBy("query_id", "block")
        .agg(collect_list(summary).alias("others"))
    )


def build_proxy_partners(moments: pa.StructArray) -> Partners:
    """Build proxy points from a block's `others` within a task. A merged far cell gets one proxy at its mean score."""
    label, cell, is_ahead, score_sums = (
        moments.field(name).to_numpy(zero_copy_only=False)
        for name in ("label", "cell", "ahead", "scores")
    )
    unweighted = to_matrix(moments.field("plain"))
    discounted = to_matrix(moments.field("discounted"))
    rank = np.where(is_ahead, -np.inf, np.inf)
    far = np.isnan(cell)
    near = ~far

    angles = np.pi * (np.arange(_NUM_CHEBYSHEV_NODES) + 0.5) / _NUM_CHEBYSHEV_NODES
    moments_to_weights = (
        np.cos(np.outer(np.arange(_NUM_CHEBYSHEV_NODES), angles))
        * 2
        / _NUM_CHEBYSHEV_NODES
    )
    moments_to_weights[0] /= 2
    proxies = Partners(
        label=label[near].repeat(_NUM_CHEBYSHEV_NODES),
        score=((cell[near, None] + np.cos(angles) / 2) * _CELL_WIDTH).ravel(),
        rank=rank[near].repeat(_NUM_CHEBYSHEV_NODES),
        weight=(unweighted[near] @ moments_to_weights).ravel(),
        discount=(discounted[near] @ moments_to_weights).ravel(),
    )
    count = unweighted[far, 0]
    return Partners.joined(
        proxies,
        Partners(
            label[far], score_sums[far] / count, rank[far], count, discounted[far, 0]
        ),
    )
