"""A single deterministic uplift tree whose splits maximise the difference in treatment effect.

The tree is grown level by level: one pass over the data scores every candidate split of every splittable node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    col,
    count,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from tillwise.functions.columns import or_zero, stack_variants, total
from tillwise.models.saving import Fitted
from tillwise.operators.ordered import (
    RunningAggregate,
    group_size,
    running_row_number,
    scan,
    top_k_per_group,
)
from tillwise.operators.quantiles import percentile_of
from tillwise.operators.relational import Keys, join_group_values, union_all
from tillwise.sources.files import small_table
from tillwise.sources.storage import checkpoint

# Candidate thresholds are percentiles of a node's values, or of its distinct values for low-cardinality features.
PERCENTILES = (3, 5, 10, 20, 30, 50, 70, 80, 90, 95, 97)
LOW_CARDINALITY_THRESHOLD = 10
LOW_CARDINALITY_PERCENTILES = (10, 50, 90)

_SUM_COLUMNS = ("count", "treated", "y_treated", "y_control")

NODE_SCHEMA = "node_id int, n_items bigint, ate double, split_feature string, split_threshold double"
GAIN_SCHEMA = (
    "node_id int, feature string, threshold double, gain double, "
    "n_left bigint, ate_left double, n_right bigint, ate_right double"
)


class Node(NamedTuple):
    """A heap-indexed node. The root is 1; node k routes `feature <= threshold` to 2k and other rows to 2k + 1."""

    node_id: int
    n_items: int
    ate: float | None
    feature: str | None = None
    threshold: float | None = None


class MinLeafSizes(NamedTuple):
    customers: int = 1000
    treated: int = 300
    control: int = 300


def _compute_candidate_thresholds(value_counts_df: DataFrame, keys: Keys) -> DataFrame:
    """Return each group's distinct candidate thresholds as the array `cuts`, given its `count` per `value`."""
    cumulative_df = scan(
        value_counts_df.select(*keys, "value", "count"),
        keys,
        ["value"],
        through=RunningAggregate("sum", "count"),
        size=RunningAggregate("sum", "count", "all"),
        place=running_row_number(),
        places=group_size(),
    )
    row_percentiles = array(*[percentile_of(percent) for percent in PERCENTILES])
    distinct_percentiles = array(
        *[
            percentile_of(percent, "place", "places")
            for percent in LOW_CARDINALITY_PERCENTILES
        ]
    )
    rounded_thresholds = array_distinct(
        F.transform("cuts", lambda threshold: F.round(threshold, 6))
    )
    return (
        cumulative_df.groupBy(*keys)
        .agg(
            when(count("*") > LOW_CARDINALITY_THRESHOLD, row_percentiles)
            .otherwise(distinct_percentiles)
            .alias("cuts")
        )
        .select(*keys, rounded_thresholds.alias("cuts"))
    )


def _split_side_aggregates(
    side: str, condition: Column, min_sizes: MinLeafSizes
) -> list[Column]:
    """Return aggregates for the row count and ATE of one side of a split. The ATE is null below `min_sizes`."""
    n, treated, y_treated, y_control = (
        total(when(condition, col(column))) for column in _SUM_COLUMNS
    )
    ate = try_divide(y_treated, treated) - try_divide(y_control, n - treated)
    meets_min_sizes = (
        (n >= min_sizes.customers)
        & (treated >= min_sizes.treated)
        & (n - treated >= min_sizes.control)
    )
    return [n.alias(f"n_{side}"), when(meets_min_sizes, ate).alias(f"ate_{side}")]


def uplift_split_gains(
    df: DataFrame,
    features: Keys,
    min_sizes: MinLeafSizes = MinLeafSizes(),
    group_keys: Keys = (),
) -> DataFrame:
    """Score each group's valid `feature <= threshold` splits; `gain` is the absolute ATE difference between sides."""
    keys = [*group_keys, "feature"]
    unpivoted_features = stack_variants(
        "feature", "value", {name: or_zero(name).cast("double") for name in features}
    )
    value_stats_df = checkpoint(
        df.select(*group_keys, "w", "y", unpivoted_features)
        .groupBy(*keys, "value")
        .agg(
            count("*").alias("count"),
            F.sum("w").alias("treated"),
            total(col("w") * col("y")).alias("y_treated"),
            total((1 - col("w")) * col("y")).alias("y_control"),
        )
    )
    # Pre-aggregate into bins between thresholds, so exploding the thresholds multiplies only a few rows per group.
    bin_idx = size(F.filter("cuts", lambda threshold: threshold < col("value")))
    bin_stats_df = (
        join_group_values(
            value_stats_df,
            _compute_candidate_thresholds(value_stats_df, keys),
            keys,
            "inner",
        )
        .groupBy(*keys, "cuts", bin_idx)
        .agg(
            F.max("value").alias("value"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
    )
    is_left = col("value") <= col("threshold")
    return (
        bin_stats_df.withColumn("threshold", explode("cuts"))
        .groupBy(*keys, "threshold")
        .agg(
            *_split_side_aggregates("left", is_left, min_sizes),
            *_split_side_aggregates("right", ~is_left, min_sizes),
        )
        .withColumn("gain", F.abs(col("ate_left") - col("ate_right")))
        .dropna(subset="gain")
        .select(
            *keys, "threshold", "gain", "n_left", "ate_left", "n_right", "ate_right"
        )
    )


@dataclass(frozen=True)
class UpliftTree(Fitted):
    nodes: list[Node]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's leaf as `node_id` and that leaf's average treatment effect as `uplift`."""
        nodes_by_id = {node.node_id: node for node in map(Node._make, self.nodes)}

        def build_leaf_expr(field: str, node: Node = nodes_by_id[1]) -> Column:
            if node.feature is None:
                return lit(getattr(node, field))
            left, right = (
                build_leaf_expr(field, nodes_by_id[2 * node.node_id + side])
                for side in (0, 1)
            )
            return when(or_zero(node.feature) <= node.threshold, left).otherwise(right)

        return df.withColumns(
            {
                "node_id": build_leaf_expr("node_id"),
                "uplift": build_leaf_expr("ate").cast("double"),
            }
        )

    def table(self, spark: SparkSession) -> DataFrame:
        return small_table(spark, self.nodes, NODE_SCHEMA)


def grow_uplift_tree(
    df: DataFrame,
    features: Sequence[str],
    max_depth: int = 3,
    min_sizes: MinLeafSizes = MinLeafSizes(),
) -> tuple[UpliftTree, DataFrame]:
    """Fit an uplift tree and return it with the gains of all its candidate splits.

    Ties are broken by feature order, then by lowest threshold. Each level rescans `df`, so materialise it first.
    """
    train_df = df.select("w", "y", *features)
    treated_mean, control_mean = (avg(when(col("w") == w, col("y"))) for w in (1, 0))
    nodes = {1: Node(1, *train_df.agg(count("*"), treated_mean - control_mean).first())}
    gain_dfs = [small_table(df.sparkSession, [], GAIN_SCHEMA)]
    # Round so that floating-point summation order cannot break ties between equal splits.
    gain = F.round("gain", 9)
    split_order = [
        gain.desc(),
        array_position(lit(list(features)), col("feature")),
        "threshold",
    ]

    for level in range(max_depth):
        splittable_ids = [
            node_id
            for node_id, node in nodes.items()
            if node_id >= 2**level and node.n_items >= 2 * min_sizes.customers
        ]
        if not splittable_ids:
            break
        assigned_df = (
            UpliftTree(list(nodes.values()))
            .transform(train_df)
            .filter(col("node_id").isin(splittable_ids))
        )
        gain_dfs.append(
            checkpoint(
                uplift_split_gains(assigned_df, features, min_sizes, ["node_id"])
            )
        )
        for split in top_k_per_group(
            gain_dfs[-1].filter(gain > 0), ["node_id"], split_order, 1
        ).collect():
            left_id = 2 * split.node_id
            nodes[split.node_id] = nodes[split.node_id]._replace(
                feature=split.feature, threshold=split.threshold
            )
            nodes[left_id] = Node(left_id, split.n_left, split.ate_left)
            nodes[left_id + 1] = Node(left_id + 1, split.n_right, split.ate_right)
    return UpliftTree(sorted(nodes.values())), union_all(gain_dfs)
