"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillwise.operators.relational import salted_join
from tillwise.sources.storage import stage

HUB_DEGREE_THRESHOLD = 256


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's `degree` and `leader`: the node or neighbour with the lowest hash in this iteration."""
    a_has_lower_hash = xxhash64(lit(iteration), "a") < xxhash64(lit(iteration), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("leader"),
    )
    leader = min_by("leader", xxhash64(lit(iteration), "leader"))
    return candidates.groupBy("node").agg(
        leader.alias("leader"), count("*").alias("degree")
    )


def _join_leader(
    df: DataFrame, node_col: str, leaders: DataFrame, output_col: str, has_hub: bool
) -> DataFrame:
    """Add the leader of `node_col` as `output_col`, defaulting to the node itself if it has no leader."""
    lookup = leaders.toDF(node_col, output_col)
    joined = (
        salted_join(df, lookup, [node_col], df.columns[:2], "left")
        if has_hub
        else df.join(lookup, node_col, "left")
    )
    return joined.select(*df.columns, coalesce(output_col, node_col).alias(output_col))


def _contract_edges(edges: DataFrame, leaders: DataFrame, has_hub: bool) -> DataFrame:
    endpoints = _join_leader(
        _join_leader(edges, "a", leaders, "x", has_hub), "b", leaders, "y", has_hub
    )
    return (
        endpoints.filter("x != y")
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the edges (a, b). Ids are longs; a component's id is one of its nodes.

    Each iteration contracts every node into a randomly ranked neighbour (Bögeholz, Brand and Todor, 2020). This removes
    a constant fraction of the nodes regardless of graph shape, so even a long chain takes O(log n) iterations. A hub's
    neighbours are aggregated map-side, and an iteration salts its joins if any degree exceeds HUB_DEGREE_THRESHOLD.
    Every iteration is materialised, so losing an executor does not recompute earlier ones.
    """
    edges, iterations = stage(edges), []
    while not edges.isEmpty():
        nodes = stage(_select_leaders(edges, len(iterations)))
        leaders = nodes.drop("degree")
        has_hub = nodes.agg(F.max("degree")).first()[0] > HUB_DEGREE_THRESHOLD
        iterations.append((leaders, has_hub))
        edges = stage(_contract_edges(edges, leaders, has_hub))
    components = iterations.pop()[0] if iterations else edges
    for leaders, has_hub in reversed(iterations):
        components = _join_leader(
            leaders, "leader", components, "component", has_hub
        ).drop("leader")
        if has_hub:
            components = stage(components)
    return components.toDF("node", "component")
