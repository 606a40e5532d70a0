"""Build a table's Merkle manifest: a digest and inclusion proof per row, a subroot per group, and a single root.

A node's rank, written in base `arity`, encodes its path from the root of its tree. Within each bounded-size block, the
rank's digit columns are aggregated away one at a time, nesting sibling nodes under their parent, until a single row
holds the block's entire subtree. The blocks then become the nodes of the next tier. In the top-down pass, each block
receives its own proof and explodes its nested structs into the proofs of its nodes, so sibling lookups need no join and
leaf proofs are never shuffled.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    flatten,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from tillwise.config import require
from tillwise.functions.columns import Col, as_column, floor_div, or_zero
from tillwise.operators.ordered import group_size, running_row_number, scan
from tillwise.operators.relational import Keys
from tillwise.sources.storage import checkpoint

# One step per level, from leaf to root, holding the digests of the node's left and right siblings.
PROOF_SCHEMA = "array<struct<before:array<string>,after:array<string>>>"
_INHERITED_COLUMNS = ("subroot", "root", "proof")


def combine_digests(digests: Column) -> Column:
    """Concatenate an array of hex digests and return the hex SHA-256 of the result."""
    return sha2(array_join(digests, ""), 256)


def leaf_digest(fields: Sequence[Col]) -> Column:
    """Return the SHA-256 of the fields, each encoded as "<byte length>:<text>", or "-" if null."""

    def encode_field(field: Col) -> Column:
        text = as_column(field).cast("string")
        return coalesce(
            concat(octet_length(text).cast("string"), lit(":"), text), lit("-")
        )

    return sha2(concat(*map(encode_field, fields)), 256)


def flatten_proof(proof: Col) -> Column:
    """Flatten a proof into a single array of digests, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step.before, step.after)))


def folded_root(leaf: Col, proof: Col) -> Column:
    """Recompute the root from a leaf and its proof. The row is unmodified if this matches the manifest's root."""

    def hash_parent(acc: Column, step: Column) -> Column:
        return combine_digests(concat(step.before, array(acc), step.after))

    return aggregate(proof, as_column(leaf), hash_parent)


def _rank_nodes(df: DataFrame) -> DataFrame:
    """Convert (tree, place, digest, item) rows to nodes with a zero-based `rank` and their tree level's `width`."""
    ranked_df = scan(
        df, ["tree"], ["place", "digest"], rank=running_row_number(), width=group_size()
    )
    return ranked_df.select(
        "tree", "width", (col("rank") - 1).alias("rank"), "digest", "item"
    )


class _Tier(NamedTuple):
    """Consecutive levels of all trees, partitioned into blocks of `arity` ** `levels` nodes."""

    arity: int
    levels: int

    def _is_hashed(self, level: int) -> Column:
        """Check whether the row's tree has multiple nodes at this level. A single node is promoted without hashing."""
        return col("width") > self.arity**level

    def roll_up(self, nodes: DataFrame) -> DataFrame:
        """Aggregate to one row per `tree` and `block`, with a `node` struct of its `digest` and nested `children`."""
        digits = {
            f"digit_{level}": floor_div("rank", self.arity**level) % self.arity
            for level in range(self.levels)
        }
        columns = {
            "block": floor_div("rank", self.arity**self.levels),
            "node": struct("digest", "item"),
            **digits,
        }
        df = (
            nodes.withColumns(columns)
            .select("tree", "width", *columns)
            .repartition("tree", "block")
        )
        for level, digit in enumerate(digits):
            siblings = array_sort(
                collect_list(struct(digit, "node")),
                lambda a, b: (a[digit] - b[digit]).cast("int"),
            )
            higher_digits = list(digits)[:level:-1]
            parents_df = df.groupBy("tree", "block", "width", *higher_digits).agg(
                siblings["node"].alias("children")
            )
            child_digests = col("children.digest")
            digest = when(
                self._is_hashed(level), combine_digests(child_digests)
            ).otherwise(child_digests[0])
            df = parents_df.withColumn(
                "node", struct(digest.alias("digest"), "children")
            ).drop("children")
        return df

    def parents(self, blocks: DataFrame) -> DataFrame:
        """Convert the blocks to nodes of the next tier up."""
        width = (floor_div(col("width") - 1, self.arity**self.levels) + 1).alias(
            "width"
        )
        item = struct("tree", "block").alias("item")
        return blocks.select(
            "tree", width, col("block").alias("rank"), "node.digest", item
        )

    def _step_down(self, level: int, child: Column, index: Column) -> Column:
        siblings = col("node.children.digest")
        step = struct(
            F.slice(siblings, 1, index).alias("before"),
            F.slice(siblings, index + 2, self.arity).alias("after"),
        )
        proof = when(self._is_hashed(level), concat(array(step), "proof")).otherwise(
            col("proof")
        )
        return struct(child.alias("node"), proof.alias("proof"))

    def unnest(self, blocks: DataFrame, parent_proofs: DataFrame) -> DataFrame:
        """Explode blocks into nodes, prepending each node's proof steps within the block to the block's own proof."""
        unioned_df = blocks.unionByName(
            parent_proofs.select("item.*", *_INHERITED_COLUMNS),
            allowMissingColumns=True,
        )
        agg_exprs = [
            first(name, ignorenulls=True).alias(name)
            for name in ("width", "node", *_INHERITED_COLUMNS)
        ]
        df = unioned_df.groupBy("tree", "block").agg(*agg_exprs)
        for level in reversed(range(self.levels)):
            children = transform("node.children", partial(self._step_down, level))
            df = df.select("width", "subroot", "root", inline(children))
        return df.select("node.digest", "node.item", *_INHERITED_COLUMNS)


def _attach_proofs(
    nodes: DataFrame,
    max_width: int,
    arity: int,
    block_nodes: int,
    prove_roots: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the subroot, root and proof to every node. `prove_roots` adds them to the top node of each tree."""
    if max_width <= 1:
        return prove_roots(nodes)
    levels = 1
    while arity**levels < max_width and arity ** (levels + 1) <= block_nodes:
        levels += 1
    tier = _Tier(arity, levels)
    blocks = checkpoint(tier.roll_up(nodes))
    return tier.unnest(
        blocks,
        _attach_proofs(
            tier.parents(blocks),
            -(-max_width // arity**levels),
            arity,
            block_nodes,
            prove_roots,
        ),
    )


def build_manifest(
    df: DataFrame,
    fields: Sequence[Col],
    by: Keys = (),
    order: Keys = ("doc_id",),
    keep: Keys = (),
    arity: int = 2,
    block_nodes: int = 1024,
) -> DataFrame:
    """Return one row per input row with the `by`, `order` and `keep` columns, then `leaf`, `subroot`, `root`, `proof`.

    Each leaf is the `leaf_digest` of `fields`. Within each `by` group, leaves are sorted ascending by `order`. Every
    `arity` consecutive nodes, including a shorter final set, are hashed with `combine_digests` until one node remains:
    the group's subroot. The subroots, sorted by group key, are combined into the root in the same way. `block_nodes`
    caps the number of nodes in a single row or aggregation regardless of group size, and does not affect the result.

    Null keys sort first and form their own group. Null and empty fields hash differently, and texts of any length are
    hashed in full before any shuffle. Ties in `order` are broken by leaf digest; duplicate rows are separate leaves,
    each with its own proof. A single row is its own root with an empty proof, and empty input gives empty output.
    Passthrough columns with the output names are overwritten.
    """
    require(
        2 <= arity <= block_nodes,
        "a node needs at least two children, and a block must hold them",
    )
    passthrough_cols = [
        name
        for name in dict.fromkeys([*by, *order, *keep])
        if name.lower() not in ("leaf", *_INHERITED_COLUMNS)
    ]
    leaf_cols = (
        struct(lit(0), *by),
        struct(lit(0), *order),
        leaf_digest(fields),
        struct(*passthrough_cols),
    )
    leaves_df = checkpoint(
        df.select(*leaf_cols).toDF("tree", "place", "digest", "item")
    )
    max_width, num_groups = (
        leaves_df.groupBy("tree")
        .count()
        .agg(or_zero(F.max("count")), count("*"))
        .first()
    )

    def prove_root(node: DataFrame) -> DataFrame:
        return node.withColumns(
            {
                "subroot": col("digest"),
                "root": col("digest"),
                "proof": array().cast(PROOF_SCHEMA),
            }
        )

    def prove_subroots(nodes: DataFrame) -> DataFrame:
        subroots_df = _rank_nodes(
            nodes.select(
                lit(0).alias("tree"), col("tree").alias("place"), "digest", "item"
            )
        )
        return _attach_proofs(
            subroots_df, num_groups, arity, block_nodes, prove_root
        ).withColumn("subroot", col("digest"))

    proofs_df = _attach_proofs(
        _rank_nodes(leaves_df), max_width, arity, block_nodes, prove_subroots
    )
    return proofs_df.select("item.*", col("digest").alias("leaf"), *_INHERITED_COLUMNS)
