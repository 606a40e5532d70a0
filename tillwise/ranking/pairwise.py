"""Aggregations over all document pairs in a query, without materializing the pairs as rows.

Each query's ranking is split into blocks, and a task evaluates all pairs within a block. A typical query fits in one
block. For longer queries, each block approximates the others with `build_proxy_partners`, so the work is O(n log n)
and is distributed across tasks.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from tillwise.functions.columns import Col, as_column, floor_div, or_zero, softplus
from tillwise.functions.vectors import to_ragged
from tillwise.operators.ordered import with_row_numbers
from tillwise.operators.relational import join_group_values, with_group_aggregates
from tillwise.ranking.metrics import ideal_dcg
from tillwise.ranking.stand_ins import (
    Partners,
    aggregate_other_block_moments,
    build_proxy_partners,
)
from tillwise.session import parallelism, shard_count
from tillwise.sources.storage import checkpoint

DOCS_PER_BLOCK = 1024

# Takes documents as rows and their partners as columns, and returns one array of per-document sums per output field.
PairTerms = Callable[[Partners, Partners], list[np.ndarray]]


def _lambda_terms(docs: Partners, partners: Partners, scheme: str) -> list[np.ndarray]:
    lambdas = 0.5 * (
        np.tanh((docs.score - partners.score) / 2)
        - np.sign(docs.label - partners.label)
    )
    delta_gain = np.abs(
        2.0**docs.label - 2.0**partners.label
        if scheme == "exp2"
        else docs.label - partners.label
    )
    delta_discount = np.sign(docs.rank - partners.rank) * (
        partners.discount - partners.weight * docs.discount
    )
    return [(lambdas * delta_gain * delta_discount).sum(axis=1)]


def _loss_terms(docs: Partners, partners: Partners) -> list[np.ndarray]:
    pair_weights = (partners.label < docs.label) * partners.weight
    swapped = pair_weights * (partners.rank < docs.rank)
    losses = pair_weights * np.logaddexp(0, partners.score - docs.score)
    return [
        pair_weights.sum(axis=1).round(),
        swapped.sum(axis=1).round(),
        losses.sum(axis=1),
    ]


def _block_sums(terms_fn: PairTerms, names: list[str], block_docs: int) -> Column:
    """Compute the named sums for each document in a row of `PairedDocs._blocks`."""
    fields = ", ".join(f"{name}: double" for name in names)

    @arrow_udf(f"array<struct<{fields}>>")
    def sum_pair_terms(
        blocks: pa.Array, labels: pa.Array, scores: pa.Array, other_moments: pa.Array
    ) -> pa.Array:
        flat_labels, offsets = to_ragged(labels)
        label = flat_labels.to_numpy()
        score = to_ragged(scores)[0].to_numpy()
        sums = np.zeros((len(names), len(label)))
        for block, start, end, moments in zip(
            blocks.to_pylist(), offsets, offsets[1:], other_moments
        ):
            rank = block * block_docs + 1.0 + np.arange(end - start)
            docs = Partners(
                label[start:end],
                score[start:end],
                rank,
                np.ones(len(rank)),
                1 / np.log2(rank + 1),
            )
            partners = (
                Partners.joined(docs, build_proxy_partners(moments.values))
                if moments.is_valid
                else docs
            )
            sums[:, start:end] = terms_fn(docs.as_rows(), partners)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.StructArray.from_arrays(list(sums), names)
        )

    return sum_pair_terms("block", "docs.label", "docs.score", "others")


class PairedDocs(NamedTuple):
    """Documents with their query size (`n_docs`), plus the total `count` and the size of the `longest` query."""

    docs: DataFrame
    count: int
    longest: int
    block_docs: int

    @classmethod
    def of(cls, docs: DataFrame, block_docs: int = DOCS_PER_BLOCK) -> "PairedDocs":
        with_sizes = checkpoint(
            with_group_aggregates(docs, ["query_id"], n_docs=F.count("*"))
        )
        return cls(
            with_sizes,
            *with_sizes.agg(F.count("*"), or_zero(F.max("n_docs"))).first(),
            block_docs,
        )

    @property
    def has_long_queries(self) -> bool:
        return self.longest > self.block_docs

    def _blocks(self, tie_break: Col) -> DataFrame:
        """Return one row per query and `block`, with `docs` in rank order and other blocks' moments in `others`."""
        keyed = self.docs.withColumns(
            {"_worse": 0.0 - col("score"), "_tie": as_column(tie_break)}
        )
        entry = struct("_worse", "_tie", *self.docs.drop("query_id").columns)
        sorted_docs = sort_array(collect_list(entry)).alias("docs")
        is_long = col("n_docs") > self.block_docs
        num_partitions = shard_count(
            keyed.sparkSession, self.count, fewest_rows=5000, most_rows=1_000_000
        )
        short_queries = (
            keyed.filter(~is_long)
            .repartition(num_partitions, "query_id")
            .groupBy("query_id", lit(0).cast("long").alias("block"))
            .agg(sorted_docs)
        )
        if not self.has_long_queries:
            return short_queries.withColumn("others", lit(None).cast("array<double>"))

        ranked = with_row_numbers(
            keyed.filter(is_long), ["query_id"], ["_worse", "_tie", "doc_id"]
        )
        ranked = checkpoint(
            ranked.withColumn("block", floor_div(col("rank") - 1, self.block_docs))
        )
        return (
            ranked.repartition(parallelism(ranked.sparkSession), "query_id", "block")
            .groupBy("query_id", "block")
            .agg(sorted_docs)
            .join(
                aggregate_other_block_moments(ranked, self.block_docs),
                ["query_id", "block"],
            )
            .unionByName(short_queries, allowMissingColumns=True)
        )

    def sums(self, terms_fn: PairTerms, names: list[str], tie_break: Col) -> DataFrame:
        """Add each document's `rank` and its pairwise terms summed over all documents in its query."""
        return (
            self._blocks(tie_break)
            .withColumn("sums", _block_sums(terms_fn, names, self.block_docs))
            .select(
                "query_id",
                "block",
                posexplode(arrays_zip("docs", "sums")).alias("offset", "row"),
            )
            .withColumn("rank", col("block") * self.block_docs + col("offset") + 1)
            .select("query_id", "row.docs.*", "rank", "row.sums.*")
            .drop("_worse", "_tie")
        )


def prepare_gradients(
    docs: DataFrame, k: int = 10, scheme: str = "exp2", block_docs: int = DOCS_PER_BLOCK
) -> PairedDocs:
    """Precompute the score-independent gradient inputs so that a training loop can reuse them."""
    return PairedDocs.of(
        join_group_values(docs, ideal_dcg(docs, k, scheme), ["query_id"]), block_docs
    )


def compute_gradients(prepared: PairedDocs, scheme: str = "exp2") -> DataFrame:
    summed = prepared.sums(
        partial(_lambda_terms, scheme=scheme), ["gradient"], tie_break="doc_id"
    )
    return summed.withColumn(
        "gradient", or_zero(try_divide("gradient", "ideal_dcg") + 0.0)
    )


def lambda_gradients(
    docs: DataFrame, k: int = 10, scheme: str = "exp2", block_docs: int = DOCS_PER_BLOCK
) -> DataFrame:
    """Add every document's `rank` and its NDCG-weighted pairwise `gradient` (Burges 2010). Scores must not be null."""
    prepared = prepare_gradients(docs, k, scheme, block_docs)
    return compute_gradients(prepared, scheme).select(*docs.columns, "rank", "gradient")


def swapped_pairs(docs: DataFrame, block_docs: int = DOCS_PER_BLOCK) -> DataFrame:
    """Return, per query, the number of pairs with unequal labels, how many are misordered, and the mean RankNet loss.

    Score ties are broken by label, so a less relevant document ranks ahead only if its score is strictly higher.
    """
    paired = PairedDocs.of(
        docs.select("query_id", "doc_id", "label", "score"), block_docs
    )
    sums = paired.sums(
        _loss_terms, ["ordered", "swapped", "loss"], tie_break=-col("label")
    )
    return sums.groupBy("query_id").agg(
        F.sum(col("ordered").cast("long")).alias("ordered_pairs"),
        F.sum(col("swapped").cast("long")).alias("swapped_pairs"),
        try_divide(F.sum("loss"), F.sum("ordered")).alias("pairwise_loss"),
    )


def pairwise_loss(first_score: Col, second_score: Col, target: Col) -> Column:
    """Compute the RankNet cross-entropy between a target probability and the sigmoid of the score difference."""
    margin = as_column(first_score) - as_column(second_score)
    return softplus(margin) - as_column(target) * margin
