"""Training documents prepared once for gradient boosting, in a table bucketed by query.

Each row is a pack (a batch of complete queries with their binned features), so tasks compute gradients without a
shuffle. Scores are not persisted after every tree: they are computed from the last saved scores plus the trees added
since, and are periodically saved to a separate table with the same bucketing. A query too long for one pack is split
across several. Its gradients come from `pairwise`, which shuffles only its ids, labels and scores.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.functions.hashing import seeded_hash, uniform_index
from tillwise.functions.vectors import to_ragged
from tillwise.operators.ordered import collect_ordered_list
from tillwise.ranking.binned_trees import BinnedTree, bin_matrix
from tillwise.ranking.pairwise import (
    DOCS_PER_BLOCK,
    PairedDocs,
    compute_gradients,
    prepare_gradients,
)
from tillwise.session import shard_count
from tillwise.sources.storage import stage_bucketed, stage

_PAIRS_AT_ONCE = 1 << 18
# Each new tree re-evaluates all unsaved trees, so the cost between saves is quadratic in this value.
_TREES_PER_SAVE = 12
_FACTS = ("query_id", "doc_id", "label", "ideal_dcg", "n_docs")


def query_gradients(
    sizes: np.ndarray, label: np.ndarray, score: np.ndarray, ideal_dcg: np.ndarray
) -> np.ndarray:
    """Compute `lambda_gradients` for contiguous, complete queries of the given `sizes`, each sorted by document id."""
    query_idx = np.arange(len(sizes)).repeat(sizes)
    ends = sizes.cumsum().repeat(sizes)
    indices = np.arange(len(label))
    discount, gain = np.empty(len(label)), 2.0**label
    discount[np.lexsort((-score, query_idx))] = 1 / np.log2(
        indices - (ends - sizes[query_idx]) + 2
    )
    # With each query sorted by descending label, a document pairs with every document after its run of equal labels.
    order = np.lexsort((-label, query_idx))
    run_id = np.cumsum(
        (np.diff(label[order], prepend=0) != 0) | (np.diff(query_idx, prepend=0) != 0)
    )
    run_ends = np.searchsorted(run_id, run_id, "right")
    pair_counts = ends - run_ends
    gradient = np.zeros(len(label))
    for batch in np.split(
        indices, np.flatnonzero(np.diff(pair_counts.cumsum() // _PAIRS_AT_ONCE)) + 1
    ):
        offsets = (
            run_ends[batch] - pair_counts[batch].cumsum() + pair_counts[batch]
        ).repeat(pair_counts[batch])
        higher = order[batch].repeat(pair_counts[batch])
        lower = order[np.arange(len(offsets)) + offsets]
        lambdas = 0.5 * (np.tanh((score[higher] - score[lower]) / 2) - 1)
        lambdas *= (gain[higher] - gain[lower]) * np.abs(
            discount[higher] - discount[lower]
        )
        np.add.at(gradient, higher, lambdas)
        np.subtract.at(gradient, lower, lambdas)
    return gradient / np.where(ideal_dcg > 0, ideal_dcg, np.inf)


def _update_scores(
    saved_scores: pa.Array, bins: np.ndarray, trees: Sequence[BinnedTree]
) -> np.ndarray:
    return sum(
        (tree.predict(bins) for tree in trees), saved_scores.flatten().to_numpy()
    )


class QueryPacks(NamedTuple):
    """Boosting state: `packs` of (pack, docs), optional `saved` scores, and the `unsaved` trees not yet in them."""

    packs: DataFrame
    buckets: int
    width: int
    prepared: PairedDocs
    saved: DataFrame | None = None
    unsaved: tuple[BinnedTree, ...] = ()

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, pack_size: int = DOCS_PER_BLOCK
    ) -> "QueryPacks":
        """Build packs from (query_id, doc_id, label, bins). Scores start at 0; long queries get negative pack ids."""
        prepared = prepare_gradients(docs, block_docs=pack_size)
        n_packs = max(1, math.ceil(prepared.count / pack_size))
        by_doc = -1 - uniform_index(n_packs, "pack", "doc_id")
        by_query = uniform_index(n_packs, "pack", "query_id")
        assigned = prepared.docs.withColumn(
            "pack", when(col("n_docs") > pack_size, by_doc).otherwise(by_query)
        )
        # Every level of every tree launches one task per bucket, so avoid a second wave of tasks for small buckets.
        min_rows = max(
            8 * pack_size,
            prepared.count // docs.sparkSession.sparkContext.defaultParallelism,
        )
        buckets = shard_count(
            docs.sparkSession, prepared.count, min_rows, most_rows=2_000_000
        )
        entries = sort_array(
            collect_list(
                struct(*_FACTS, "bins", seeded_hash("lot", "doc_id").alias("lot"))
            )
        )
        packs = (
            assigned.repartition(buckets, "pack")
            .groupBy("pack")
            .agg(entries.alias("docs"))
        )
        return cls(stage_bucketed(packs, "pack", buckets), buckets, width, prepared)

    def _with_saved_scores(self) -> DataFrame:
        if self.saved is None:
            return self.packs.withColumn(
                "scores", array_repeat(lit(0.0), size("docs.label"))
            )
        return self.packs.join(self.saved.hint("merge"), "pack")

    def scored(self) -> DataFrame:
        """Return the packs with their documents' current `scores`."""
        width, trees = self.width, self.unsaved

        @arrow_udf("array<double>")
        def compute_scores(saved: pa.Array, bins: pa.Array) -> pa.Array:
            rows, offsets = to_ragged(bins)
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32),
                _update_scores(saved, bin_matrix(rows, width), trees),
            )

        return self._with_saved_scores().withColumn(
            "scores", compute_scores("scores", "docs.bins")
        )

    def with_tree(self, tree: BinnedTree) -> "QueryPacks":
        updated = self._replace(unsaved=(*self.unsaved, tree))
        if len(updated.unsaved) < _TREES_PER_SAVE:
            return updated
        return updated._replace(
            saved=stage_bucketed(
                updated.scored().select("pack", "scores"), "pack", self.buckets
            ),
            unsaved=(),
        )

    def _gradients_of_long_queries(self) -> DataFrame:
        exploded = (
            self.scored()
            .filter(col("pack") < 0)
            .select("pack", posexplode(arrays_zip("docs", "scores")))
        )
        docs = stage(
            exploded.selectExpr(
                "pack",
                "pos",
                *[f"col.docs.{name}" for name in _FACTS],
                "col.scores AS score",
            )
        )
        gradients = compute_gradients(self.prepared._replace(docs=docs))
        return gradients.groupBy("pack").agg(
            collect_ordered_list("gradient", "pos").alias("gradients")
        )

    def examples(self, fraction: float, draw: int) -> DataFrame:
        """Sample a fraction of the documents with their negative gradients, using the odd number `draw` as the seed.

        Each row holds the `bins` and `targets` of a batch of documents as raw bytes.
        """
        width, trees = self.width, self.unsaved
        packs = self._with_saved_scores()
        if self.prepared.has_long_queries:
            packs = packs.join(
                self._gradients_of_long_queries().hint("merge"), "pack", "left"
            )
        else:
            packs = packs.withColumn("gradients", lit(None).cast("array<double>"))
        numeric_fields = ("label", "ideal_dcg", "lot")

        def sample_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                label, ideal_dcg, doc_hash = (
                    batch[name].flatten().to_numpy() for name in numeric_fields
                )
                bins = bin_matrix(batch["bins"].flatten(), width)
                score = _update_scores(batch["scores"], bins, trees)
                gradient = np.empty(len(label))
                is_short = np.repeat(
                    batch["pack"].to_numpy() >= 0, batch["label"].value_lengths()
                )
                sizes = np.diff(
                    pc.run_end_encode(
                        batch["query_id"].flatten().filter(is_short)
                    ).run_ends,
                    prepend=0,
                )
                gradient[is_short] = query_gradients(
                    sizes, label[is_short], score[is_short], ideal_dcg[is_short]
                )
                gradient[~is_short] = batch["gradients"].flatten()
                sampled = (
                    doc_hash.view(np.uint64) * np.uint64(draw) < fraction * 2.0**64
                )
                yield pa.record_batch(
                    {
                        "bins": [bins[sampled].tobytes()],
                        "targets": [(-gradient[sampled]).tobytes()],
                    }
                )

        fields = (
            "pack",
            "scores",
            "gradients",
            *(f"docs.{name}" for name in (*numeric_fields, "query_id", "bins")),
        )
        return packs.selectExpr(*fields).mapInArrow(
            sample_examples, "bins binary, targets binary"
        )
