"""Toxicity scoring by k-nearest-neighbour search over labelled examples, using exact TF-IDF cosine similarity.

Toxicity usually comes from a few words, so plain cosine similarity would retrieve texts on the same topic instead. The
vectors include every term in the examples, but each term is weighted by how strongly the labels associate it with
toxicity. Non-toxic examples are indexed too, and outvote toxic ones when they are closer. The examples are broadcast,
so documents are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.config import require
from tillwise.functions.hashing import uniform, uniform_index
from tillwise.llm import ragged
from tillwise.llm.block_max import MAX_ROWS, BlockMaxIndex, SparseRows
from tillwise.llm.calibration import Calibration, fit_calibration
from tillwise.llm.characters import NUMBER, classify_bytes
from tillwise.llm.hash_index import HashIndex, hash_slices
from tillwise.llm.tasks import (
    CompressedModel,
    with_arrow_columns,
    release_unused_memory,
    share,
    sanitize_text,
)
from tillwise.llm.words import Words
from tillwise.operators.ordered import RunningAggregate, scan
from tillwise.operators.relational import with_group_aggregates
from tillwise.session import parallelism
from tillwise.sources.storage import releasing_shuffles, stage

_SKETCH_MULTIPLIERS = (
    np.random.default_rng(0).integers(2**64, size=4, dtype=np.uint64) | 1
)
_CHUNK_BYTES = 4 << 20
_COUNT_BATCH_SIZE = 1 << 19
_REORDER_BATCH_SIZE = 1024
_NUM_FOLDS = 5
# Each task builds an inverted index for its fold, and must score about this many examples to amortize that cost.
_CALIBRATION_ROWS_PER_TASK = 8192


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""
    return Words(pc.utf8_lower(texts), lambda data: classify_bytes(data) >= NUMBER)


def _count_terms(
    row_indices: np.ndarray, term_ids: np.ndarray, n_rows: int
) -> SparseRows:
    pairs, counts = np.unique(row_indices << 32 | term_ids, return_counts=True)
    return SparseRows(
        ragged.counts_to_offsets(np.bincount(pairs >> 32, minlength=n_rows)),
        pairs % 2**32,
        counts,
    )


def _distinct_terms(texts: pa.Array) -> list[pa.Array]:
    words = _tokenize(texts)
    terms = words.take(np.arange(len(words))).dictionary_encode()
    term_counts = _count_terms(
        ragged.offsets_to_row_indices(words.offsets),
        terms.indices.to_numpy(),
        len(texts),
    )
    return [ragged.lists(term_counts.offsets, terms.dictionary.take(term_counts.terms))]


def _minhash_sketch(texts: pa.Array) -> list[np.ndarray]:
    """Return the sum of several MinHash values of each text's terms. Near-duplicates usually get the same sketch."""
    words = _tokenize(texts)
    hashes = words.hashes()
    has_words = words.counts > 0
    sketch = np.zeros(len(texts), np.uint64)
    for multiplier in _SKETCH_MULTIPLIERS:
        sketch[has_words] += np.minimum.reduceat(
            hashes * multiplier, words.offsets[:-1][has_words]
        )
    return [sketch.view(np.int64)]


class TermCounter:
    """Counts occurrences of vocabulary terms in texts."""

    def __init__(self, vocabulary: pa.Array):
        self.vocabulary = vocabulary.cast(pa.large_binary())
        data, offsets = ragged.to_byte_buffers(self.vocabulary)
        self._index = HashIndex(hash_slices(data, offsets[:-1], offsets[1:]))

    def __reduce__(self):
        """Pickle only the vocabulary, since the hash table is larger and cheap to rebuild."""
        return TermCounter, (self.vocabulary,)

    def in_parts(self, texts: pa.Array) -> Iterator[SparseRows]:
        for row_slice in ragged.iter_chunks(
            ragged.counts_to_offsets(ragged.lengths(texts)), _COUNT_BATCH_SIZE
        ):
            words = _tokenize(texts[row_slice])
            positions, term_ids = self._index.matches(words.hashes())
            is_match = ragged.equal(
                words.take(positions), self.vocabulary.take(term_ids)
            )
            yield _count_terms(
                ragged.offsets_to_row_indices(words.offsets)[positions[is_match]],
                term_ids[is_match],
                len(words.counts),
            )

    def __call__(self, texts: pa.Array) -> SparseRows:
        offsets, terms, counts = zip(*self.in_parts(texts))
        row_lengths = np.concatenate(
            [np.diff(chunk_offsets) for chunk_offsets in offsets]
        )
        return SparseRows(
            ragged.counts_to_offsets(row_lengths),
            np.concatenate(terms),
            np.concatenate(counts),
        )


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood of `successes` out of `trials` at the observed rate."""
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(trials, 1))
        for count in (successes, trials - successes)
    )


def _label_weights(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, n_toxic: int, n_rows: int
) -> np.ndarray:
    """Return each term's label weight: 1 plus its G-test log-likelihood gain, scaled by effect size.

    Each term occurs in `doc_freq` examples, of which `toxic_freq` are toxic. With many examples even a weak association
    has a large gain, so the effect size measures how far the term's toxic rate lies from the base rate towards 1.
    """
    split_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_rows - doc_freq
    )
    gain = split_log_likelihood - _log_likelihood(n_toxic, n_rows)
    effect_size = np.maximum(toxic_freq * n_rows - doc_freq * n_toxic, 0) / np.maximum(
        doc_freq * (n_rows - n_toxic), 1
    )
    return 1 + gain * effect_size


def _collect_ordered_counts(examples: pa.Table, order: np.ndarray) -> SparseRows:
    """Return the examples' term counts in the given order, written in batches because sorting would copy them twice."""
    offsets = ragged.counts_to_offsets(ragged.lengths(examples["terms"])[order])
    target_rows = np.argsort(order)
    max_count = pc.max(pc.list_flatten(examples["counts"])).as_py() or 0
    terms = np.empty(offsets[-1], np.int32)
    counts = np.empty(offsets[-1], np.min_scalar_type(max_count))
    for batch in examples.to_batches(_REORDER_BATCH_SIZE):
        batch_rows, target_rows = np.split(target_rows, [len(batch)])
        _, entry_indices = ragged.expand_ranges(
            offsets[batch_rows], offsets[batch_rows + 1]
        )
        terms[entry_indices], counts[entry_indices] = (
            batch[name].flatten().to_numpy() for name in ("terms", "counts")
        )
    return SparseRows(offsets, terms, counts)


class ExampleIndex:
    """Index of labelled examples, sorted by ID, as L2-normalized vectors of (1 + ln count) * IDF * label weight.

    Only the term counts are broadcast. Each worker builds the inverted index lazily on its first search.
    """

    def __init__(
        self,
        counter: TermCounter,
        idf: np.ndarray,
        examples: pa.Table,
        weigh_by_labels: bool = True,
    ):
        self.counter = counter
        self.idf = idf
        self._weigh_by_labels = weigh_by_labels
        order = pc.sort_indices(examples["id"]).to_numpy()
        self.ids, self.labels = (
            examples[name].combine_chunks().take(order) for name in ("id", "toxic")
        )
        self._folds, self._originals = (
            examples[name].to_numpy()[order] for name in ("fold", "original")
        )
        self._counts = _collect_ordered_counts(examples, order)
        self._inverted = {}

    def label_weights(self, held_out_fold: int | None = None) -> np.ndarray:
        """Return each term's label weight, excluding examples in `held_out_fold`. Near-duplicates count once."""
        is_included = self._originals & (self._folds != held_out_fold)
        is_toxic = self.labels.to_numpy(zero_copy_only=False)
        toxic_freq, doc_freq = (
            np.bincount(
                self._counts.terms[np.repeat(mask, np.diff(self._counts.offsets))],
                minlength=len(self.idf),
            )
            for mask in (is_included & is_toxic, is_included)
        )
        return _label_weights(
            toxic_freq, doc_freq, (is_included & is_toxic).sum(), is_included.sum()
        )

    @staticmethod
    def _weighted(counts: SparseRows, term_weights: np.ndarray) -> SparseRows:
        weights = np.empty(len(counts.terms))
        for row_slice in ragged.iter_chunks(counts.offsets, 1 << 18):
            offsets = counts.offsets[row_slice.start : row_slice.stop + 1]
            entry_slice = slice(offsets[0], offsets[-1])
            row_indices = ragged.offsets_to_row_indices(offsets)
            raw_weights = (
                1 + np.log(counts.weights[entry_slice], dtype=float)
            ) * term_weights[counts.terms[entry_slice]]
            weights[entry_slice] = (
                raw_weights
                / np.sqrt(np.bincount(row_indices, raw_weights**2))[row_indices]
            )
        return counts._replace(weights=weights)

    def nearest(
        self, texts: pa.Array, k: int, held_out_fold: int | None = None
    ) -> pa.ListArray:
        """Return each text's k nearest examples, excluding `held_out_fold` from the search and the label weights."""
        if held_out_fold not in self._inverted:
            self._inverted.clear()
            term_weights = (
                self.idf * self.label_weights(held_out_fold)
                if self._weigh_by_labels
                else self.idf
            )
            vectors = self._weighted(self._counts, term_weights)
            vectors.weights[
                np.repeat(self._folds == held_out_fold, np.diff(vectors.offsets))
            ] = 0
            self._inverted[held_out_fold] = term_weights, BlockMaxIndex(
                vectors, len(term_weights)
            )
        term_weights, index = self._inverted[held_out_fold]
        query_rows, example_rows, similarities = index.search(
            self._weighted(self.counter(texts), term_weights), k
        )
        return ragged.to_struct_lists(
            query_rows,
            len(texts),
            id=self.ids.take(example_rows),
            toxic=self.labels.take(example_rows),
            cosine=similarities,
        )

    def nearest_in_other_folds(
        self, texts: pa.Array, folds: np.ndarray, k: int
    ) -> pa.ListArray:
        fold_results = [
            self.nearest(texts.filter(folds == fold), k, fold)
            for fold in np.unique(folds)
        ]
        return pa.concat_arrays(fold_results).take(
            np.argsort(np.argsort(folds, kind="stable"))
        )


class ToxicityModel(NamedTuple):
    """A fitted model. `shared` is the single broadcast of `index`, reused for calibration and scoring in a session."""

    index: ExampleIndex
    shared: Broadcast
    neighbours: int
    calibration: Calibration


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_examples` rows (id, toxic, text, fold, original) whose full texts total at most `max_bytes`.

    Among examples with the same label and sketch, only the one with the lowest ID is marked `original` and contributes
    to the label weights. Otherwise every word of a heavily duplicated toxic text would look predictive. Examples with
    the same sketch are assigned to the same fold.
    """
    labels_by_id = (
        labels.dropna()
        .groupBy("id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    sample_key = uniform("examples", "id")
    candidates = labels_by_id.where(
        sample_key * labels_by_id.count() < 2 * max_examples + 64
    )
    sampled = texts.join(
        broadcast(candidates.orderBy(sample_key).limit(max_examples)), "id"
    )
    repartitioned = sampled.repartition(parallelism(texts.sparkSession), "id")
    deduplicated = repartitioned.groupBy("id", "toxic").agg(
        sanitize_text(F.max("text")).alias("text")
    )
    sketched = stage(
        with_arrow_columns(
            deduplicated, _minhash_sketch, "sketch long", "text"
        ).withColumn("size", octet_length("text"))
    )

    with_running_size = scan(
        sketched.drop("text"),
        [],
        [sample_key, "id"],
        filled=RunningAggregate("sum", "size"),
    )
    within_budget = with_running_size.where(col("filled") <= max_bytes)
    fold_assignments = with_group_aggregates(
        within_budget, ["sketch", "toxic"], first=F.min("id")
    ).select(
        "id",
        pmod(xxhash64("sketch"), lit(_NUM_FOLDS)).alias("fold"),
        expr("id = first AS original"),
    )
    return sketched.select("id", "toxic", "text").join(
        broadcast(stage(fold_assignments)), "id"
    )


def _vocabulary(examples: DataFrame) -> pa.Array:
    """Return the examples' terms, most frequent first, for better lookup locality in tables indexed by term."""
    terms = with_arrow_columns(
        examples, _distinct_terms, "terms array<string>", "text"
    ).select(explode("terms").alias("term"))
    doc_freq = terms.groupBy("term").count().toArrow()
    return doc_freq.sort_by([("count", "descending"), ("term", "ascending")])[
        "term"
    ].combine_chunks()


def _with_term_counts(texts: DataFrame, broadcast_counter: Broadcast) -> DataFrame:
    def count_batch_terms(column: pa.Array):
        with broadcast_counter.value as counter:
            term_counts = counter(column)
        return ragged.lists(term_counts.offsets, term_counts.terms), ragged.lists(
            term_counts.offsets, term_counts.weights
        )

    return with_arrow_columns(
        texts,
        count_batch_terms,
        "terms array<int>, counts array<int>",
        sanitize_text("text"),
    )


def _compute_idf(
    texts: DataFrame, broadcast_counter: Broadcast, n_terms: int
) -> np.ndarray:
    """Compute the smoothed IDF over all documents: 1 + ln((1 + document count) / (1 + document frequency))."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        with broadcast_counter.value as counter:
            for batch in batches:
                for term_counts in counter.in_parts(batch[0]):
                    np.add.at(counts, term_counts.terms, 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select(sanitize_text("text").alias("text")).mapInArrow(
        count_doc_frequencies, "term long, count long"
    )
    totals = partial_counts.groupBy("term").sum("count").toArrow()
    doc_freq = np.zeros(n_terms)
    doc_freq[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + doc_freq))


def _build_example_index(
    examples: DataFrame, texts: DataFrame, weigh_by_labels: bool
) -> ExampleIndex:
    counter = TermCounter(_vocabulary(examples))
    broadcast_counter = share(texts.sparkSession, CompressedModel(counter))
    idf = _compute_idf(texts, broadcast_counter, len(counter.vocabulary))
    vectorized = _with_term_counts(examples, broadcast_counter).drop("text")
    index = ExampleIndex(counter, idf, vectorized.toArrow(), weigh_by_labels)
    release_unused_memory()
    return index


def _with_evidence(
    docs: DataFrame,
    index: ExampleIndex,
    broadcast_index: Broadcast,
    k: int,
    text: str,
    fold: str | None = None,
) -> DataFrame:
    def find_neighbours(texts: pa.Array, folds: pa.Array | None = None):
        with broadcast_index.value as worker_index:
            if folds is None:
                return [worker_index.nearest(texts, k)]
            return [worker_index.nearest_in_other_folds(texts, folds.to_numpy(), k)]

    schema = f"evidence array<struct<id:{from_arrow_type(index.ids.type).simpleString()},toxic:boolean,cosine:double>>"
    return with_arrow_columns(
        docs,
        find_neighbours,
        schema,
        sanitize_text(text),
        *([fold] if fold else []),
        chunk=_CHUNK_BYTES,
    )


def _weighted_vote(evidence: Column) -> Column:
    """Return the toxic share of votes, weighted by squared cosine similarity, with a prior of one non-toxic vote."""
    toxic_weight = aggregate(
        evidence, lit(0.0), lambda acc, hit: acc + hit.toxic.cast("int") * hit.cosine**2
    )
    return toxic_weight / aggregate(
        evidence, lit(1.0), lambda acc, hit: acc + hit.cosine**2
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 30_000,
    max_example_bytes: int = 256 << 20,
    weigh_by_labels: bool = True,
) -> ToxicityModel:
    """Fit a model by indexing all terms of a hash-based sample of at most `max_examples` labelled documents.

    The sample's full texts are also limited to `max_example_bytes` in total, which bounds the size of the broadcast
    index. Document frequencies are computed over all of `docs`. If `weigh_by_labels` is false, plain TF-IDF is used.
    Votes are calibrated on out-of-fold predictions: each example is scored with neighbours and label weights from the
    other folds, since leaking its own label would make its rare words look predictive.

    Labels with a null key, a null value or no matching document are ignored. A key with multiple labels is toxic if any
    of them is. If a key has multiple texts, the lexicographically greatest is used.
    """
    require(
        neighbours >= 1 and 1 <= max_examples < MAX_ROWS,
        f"use 1 or more neighbours and under {MAX_ROWS} examples",
    )
    texts = docs.select(key, text).toDF("id", "text")
    with releasing_shuffles(docs.sparkSession):
        toxicity_labels = labels.select(key, label).toDF("id", "toxic")
        examples = _sample_examples(
            texts, toxicity_labels, max_examples, max_example_bytes
        )
        index = _build_example_index(examples, texts, weigh_by_labels)
        broadcast_index = share(docs.sparkSession, CompressedModel(index))
        partitions_per_fold = (
            len(index.ids) // (_NUM_FOLDS * _CALIBRATION_ROWS_PER_TASK) + 1
        )
        by_fold = examples.where("original").repartitionByRange(
            _NUM_FOLDS * partitions_per_fold,
            "fold",
            uniform_index(partitions_per_fold, 0, "id"),
        )
        out_of_fold = _with_evidence(
            by_fold.sortWithinPartitions("fold"),
            index,
            broadcast_index,
            neighbours,
            "text",
            "fold",
        )
        votes = out_of_fold.select(
            _weighted_vote(col("evidence")).alias("vote"), "toxic"
        )
        return ToxicityModel(
            index, broadcast_index, neighbours, fit_calibration(votes, "vote", "toxic")
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the calibrated probability that the full text is toxic, and `evidence`, its nearest examples.

    `evidence` lists (id, toxic, cosine) by descending similarity, with ties broken by lowest ID. Texts that are null,
    empty or share no term with any example have no evidence and get the minimum score, which is 0.5 if the model has no
    examples. Rows are scored independently, including duplicates. Empty input gives an empty result, and existing
    `score` and `evidence` columns are overwritten.
    """
    docs_with_evidence = _with_evidence(
        docs, model.index, model.shared, model.neighbours, text
    )
    return docs_with_evidence.withColumn(
        "score", model.calibration.probability(_weighted_vote(col("evidence")))
    )
