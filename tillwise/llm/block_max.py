"""Exact top-k inner product search over sparse, non-negative vectors, using a block-max inverted index.

Rare terms have the highest weights and short posting lists, so a query scans those first and in full. For common
terms, rows are partitioned into blocks that store each term's maximum weight. This gives an upper bound on what the
remaining query terms can add to any row in the block (Ding and Suel, 2011). A query starts with the block that has the
highest upper bound and prunes every block that cannot reach its k-th best score.

Candidates are generated in single precision, which halves memory traffic. Only the candidates that remain after
allowing for rounding error, about k per query, are rescored in double precision.
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tillwise.llm import ragged

# A hit is packed into one sortable integer: query index, the bits of its approximate score (at most 1), and row index.
_ROW_BITS = 22
_SCORE_BITS = 30
_QUERIES_AT_ONCE = 1024
MAX_ROWS = 2**_ROW_BITS
# Scores that are equal at this precision are treated as ties.
_SCORE_UNIT = 2.0**-40
_SCORE_BATCH_SIZE = 12 << 20
# Once a term occurs in this fraction of a block's (query, row) pairs, a matrix product is cheaper than a posting scan.
_COMMON_TERM_FRACTION = 0.004


class SparseRows(NamedTuple):
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        offsets = ragged.counts_to_offsets(sizes)
        indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return SparseRows(offsets, self.terms[indices], self.weights[indices])


class _Block(NamedTuple):
    """The rows at positions `places`, with a dense weight vector and its maximum for each of their common `terms`."""

    places: slice
    terms: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray

    def rough_scores(self, query_weights: np.ndarray) -> np.ndarray:
        """Return the common terms' contribution to each row's score, given the query weights for those terms."""
        return query_weights @ self.weights


def _group_similar_rows(
    vectors: SparseRows, doc_freq: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Partition the non-empty rows into blocks that have low maximum weights for most terms.

    Rows are sorted by their most common term, which separates languages, and then by that term's weight, which is high
    in short texts and low where other terms dominate. A term that is the most common in many rows starts a new block.
    """
    non_empty = np.flatnonzero(np.diff(vectors.offsets))
    rank = np.argsort(np.argsort(-doc_freq, kind="stable"))
    top_rank = np.zeros(len(non_empty), int)
    top_weight = np.zeros(len(non_empty))
    for chunk in ragged.iter_chunks(
        ragged.counts_to_offsets(np.diff(vectors.offsets)[non_empty]), 1 << 18
    ):
        batch = vectors.take(non_empty[chunk])
        top_rank[chunk] = np.minimum.reduceat(rank[batch.terms], batch.offsets[:-1])
        top_weight[chunk] = batch.weights[
            rank[batch.terms] == np.repeat(top_rank[chunk], np.diff(batch.offsets))
        ]
    order = np.lexsort((top_weight, top_rank))
    _, starts, sizes = np.unique(top_rank[order], return_index=True, return_counts=True)
    is_large = sizes >= block_rows // 4
    boundaries = np.unique(
        [0, *starts[is_large], *(starts + sizes)[is_large], len(order)]
    )
    runs = (non_empty[order[start:stop]] for start, stop in pairwise(boundaries))
    return [
        block
        for run in runs
        for block in np.array_split(run, -(-len(run) // block_rows))
    ]


class _TopKCandidates:
    """Each query's top-k candidate rows, and the score thresholds (`bars`) that new candidates must reach."""

    def __init__(self, queries: SparseRows, k: int, weight_error: float):
        self._hits = np.zeros(0, np.int64)
        self._k = k
        term_counts = np.diff(queries.offsets)
        self._excess = (
            weight_error * np.add.reduceat(queries.weights, queries.offsets[:-1])
            + _SCORE_UNIT
        )
        # A sum of n non-negative products accumulates at most n + 2 rounding errors, and two such sums are compared.
        self._leeway = 1 - (term_counts + 4) * 2.0**-22
        self.bars = np.full(len(term_counts), _SCORE_UNIT / 4, np.float32)

    def _unpacked(self) -> tuple[np.ndarray, np.ndarray]:
        query_ids, score_bits = np.divmod(self._hits >> _ROW_BITS, 2**_SCORE_BITS)
        return query_ids, score_bits.astype(np.int32).view(np.float32)

    def raise_bars(self, queries: np.ndarray, kth_best: np.ndarray) -> None:
        self.bars[queries] = np.maximum(
            self.bars[queries], kth_best * self._leeway[queries] - self._excess[queries]
        )

    def admit(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        indices = np.flatnonzero(scores >= self.bars[queries, None])
        keys = queries[indices // len(rows)] << _SCORE_BITS | np.minimum(
            scores.reshape(-1)[indices], 1
        ).view(np.int32)
        self._hits = np.sort(
            np.append(self._hits, keys << _ROW_BITS | rows[indices % len(rows)])
        )
        hit_queries, hit_scores = self._unpacked()
        counts = np.bincount(hit_queries)
        full_queries = np.flatnonzero(counts >= self._k)
        self.raise_bars(
            full_queries, hit_scores[np.cumsum(counts)[full_queries] - self._k]
        )
        self._hits = self._hits[hit_scores >= self.bars[hit_queries]]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates' (query, row) indices, sorted by query."""
        return self._unpacked()[0], self._hits % MAX_ROWS


class _PostingLists:
    """One list of `sizes[term]` postings per term.

    A posting is packed into one integer: the rounded-up weight in the high bits and the row position in the low bits.
    """

    def __init__(self, sizes: np.ndarray, places: int):
        self._sizes = sizes
        self._ends = ragged.counts_to_offsets(sizes)
        self._place_bits = places.bit_length()
        self._postings = np.empty(self._ends[-1], np.int32)
        self._lists = ragged.from_byte_buffers(
            self._postings.view(np.uint8), 4 * self._ends
        )
        # A packed posting divided by 2 ** 30 overestimates its weight by less than this.
        self.weight_error = 2.0 ** (self._place_bits - 29)

    def add(self, terms: np.ndarray, places: np.ndarray, weights: np.ndarray) -> None:
        postings = (
            np.ceil(weights * 2 ** (30 - self._place_bits)).astype(int)
            << self._place_bits
            | places
        )
        term_ids, sorted_postings = np.divmod(
            np.sort(terms.astype(np.int64) << 32 | postings), 2**32
        )
        counts = np.bincount(term_ids, minlength=len(self._ends))
        self._postings[
            np.arange(len(term_ids))
            + (self._ends + counts - np.cumsum(counts))[term_ids]
        ] = sorted_postings
        self._ends += counts

    def accumulate(
        self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        """Multiply one query's term weights by their postings and add the products to `scores` by row position."""
        postings = np.frombuffer(self._lists.take(terms).buffers()[2] or b"", np.int32)
        products = postings.astype(np.float32)
        products *= (weights / 2**30).astype(np.float32).repeat(self._sizes[terms])
        np.add.at(
            scores, (postings & (2**self._place_bits - 1)).astype(np.intp), products
        )


class BlockMaxIndex:
    """An index over fewer than MAX_ROWS vectors with norm at most 1. Vectors without terms are never returned."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_rows: int = 2048):
        self._vectors = vectors
        self._spread_query = np.zeros(n_terms)
        self._blocks = []
        doc_freq = np.zeros(n_terms, int)
        np.add.at(doc_freq, vectors.terms, 1)
        groups = _group_similar_rows(vectors, doc_freq, block_rows)
        n_postings = doc_freq.copy()
        block_terms = []
        self._rows = np.concatenate([np.zeros(0, int), *groups])
        for rows in groups:
            counts = np.bincount(vectors.take(rows).terms, minlength=n_terms)
            block_terms.append(
                np.flatnonzero(
                    counts * doc_freq
                    >= _COMMON_TERM_FRACTION * len(rows) * len(self._rows)
                )
            )
            n_postings[block_terms[-1]] -= counts[block_terms[-1]]

        self._lists = _PostingLists(n_postings, len(self._rows))
        self._common = np.flatnonzero(n_postings < doc_freq)
        for rows, common, (start, stop) in zip(
            groups, block_terms, pairwise(accumulate(map(len, groups), initial=0))
        ):
            batch = vectors.take(rows)
            positions = ragged.offsets_to_row_indices(batch.offsets)
            is_rare = ~np.isin(batch.terms, common)
            self._lists.add(
                batch.terms[is_rare], start + positions[is_rare], batch.weights[is_rare]
            )
            dense = np.zeros((len(common), len(rows)), np.float32)
            dense[
                np.searchsorted(common, batch.terms[~is_rare]), positions[~is_rare]
            ] = batch.weights[~is_rare]
            self._blocks.append(
                _Block(
                    slice(start, stop),
                    np.searchsorted(self._common, common),
                    dense,
                    dense.max(1),
                )
            )

    def _listed_scores(self, queries: SparseRows, scores: np.ndarray) -> np.ndarray:
        """Fill each query's row of `scores` from its posting lists and return its maximum score per block."""
        block_starts = np.array([block.places.start for block in self._blocks])
        block_maxima = np.empty((len(scores), len(block_starts)), np.float32)
        for query_scores, query_maxima, (start, stop) in zip(
            scores, block_maxima, pairwise(queries.offsets)
        ):
            query_scores.fill(0)
            self._lists.accumulate(
                queries.terms[start:stop], queries.weights[start:stop], query_scores
            )
            np.maximum.reduceat(query_scores, block_starts, out=query_maxima)
        return block_maxima

    def _contenders(
        self, queries: SparseRows, k: int, scores: np.ndarray
    ) -> _TopKCandidates:
        is_common = np.isin(queries.terms, self._common)
        dense = np.zeros((len(scores), len(self._common)), np.float32)
        columns = np.searchsorted(self._common, queries.terms[is_common])
        dense[ragged.offsets_to_row_indices(queries.offsets)[is_common], columns] = (
            queries.weights[is_common]
        )
        bounds = self._listed_scores(queries, scores).T + [
            dense[:, blk.terms] @ blk.maxima for blk in self._blocks
        ]

        candidates = _TopKCandidates(queries, k, self._lists.weight_error)
        best_block = bounds.argmax(axis=0)
        for is_first_pass in (True, False):
            for i, block in enumerate(self._blocks):
                active = np.flatnonzero(
                    ((best_block == i) == is_first_pass)
                    & (bounds[i] >= candidates.bars)
                )
                if len(active):
                    block_scores = block.rough_scores(dense[active][:, block.terms])
                    block_scores += scores[active, block.places]
                    if is_first_pass and block_scores.shape[1] >= k:
                        candidates.raise_bars(
                            active, np.partition(block_scores, -k, axis=1)[:, -k]
                        )
                    candidates.admit(active, self._rows[block.places], block_scores)
        return candidates

    def _ranked_exactly(
        self, terms: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Rescore one query's candidates and return them best first, packed as (quantised score, reversed row)."""
        (offsets, term_ids, values), self._spread_query[terms] = self._vectors, weights
        spans = map(slice, offsets[rows].tolist(), offsets[rows + 1].tolist())
        scores = np.array(
            [
                values[span].dot(self._spread_query.take(term_ids[span], mode="clip"))
                for span in spans
            ]
        )
        self._spread_query[terms] = 0
        return np.sort(
            np.rint(scores / _SCORE_UNIT).astype(np.int64) * MAX_ROWS
            + (MAX_ROWS - 1 - rows)
        )[::-1]

    def search(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, row, score) for each query's top k rows with a positive score.

        Results are sorted by descending score within each query, with ties broken by the lower row index.
        """
        sizes = np.diff(queries.offsets)
        top_hits = np.zeros((len(sizes), k), np.int64)
        query_ids = np.flatnonzero(sizes * len(self._blocks))
        batch_size = min(_QUERIES_AT_ONCE, _SCORE_BATCH_SIZE // max(len(self._rows), 1))
        scores = np.empty(
            (min(batch_size, len(query_ids)), len(self._rows)), np.float32
        )
        for chunk in ragged.iter_chunks(np.arange(len(query_ids) + 1), batch_size):
            batch_ids, rows = self._contenders(
                queries.take(query_ids[chunk]), k, scores[: len(query_ids[chunk])]
            ).pairs()
            for i, (start, stop) in zip(
                query_ids[chunk],
                pairwise(ragged.counts_to_offsets(np.bincount(batch_ids))),
            ):
                span = slice(*queries.offsets[i : i + 2])
                hits = self._ranked_exactly(
                    queries.terms[span], queries.weights[span], rows[start:stop]
                )[:k]
                top_hits[i, : len(hits)] = hits
        is_match = top_hits >= MAX_ROWS
        quantised_scores, reversed_rows = np.divmod(top_hits[is_match], MAX_ROWS)
        return (
            np.nonzero(is_match)[0],
            MAX_ROWS - 1 - reversed_rows,
            quantised_scores * _SCORE_UNIT,
        )
