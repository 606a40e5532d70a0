"""Executor-side steps of seed-and-extend matching: anchor selection, passage extraction and seed extension."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillwise.llm import ragged
from tillwise.llm.hash_index import rolling_hashes
from tillwise.llm.words import Words

_POSITION_MASK = np.uint64(2**32 - 1)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values. Values must be non-negative."""
    return np.diff(values, prepend=-1) != 0


def _diagonal_bounds(
    starts: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive windows with the same shift."""
    is_run_start = _run_start_mask(starts - np.arange(len(starts))) | _run_start_mask(
        shifts
    )
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


class Winnower(NamedTuple):
    """Anchors each window of words at its `seed_words`-gram with the minimum hash (Schleimer et al., 2003).

    The anchor depends only on the window's words, so identical windows have the same anchor at the same offset.
    """

    window_words: int
    seed_words: int

    @property
    def flank(self) -> int:
        """The maximum number of words a window can extend past its anchor on either side."""
        return self.window_words - self.seed_words

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start index, its anchor's start index, and the hashes of all candidate anchors."""
        hashes = rolling_hashes(words.hashes(), self.seed_words)
        rolling_min = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        lookahead = 0
        while lookahead < self.flank:
            step = min(lookahead + 1, self.flank - lookahead)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            lookahead = lookahead + step
        text_starts = words.offsets[:-1]
        _, starts = ragged.expand_ranges(
            text_starts,
            text_starts + np.maximum(words.counts - self.window_words + 1, 0),
        )
        return starts, (rolling_min[starts] & _POSITION_MASK).view(np.int64), hashes

    def _echoes(
        self, words: Words, starts: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Check whether each window equals the one `shift` words earlier. Adjacent windows share word comparisons."""
        first, last = _diagonal_bounds(starts, shifts)
        run_idx, word_idx = ragged.expand_ranges(
            starts[first], starts[last] + self.window_words
        )
        cum_mismatches = ragged.counts_to_offsets(
            ~ragged.equal(
                words.take(word_idx), words.take(word_idx - shifts[first][run_idx])
            )
        )
        positions = np.arange(len(starts)) + (self.window_words - 1) * np.repeat(
            np.arange(len(first)), last - first + 1
        )
        return (
            cum_mismatches[positions] == cum_mismatches[positions + self.window_words]
        )

    def anchors(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's anchors as (key, at, leading) and its internal repeats as (at, stop, shift).

        `leading` marks an anchor's first occurrence in the batch. An anchor that recurs within a text is extended
        locally against its previous occurrence. Windows that match there need no anchor because the earlier windows
        represent them, so a phrase repeated a thousand times in a row yields one repeat rather than a thousand seeds.
        """
        words = Words(texts)
        starts, window_anchors, hashes = self._windows(words)
        is_new_anchor = _run_start_mask(window_anchors)
        anchors = window_anchors[is_new_anchor]
        anchor_idx = np.cumsum(is_new_anchor) - 1
        keys = hashes[anchors].view(np.int64)
        text_idx = words.text_of(anchors)
        key_order = np.argsort(keys, kind="stable")
        shifts = np.zeros_like(anchors)
        shifts[key_order[1:]] = np.diff(anchors[key_order]) * (
            np.diff(keys[key_order]) == 0
        )

        candidates = np.flatnonzero((shifts > 0)[anchor_idx])
        candidates = candidates[
            starts[candidates] - shifts[anchor_idx[candidates]]
            >= words.offsets[text_idx[anchor_idx[candidates]]]
        ]
        repeats = candidates[
            self._echoes(words, starts[candidates], shifts[anchor_idx[candidates]])
        ]
        first, last = (
            repeats[bound]
            for bound in _diagonal_bounds(starts[repeats], shifts[anchor_idx[repeats]])
        )
        text_starts = words.offsets[text_idx[anchor_idx[first]]]
        spans = {
            "at": starts[first] - text_starts,
            "stop": starts[last] + self.window_words - text_starts,
        }

        is_needed = np.bincount(
            anchor_idx[repeats], minlength=len(anchors)
        ) < np.bincount(anchor_idx, minlength=len(anchors))
        fields = {
            "key": keys,
            "at": anchors - words.offsets[text_idx],
            "leading": shifts == 0,
        }
        return [
            ragged.to_struct_lists(
                text_idx[is_needed],
                len(texts),
                **{name: field[is_needed] for name, field in fields.items()}
            ),
            ragged.to_struct_lists(
                text_idx[anchor_idx[first]],
                len(texts),
                **spans,
                shift=shifts[anchor_idx[first]]
            ),
        ]

    def extend(
        self,
        passages: pa.Array,
        sources: pa.Array,
        source_offsets: pa.Array,
        seeds: pa.Array,
    ) -> list[pa.Array]:
        """Extend each passage's seeds word by word in both directions for as long as its source matches.

        Word i of a passage aligns with word i + source offset of its source. Returns the spans of matches at least one
        window long, and (key, at) for each window that is anchored at a seed but not contained in that seed's match,
        where `key` is the window's 128-bit digest.
        """
        passage_words = Words(passages)
        source_words = Words(sources)
        row_idx = ragged.offsets_to_row_indices(passage_words.offsets)
        aligned_idx = (
            np.arange(len(passage_words))
            + (
                source_words.offsets[:-1]
                - passage_words.offsets[:-1]
                + source_offsets.to_numpy()
            )[row_idx]
        )
        is_match = (aligned_idx >= source_words.offsets[row_idx]) & (
            aligned_idx < source_words.offsets[row_idx + 1]
        )
        is_match[is_match] = ragged.equal(
            passage_words.take(np.flatnonzero(is_match)),
            source_words.take(aligned_idx[is_match]),
        )
        mismatches = np.concatenate(
            [[-1], np.flatnonzero(~is_match), [len(passage_words)]]
        )

        seed_row = ragged.offsets_to_row_indices(
            ragged.counts_to_offsets(ragged.lengths(seeds))
        )
        passage_starts = passage_words.offsets[seed_row]
        seed_positions = passage_starts + seeds.flatten().to_numpy()
        next_mismatch = np.searchsorted(mismatches, seed_positions)
        left = np.maximum(mismatches[next_mismatch - 1] + 1, passage_starts)
        right = np.minimum(
            mismatches[next_mismatch], passage_words.offsets[seed_row + 1]
        )
        keep_mask = _run_start_mask(left) & (right - left >= self.window_words)
        spans = {
            "start": (left - passage_starts)[keep_mask],
            "stop": (right - passage_starts)[keep_mask],
        }
        matches = ragged.to_struct_lists(seed_row[keep_mask], len(seeds), **spans)

        starts, window_anchors, _ = self._windows(passage_words)
        seed_idx = np.minimum(
            np.searchsorted(seed_positions, window_anchors), len(seed_positions) - 1
        )
        is_covered = (left[seed_idx] <= starts) & (
            starts + self.window_words <= right[seed_idx]
        )
        unmatched = starts[(seed_positions[seed_idx] == window_anchors) & ~is_covered]
        windows = passage_words.phrases(unmatched, unmatched + self.window_words)
        digests = pa.array(
            list(map(xxhash.xxh3_128_digest, np.asarray(windows))), pa.binary()
        )
        return [
            matches,
            ragged.to_struct_lists(
                row_idx[unmatched],
                len(seeds),
                key=digests,
                at=unmatched - passage_words.offsets[row_idx[unmatched]],
            ),
        ]


def cut_passages(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    """Extract one passage per span of each text, with its words joined by spaces."""
    words = Words(texts)
    return [
        ragged.lists(
            ragged.counts_to_offsets(ragged.lengths(spans)),
            words.phrases(*words.locate(spans)),
        )
    ]
