"""Word tokenization for batches of texts. Words are stored as byte ranges to avoid a Python object per word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm import ragged
from tillwise.llm.hash_index import hash_slices

# Word positions are zero-based and `stop` is exclusive.
SPANS_SCHEMA = "array<struct<start:int,stop:int>>"


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of True values, split at `boundaries`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


class Words:
    """A tokenized batch of texts, where a word is a maximal run of bytes that satisfy `is_word_byte`.

    Words are indexed across the whole batch: text i has indices [offsets[i], offsets[i + 1]). A null text has no words.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ):
        self._data, self._bounds = ragged.to_byte_buffers(texts)
        self._starts, self._stops = _find_runs(is_word_byte(self._data), self._bounds)
        self.offsets = np.searchsorted(self._starts, self._bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        return hash_slices(self._data, self._starts, self._stops)

    def take(self, word_indices: np.ndarray) -> pa.LargeBinaryArray:
        byte_offsets = np.zeros(2 * len(self) + 1, np.int64)
        byte_offsets[1::2], byte_offsets[2::2] = self._starts, self._stops
        return ragged.from_byte_buffers(self._data, byte_offsets).take(
            2 * word_indices + 1
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.LargeBinaryArray:
        """Return the words in each range, joined by single spaces."""
        word_lists = ragged.lists(
            ragged.counts_to_offsets(stops - starts),
            self.take(ragged.expand_ranges(starts, stops)[1]),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))

    def locate(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans (SPANS_SCHEMA) to batch-wide word index ranges, clipped to the end of each text."""
        text_idx = ragged.offsets_to_row_indices(
            ragged.counts_to_offsets(ragged.lengths(spans))
        )
        flat_spans = spans.flatten()
        text_starts = self.offsets[text_idx]
        word_counts = self.counts[text_idx]
        return text_starts + np.minimum(
            flat_spans.field("start"), word_counts
        ), text_starts + np.minimum(flat_spans.field("stop"), word_counts)

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall within at least one range."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )[:-1]
            > 0
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by `mask`, in SPANS_SCHEMA format."""
        starts, stops = _find_runs(mask, self.offsets)
        text_idx = self.text_of(starts)
        text_starts = self.offsets[text_idx]
        return ragged.to_struct_lists(
            text_idx,
            len(self.counts),
            start=starts - text_starts,
            stop=stops - text_starts,
        )

    def without(self, mask: np.ndarray) -> pa.LargeBinaryArray:
        """Return the texts without the words selected by `mask` or their trailing separators, keeping all other bytes."""
        starts, stops = _find_runs(mask, self.offsets)
        text_idx = self.text_of(starts)
        byte_starts = self._starts[starts]
        byte_stops = np.minimum(
            np.append(self._starts, len(self._data))[stops], self._bounds[text_idx + 1]
        )
        removed_bytes = ragged.counts_to_offsets(byte_stops - byte_starts)[
            np.searchsorted(byte_starts, self._bounds)
        ]
        return ragged.from_byte_buffers(
            np.delete(self._data, ragged.expand_ranges(byte_starts, byte_stops)[1]),
            self._bounds - removed_bytes,
        )
