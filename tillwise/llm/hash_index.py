"""Fast word and n-gram hashing, and a hash table for lookups. Hashes can collide, so callers must verify matches."""

import numpy as np

from tillwise.llm.ragged import counts_to_offsets, expand_ranges

# Odd multipliers from the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _mix_bits(values: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    values = values * multiplier
    return values ^ (values >> 32)


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash all bytes of each slice. The first and last eight bytes cover most words and need no loop."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    sizes = stops - starts
    mask = _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    head = uint64_view[starts] & mask
    tail = uint64_view[np.maximum(starts, stops - 8)] & mask
    long_slices = np.flatnonzero(sizes > 16)
    slice_idx, block_idx = expand_ranges(
        np.ones_like(long_slices), (sizes[long_slices] - 1) // 8
    )
    middle_hashes = _mix_bits(
        uint64_view[starts[long_slices][slice_idx] + 8 * block_idx]
        + block_idx.astype(np.uint64) * _GOLDEN,
        _MIX_A,
    )
    np.add.at(tail, long_slices[slice_idx], _mix_bits(middle_hashes, _MIX_B))
    return _mix_bits(
        _mix_bits(head + sizes.astype(np.uint64) * _GOLDEN, _MIX_A) + tail, _MIX_B
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the hash of each sliding window of `window_size` hashes, indexed by start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + num_windows]
        combined *= _GOLDEN
    return combined


class HashIndex:
    """A read-only hash table in flat arrays, with entries sorted by hash and bucketed by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        bucket_bits = len(hashes).bit_length() + 1
        self._shift = 64 - bucket_bits
        self._entries = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._entries]
        self._directory = counts_to_offsets(
            np.bincount(self._bucket(hashes), minlength=2**bucket_bits)
        ).astype(np.int32)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (index into `hashes`, table entry) pairs with equal hashes, ordered by index."""
        buckets = self._bucket(hashes)
        query_idx, slots = expand_ranges(
            self._directory[buckets], self._directory[buckets + 1]
        )
        is_match = self._hashes[slots] == hashes[query_idx]
        return query_idx[is_match], self._entries[slots[is_match]]
