"""BPE-encode very long words by splicing the encodings of short, overlapping windows.

A token sequence is the BPE encoding of its bytes if and only if every adjacent token pair is the encoding of that
pair's bytes (Berglund and van der Merwe, 2023). So if two windows have the same token at the same offset, splicing
them at that token also gives a valid encoding. Adjacent windows with no token in common, as can happen inside a long
repetition, are merged into a larger window and re-encoded.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

STRIDE_BYTES, OVERLAP_BYTES = 96, 32


def _windows(word: bytes, starts: Sequence[int]) -> list[bytes]:
    return [
        word[start : stop + OVERLAP_BYTES]
        for start, stop in pairwise([*starts, len(word)])
    ]


def _splice_windows(
    starts: Sequence[int],
    encodings: Sequence[list[int]],
    token_sizes: Mapping[int, int],
) -> tuple[list, list]:
    """Return the spliced token IDs and the indices of windows that do not align with the previous window.

    The token IDs are valid only if every window aligns.
    """
    positioned_windows = (
        list(zip(accumulate(map(token_sizes.__getitem__, ids), initial=start), ids))
        for start, ids in zip(starts, encodings)
    )
    ids, misaligned, tail = [], [], next(positioned_windows)
    for index, window in enumerate(positioned_windows, start=1):
        common = set(tail).intersection(window)
        if common:
            ids += [token for _, token in tail[: tail.index(min(common))]]
            tail = window[window.index(min(common)) :]
        else:
            misaligned.append(index)
            tail = window
    return ids + [token for _, token in tail], misaligned


def encode_by_windows(
    words: Sequence[bytes],
    encode_batch: Callable[[list[bytes]], list[list[int]]],
    token_sizes: Mapping[int, int],
) -> list[list[int]]:
    """Return the token IDs of each word.

    `encode_batch` encodes a batch of windows, and `token_sizes` maps each token ID to its length in bytes.
    """
    pending_starts = {
        word: range(0, max(len(word) - OVERLAP_BYTES, 1), STRIDE_BYTES)
        for word in words
    }
    window_cache, ids_by_word, merge_width = {}, {}, 1
    while pending_starts:
        windows_by_word = {
            word: _windows(word, starts) for word, starts in pending_starts.items()
        }
        uncached = list(
            {window for windows in windows_by_word.values() for window in windows}
            - window_cache.keys()
        )
        window_cache.update(zip(uncached, encode_batch(uncached)))
        for word, windows in windows_by_word.items():
            current_starts = pending_starts.pop(word)
            ids_by_word[word], misaligned = _splice_windows(
                current_starts,
                [window_cache[window] for window in windows],
                token_sizes,
            )
            if misaligned:
                merged_indices = {
                    index + offset
                    for index in misaligned
                    for offset in range(merge_width)
                }
                pending_starts[word] = [
                    start
                    for index, start in enumerate(current_starts)
                    if index not in merged_indices
                ]
        # A misalignment can propagate through an entire repetition, so merge twice as many windows on each retry.
        merge_width *= 2
    return [ids_by_word[word] for word in words]
