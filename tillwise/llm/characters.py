"""Unicode character classification of UTF-8 bytes, and the byte-level BPE pre-tokenization built on it."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.ragged import from_byte_buffers, to_byte_buffers

OTHER, SPACE, NUMBER, LETTER = range(4)

# The byte-level BPE split pattern, and the contraction suffixes that it matches after an apostrophe.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Unicode's White_Space property.
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def _classify(characters: pa.Array) -> np.ndarray:
    masks = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        SPACE: pc.match_substring_regex(characters, _WHITE_SPACE),
    }
    return np.select(
        [np.asarray(mask) for mask in masks.values()], list(masks), OTHER
    ).astype(np.uint8)


_ASCII_CHAR_CLASSES = (
    _classify(pa.array([chr(code) for code in range(128)])).tobytes().ljust(256, b"\0")
)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map every byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte of valid UTF-8 as LETTER, NUMBER, SPACE or OTHER, based on the character it belongs to."""
    classes = translate(data, _ASCII_CHAR_CLASSES)
    positions = np.flatnonzero(data >= 0x80)
    non_ascii = data[positions]
    offsets = np.append(np.flatnonzero(non_ascii >= 0xC0), len(non_ascii))
    characters = (
        from_byte_buffers(non_ascii, offsets)
        .cast(pa.large_string())
        .dictionary_encode()
    )
    classes[positions] = np.repeat(
        _classify(characters.dictionary)[characters.indices], np.diff(offsets)
    )
    return classes


def pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts by SPLIT_PATTERN and return the dictionary-encoded pre-tokens and each text's offsets into them.

    Matches cover a text without gaps, and each boundary depends only on the neighbouring characters, so boundaries
    are computed with vectorised operations instead of a sequential scan.
    """
    data, text_offsets = to_byte_buffers(texts)
    classes = classify_bytes(data)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = classes[1:] != classes[:-1]
    is_start[text_offsets] = False

    # Split the last character off each non-trailing whitespace run; a plain space then prefixes the next pre-token.
    last_space = np.flatnonzero(is_start[1:] & (classes == SPACE))
    is_start[last_space + 1] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= (data[last_space] & 0xC0) == 0x80
    is_start[last_space] = True
    is_start[text_offsets] = True

    apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)] + 1
        for i, byte in enumerate(suffix):
            matches = matches[data[matches + i] == byte]
        is_start[matches] = False
        is_start[matches + len(suffix)] = True

    boundaries = np.flatnonzero(is_start)
    return from_byte_buffers(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )
