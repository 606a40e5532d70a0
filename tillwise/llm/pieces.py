"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from tillwise.config import require
from tillwise.llm import ragged
from tillwise.llm.byte_level import ByteLevelTokenizer
from tillwise.llm.characters import pre_tokenize
from tillwise.llm.tasks import with_arrow_columns, share, sanitize_text

ID_BYTES = 4
# Cache limits: entry count and bytes per pre-token. Longer pre-tokens are rare and are never cached, so the entry
# count bounds a worker's memory.
_KNOWN_WORDS, _KNOWN_BYTES = 1_000_000, 48
_CHUNK_BYTES = 4 << 20


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes batches of texts within a task. Each Python worker caches the first pre-tokens it sees (no eviction)."""

    def __init__(self, tokenizer_file: str | Path):
        self._tokenizer = ByteLevelTokenizer(tokenizer_file)
        self._known: dict[bytes, bytes] = {}

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for an array of distinct pre-tokens."""
        words = np.asarray(words)
        cached = pa.array(list(map(self._known.get, words)), pa.large_binary())
        cache_misses = words[np.asarray(cached.is_null())]
        ids, offsets = self._tokenizer.ids_of_pre_tokens(cache_misses)
        encoded = ragged.from_byte_buffers(ids.view(np.uint8), ID_BYTES * offsets)
        if len(self._known) < _KNOWN_WORDS:
            self._known.update(
                entry
                for entry in zip(cache_misses, np.asarray(encoded))
                if len(entry[0]) <= _KNOWN_BYTES
            )
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as token ids packed into little-endian 32-bit integers. Texts must not be null."""
        words, offsets = pre_tokenize(texts)
        data, byte_offsets = ragged.to_byte_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        encoded = ragged.from_byte_buffers(data, byte_offsets[offsets])
        if not self._tokenizer.added_tokens:
            return encoded
        # An added token maps to a single id and shifts the surrounding pre-token boundaries, so re-encode those texts.
        has_added_token = pc.match_substring_regex(texts, self._tokenizer.added_tokens)
        reencoded = [
            _pack_ids(self._tokenizer.text_ids(text))
            for text in texts.filter(has_added_token).to_pylist()
        ]
        return (
            pc.replace_with_mask(
                encoded, has_added_token, pa.array(reencoded, pa.large_binary())
            )
            if reencoded
            else encoded
        )


def _cut(encoded: pa.Array, end_id: int, capacity: int) -> pa.ListArray:
    suffix_and_separator = (
        pa.scalar(value, pa.large_binary()) for value in (_pack_ids([end_id]), b"")
    )
    data, byte_offsets = ragged.to_byte_buffers(
        pc.binary_join_element_wise(encoded, *suffix_and_separator)
    )
    token_counts = np.diff(byte_offsets) // ID_BYTES
    piece_counts = -(-token_counts // capacity)
    doc_idx, piece_idx = ragged.expand_ranges(np.zeros_like(piece_counts), piece_counts)
    start = np.maximum(
        token_counts[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity, 0
    )
    ids = ragged.from_byte_buffers(
        data, np.append(byte_offsets[doc_idx] + ID_BYTES * start, len(data))
    )
    length = ragged.lengths(ids) // ID_BYTES
    return ragged.to_struct_lists(
        doc_idx, len(encoded), piece=piece_idx, start=start, length=length, ids=ids
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per piece: the key, zero-based `piece`, `start`, `length` and `ids`.

    The full text is encoded as the `tokenizers` library would without adding special tokens, and `end_id` is appended.
    Only documents longer than `capacity` tokens are split: the first piece holds the remainder and the rest are full.
    `start` and `length` are measured in tokens, and `ids` is a binary value of little-endian 32-bit integers. No
    shuffle is required.

    A null or empty text yields only `end_id`, and there is no limit on text length. Rows are processed independently,
    including duplicates and rows with a null key. Empty input returns no rows, and other columns are ignored.
    """
    require(capacity >= 1, "a sequence must hold at least one token")
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_file))

    def tokenize_batch(texts: pa.Array):
        return [_cut(encoder.value.encode(texts), end_id, capacity)]

    texts_df = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    schema = "pieces array<struct<piece:int,start:long,length:long,ids:binary>>"
    return with_arrow_columns(
        texts_df, tokenize_batch, schema, "text", chunk=_CHUNK_BYTES
    ).select(col("id").alias(key), inline("pieces"))
