"""Exact token counts without a shuffle of pre-tokens.

A text's count is the sum over its pre-tokens. The frequent ones are found in a broadcast table, and the others in a
cache that each Python worker fills by encoding them. The table only saves time: any table gives the same counts.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm import ragged
from tillwise.llm.byte_level import ByteLevelTokenizer
from tillwise.llm.characters import pre_tokenize
from tillwise.llm.hash_index import HashIndex, hash_slices
from tillwise.llm.tasks import with_arrow_columns, share, sanitize_text

# Longer pre-tokens are rare; they are encoded each time, so that entry counts bound the table's and caches' bytes.
_STORED_BYTES = 48
_SAMPLE_TASKS = 8
_CHUNK_BYTES = 4 << 20


def _hashes(pieces: pa.Array) -> np.ndarray:
    data, offsets = ragged.to_byte_buffers(pieces)
    return hash_slices(data, offsets[:-1], offsets[1:])


class TokenCounter:
    """The two tiers of pre-token lengths for a byte-level tokenizer file of the `tokenizers` library."""

    def __init__(
        self,
        tokenizer_file: str | Path,
        frequent: pa.Array,
        cache_entries: int = 500_000,
    ):
        self._tokenizer = ByteLevelTokenizer(tokenizer_file)
        self._frequent = frequent.cast(pa.large_binary())
        self._index = HashIndex(_hashes(self._frequent))
        self._lengths = np.array(
            [self._encoded_length(piece) for piece in self._frequent.to_pylist()],
            np.int32,
        )
        self._cache_entries = cache_entries
        self.cache: dict[bytes, int] = {}

    def _encoded_length(self, piece: bytes) -> int:
        return len(self._tokenizer.pre_token_ids(piece))

    def _remember(self, piece: bytes) -> int:
        length = self._encoded_length(piece)
        if len(self.cache) >= self._cache_entries:
            self.cache.clear()
        if len(piece) <= _STORED_BYTES:
            self.cache[piece] = length
        return length

    def _lengths_of(self, pieces: pa.Array) -> np.ndarray:
        places, entries = self._index.matches(_hashes(pieces))
        verified = ragged.equal(pieces.take(places), self._frequent.take(entries))
        lengths = np.full(len(pieces), -1, np.int32)
        lengths[places[verified]] = self._lengths[entries[verified]]
        missed = np.flatnonzero(lengths < 0)
        lengths[missed] = [
            self.cache.get(piece) or self._remember(piece)
            for piece in np.asarray(pieces.take(missed))
        ]
        return lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        """Inside a task: the number of tokens of each text, none of which is null."""
        segments = texts
        per_text = np.ones(len(texts), np.int64)
        if self._tokenizer.added_tokens:
            split = pc.split_pattern_regex(texts, self._tokenizer.added_tokens)
            segments = split.flatten()
            per_text = ragged.lengths(split)
        pieces, offsets = pre_tokenize(segments)
        lengths = self._lengths_of(pieces.dictionary)[pieces.indices]
        return (
            ragged.row_sums(lengths, offsets[ragged.counts_to_offsets(per_text)])
            + per_text
            - 1
        )


def _merge_top_counts(tallies: pa.Table, entries: int) -> pa.Table:
    totals = (
        tallies.group_by("piece", use_threads=False)
        .aggregate([("n", "sum")])
        .rename_columns({"n_sum": "n"})
    )
    return totals.sort_by([("n", "descending")]).slice(0, entries)


def frequent_pre_tokens(
    docs: DataFrame,
    text: str = "text",
    entries: int = 100_000,
    sample_docs: int = 10_000,
) -> pa.Array:
    """Up to `entries` of the commonest pre-tokens, estimated from a random sample of about `sample_docs` texts.

    A fixed number of tasks tally the sample and each return at most `entries` rows.
    """
    schema = pa.schema({"piece": pa.binary(), "n": pa.int64()})

    def tally(batches):
        totals = schema.empty_table()
        for batch in batches:
            for rows in ragged.iter_chunks(
                ragged.counts_to_offsets(ragged.lengths(batch["text"])), _CHUNK_BYTES
            ):
                pieces, _ = pre_tokenize(batch["text"][rows])
                counts = pa.table(
                    [pieces.dictionary, np.bincount(pieces.indices)], schema=schema
                )
                short = counts.filter(
                    ragged.lengths(pieces.dictionary) <= _STORED_BYTES
                )
                totals = _merge_top_counts(pa.concat_tables([totals, short]), entries)
        yield from totals.to_batches()

    texts = docs.select(text).sample(
        min(1.0, sample_docs / max(docs.count(), 1)), seed=0
    )
    sample = texts.repartition(_SAMPLE_TASKS).select(sanitize_text(text).alias("text"))
    return _merge_top_counts(
        sample.mapInArrow(tally, "piece binary, n long").toArrow(), entries
    )["piece"].combine_chunks()


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`: the length of the whole text's encoding, without tokens for its begin or end.

    A special token's string inside a text is one token. A null or empty text has 0, and nothing is truncated. Each
    row is counted by itself, repeated ones too; an empty table stays empty, and a column named n_tokens is replaced.
    """
    shared = share(docs.sparkSession, counter)
    return with_arrow_columns(
        docs,
        lambda texts: [shared.value.count(texts)],
        "n_tokens long",
        sanitize_text(text),
        chunk=_CHUNK_BYTES,
    )
