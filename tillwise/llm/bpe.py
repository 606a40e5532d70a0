"""Byte-level BPE encoding and decoding, implemented as DuckDB queries within each partition.

Each task splits its texts into words and passes the uncached ones to an in-process DuckDB as token-position rows. A
recursive query joins them to the merge table and merges each word's leftmost lowest-ranked pair until no mergeable
pair remains. There is no shuffle, and only the vocabulary is broadcast.
"""

import base64
import math
from collections.abc import Mapping
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.config import require
from tillwise.llm import ragged
from tillwise.llm.characters import pre_tokenize
from tillwise.llm.splicing import encode_by_windows
from tillwise.llm.tasks import CompressedModel, with_arrow_columns, share, sanitize_text

_TEXT_CHUNK_BYTES = 2 << 20
_QUERY_ROWS = 1 << 17
_WORD_CACHE_SIZE = 400_000
_LONG_WORD_BYTES, _WINDOWED_BYTES = 128, 1024

# Each row stores the next token, so an iteration needs no sort: it drops the pair's left row, replaces the right row
# with the merged token, and updates `next` in the preceding row. A word is done when it has no mergeable pair.
MERGE_WORDS_SQL = """
WITH RECURSIVE parts(word, place, token, next, done) AS (
    SELECT word, place, token, next, false FROM initial
    UNION ALL
    SELECT word,
           if(place > spot, place - 1, place),
           if(place = spot + 1, merged, token),
           if(place = spot - 1, merged, next),
           spot IS NULL
    FROM parts LEFT JOIN (
        SELECT word, min(rank * 4294967296 + place) AS best,
               (best >> 32)::INTEGER AS merged, (best & 4294967295)::INTEGER AS spot
        FROM parts JOIN merges USING (token, next)
        WHERE NOT done
        GROUP BY word
    ) USING (word)
    WHERE NOT done AND place IS DISTINCT FROM spot
)
SELECT word, place, token FROM parts WHERE done
"""

# One merge per iteration is quadratic in word length. Later occurrences of the selected pair would be merged next
# anyway, unless the merged token is part of a lower-ranked pair, so long words merge them in the same iteration.
MERGE_LONG_WORDS_SQL = """
WITH RECURSIVE parts(word, place, token, done) AS (
    SELECT word, place, token, false FROM initial
    UNION ALL (
        WITH pairs AS (
            SELECT word, token, lead(token) OVER along AS next, (row_number() OVER along - 1)::INTEGER AS place
            FROM parts WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY parts.place)
        ), ranked AS (
            SELECT word, place, token, rank, min(rank * 4294967296 + place) OVER (PARTITION BY word) AS best,
                   coalesce(rank = best >> 32 AND (repeatable OR place = best & 4294967295), false) AS chosen
            FROM pairs LEFT JOIN merges USING (token, next)
        ), alternating AS (
            SELECT *, (place - max(if(chosen, -1, place)) OVER (PARTITION BY word ORDER BY place)) % 2 = 1 AS contracts
            FROM ranked
        )
        SELECT word, place, if(contracts, rank, token), best IS NULL
        FROM alternating
        QUALIFY NOT lag(contracts, 1, false) OVER (PARTITION BY word ORDER BY place)
    )
)
SELECT word, place, token FROM parts WHERE done
"""

CONCATENATE_TOKENS_SQL = """
SELECT row, count(*) AS n_tokens, unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM ids JOIN spellings USING (token)
GROUP BY row
"""


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Run BPE on a token's bytes and return the parts before the final merge. No other pair can form the token."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(left + right, math.inf), pos)
            for pos, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


class Vocabulary:
    """Byte-string tokens whose ranks are also their ids, and the merge table derived from them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        single_bytes = [bytes([byte]) for byte in range(256)]
        require(
            all(byte in ranks for byte in single_bytes),
            "a byte-level vocabulary needs all 256 single bytes",
        )
        self.byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        self.tokens = pa.array(list(ranks), pa.large_binary())
        self.ids = np.array(list(ranks.values()), np.int32)
        self.spellings = pa.table(
            {"token": self.ids, "digits": [token.hex() for token in ranks]}
        )

        splits = (
            (_find_last_merge(token, ranks), rank) for token, rank in ranks.items()
        )
        merges = [
            (ranks[parts[0]], ranks[parts[1]], rank)
            for parts, rank in splits
            if len(parts) == 2
        ]
        left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T
        repeatable = ~np.isin(
            rank, np.concatenate([left[left > rank], right[right > rank]])
        )
        self.merges = pa.table(
            {"token": left, "next": right, "rank": rank, "repeatable": repeatable}
        )

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a local .tiktoken file, which has a base64 token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


class Codec:
    """Encodes and decodes batches within a task, using one DuckDB connection and one word cache per Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # A word in the vocabulary encodes directly to its token, even if no sequence of merges produces it.
        self._known_words = vocabulary.tokens
        self._known_ids = ragged.lists(
            np.arange(len(vocabulary.ids) + 1), vocabulary.ids
        )

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # Workers outlive queries, so memory freed by a query must be returned to the OS.
        connection.sql(
            "SET allocator_flush_threshold = '1MB'; SET allocator_bulk_deallocation_flush_threshold = '1MB'"
        )
        connection.from_arrow(self._vocabulary.merges).create("merges")
        connection.from_arrow(self._vocabulary.spellings).create("spellings")
        return connection

    @cached_property
    def _token_sizes(self) -> dict[int, int]:
        return dict(
            zip(
                self._vocabulary.ids.tolist(),
                ragged.lengths(self._vocabulary.tokens).tolist(),
            )
        )

    def _contract(self, sql: str, words: pa.Array) -> pa.ListArray:
        """Run a merge query, starting from one row per byte, and return each word's token ids."""
        data, bounds = ragged.to_byte_buffers(words)
        word_ids = ragged.offsets_to_row_indices(bounds).astype(np.int32)
        tokens = self._vocabulary.byte_ids[data]
        positions = (np.arange(len(data)) - bounds[word_ids]).astype(np.int32)
        next_tokens = np.roll(tokens, -1)
        next_tokens[bounds[1:] - 1] = -1
        initial = pa.table(
            {"word": word_ids, "place": positions, "token": tokens, "next": next_tokens}
        )
        result = self._database.register("initial", initial).sql(sql).to_arrow_table()
        word_ids, positions, tokens = (column.to_numpy() for column in result.columns)
        offsets = ragged.counts_to_offsets(np.bincount(word_ids))
        ids = np.empty_like(tokens)
        ids[offsets[word_ids] + positions] = tokens
        return ragged.lists(offsets, ids)

    def _merged(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each word. The method is selected by word length and does not affect the result."""
        sizes = ragged.lengths(words)
        indices = [np.zeros(0, int)]
        encoded = [self._known_ids[:0]]
        encoders = (
            partial(self._contract, MERGE_WORDS_SQL),
            partial(self._contract, MERGE_LONG_WORDS_SQL),
            self._by_windows,
        )
        for bucket, encoder in enumerate(encoders):
            selected = np.flatnonzero(
                np.searchsorted([_LONG_WORD_BYTES, _WINDOWED_BYTES], sizes) == bucket
            )
            for chunk in ragged.iter_chunks(
                ragged.counts_to_offsets(sizes[selected]), _QUERY_ROWS
            ):
                indices.append(selected[chunk])
                encoded.append(encoder(words.take(selected[chunk])))
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(indices)))

    def _by_windows(self, words: pa.Array) -> pa.ListArray:
        """Encode very long words in short windows, since a non-repetitive word takes nearly one iteration per byte."""

        def encode_windows(windows: list[bytes]) -> list[list[int]]:
            ids_by_window = {}
            for sql, is_long in (
                (MERGE_WORDS_SQL, False),
                (MERGE_LONG_WORDS_SQL, True),
            ):
                selected = [
                    window
                    for window in windows
                    if (len(window) > _LONG_WORD_BYTES) == is_long
                ]
                for chunk in ragged.iter_chunks(
                    ragged.counts_to_offsets(np.array([*map(len, selected)], int)),
                    _QUERY_ROWS,
                ):
                    ids_by_window.update(
                        zip(
                            selected[chunk],
                            self._contract(sql, pa.array(selected[chunk])).to_pylist(),
                        )
                    )
            return [ids_by_window[window] for window in windows]

        return pa.array(
            encode_by_windows(words.to_pylist(), encode_windows, self._token_sizes),
            self._known_ids.type,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, using and updating the word cache."""
        cache_matches = pc.index_in(self._known_words, words)
        cached_indices = cache_matches.drop_null().to_numpy()
        new_indices = np.delete(np.arange(len(words)), cached_indices)
        new_words = words.take(new_indices)
        new_ids = self._merged(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(cache_matches.is_valid()), new_ids]
        )
        if len(self._known_words) < _WORD_CACHE_SIZE:
            is_short = pa.array(ragged.lengths(new_words) <= _LONG_WORD_BYTES)
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_short)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_short)]
            )
        return ids.take(
            np.argsort(np.concatenate([cached_indices, new_indices]), kind="stable")
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        words, word_offsets = pre_tokenize(texts)
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            ragged.counts_to_offsets(ragged.lengths(encoded))[word_offsets],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row's token ids to bytes. A row with an unknown id decodes to null."""
        runs = [
            offsets[rows.start : rows.stop + 1]
            for rows in ragged.iter_chunks(offsets, _QUERY_ROWS)
        ] or [offsets]
        return pa.concat_arrays(
            [self._concatenated(ids[run[0] : run[-1]], run - run[0]) for run in runs]
        )

    def _concatenated(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        counts = np.diff(offsets)
        rows = pa.table(
            {
                "row": ragged.offsets_to_row_indices(offsets),
                "place": np.arange(len(ids), dtype=np.int32),
                "token": ids,
            }
        )
        decoded = (
            self._database.register("ids", rows)
            .sql(CONCATENATE_TOKENS_SQL)
            .to_arrow_table()
        )
        decoded = decoded.take(pc.index_in(np.arange(len(counts)), decoded["row"]))
        is_complete = pc.equal(decoded["n_tokens"].fill_null(0), counts)
        return pc.if_else(
            is_complete, decoded["bytes"].fill_null(b""), None
        ).combine_chunks()


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text and add `ids`, matching tiktoken's `encode_ordinary`, and `n_tokens`.

    Texts are split by `characters.SPLIT_PATTERN`; there are no special tokens. `ids` is an array or, if `packed` is
    set, a binary value of little-endian 32-bit integers, the format that trainers read. `round_trip` also adds the
    output of `decode`, computed in the same Python worker.

    Null or empty texts produce no ids. Texts are never truncated; very long words are encoded in windows that are
    spliced without changing the result. Rows are encoded independently, including duplicates. Empty input produces
    empty output, and existing columns with the output names are replaced.
    """
    shared_codec = share(docs.sparkSession, CompressedModel(Codec(vocabulary)))

    def encode_batch(texts: pa.Array):
        with shared_codec.value as codec:
            ids, offsets = codec.encode(texts)
            decoded = [codec.decode(ids, offsets)] if round_trip else []
        rows = (
            ragged.from_byte_buffers(ids.astype("<u4").view(np.uint8), 4 * offsets)
            if packed
            else ragged.lists(offsets, ids)
        )
        return rows, np.diff(offsets), *decoded

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded binary' if round_trip else ''}"
    return with_arrow_columns(
        docs, encode_batch, schema, sanitize_text(text), chunk=_TEXT_CHUNK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Decode token ids to bytes and add them as `decoded`. Accepts both the array and packed formats of `encode`.

    A null or empty id list decodes to empty bytes; a null or out-of-vocabulary id makes the row's result null. Rows
    are decoded independently, empty input produces empty output, and an existing `decoded` column is replaced.
    """
    shared_codec = share(df.sparkSession, CompressedModel(Codec(vocabulary)))
    packed = df.select(ids).dtypes[0][1] == "binary"

    def decode_batch(column: pa.Array):
        with shared_codec.value as codec:
            if packed:
                data, offsets = ragged.to_byte_buffers(column)
                return [codec.decode(data.view("<i4"), offsets // 4)]
            flat_ids = column.flatten().fill_null(-1).to_numpy()
            return [
                codec.decode(flat_ids, ragged.counts_to_offsets(ragged.lengths(column)))
            ]

    return with_arrow_columns(
        df,
        decode_batch,
        "decoded binary",
        ids,
        chunk=_QUERY_ROWS * (4 if packed else 1),
    )
