"""Detect and remove benchmark contamination in training documents.

The benchmark's normalised n-grams are broadcast as a hash set. Each task hashes every sliding window of its documents,
probes the set, and verifies each match against the n-gram's words, so the documents are never shuffled.
"""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    to_json,
    when,
    xxhash64,
)

from tillwise.config import require
from tillwise.llm import ragged
from tillwise.llm.characters import translate
from tillwise.llm.hash_index import HashIndex, rolling_hashes
from tillwise.llm.tasks import with_arrow_columns, share, sanitize_text
from tillwise.llm.words import SPANS_SCHEMA, Words
from tillwise.operators.relational import unique_column_name
from tillwise.sources.storage import stage

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# Memory overhead per n-gram, excluding its text and item IDs: hash, entry index, directory slots and offsets.
_ENTRY_BYTES = 40


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    return translate(data, _WORD_BYTE_TABLE).view(bool)


def benchmark_ngrams(
    benchmark: DataFrame,
    window_words: int,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return distinct normalised n-grams as (ngram, item_ids). An item with fewer words, if any, yields one n-gram."""
    lowered = F.translate(
        sanitize_text(text_col), string.ascii_uppercase, string.ascii_lowercase
    )
    words = explode(array(regexp_extract_all(lowered, lit(_WORD_PATTERN), 0)))
    items_df = benchmark.select(col(id_col).alias("item"), words.alias("words")).filter(
        size("words") > 0
    )
    last_start = greatest(size("words") - (window_words - 1), lit(1))
    windows_df = items_df.withColumn("start", explode(sequence(lit(1), last_start)))
    ngram = array_join(F.slice("words", "start", window_words), " ")
    return windows_df.groupBy(ngram.alias("ngram")).agg(
        collect_set("item").alias("item_ids")
    )


class _NgramSet:
    def __init__(self, ngrams: pa.Table):
        self._ngrams = ngrams["ngram"].combine_chunks().cast(pa.large_binary())
        self._item_ids = ngrams["item_ids"].combine_chunks()
        hashes = np.zeros(len(ngrams), np.uint64)
        self._lengths = set()
        for chunk in ragged.iter_chunks(
            ragged.counts_to_offsets(ragged.lengths(self._ngrams)), 1 << 20
        ):
            words = Words(self._ngrams[chunk])
            for length in np.unique(words.counts).tolist():
                mask = words.counts == length
                hashes[chunk][mask] = rolling_hashes(words.hashes(), length)[
                    words.offsets[:-1][mask]
                ]
                self._lengths.add(length)
        self._index = HashIndex(hashes)

    def _occurrences(self, words: Words) -> np.ndarray:
        """Return the verified matches as three rows: start word index, exclusive stop word index and n-gram index."""
        hashes = words.hashes()
        matches = [np.zeros((3, 0), np.int64)]
        for length in self._lengths:
            starts, entries = self._index.matches(rolling_hashes(hashes, length))
            in_one_text = starts + length <= words.offsets[words.text_of(starts) + 1]
            verified = in_one_text & ragged.equal(
                words.phrases(starts, starts + length), self._ngrams.take(entries)
            )
            matches.append(np.stack([starts, starts + length, entries])[:, verified])
        return np.hstack(matches)

    def scan(
        self, texts: pa.Array, previous_spans: pa.Array, previous_item_ids: pa.Array
    ):
        """Return each text's word count, hit count, hit spans and item IDs, merged with earlier partitions' results."""
        words = Words(pc.ascii_lower(texts), _word_byte_mask)
        starts, stops, entries = self._occurrences(words)
        hit_mask = words.covered(
            *np.hstack([[starts, stops], words.locate(previous_spans)])
        )

        text_idx, ngram_idx = np.unique([words.text_of(starts), entries], axis=1)
        item_lists = self._item_ids.take(ngram_idx)
        rows = [
            text_idx.repeat(ragged.lengths(item_lists)),
            np.arange(len(texts)).repeat(ragged.lengths(previous_item_ids)),
        ]
        items = pa.concat_arrays([item_lists.flatten(), previous_item_ids.flatten()])
        pairs = pa.table({"row": np.concatenate(rows), "item": items}).group_by(
            ["row", "item"], use_threads=False
        )
        distinct_pairs = pairs.aggregate([]).sort_by(
            [("row", "ascending"), ("item", "ascending")]
        )
        offsets = ragged.counts_to_offsets(
            np.bincount(distinct_pairs["row"], minlength=len(texts))
        )
        item_ids = ragged.lists(offsets, distinct_pairs["item"].combine_chunks())
        return (
            words.counts,
            ragged.row_sums(hit_mask, words.offsets),
            words.spans(hit_mask),
            item_ids,
        )


def _scan_for_ngrams(docs: DataFrame, ngrams: DataFrame, text_col: str) -> DataFrame:
    ngram_set = share(docs.sparkSession, _NgramSet(ngrams.toArrow()))
    schema = f"n_words long, n_hit long, hit_spans {SPANS_SCHEMA}, item_ids {dict(ngrams.dtypes)['item_ids']}"
    input_cols = sanitize_text(text_col), "hit_spans", "item_ids"
    return with_arrow_columns(
        docs, lambda *columns: ngram_set.value.scan(*columns), schema, *input_cols
    )


def find_contamination(
    docs: DataFrame,
    ngrams: DataFrame,
    text_col: str = "text",
    max_bytes: int = 128 << 20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` and `item_ids` by matching `benchmark_ngrams` against each full text.

    A-Z is lower-cased, and non-alphanumeric ASCII characters act only as word separators. Every word inside a match
    counts as a hit; `hit_spans` holds the maximal runs of hits, and `item_ids` the sorted IDs of the matching benchmark
    items. If the estimated size of the n-gram set exceeds `max_bytes`, it is hash-partitioned to fit, with one pass
    over the documents per partition.

    Null and empty texts have no words. Rows are evaluated independently, including duplicates. Duplicate benchmark
    items count once; an item with a null ID produces hits but is not listed. An empty benchmark produces no hits,
    empty input gives empty output, and existing columns with the output names are overwritten.
    """
    ngrams = stage(ngrams)
    entry_bytes = (
        octet_length("ngram")
        + 8 * size("item_ids")
        + F.length(to_json("item_ids"))
        + _ENTRY_BYTES
    )
    num_partitions = max(
        1, math.ceil((ngrams.select(F.sum(entry_bytes)).first()[0] or 0) / max_bytes)
    )
    null_cols = {
        "hit_spans": lit(None).cast(SPANS_SCHEMA),
        "item_ids": lit(None).cast(dict(ngrams.dtypes)["item_ids"]),
    }
    scanned_df = docs.withColumns(null_cols)
    for partition in range(num_partitions):
        partition_df = ngrams.filter(
            pmod(xxhash64("ngram"), lit(num_partitions)) == partition
        )
        scanned_df = _scan_for_ngrams(
            stage(scanned_df) if partition else scanned_df, partition_df, text_col
        )
    return scanned_df


def _remove_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
    words = Words(texts, _word_byte_mask)
    return [words.without(words.covered(*words.locate(spans)))]


def decontaminate(
    docs: DataFrame,
    ngrams: DataFrame,
    remove: str = "documents",
    text_col: str = "text",
) -> DataFrame:
    """Run `find_contamination`, then drop contaminated "documents" or remove the matched "spans" from their text.

    Each word is removed along with its trailing separators. Texts without hits, including nulls, are unchanged.
    """
    require(
        remove in ("documents", "spans"),
        f"can't remove {remove!r}; choose 'documents' or 'spans'",
    )
    scanned_df = find_contamination(docs, ngrams, text_col)
    if remove == "documents":
        return scanned_df.filter(col("n_hit") == 0)
    has_hits = col("n_hit") > 0
    clean_col = unique_column_name(scanned_df, "_clean")
    cleaned_df = with_arrow_columns(
        scanned_df,
        _remove_spans,
        f"{clean_col} string",
        when(has_hits, sanitize_text(text_col)),
        "hit_spans",
    )
    return cleaned_df.withColumn(
        text_col, when(has_hits, col(clean_col)).otherwise(col(text_col))
    ).drop(clean_col)
