"""Substring deduplication: remove passages that repeat earlier text, using seed-and-extend matching.

1. Documents are joined on their winnowed anchors, about one word in seven. Each later occurrence of an anchor is a
   seed and is paired only with the first occurrence, so a passage in n documents yields n - 1 pairs. Seeds within a
   single text are extended locally during the scan.
2. Nearby seeds on the same diagonal (same source text and offset) form a chain. Only the passages covered by chains
   are joined, and each seed is then extended in both directions. Matches that meet the length threshold are repeats.
3. A window may share its anchor with the first occurrence but match in full only a later one. These unmatched windows
   (the `loose` column) are the only ones step 2 can miss. Each is paired with the first identical unmatched window.

As a result, a word is part of a repeat if and only if it lies in a window that also starts earlier in the corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.config import require
from tillwise.llm import ragged
from tillwise.llm.tasks import with_arrow_columns
from tillwise.llm.winnowing import Winnower, cut_passages
from tillwise.llm.words import SPANS_SCHEMA, Words
from tillwise.operators.relational import unique_column_name
from tillwise.sources.storage import releasing_shuffles, stage

HOT_KEY_ROWS = 2_000
_MAX_HOT_KEYS = 500_000
_SAMPLES_PER_HOT_KEY = 16
_PASSAGE_SALT_BUCKETS = 256

# `variant` distinguishes different texts that share a document ID.
_DOCUMENT_KEYS = ["doc", "variant"]
_DIAGONAL_KEYS = [*_DOCUMENT_KEYS, "source", "source_variant", "shift"]
_ANCHORS_AND_LOCAL_REPEATS_SCHEMA = "anchors array<struct<key:long,at:int,leading:boolean>>, echoes array<struct<at:int,stop:int,shift:int>>"


def _text_hash(text: str) -> Column:
    return xxhash64(text)


def _match_to_first_occurrence(
    occurrences: DataFrame, is_first_candidate: Column
) -> DataFrame:
    """Return the rows whose key occurs earlier, each with the diagonal to that key's first occurrence.

    `occurrences` holds materialized (key, doc, variant, at) rows. To handle skew, the first occurrences of a bounded
    number of hot keys are aggregated and broadcast, and rows with those keys are salted by document and position. Hot
    keys are estimated from a sample, which affects the plan but never the result.
    """
    position = struct(*_DOCUMENT_KEYS, "at")
    hot_key_threshold = max(HOT_KEY_ROWS, occurrences.count() / _MAX_HOT_KEYS)
    sample_counts = (
        occurrences.select("key")
        .sample(min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold), seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") >= _SAMPLES_PER_HOT_KEY)
        .select("key")
        .limit(_MAX_HOT_KEYS)
    )
    candidates = occurrences.filter(is_first_candidate).join(
        broadcast(hot_keys), "key", "left_semi"
    )
    hot_first_occurrences = candidates.groupBy("key").agg(
        F.min(position).alias("first")
    )

    salt = when(col("first").isNotNull(), F.hash("doc", "at"))
    key_window = (
        Window.partitionBy("key", salt)
        .orderBy(*_DOCUMENT_KEYS, "at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_occurrence = {
        name: coalesce(f"first.{name}", first(name).over(key_window))
        for name in (*_DOCUMENT_KEYS, "at")
    }
    paired = occurrences.join(broadcast(hot_first_occurrences), "key", "left").select(
        *_DOCUMENT_KEYS,
        "at",
        first_occurrence["doc"].alias("source"),
        first_occurrence["variant"].alias("source_variant"),
        (col("at") - first_occurrence["at"]).alias("shift"),
    )
    return paired.filter("doc != source OR variant != source_variant OR shift != 0")


def _chain_seeds(seeds: DataFrame, winnower: Winnower) -> DataFrame:
    """Chain seeds on the same diagonal whose windows can touch, and return each chain's word range in both texts."""
    diagonal_window = Window.partitionBy(*_DIAGONAL_KEYS).orderBy("at")
    gap = col("at") - lag("at").over(diagonal_window)
    with_breaks = seeds.withColumn(
        "breaks", gap > winnower.window_words + winnower.flank
    )
    by_chain = with_breaks.withColumn(
        "chain", count_if("breaks").over(diagonal_window)
    ).groupBy(*_DIAGONAL_KEYS, "chain")
    start = F.min("at") - winnower.flank
    stop = F.max("at") + winnower.window_words
    chains = by_chain.agg(
        sort_array(collect_set("at")).alias("seeds"),
        greatest(start, lit(0)).alias("start"),
        stop.alias("stop"),
        greatest(start - col("shift"), lit(0)).alias("source_start"),
        (stop - col("shift")).alias("source_stop"),
    )
    return chains.drop("chain").withColumn(
        "salt", pmod(F.hash("doc", "start"), lit(_PASSAGE_SALT_BUCKETS))
    )


def _join_passages(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each chain to its document and source passages.

    Each text is read once, and a passage referenced by many chains is replicated once per salt value.
    """
    doc_join_keys = [*_DOCUMENT_KEYS, "start", "stop", "salt"]
    source_join_keys = [
        "source",
        "source_variant",
        "source_start",
        "source_stop",
        "salt",
    ]
    passage_keys = chains.select(doc_join_keys).union(chains.select(source_join_keys))
    ranges = passage_keys.groupBy(*_DOCUMENT_KEYS, "start", "stop").agg(
        collect_set("salt").alias("salts")
    )
    ranges_by_doc = ranges.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list(struct("start", "stop", "salts")).alias("range")
    )
    texts_with_ranges = texts.dropDuplicates(_DOCUMENT_KEYS).join(
        ranges_by_doc, _DOCUMENT_KEYS
    )
    extracted = with_arrow_columns(
        texts_with_ranges, cut_passages, "passage array<binary>", "text", "range"
    )
    exploded = extracted.select(*_DOCUMENT_KEYS, inline(arrays_zip("range", "passage")))
    passages = stage(
        exploded.select(
            *_DOCUMENT_KEYS,
            "range.start",
            "range.stop",
            explode("range.salts"),
            "passage",
        )
    )
    with_doc_passage = chains.join(
        passages.toDF(*doc_join_keys, "passage"), doc_join_keys
    )
    return with_doc_passage.join(
        passages.toDF(*source_join_keys, "source_passage"), source_join_keys
    )


def _find_repeat_spans(
    docs: DataFrame, winnower: Winnower, key: str, text: str
) -> DataFrame:
    """Return each repeat as its diagonal and its word range (start, stop) in the later document."""
    require(
        1 <= winnower.seed_words <= winnower.window_words,
        "seed_words must lie between 1 and min_words",
    )
    texts = docs.filter(col(key).isNotNull()).select(
        col(key).alias("doc"),
        _text_hash(text).alias("variant"),
        col(text).cast("binary").alias("text"),
    )
    with releasing_shuffles(docs.sparkSession):
        scanned = with_arrow_columns(
            texts.sortWithinPartitions(*_DOCUMENT_KEYS),
            winnower.anchors,
            _ANCHORS_AND_LOCAL_REPEATS_SCHEMA,
            "text",
        )
        scanned = stage(scanned.drop("text"))
        seeds = _match_to_first_occurrence(
            scanned.select(*_DOCUMENT_KEYS, inline("anchors")), col("leading")
        )
        chains = _join_passages(stage(_chain_seeds(seeds, winnower)), texts)
        source_offset = col("start") - col("shift") - col("source_start")
        seed_offsets = transform("seeds", lambda position: position - col("start"))
        output_schema = (
            f"matches {SPANS_SCHEMA}, loose array<struct<key:binary,at:int>>"
        )
        extended = with_arrow_columns(
            chains,
            winnower.extend,
            output_schema,
            "passage",
            "source_passage",
            source_offset,
            seed_offsets,
        )
        extended = stage(
            extended.select(
                *_DIAGONAL_KEYS, col("start").alias("base"), "matches", "loose"
            )
        )

    base = col("base")
    matches = extended.select(*_DIAGONAL_KEYS, base, inline("matches"))
    unmatched_windows = extended.select(
        *_DOCUMENT_KEYS, base, inline("loose")
    ).withColumn("at", base + col("at"))
    extended_repeats = matches.select(
        *_DIAGONAL_KEYS, base + col("start"), base + col("stop")
    )
    window_repeats = _match_to_first_occurrence(unmatched_windows, lit(True)).select(
        *_DIAGONAL_KEYS, "at", col("at") + winnower.window_words
    )
    local_repeats = scanned.select(*_DOCUMENT_KEYS, inline("echoes")).select(
        *_DOCUMENT_KEYS, *_DOCUMENT_KEYS, "shift", "at", "stop"
    )
    return (
        extended_repeats.union(window_repeats)
        .union(local_repeats)
        .toDF(*_DIAGONAL_KEYS, "start", "stop")
    )


def find_repeats(
    docs: DataFrame,
    min_words: int = 20,
    seed_words: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the repeats that `remove_repeats` would remove, as (key, start, stop, source_id, source_start).

    The document's words in the zero-based range [`start`, `stop`) match the source's words from `source_start`.
    Overlapping matches with the same source and offset are merged into one maximal repeat.
    """
    diagonal_window = Window.partitionBy(*_DIAGONAL_KEYS).orderBy("start")
    prev_max_stop = F.max("stop").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    repeats = _find_repeat_spans(
        docs, Winnower(min_words, seed_words), key, text
    ).withColumn("breaks", col("start") > prev_max_stop)
    by_chain = repeats.withColumn(
        "chain", count_if("breaks").over(diagonal_window)
    ).groupBy(*_DIAGONAL_KEYS, "chain")
    return by_chain.agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    ).select(
        col("doc").alias(key),
        "start",
        "stop",
        col("source").alias("source_id"),
        (col("start") - col("shift")).alias("source_start"),
    )


def _remove_spans(texts, spans):
    words = Words(texts)
    is_repeated = words.covered(*words.locate(spans))
    return (
        words.without(is_repeated),
        words.counts,
        ragged.row_sums(is_repeated, words.offsets),
        words.spans(is_repeated),
    )


def remove_repeats(
    docs: DataFrame,
    min_words: int = 20,
    seed_words: int = 8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every word that lies in a sequence of `min_words` words which also starts earlier in the input.

    "Earlier" means in a document with a smaller key, or at a lower position in the same text. Words are split on ASCII
    whitespace and compared without normalization; each removed word's trailing whitespace is removed too. All rows and
    columns are preserved. Adds `n_words`, `n_removed` and the maximal `removed_spans`, overwriting existing columns
    with those names. `seed_words` trades off anchor count against false-positive seeds and does not affect the result.

    A null text stays null and has zero words. Rows with a null key cannot be ordered, so they neither lose words nor
    cause removals in other rows. Rows with the same key and text are treated as one document and get the same result;
    different texts with the same key are ordered by hash. Long texts are searched in full, and empty input gives an
    empty result.
    """
    document_col, spans_col, cleaned_col = (
        unique_column_name(docs, name) for name in ("_document", "_spans", "_kept")
    )
    repeats = _find_repeat_spans(docs, Winnower(min_words, seed_words), key, text)
    by_document = repeats.groupBy(struct(*_DOCUMENT_KEYS).alias(document_col))
    # Materialize first: AQE can split a skewed key in a join with a stored table, but not in a join with an aggregate.
    with releasing_shuffles(docs.sparkSession):
        spans_to_remove = stage(
            by_document.agg(collect_set(struct("start", "stop")).alias(spans_col))
        )
    keyed = docs.withColumn(
        document_col, struct(col(key).alias("doc"), _text_hash(text).alias("variant"))
    )
    output_schema = f"{cleaned_col} binary, n_words long, n_removed long, removed_spans {SPANS_SCHEMA}"
    result = with_arrow_columns(
        keyed.join(spans_to_remove, document_col, "left"),
        _remove_spans,
        output_schema,
        col(text).cast("binary"),
        spans_col,
    )
    cleaned_text = when(col(text).isNotNull(), col(cleaned_col).cast("string"))
    return result.withColumn(text, cleaned_text).drop(
        document_col, spans_col, cleaned_col
    )
