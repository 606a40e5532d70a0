"""Predefined corpus reports. Each applies one operator to a full table in a data directory and summarizes the output.

Tokenizer files are read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from tillwise.config import require
from tillwise.llm import (
    bpe,
    clustering,
    decontamination,
    language,
    merkle,
    packing,
    sharding,
    simhash,
    substrings,
    token_counts,
    toxicity,
    urls,
)
from tillwise.llm.neighbours import nearest_neighbours
from tillwise.llm.pieces import tokenize_into_pieces
from tillwise.sources.tables import load

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BENCHMARK_WINDOW_WORDS = 10
REPEAT_WORDS = 20
CONTEXT_TOKENS = 1024
TOXIC_FROM = 0.7
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(
        bool(directory),
        "pass tokenizer_dir, or set TOKENIZER_DIR to the folder of the tokenizer files",
    )
    return Path(directory) / name


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding, excluding itself, with Euclidean distance as `score`."""
    embeddings = load(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest that shuffles the documents into eight shards with equal row counts.

    `size` is the text's byte length plus one separator, and null text is treated as empty. Shards are balanced by row
    count, so rows have no stable assignment when a shard is added and `grown_shard` is always null.
    """
    manifest = load(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, shards=8, order=manifest.columns).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def with_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode with the multilingual vocabulary and add packed `ids`, `n_tokens`, and id and decoded-text digests."""
    vocabulary = bpe.Vocabulary.read(
        _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    decoded = bpe.encode(docs, vocabulary, packed=True, round_trip=True)
    digests = {"ids_sha256": sha2("ids", 256), "decoded_sha256": sha2("decoded", 256)}
    return decoded.withColumns(digests).drop("decoded")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    encoded = with_round_trip(load(spark, data_dir, "documents"), tokenizer_dir)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = load(spark, data_dir, "documents")
    tokenizer_path = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    counter = token_counts.TokenCounter(
        tokenizer_path, token_counts.frequent_pre_tokens(docs)
    )
    return token_counts.count_tokens(docs, counter).select(
        "doc_id",
        octet_length(_text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, with a digest of the matching item ids."""
    ngrams = decontamination.benchmark_ngrams(
        load(spark, data_dir, "benchmark"), BENCHMARK_WINDOW_WORDS
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(
        load(spark, data_dir, "documents"), ngrams
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier text, with a digest of the space-joined remainder."""
    deduplicated = substrings.remove_repeats(
        load(spark, data_dir, "documents"), REPEAT_WORDS
    )
    normalized_text = trim(
        regexp_replace(_text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL_RULES, falling back to a model trained on the pages that match a rule."""
    classified = urls.judge_urls(load(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of the `held_out` third are excluded from training."""
    docs = load(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    model = toxicity.fit_toxicity_model(
        docs, load(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree manifest grouped by language and audit it against simulated tampering.

    For the audit, `n_chars` is incremented in one seventh of the documents. The root is recomputed from each
    document's leaf and recorded proof, and `verified` indicates whether it matches the manifest root.
    """
    tampered_fields = [
        col(name).cast("decimal(20)") + 1 if name == "n_chars" else name
        for name in MANIFEST_FIELDS
    ]
    docs = load(spark, data_dir, "documents").withColumn(
        "altered", when(_in_fold(0, 7), merkle.leaf_digest(tampered_fields))
    )
    audited = merkle.build_manifest(
        docs, MANIFEST_FIELDS, by=["lang"], order=["doc_id"], keep=["altered"]
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle.combine_digests(merkle.flatten_proof("proof")).alias("proof_sha256"),
        merkle.folded_root(coalesce("altered", "leaf"), "proof").alias("folded_root"),
    )
    return audited.withColumn("verified", col("folded_root") == col("root"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 8 clusters fitted over 10 iterations, with inertias and a centroid digest."""
    embeddings = load(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = clustering.fit_centroids(
        embeddings, clusters=8, dimension=64, rounds=10, seed=3
    )
    return (
        clustering.assign_clusters(embeddings, model)
        .join(broadcast(model.summary(spark)), "cluster")
        .select(
            "vec_id",
            "cluster",
            "distance",
            *[
                col(name).try_cast("long").alias(name)
                for name in ("cluster_inertia", "inertia")
            ],
            sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
                "centroid_sha256"
            ),
        )
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences, returning each piece's position and id checksum."""
    tokenizer_path = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        load(spark, data_dir, "documents"),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(
        checksummed, SEQUENCE_TOKENS, order=["doc_id", "piece", "ids_crc32"]
    )
