"""Pipeline from raw documents to token ids: language filtering, near and substring dedup, decontamination, encoding.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the table directory, and processes the full output of the
previous stage. All but the last preserve the input schema, including extra columns, even if their names collide with an
operator's output columns. Every stage returns an empty table for empty input and never truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tillwise.llm import decontamination, language, queries, simhash, substrings
from tillwise.sources.files import write_versioned_table, read_latest_version
from tillwise.sources.storage import (
    list_complete_versions,
    releasing_shuffles,
    new_temp_path,
)
from tillwise.sources.tables import load


def _nest_doc_columns(docs: DataFrame) -> DataFrame:
    """Keep `text` at the top level and nest the other columns in a `doc` struct so operators can't overwrite them."""
    return docs.select("text", struct("*").alias("doc")).withColumn(
        "doc", col("doc").withField("text", lit(""))
    )


def _unnest_doc_columns(nested_df: DataFrame) -> DataFrame:
    return nested_df.withColumn(
        "doc", col("doc").withField("text", col("text"))
    ).select("doc.*")


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no letters or are not confidently identified as one of the corpus's labelled languages.

    Null and empty texts are dropped, as are texts whose top language scores below 0.5; a two-way tie can pass. Rows with
    a null label are excluded from training but still classified. Duplicate rows are kept or dropped together. If the
    `lang` column is missing or has no labels, no model can be trained and all rows are kept.
    """
    if "lang" not in docs.columns:
        return docs
    model = language.fit_language_model(docs)
    return (
        _unnest_doc_columns(language.filter_by_language(_nest_doc_columns(docs), model))
        if model.references
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Null and empty texts form one group. Null ids sort last, ties on id are broken by a hash of the text, and duplicate
    rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, recompute `n_chars`, and drop documents that lose all words.

    Null and empty texts are kept unchanged. Rows with a null id are never modified and cause no removals in other rows.
    Duplicate rows count as one document, and different texts with the same id are ordered by their hashes.
    """
    deduped_df = substrings.remove_repeats(
        _nest_doc_columns(docs), queries.REPEAT_WORDS, key="doc.doc_id"
    )
    n_removed = col("n_removed")
    if "n_chars" in docs.columns:
        n_chars = when(n_removed > 0, length("text")).otherwise(col("doc.n_chars"))
        deduped_df = deduped_df.withColumn(
            "doc", col("doc").withField("n_chars", n_chars)
        )
    return _unnest_doc_columns(
        deduped_df.filter((n_removed == 0) | (n_removed < col("n_words")))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with an item in the `benchmark` table.

    Null and empty texts have no words and are kept; null or empty items match nothing. Matching uses only the text,
    so ids are ignored and duplicate rows are kept or dropped together.
    """
    ngrams = decontamination.benchmark_ngrams(
        load(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW_WORDS
    )
    return _unnest_doc_columns(
        decontamination.decontaminate(
            _nest_doc_columns(docs), ngrams, remove="documents"
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as little-endian 32-bit token ids, with SHA-256 digests of the ids and the decoded text.

    Null and empty texts produce no tokens. Every input row yields one output row, including duplicates and rows with a
    null `doc_id`. Other input columns are dropped.
    """
    return queries.with_round_trip(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result as Parquet under `work_dir`.

    `work_dir` defaults to a new temporary path in shared storage. Pass the `work_dir` of an interrupted run over the
    same tables to resume from the first stage whose output was not completely written.
    """
    work_dir = work_dir or new_temp_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    resuming = True
    with releasing_shuffles(spark):
        for name, stage_fn in STAGES:
            stage_dir = f"{work_dir}/{name}"
            resuming = resuming and bool(list_complete_versions(spark, stage_dir))
            docs = (
                read_latest_version(spark, stage_dir)
                if resuming
                else write_versioned_table(stage_fn(spark, docs, sf_dir), stage_dir)
            )
    return docs
