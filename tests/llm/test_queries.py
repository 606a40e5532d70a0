"""Tests for the built-in corpus reports, on tables with nulls and a heavily duplicated vector, and for the pipeline."""

import hashlib
import zlib

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.samples import random_text
from tests.support import (
    assert_result_matches,
    connect_duckdb,
    all_rows_satisfy,
    collect_sorted_rows,
    value,
)
from tillwise.cli import get_public_functions
from tillwise.functions.hashing import uniform
from tillwise.llm import queries, queries_sql
from tillwise.session import run_concurrently
from tillwise.sources.storage import stage
from tillwise.sources.tables import load


@pytest.fixture(scope="module")
def results(spark, untidy_dir):
    reports = {
        name: report_fn
        for name, report_fn in get_public_functions(queries).items()
        if report_fn is not queries.with_round_trip
    }
    return dict(
        zip(
            reports,
            run_concurrently(
                spark,
                lambda report_fn: report_fn(spark, untidy_dir).toArrow(),
                reports.values(),
            ),
        )
    )


@pytest.fixture
def result_of(results, untidy_dir):
    with connect_duckdb(untidy_dir) as connection:
        yield lambda name: connection.register("result", results[name])


@pytest.mark.parametrize("name", ["benchmark_contamination", "repeated_passages"])
def test_reports_match_reference_sql(result_of, name):
    assert_result_matches(result_of(name), getattr(queries_sql, name.upper()))


def test_neighbour_recall_meets_confidence_level(result_of):
    exact_knn_sql = """
        SELECT q.vec_id AS query_id, e.vec_id, list_distance(q.embedding::DOUBLE[], e.embedding::DOUBLE[]) AS distance
        FROM embeddings q, embeddings e WHERE q.vec_id % 100 = 0 AND q.vec_id != e.vec_id AND distance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY distance, e.vec_id) <= 10"""
    recall_sql = f"SELECT count_if(abs(score - distance) < 1e-12) / count(*) FROM ({exact_knn_sql}) NATURAL LEFT JOIN result"
    assert value(result_of("embedding_neighbours"), recall_sql) >= 0.95


def test_shards_contain_every_document_exactly_once(result_of):
    db = result_of("document_shards")
    assert all_rows_satisfy(
        db,
        "size = coalesce(strlen(text), 0) + 1 AND law = 'rows'",
        "documents NATURAL FULL JOIN result",
    )
    assert value(
        db, "SELECT count(DISTINCT (shard, slot)), max(shard), max(slot) FROM result"
    ) == (1000, 7, 124)
    checksums = db.sql(
        "SELECT coalesce(text, ''), text_crc32 FROM documents NATURAL JOIN result"
    ).fetchall()
    assert all(zlib.crc32(text.encode()) == checksum for text, checksum in checksums)


def test_token_ids_decode_to_original_text(result_of):
    predicate = "decoded_sha256 = sha256(coalesce(text, '')) AND (n_tokens > 0) = (text IS NOT NULL)"
    assert all_rows_satisfy(
        result_of("bpe_round_trip"), predicate, "documents NATURAL FULL JOIN result"
    )


def test_token_counts_flag_documents_over_limit(result_of):
    predicate = "n_bytes = coalesce(strlen(text), 0) AND n_tokens <= n_bytes AND over_limit = (n_tokens > 1024)"
    assert all_rows_satisfy(
        result_of("document_token_counts"),
        predicate,
        "documents NATURAL FULL JOIN result",
    )


def test_similar_fingerprints_share_a_connected_component(result_of):
    db = result_of("simhash_groups")
    assert all_rows_satisfy(
        db, "regexp_full_match(fingerprint, '[0-9a-f]{16}') AND component_id <= doc_id"
    )
    hamming_predicate = "bit_count(xor(('0x' || a.fingerprint)::UBIGINT, ('0x' || b.fingerprint)::UBIGINT)) <= 2"
    assert all_rows_satisfy(
        db,
        "a.component_id = b.component_id",
        f"result a JOIN result b ON a.doc_id < b.doc_id AND {hamming_predicate}",
    )


def test_predicts_language_of_held_out_documents(result_of):
    db = result_of("document_languages")
    from_clause = "documents NATURAL FULL JOIN result"
    assert all_rows_satisfy(
        db,
        "(lang_pred = 'und') = (text IS NULL) AND score BETWEEN 0 AND 1",
        from_clause,
    )
    assert (
        value(
            db,
            f"SELECT avg((lang = lang_pred)::INT) FROM {from_clause} WHERE held_out AND text IS NOT NULL",
        )
        > 0.98
    )


def test_every_page_is_classified_and_model_agrees_with_rules_on_held_out_urls(
    spark, untidy_dir, result_of
):
    db = result_of("url_verdicts")
    assert all_rows_satisfy(
        db, "verdict IN ('allow', 'block')", "pages NATURAL FULL JOIN result"
    )
    held_out_df = load(spark, untidy_dir, "pages").filter(
        uniform("calibration", "url") < 0.2
    )
    db.register("unseen", held_out_df.select("page_id").toArrow())
    agreement_expr = "avg(((block_probability > 0.5) = (verdict = 'block'))::INT)"
    assert (
        value(
            db,
            f"SELECT {agreement_expr} FROM result NATURAL JOIN unseen WHERE rule IS NOT NULL",
        )
        > 0.9
    )
    assert value(db, f"SELECT {agreement_expr} FROM result") > 0.95


def test_held_out_toxic_documents_are_flagged(result_of):
    select_clause = (
        "SELECT avg(predicted) FILTER (toxic = 1), avg(predicted) FILTER (toxic = 0)"
    )
    db = result_of("document_toxicity")
    recall, false_positive_rate = value(
        db, f"{select_clause} FROM labels NATURAL JOIN result WHERE held_out"
    )
    assert recall >= 0.7 and false_positive_rate <= 0.02


def test_each_pipeline_stage_produces_expected_output(spark, table, tmp_path):
    base_text = random_text(2000, 1)
    passage = random_text(60, 2)
    benchmark_text = random_text(15, 3)
    unique_text = random_text(40, 4)
    texts = {
        1: f"{base_text} {passage}",
        2: f"{base_text} {passage} again",
        3: f"{passage}\n{unique_text}",
        4: f"{random_text(40, 5)} {benchmark_text.upper()}",
        5: "12345 ?!",
        6: None,
        7: passage,
        None: random_text(40, 6),
    }
    rows = [
        (doc_id, text, "xx", None, len(text or ""), "clash", "clash")
        for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, doc string"
    docs = table(rows + rows[:1], schema)
    table([(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert doc_ids_by_stage == [
        [0, 1, 1, 2, 3, 4, 7],
        [0, 1, 3, 4, 7],
        [0, 1, 3, 4],
        [0, 1, 3],
    ]
    assert tuple(docs.filter("doc_id = 3").first()) == (
        3,
        unique_text,
        "xx",
        None,
        len(unique_text),
        "clash",
        "clash",
    )
    encoded = (
        corpus_pipeline.encode_tokens(spark, docs, str(tmp_path))
        .filter("doc_id = 3")
        .first()
    )
    assert encoded.decoded_sha256 == hashlib.sha256(unique_text.encode()).hexdigest()
    assert len(encoded.ids) == 4 * encoded.n_tokens


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 4]),
        ("simhash_near_dedup", [0, 3, 4]),
        ("substring_dedup", [0, 1, 2, 3, 4, 4]),
        ("benchmark_decontamination", [0, 1, 2, 3, 4, 4]),
        ("bpe_encoding", [0, 1, 2, 3, 4, 4]),
    ],
)
def test_each_stage_handles_null_empty_long_and_duplicate_texts_in_isolation(
    spark, table, tmp_path, name, kept
):
    texts = [None, "", " \n", random_text(150_000, 1), random_text(12, 2)]
    rows = [(doc_id, texts[doc_id], "xx", 7, 7) for doc_id in (0, 1, 2, 3, 4, 4)]
    docs = table(
        rows, "doc_id long, text string, lang string, n_words int, fingerprint int"
    )
    table(
        [(0, random_text(15, 3)), (None, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    result = (
        dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    if name == "bpe_encoding":
        digests = [
            hashlib.sha256((texts[doc_id] or "").encode()).hexdigest()
            for doc_id in kept
        ]
        assert [row.decoded_sha256 for row in result] == digests
    else:
        assert list(map(tuple, result)) == [rows[doc_id] for doc_id in kept]


def test_language_filter_keeps_all_rows_without_lang_column(spark, table):
    docs = table([(1, "words"), (2, None)], "doc_id long, text string")
    assert collect_sorted_rows(
        corpus_pipeline.filter_languages(spark, docs, "")
    ) == collect_sorted_rows(docs)


def test_pipeline_handles_empty_tables(spark, table, tmp_path):
    table([], "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    table([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumed_pipeline_skips_completed_stages(spark, table, tmp_path):
    texts = [
        random_text(30, 1),
        random_text(30, 1),
        random_text(30, 2),
        random_text(30, 3),
    ]
    docs = table(
        [(doc_id, text, "xx") for doc_id, text in enumerate(texts)],
        "doc_id long, text string, lang string",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(AnalysisException, match="benchmark"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")

    table([(0, texts[2])], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work"), "doc_id"
    ) == [(0,), (3,)]
    assert [
        len(list(tmp_path.glob(f"work/{name}/*"))) for name, _ in corpus_pipeline.STAGES
    ] == [1] * 5
