import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import random_text
from tests.support import collect_sorted_rows
from tillwise.llm import block_max, ragged
from tillwise.llm.block_max import BlockMaxIndex, SparseRows
from tillwise.llm.toxicity import fit_toxicity_model, score_toxicity

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"
# Synthetic insults used only in these tests.
INSULTS = ["zorkwit", "snurl", "vréx", "quux"]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        ragged.counts_to_offsets(np.count_nonzero(matrix, axis=1)),
        terms,
        matrix[rows, terms],
    )


def random_unit_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 3, (count, 30)) * (rng.random((count, 30)) < 0.05)
    matrix[np.arange(count), rng.integers(29, size=count)] += 1
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def text_of(doc_id: int) -> str:
    insults = random.Random(doc_id).choices(INSULTS, k=3) if doc_id % 5 == 0 else []
    return " ".join([random_text(60, doc_id, "abcd"), *insults])


@pytest.fixture(scope="module")
def docs():
    duplicate_text = f"{random_text(60, 0, 'mnop')} snurl"
    rows = [(doc_id, text_of(doc_id)) for doc_id in range(400)] + [
        (doc_id, duplicate_text) for doc_id in range(1000, 1200)
    ]
    return [*rows, (1, text_of(1)), (None, "snurl"), (2000, None)]


def get_term_weights(model) -> dict[str, float]:
    return dict(
        zip(
            model.index.counter.vocabulary.cast("string").to_pylist(),
            model.index.label_weights(),
        )
    )


@pytest.fixture(scope="module")
def model(table, docs):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (doc_id, 1) for doc_id in range(1000, 1200)
    ]
    labels += [(5, 0), (301, None), (None, 1), (2000, 0), (9999, 1)]
    return fit_toxicity_model(table(docs, DOCS), table(labels, LABELS))


def test_block_max_search_is_exact_and_skips_most_blocks(monkeypatch):
    items = random_unit_vectors(2000, 0)
    queries = np.vstack([random_unit_vectors(200, 1), np.zeros(30)])
    index = BlockMaxIndex(to_sparse_rows(items), 30, block_rows=8)
    batch_sizes = []
    original_rough_scores = block_max._Block.rough_scores

    def spy_rough_scores(block, query_batch: np.ndarray) -> np.ndarray:
        batch_sizes.append(len(query_batch))
        return original_rough_scores(block, query_batch)

    monkeypatch.setattr(block_max._Block, "rough_scores", spy_rough_scores)
    query_ids, item_ids, scores = index.search(to_sparse_rows(queries), 7)

    cosines = queries @ items.T
    assert (
        item_ids.reshape(200, 7).tolist()
        == np.argsort(-cosines[:200].round(11), kind="stable")[:, :7].tolist()
    )
    assert scores == pytest.approx(cosines[query_ids, item_ids])
    assert sum(batch_sizes) < 0.4 * 200 * 250


@pytest.mark.parametrize("block_rows", [3, 64, 2048])
def test_block_max_search_is_exact_with_skewed_terms_and_empty_rows(block_rows):
    rng = np.random.default_rng(2)
    matrix = rng.random((340, 400)) * (rng.random((340, 400)) < 3 / np.arange(1, 401))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[:10] = 0
    items, queries = matrix[:300], matrix[300:]
    _, item_ids, _ = BlockMaxIndex(to_sparse_rows(items), 400, block_rows).search(
        to_sparse_rows(queries), 5
    )
    assert (
        item_ids.reshape(40, 5).tolist()
        == np.argsort(-queries @ items.T)[:, :5].tolist()
    )


def test_ranking_is_exact_for_score_differences_below_float32_precision():
    angles = 0.5 + 1e-9 * np.random.default_rng(3).permutation(200)
    items = np.column_stack([np.cos(angles), np.sin(angles)])
    queries = np.array([[0.6, 0.8]])
    _, item_ids, _ = BlockMaxIndex(to_sparse_rows(items), 2, block_rows=16).search(
        to_sparse_rows(queries), 5
    )
    assert item_ids.tolist() == np.argsort(-angles)[:5].tolist()


@pytest.mark.parametrize("weigh_by_labels", [True, False])
def test_neighbours_and_scores_match_reference_knn(table, weigh_by_labels):
    term_counts = [Counter(text_of(doc_id).split()) for doc_id in range(160)]
    is_toxic = [doc_id % 5 == 0 for doc_id in range(120)]

    def label_weight(term: str) -> float:
        contingency = Counter(
            (term in term_counts[doc_id], label)
            for doc_id, label in enumerate(is_toxic)
        )
        prior = sum(is_toxic) / len(is_toxic)
        marginals = {
            has_term: contingency[has_term, True] + contingency[has_term, False]
            for has_term in (True, False)
        }
        info_gain = sum(
            n * math.log(n / marginals[has_term] / (prior if label else 1 - prior))
            for (has_term, label), n in contingency.items()
        )
        return 1 + weigh_by_labels * info_gain * max(
            contingency[True, True] / marginals[True] - prior, 0
        ) / (1 - prior)

    doc_freq = Counter(term for tf in term_counts for term in tf)
    vocabulary = set().union(*term_counts[:120])
    weighted_idf = {
        term: label_weight(term) * (1 + math.log(161 / (1 + doc_freq[term])))
        for term in vocabulary
    }
    vectors = np.array(
        [
            [
                (1 + math.log(tf[t])) * weighted_idf[t] if t in tf else 0
                for t in weighted_idf
            ]
            for tf in term_counts
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    docs_df = table([(doc_id, text_of(doc_id)) for doc_id in range(160)], DOCS)
    labels_df = table(enumerate(map(int, is_toxic)), LABELS)
    model = fit_toxicity_model(docs_df, labels_df, weigh_by_labels=weigh_by_labels)
    scored_rows, (slope, intercept) = (
        score_toxicity(docs_df, model).orderBy("doc_id").collect(),
        model.calibration,
    )
    for row, cosines in zip(scored_rows, vectors @ vectors[:120].T, strict=True):
        nearest = np.argsort(-cosines.round(11), kind="stable")[:15]
        vote = (
            np.square(cosines[nearest])
            @ np.array(is_toxic)[nearest]
            / (1 + np.square(cosines[nearest]).sum())
        )
        assert [hit.id for hit in row.evidence] == nearest.tolist()
        assert row.score == pytest.approx(1 / (1 + math.exp(-slope * vote - intercept)))


def test_examples_respect_byte_limit_without_truncation(table):
    docs_df = table(
        [(doc_id, random_text(30_000, doc_id)) for doc_id in range(6)], DOCS
    )
    model = fit_toxicity_model(
        docs_df,
        table([(doc_id, doc_id % 2) for doc_id in range(6)], LABELS),
        max_example_bytes=700_000,
    )
    example_ids = model.index.ids.to_pylist()
    nearest = {
        row.doc_id: row.evidence[0]
        for row in score_toxicity(docs_df, model).drop("text").collect()
    }
    assert len(example_ids) == 3 and len(nearest) == 6
    assert all(
        (nearest[doc_id].id, nearest[doc_id].cosine) == (doc_id, pytest.approx(1))
        for doc_id in example_ids
    )


def test_only_discriminative_terms_get_high_weights_despite_duplicates(model):
    weights = get_term_weights(model)
    assert sorted(term for term, weight in weights.items() if weight > 10) == sorted(
        INSULTS
    )
    assert min(weights.values()) >= 1


def test_detects_rare_insults_and_duplicates_of_toxic_examples(table):
    # Synthetic data: an insult used in three examples, and a toxic text sharing no words with any other example.
    rare_insult_docs = [
        (500 + i, f"{random_text(20, 500 + i, 'abcd')} glorpz") for i in range(3)
    ]
    unique_doc = (600, random_text(20, 600, "uvwxyz"))
    docs = [
        *((doc_id, text_of(doc_id)) for doc_id in range(300)),
        *rare_insult_docs,
        unique_doc,
    ]
    model = fit_toxicity_model(
        table(docs, DOCS),
        table([(d, int(d % 5 == 0 or d >= 500)) for d, _ in docs], LABELS),
    )
    queries_df = table([(0, unique_doc[1]), (1, "you glorpz"), (2, text_of(301))], DOCS)
    duplicate, insult, clean = (
        score_toxicity(queries_df, model).orderBy("doc_id").collect()
    )
    assert [(hit.id, hit.cosine) for hit in duplicate.evidence] == [
        (600, pytest.approx(1))
    ]
    assert sorted(hit.id for hit in insult.evidence) == [500, 501, 502]
    assert min(duplicate.score, insult.score) > 0.5 and clean.score < 0.1


def test_classifies_held_out_documents(table, model):
    scored_rows = score_toxicity(
        table([(doc_id, text_of(doc_id)) for doc_id in range(300, 400)], DOCS), model
    ).collect()
    assert all(
        row.score > 0.9 if row.doc_id % 5 == 0 else row.score < 0.1
        for row in scored_rows
    )


@pytest.mark.parametrize(
    "text", ["VRÉX, vréx! Snurl quux.", text_of(301)], ids=["toxic", "clean"]
)
def test_evidence_lists_nearest_examples_by_tf_idf_cosine(table, docs, model, text):
    def count_terms(doc_text: str | None) -> Counter:
        return Counter(re.findall(r"\w+", (doc_text or "").lower()))

    doc_freq = Counter(term for _, doc_text in docs for term in count_terms(doc_text))
    weights = get_term_weights(model)
    examples = {
        doc_id: doc_text
        for doc_id, doc_text in docs
        if doc_id is not None and not 300 <= doc_id < 400
    }
    assert set(weights) == {
        term for doc_text in examples.values() for term in count_terms(doc_text)
    }
    weighted_idf = {
        term: weight * (1 + math.log(604 / (1 + doc_freq[term])))
        for term, weight in weights.items()
    }

    def vectorize(doc_text: str | None) -> dict[str, float]:
        tf_idf = {
            term: (1 + math.log(count)) * weighted_idf[term]
            for term, count in count_terms(doc_text).items()
            if term in weighted_idf
        }
        return {
            term: value / math.hypot(*tf_idf.values()) for term, value in tf_idf.items()
        }

    query_vector = vectorize(text)
    cosines = {
        doc_id: sum(
            query_vector.get(term, 0) * x for term, x in vectorize(doc_text).items()
        )
        for doc_id, doc_text in examples.items()
    }
    nearest = sorted(
        (-round(cosine, 10), doc_id) for doc_id, cosine in cosines.items()
    )[:15]
    evidence = score_toxicity(table([(0, text)], DOCS), model).first().evidence
    assert [(hit.id, hit.toxic) for hit in evidence] == [
        (doc_id, doc_id % 5 == 0 or doc_id >= 1000) for _, doc_id in nearest
    ]
    assert [hit.cosine for hit in evidence] == pytest.approx(
        [-cosine for cosine, _ in nearest]
    )


def test_handles_empty_long_and_duplicate_texts_and_column_name_collisions(
    table, model
):
    texts = [None, "", "kind words", *[f"{random_text(100_000, 1)} zorkwit quux"] * 2]
    docs_df = table(
        [(text, "a", "b") for text in texts],
        "text string, score string, evidence string",
    )
    scores = [
        row.score for row in score_toxicity(docs_df, model).select("score").collect()
    ]
    assert scores[0] == scores[1] == scores[2] < 0.1 and scores[3] == scores[4] > 0.9


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_score_defaults_to_one_half_without_labels(table, rows):
    docs_df = table(rows, DOCS)
    assert collect_sorted_rows(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, table([], LABELS))), "score"
    ) == [(0.5,)] * len(rows)
