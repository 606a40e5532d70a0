import math

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.llm.samples import random_text
from tests.support import collect_sorted_rows
from tillwise.config import ConfigError
from tillwise.llm import ragged
from tillwise.llm.automaton import BLOCK_BYTES, SuffixAutomaton, TextBlocks
from tillwise.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language,
    normalise,
)

SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "abcdeé", "bb": "abcfgh", "cc": "абвгде"}


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    count, start = 0, 0
    for stop in range(1, len(text) + 1):
        if stop == 1 or text[start:stop] not in reference:
            count, start = count + 1, stop - 1
    return count


@pytest.fixture(scope="module")
def labelled(table):
    rows = [
        (random_text(50, seed, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    return table(
        [
            *rows,
            *rows[:1] * 200,
            (None, "aa"),
            ("abc", None),
            ("123", "digits"),
            ("zz", "tiny"),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_docs=30)


@settings(deadline=None, max_examples=150)
@given(
    strategies.text("abc", min_size=1),
    strategies.lists(strategies.text("abcd")),
    strategies.sampled_from([1, 3, 16, BLOCK_BYTES]),
)
def test_automaton_phrase_counts_match_brute_force_for_any_block_size(
    reference, texts, block_bytes
):
    texts = [
        text.encode() for text in (*texts, "abcab" * 450, "a" * 2100 + "".join(texts))
    ]
    counts = SuffixAutomaton(reference.encode()).phrase_counts(
        TextBlocks(*ragged.to_byte_buffers(pa.array(texts)), block_bytes)
    )
    assert counts.tolist() == [
        count_phrases_brute_force(text, reference.encode()) for text in texts
    ]


def test_prediction_and_score_are_derived_from_phrase_counts():
    references = {
        "aa": random_text(900, 0, "abcde").encode(),
        "bb": random_text(300, 1, "abcdf").encode(),
        "cc": b"fed cab ",
    }
    texts = [
        random_text(n_words, n_words, "abcdef") for n_words in (1, 2, 3, 5, 8, 13, 700)
    ]
    bits = {
        lang: math.log2(len(reference) + 256) for lang, reference in references.items()
    }
    predictions, scores, _ = LanguageModel(references).identify(pa.array(texts))
    for text, prediction, score in zip(texts, predictions.to_pylist(), scores):
        costs = {
            lang: count_phrases_brute_force(text.encode(), references[lang])
            * bits[lang]
            / bits["aa"]
            for lang in bits
        }
        assert prediction == min(costs, key=costs.get)
        assert score == pytest.approx(
            1 / sum(math.exp(costs[prediction] - cost) for cost in costs.values())
        )


def test_fit_keeps_full_references_for_100_languages_or_raises_over_size_limit(table):
    scripts = [
        "".join(map(chr, range(start, start + 24)))
        for start in (0x61, 0x3B1, 0x430, 0x4E00)
    ]
    docs = table(
        [(random_text(600, i, scripts[i % 4]), f"l{i}") for i in range(100)], SCHEMA
    )
    model = fit_language_model(
        docs, reference_bytes=2048, max_model_bytes=(256 << 20) // 16
    )
    assert [len(reference) for reference in model.references.values()] == [2048] * 100
    with pytest.raises(ConfigError, match="max_model_bytes"):
        fit_language_model(docs, reference_bytes=2048, max_model_bytes=model.nbytes - 1)


def test_normalise_keeps_only_letters_and_word_boundaries():
    texts = pa.array(["  Él, 12 “Straße”", "", "x", "…"])
    assert ragged.from_byte_buffers(*normalise(texts)).cast(
        pa.string()
    ).to_pylist() == ["él straße ", "", "x", ""]


def test_model_is_size_bounded_and_independent_of_partitioning(labelled, model):
    assert list(model.references) == ["aa", "bb", "cc", "tiny"]
    small_model = fit_language_model(
        labelled.repartition(7), sample_docs=30, reference_bytes=500
    )
    assert small_model.references == {
        lang: text[:500] for lang, text in model.references.items()
    }


@pytest.mark.parametrize("size", [32_768, 50_000])
def test_reference_reaches_full_size_from_short_texts(table, size):
    short_docs = table(
        [(f"{random_text(3, seed)} ... {seed}", "aa") for seed in range(4000)], SCHEMA
    )
    assert (
        len(
            fit_language_model(
                short_docs, sample_docs=5000, reference_bytes=size
            ).references["aa"]
        )
        == size
    )


def test_identifies_held_out_texts_without_truncation(table, model):
    rows = [
        (random_text(30, seed, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(100, 130)
    ]
    rows += [
        rows[0],
        (
            random_text(5_000, 1, ALPHABETS["aa"])
            + random_text(100_000, 2, ALPHABETS["bb"]),
            "bb",
        ),
    ]
    result = identify_language(
        table([(*row, "clash") for row in rows], f"{SCHEMA}, score string"), model
    ).collect()
    assert len(result) == 92 and all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in result
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_rejected(
    table, model
):
    known_text = random_text(30, 200, ALPHABETS["cc"])
    docs = table(
        [(None,), ("",), ("12 ?!  ",), ("漢字かな漢字かな",), (known_text,)],
        "text string",
    )
    assert [row[1:] for row in identify_language(docs, model).collect()[:3]] == [
        ("und", 0.0, 1.0)
    ] * 3
    assert collect_sorted_rows(filter_by_language(docs, model), "text") == [
        (known_text,)
    ]
    assert filter_by_language(docs, model, ["aa"]).isEmpty()


def test_ties_break_alphabetically_by_language():
    predictions, scores, _ = LanguageModel({"y": b"abc ", "x": b"abc "}).identify(
        pa.array(["abc"])
    )
    assert (predictions[0].as_py(), scores[0]) == ("x", 0.5)


@pytest.mark.parametrize("rows", [[], [("123", "digits"), ("words", None)]])
def test_predicts_undetermined_without_labelled_text(table, rows):
    docs = table(rows, SCHEMA)
    assert collect_sorted_rows(
        identify_language(docs, fit_language_model(docs)), "lang_pred"
    ) == [("und",)] * len(rows)
