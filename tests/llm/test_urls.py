import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, exp, rand

from tests.llm.samples import random_words
from tests.support import collect_sorted_rows
from tillwise.llm.calibration import fit_calibration
from tillwise.llm.queries import URL_RULES
from tillwise.llm.urls import apply_rules, fit_url_model, judge_urls

# All URLs in this module are synthetic.
LABELLED_URLS = [
    *[
        (f"https://{name}.example/docs/{name}", "allow")
        for name in random_words(300, 0, "aeioulmn")
    ],
    *[
        (f"http://{name}.example/win?prize={name}", "block")
        for name in random_words(200, 1, "xzq0189")
    ],
]


def reference_witten_bell(url: str, training_urls: list[str], order: int) -> float:
    """Compute a URL's log-likelihood from string-keyed n-gram counts with Witten-Bell smoothing."""
    counts_by_context = defaultdict(Counter)
    for text in (
        "\xff" * order + training_url + "\xff" for training_url in training_urls
    ):
        for i in range(order, len(text)):
            for context_len in range(order + 1):
                counts_by_context[text[i - context_len : i]][text[i]] += 1
    text, log_likelihood = "\xff" * order + url + "\xff", 0.0
    for i in range(order, len(text)):
        prob = 1 / 256
        for counts in filter(
            None,
            (
                counts_by_context[text[i - context_len : i]]
                for context_len in range(order + 1)
            ),
        ):
            prob = (counts[text[i]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(prob)
    return log_likelihood


def test_longest_matching_rule_takes_precedence(table):
    expected = {
        "http://A.Example.NET/en/X?q=1": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://org/fr/#x/y": ("org", "/fr/", "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://É.planet/a\nb://c.net/": ("É.planet", "/a\nb://c.net/", None, None),
        "example.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(
        table([(url,) for url in expected], "url string"), URL_RULES
    )
    assert {row.url: row[1:] for row in result_df.collect()} == expected


def test_log_ratio_matches_reference_smoothed_markov_models(table):
    model = fit_url_model(
        table(LABELLED_URLS, "url string, verdict string"), order=3, held_out_share=0.0
    )
    allowed, blocked = (
        [url for url, verdict in LABELLED_URLS if verdict == label]
        for label in ("allow", "block")
    )
    urls = ["https://lemon.example/win", "", "~~unseen~~"]
    expected = [
        (
            reference_witten_bell(url, blocked, 3)
            - reference_witten_bell(url, allowed, 3)
        )
        / (len(url) + 1)
        for url in urls
    ]
    assert model.markov.log_ratio(pa.array(urls)) == pytest.approx(expected)


@pytest.mark.parametrize("max_grams", [0, 300])
def test_log_ratio_matches_full_models_regardless_of_broadcast_ngram_limit(
    table, max_grams
):
    model = fit_url_model(
        table(LABELLED_URLS, "url string, verdict string"),
        max_grams=max_grams,
        held_out_share=0.0,
    )
    allowed, blocked = (
        [url for url, verdict in LABELLED_URLS if verdict == label]
        for label in ("allow", "block")
    )
    urls = [
        allowed[0],
        allowed[0],
        blocked[0] * 3,
        "https://lemon.example/win",
        "",
        None,
        "~~unseen~~",
    ]
    scored_rows = judge_urls(
        table([(url,) for url in urls], "url string"), [], model
    ).collect()
    assert Counter(row.url for row in scored_rows) == Counter(urls)
    for url, log_ratio in ((row.url or "", row.log_ratio) for row in scored_rows):
        expected = (
            reference_witten_bell(url, blocked, 5)
            - reference_witten_bell(url, allowed, 5)
        ) / (len(url) + 1)
        assert log_ratio == pytest.approx(expected, abs=1e-10)


def test_pruned_broadcast_model_is_normalized_and_classifies_unseen_urls(table):
    model = fit_url_model(
        table(LABELLED_URLS, "url string, verdict string"), max_grams=300
    )
    assert model.markov.chances(int.from_bytes(b"mple/") << 8 | np.arange(256)).sum(
        axis=0
    ) == pytest.approx([1, 1])

    expected = [
        ("https://melon.example/docs/melon", "allow"),
        ("http://x9z.example/win?prize=x9z", "block"),
        ("http://x9z.example.net/en/win?prize=x9z", "allow"),
        ("https://melon.example/docs/" + "xq08" * 50_000, "block"),
    ] * 2
    pages_df = table(
        [(url, 1, 2) for url, _ in expected], "url string, host int, verdict int"
    )
    assert collect_sorted_rows(
        judge_urls(pages_df, URL_RULES, model), "url", "verdict"
    ) == sorted(expected)


@pytest.mark.parametrize("urls", [[], [None, "", "http://no.rule/"]])
def test_defaults_to_allow_without_training_examples(table, urls):
    result_df = judge_urls(table([(url,) for url in urls], "url string"), URL_RULES)
    assert collect_sorted_rows(result_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ] * len(urls)


def test_calibration_recovers_logistic_curve_with_non_negative_slope(spark):
    scores_df = spark.range(40_000).select(
        (rand(1) * 4 - 2).alias("raw"), rand(2).alias("draw")
    )
    label = col("draw") < 1 / (1 + exp(0.5 - 2 * col("raw")))
    assert fit_calibration(scores_df, "raw", label) == pytest.approx(
        (2, -0.5), abs=0.08
    )
    assert fit_calibration(scores_df, "raw", ~label).slope == 0
