import random
import re

import pytest

from tests.llm.samples import random_text
from tests.support import collect_sorted_rows
from tillwise.llm.decontamination import (
    benchmark_ngrams,
    decontaminate,
    find_contamination,
)

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


@pytest.fixture(scope="module")
def ngrams(table):
    items = [
        (10, "What is the capital of France?"),
        (9, "Name the capital of France"),
        (9, "Name the capital of France"),
        (3, "Éa ß"),
        (4, "sameHead1sameTail"),
        (None, "no id here"),
        (5, None),
        (6, "?!"),
    ]
    return benchmark_ngrams(table(items, ITEMS), window_words=4)


@pytest.mark.parametrize("max_bytes", [128 << 20, 200])
def test_finds_hits_spans_and_item_ids_in_single_or_multiple_passes(
    table, ngrams, max_bytes
):
    texts = [
        "Q: WHAT is... the capital, of France? Paris. Éa-ß",
        "is the capital",
        "of France éa ß samehead2sametail",
        "No id here.",
        f"{random_text(100_000, 0)} name the capital of",
        None,
        "",
    ]
    rows = [*enumerate(texts), (None, "Éa ß"), (None, "Éa ß")]
    docs = table([(*row, "clash") for row in rows], f"{DOCS}, item_ids string")
    result = find_contamination(docs.coalesce(1), ngrams, max_bytes=max_bytes)
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "n_hit", "hit_spans", "item_ids"
    ) == [
        (0, 10, 8, [(1, 7), (8, 10)], [3, 9, 10]),
        (1, 3, 0, [], []),
        (2, 5, 0, [], []),
        (3, 3, 3, [(0, 3)], []),
        (4, 100_004, 4, [(100_000, 100_004)], [9]),
        (5, 0, 0, [], []),
        (6, 0, 0, [], []),
        (None, 2, 2, [(0, 2)], [3]),
        (None, 2, 2, [(0, 2)], [3]),
    ]


def test_hits_match_brute_force_ngram_search(table):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "\n-"])
            for _ in range(n_words)
        )

    def tokenize(text: str) -> list[str]:
        return re.findall(r"\w+", text.lower())

    items = [generate_text(size) for size in (0, 6, 9, 10, 11, 25, 40)]
    docs = [generate_text(rng.randrange(80)) for _ in range(150)]
    expected = []
    for doc_id, words in enumerate(map(tokenize, docs)):
        matches = [
            (item_id, range(offset, offset + len(ngram)))
            for item_id, item_words in enumerate(map(tokenize, items))
            for ngram in (
                item_words[start : start + 10]
                for start in range(max(len(item_words) - 9, 1))
            )
            for offset in range(len(words))
            if ngram and words[offset : offset + len(ngram)] == ngram
        ]
        hit_positions = {position for _, span in matches for position in span}
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted({item_id for item_id, _ in matches}),
            )
        )
    result = find_contamination(
        table(enumerate(docs), DOCS),
        benchmark_ngrams(table(enumerate(items), ITEMS), 10),
    )
    assert (
        collect_sorted_rows(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_removes_spans_or_whole_documents(table, ngrams):
    docs = table(
        [
            (1, "Quiz: What is the capital of France? Think!"),
            (2, "Clean,  Text"),
            (3, None),
        ],
        DOCS,
    )
    clean_rows = [(2, "Clean,  Text"), (3, None)]
    assert collect_sorted_rows(
        decontaminate(docs, ngrams, "spans"), "doc_id", "text"
    ) == [(1, "Quiz: Think!"), *clean_rows]
    assert (
        collect_sorted_rows(decontaminate(docs, ngrams, "documents"), "doc_id", "text")
        == clean_rows
    )


def test_handles_empty_tables(table, ngrams):
    assert find_contamination(table([], DOCS), ngrams).collect() == []
    empty_ngrams = benchmark_ngrams(table([], "item_id string, text string"), 10)
    result = find_contamination(table([(1, "a b")], DOCS), empty_ngrams)
    assert collect_sorted_rows(result, "n_words", "n_hit", "item_ids") == [(2, 0, [])]
