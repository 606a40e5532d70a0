"""Synthetic text data for the tests."""

import os
import random
from pathlib import Path

from hypothesis import strategies

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "It's what they'LL say: we've 12,000 re're''s !'d",
    "no-break space   and　 more \x1c\x85 ",
    "Ünïcödé ß İ ǅ 漢字かな 한글 Ελλάδα ١٢٣ ½ 👩‍👩‍👧 é",
    "a <|endoftext|> b<|endoftext|><|endoftext|>",
    "nul\0byte\r\n\r\n  indented   ",
]

edge_case_text_lists = strategies.lists(
    strategies.text(" \n\t'stremvld0aZ.é漢  \x85\x1f²👩") | strategies.text(),
    max_size=5,
)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def random_words(
    n_words: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)]


def random_text(n_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    return " ".join(random_words(n_words, seed, alphabet))
