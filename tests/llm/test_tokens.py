import base64
import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    tokenizer_file,
    edge_case_text_lists,
)
from tests.support import collect_sorted_rows
from tillwise.config import ConfigError
from tillwise.llm import bpe, ragged
from tillwise.llm.characters import SPLIT_PATTERN
from tillwise.llm.token_counts import TokenCounter, count_tokens, frequent_pre_tokens

LONG_TEXTS = [
    random_text(60_000, 0),
    " " + "a" * 100_001,
    "=-" * 5000,
    random_text(80, 1).replace(" ", ""),
]
TEXTS = [*EDGE_CASE_TEXTS, *LONG_TEXTS, "twice", "twice"]


def library_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_lists(codec: bpe.Codec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return ragged.lists(offsets, ids).to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


@pytest.fixture(scope="module")
def library():
    lines = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return library_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(
        tokenizer_file("byte_bpe_50k.json"),
        pa.array([b" ", b"'s", b"st"]),
        cache_entries=20,
    )


@settings(deadline=None, max_examples=40)
@given(texts=edge_case_text_lists)
def test_encoding_matches_tiktoken(codec, library, texts):
    assert encode_to_lists(codec, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(4))
def test_arbitrary_merge_ranks_are_respected_in_short_and_long_words(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    texts = [
        "".join(rng.choices("ab", k=size))
        for size in (2, 3, 4, 5, 9, 40, 150, 151, 1025, 3000)
    ]
    texts += ["a" * 131, "ab" * 70, "b" + "a" * 1500, "aab" * 500]
    assert encode_to_lists(bpe.Codec(bpe.Vocabulary(ranks)), texts) == list(
        map(library_encoding(ranks).encode_ordinary, texts)
    )


def test_long_random_words_are_merged_in_bounded_windows(codec, library, monkeypatch):
    rng = random.Random(0)
    max_lengths = []
    original_contract = codec._contract
    latin_word, cjk_word = (
        "".join(rng.choices(alphabet, k=n))
        for alphabet, n in ((ascii_lowercase, 200_000), ("漢字かなのは", 5000))
    )
    monkeypatch.setattr(
        codec,
        "_contract",
        lambda sql, words: max_lengths.append(ragged.lengths(words).max())
        or original_contract(sql, words),
    )
    texts = [latin_word, cjk_word, latin_word[:3001] + "a" * 700 + latin_word[:2000]]
    assert encode_to_lists(codec, texts) == list(map(library.encode_ordinary, texts))
    assert max(max_lengths) < 2048


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_long_and_duplicate_texts_round_trip(
    table, vocabulary, library, packed
):
    docs_df = table(
        [(text, "clash", 1) for text in TEXTS], "text string, ids string, decoded int"
    ).coalesce(2)
    rows = bpe.decode(
        bpe.encode(docs_df, vocabulary, packed=packed), vocabulary
    ).collect()
    assert [row.text for row in rows] == TEXTS
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert ids == library.encode_ordinary(row.text or "") and row.n_tokens == len(
            ids
        )
        assert row.decoded == (row.text or "").encode()


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(
    table, vocabulary, library
):
    rows = list(
        enumerate([None, [], [10**6], [0, None], library.encode_ordinary("ok")])
    )
    decoded_df = bpe.decode(
        table(rows, "id int, ids array<int>").coalesce(1), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"",
        b"",
        None,
        None,
        b"ok",
    ]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ConfigError):
        bpe.Vocabulary({b"a": 0})


@settings(deadline=None)
@given(texts=edge_case_text_lists)
def test_token_counts_match_huggingface_tokenizer(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )
    assert len(counter.cache) <= 20 and b"'s" not in counter.cache


def test_counter_handles_pre_token_hash_collisions(library_count):
    colliding_words = ["internationalunderstanding", "internatzqxjkvwzqxstanding"]
    counter = TokenCounter(
        tokenizer_file("byte_bpe_50k.json"), pa.array(colliding_words[:1])
    )
    assert counter.count(pa.array(colliding_words)).tolist() == list(
        map(library_count, colliding_words)
    )


def test_edge_case_long_and_duplicate_texts_are_counted_without_shuffle(
    table, library_count
):
    docs_df = table(
        [(text, "clash") for text in [*TEXTS, " the" * 999]],
        "text string, n_tokens string",
    ).coalesce(2)
    top_pre_tokens = frequent_pre_tokens(docs_df, entries=50)
    assert len(top_pre_tokens) == 50 and top_pre_tokens[0].as_py() == b" the"
    counts_df = count_tokens(
        docs_df, TokenCounter(tokenizer_file("byte_bpe_50k.json"), top_pre_tokens)
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
    assert [row.n_tokens for row in counts_df.collect()] == [
        *map(library_count, TEXTS),
        999,
    ]


def test_rejects_tokenizers_that_modify_text():
    with pytest.raises(ConfigError):
        TokenCounter(tokenizer_file("word_bpe_49k.json"), pa.array([], pa.binary()))


def test_empty_input_returns_no_rows(table, vocabulary):
    docs_df = table([], "text string")
    counter = TokenCounter(
        tokenizer_file("byte_bpe_50k.json"), frequent_pre_tokens(docs_df)
    )
    assert collect_sorted_rows(count_tokens(docs_df, counter)) == []
    assert (
        collect_sorted_rows(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
        == []
    )
