"""Encode pre-tokens using byte-level tokenizer files from the `tokenizers` library."""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tillwise.config import require

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTE_MAP = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def _to_byte_level_string(data: bytes) -> str:
    return data.decode("latin-1").translate(_NON_PRINTABLE_BYTE_MAP)


def _separator_never_merges(model: dict) -> bool:
    separator_tokens = [
        token for token in model["vocab"] if _to_byte_level_string(_SEPARATOR) in token
    ]
    uses_word_boundaries = any(
        map(
            model.get,
            ("ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"),
        )
    )
    return (
        "merges" in model
        and separator_tokens == [_to_byte_level_string(_SEPARATOR)]
        and not uses_word_boundaries
    )


def _added_token_pattern(spec: dict) -> str:
    """Build a regex for added tokens, which encode as a single token in any context. Longer tokens match first."""
    contents = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    return "|".join(
        "".join(rf"\x{{{ord(character):x}}}" for character in content)
        for content in contents
    )


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    has_flags = any(
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    alters_text = (
        spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or has_flags
        or spec["model"].get("dropout")
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not alters_text
    )


class ByteLevelTokenizer:
    """A tokenizer that is serialized as its JSON definition and loaded lazily on first use."""

    def __init__(self, tokenizer_file: str | Path):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        require(
            _is_plain_byte_level(spec),
            "only a byte-level tokenizer that leaves the text unchanged can be used",
        )
        self.added_tokens = _added_token_pattern(spec)
        self._can_join = _separator_never_merges(spec["model"])

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_library", "_model")
        }

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self):
        return self._library.model

    def pre_token_ids(self, pre_token: bytes) -> list[int]:
        return [
            token.id for token in self._model.tokenize(_to_byte_level_string(pre_token))
        ]

    def ids_of_pre_tokens(
        self, pre_tokens: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each pre-token's offsets into them.

        Pre-tokens are concatenated into batches where possible, which avoids most of the per-call overhead.
        """
        if not self._can_join:
            id_lists = [self.pre_token_ids(pre_token) for pre_token in pre_tokens]
            return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.cumsum(
                [0, *map(len, id_lists)]
            )
        tokenizer = Tokenizer(self._model)
        encoded = (
            tokenizer.encode(_to_byte_level_string(_SEPARATOR.join([*batch, b""]))).ids
            for batch in batched(pre_tokens, 64)
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        ends = np.flatnonzero(
            ids == self._model.token_to_id(_to_byte_level_string(_SEPARATOR))
        )
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))

    def text_ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids
