"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A text is greedily parsed into the longest phrases
that occur in the reference. Each phrase costs the bits needed to encode a pointer into that reference, which makes
references of different sizes comparable. The language with the lowest normalised phrase count is predicted.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
)

from tillwise.config import require
from tillwise.functions.columns import lookup
from tillwise.functions.hashing import seeded_hash, uniform
from tillwise.llm import ragged
from tillwise.llm.automaton import SuffixAutomaton, TextBlocks
from tillwise.llm.characters import LETTER, classify_bytes
from tillwise.llm.tasks import with_arrow_columns, share, sanitize_text
from tillwise.operators.ordered import RunningAggregate, scan

UNDETERMINED = "und"
MAX_LANGUAGES = 512
_PASSAGE_PATTERN = r"(?s).{1,256}"
_CHUNK_BYTES = 4 << 20


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the texts, strip leading non-letters and collapse the rest to single spaces; return bytes and offsets."""
    data, offsets = ragged.to_byte_buffers(pc.utf8_lower(texts))
    is_letter = classify_bytes(data) == LETTER
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    cleaned = (data - ord(" ")) * is_letter + ord(" ")
    return cleaned[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


class LanguageModel:
    """The normalised reference text and suffix automaton for each language."""

    def __init__(self, references: Mapping[str, bytes]):
        self.references = {
            language: text for language, text in sorted(references.items()) if text
        }
        self._automata = [
            SuffixAutomaton(reference) for reference in self.references.values()
        ]
        self.nbytes = sum(automaton.table.nbytes for automaton in self._automata)

    def identify(self, texts: pa.Array):
        """Return each text's predicted language, score and phrase rate. Runs on executors."""
        if not self._automata:
            return (
                pa.repeat(UNDETERMINED, len(texts)),
                np.zeros(len(texts)),
                np.ones(len(texts)),
            )
        data, offsets = normalise(texts)
        blocks = TextBlocks(data, offsets)
        sizes = np.diff(offsets)
        phrase_counts = np.column_stack(
            [automaton.phrase_counts(blocks) for automaton in self._automata]
        )
        # A phrase is encoded as either a position in the reference or one of 256 literal bytes.
        pointer_bits = np.log2(
            [len(reference) + 256 for reference in self.references.values()]
        )
        cost = phrase_counts * (pointer_bits / pointer_bits.max())
        best_idx = cost.argmin(axis=1)
        has_letters = sizes > 0
        score = 1 / np.exp(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
        phrase_rate = phrase_counts[np.arange(len(best_idx)), best_idx] / np.maximum(
            sizes, 1
        )
        labels = pa.array([UNDETERMINED, *self.references])
        return (
            labels.take(np.where(has_letters, best_idx + 1, 0)),
            np.where(has_letters, score, 0.0),
            np.where(has_letters, phrase_rate, 1.0),
        )


def _normalised_sizes(texts: pa.Array) -> list[np.ndarray]:
    return [np.diff(normalise(texts)[1])]


def fit_language_model(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_docs: int = 1000,
    reference_bytes: int = 32_768,
    max_model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Build each language's reference from distinct passages sampled at random from about `sample_docs` of its texts.

    Each reference is filled up to `reference_bytes`, regardless of the number of languages. The automata are broadcast,
    so ConfigError is raised if they exceed `max_model_bytes`; with the defaults, that takes several hundred languages.
    Rows with a null language are ignored, as are languages whose texts contain no letters.
    """
    train_df = (
        labelled_df.filter(col(lang_col).isNotNull())
        .select(col(lang_col).cast("string"), text_col)
        .toDF("lang", "text")
    )
    doc_counts = (
        train_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    require(
        len(doc_counts) <= MAX_LANGUAGES,
        f"the column {lang_col} has more than {MAX_LANGUAGES} languages",
    )
    if not doc_counts:
        return LanguageModel({})
    sample_df = train_df.filter(
        uniform("sample", "text") * lookup("lang", dict(doc_counts)) < sample_docs
    )
    passage_array = regexp_extract_all(sanitize_text("text"), lit(_PASSAGE_PATTERN), 0)
    passages_df = sample_df.select(
        "lang", explode(passage_array).alias("passage")
    ).filter(col("passage").rlike(r"\p{L}"))
    sort_keys = [seeded_hash("passage", "passage"), "passage"]
    sized_df = with_arrow_columns(
        passages_df.distinct(),
        _normalised_sizes,
        "size long",
        concat("passage", lit(" ")),
    )
    offsets_df = scan(
        sized_df, ["lang"], sort_keys, start=RunningAggregate("sum", "size", "before")
    )
    selected = (
        offsets_df.filter((col("start") < reference_bytes) & (col("size") > 0))
        .toArrow()
        .sort_by("start")
    )

    grouped = selected.group_by("lang", use_threads=False).aggregate(
        [("passage", "list")]
    )
    data, offsets = normalise(
        pc.binary_join(grouped["passage_list"].combine_chunks(), " ")
    )
    references = pc.binary_slice(
        ragged.from_byte_buffers(data, offsets), 0, reference_bytes
    ).to_pylist()
    model = LanguageModel(dict(zip(grouped["lang"].to_pylist(), references)))
    require(
        model.nbytes <= max_model_bytes,
        f"the automata take {model.nbytes} bytes, more than max_model_bytes",
    )
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `phrase_rate` columns, computed solely from each row's full text.

    The score, from 0 to 1, is the predicted language's softmax weight over the negated, normalised phrase counts. The
    phrase rate is its number of phrases per byte: about 0.2 for prose in that language, near 1 for an unknown script.

    Null texts, texts without letters, and all texts if the model is empty get "und" with score 0 and rate 1. Ties are
    broken alphabetically. Rows are evaluated independently, including duplicates. Empty input gives empty output, and
    existing columns with the output names are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, phrase_rate double"
    return with_arrow_columns(
        docs,
        lambda texts: broadcast_model.value.identify(texts),
        schema,
        sanitize_text(text_col),
        chunk=_CHUNK_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    max_phrase_rate: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Run `identify_language` and keep confident predictions for `languages` (default: all languages in the model)."""
    is_target_language = col("lang_pred").isin(
        list(model.references if languages is None else languages)
    )
    is_confident = (col("score") >= min_score) & (col("phrase_rate") <= max_phrase_rate)
    return identify_language(docs, model, text_col).filter(
        is_target_language & is_confident
    )
