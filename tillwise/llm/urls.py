"""URL filtering: apply explicit rules first, then classify the remaining URLs with two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's raw score is the
difference of their per-character log-likelihoods, calibrated on held-out URLs into a rejection probability.

All counts are stored in a table. The most frequent contexts are also broadcast; other n-grams are scored with a join.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    octet_length,
    regexp_extract,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    translate,
    unhex,
    when,
)

from tillwise.config import require
from tillwise.functions.columns import or_zero
from tillwise.functions.hashing import uniform
from tillwise.llm import ragged
from tillwise.llm.calibration import Calibration, fit_calibration
from tillwise.llm.tasks import with_arrow_columns, share, sanitize_text
from tillwise.operators.relational import unique_column_name, salted_join
from tillwise.sources.storage import stage

_MAX_HOT_URLS = 50_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pads the start of a URL and marks its end. This byte never occurs in valid UTF-8.
_BOUNDARY_BYTE = 0xFF


class Rule(NamedTuple):
    """An "allow" or "block" verdict for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the `rule` and `verdict` of the longest matching rule (null if none matches).

    The host follows the first "://" and is ASCII-lowercased; the path runs from there to "?" or "#". Both are empty
    for a null URL or one without "://". Ties between rules of equal length go to the first one listed.
    """
    require(
        all(rule.verdict in ("allow", "block") for rule in rules),
        "a rule's verdict must be 'allow' or 'block'",
    )
    host, path = (
        regexp_extract(sanitize_text(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed_df = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    host, path, null_string = (
        concat(lit("."), "host"),
        col("path"),
        lit(None).cast("string"),
    )
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    conditions = [
        (host.endswith(f".{rule.host}") & path.startswith(rule.path), rule)
        for rule in longest_first
    ]
    return parsed_df.withColumns(
        {
            "rule": coalesce(
                *[when(condition, rule.name) for condition, rule in conditions],
                null_string,
            ),
            "verdict": coalesce(
                *[when(condition, rule.verdict) for condition, rule in conditions],
                null_string,
            ),
        }
    )


def _extract_ngrams(urls: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams and per-URL offsets, with one n-gram for each byte of a URL and one for its end marker.

    Each n-gram is an integer holding the predicted byte in its lowest byte and the `order` preceding bytes above it.
    """
    data, offsets = ragged.to_byte_buffers(pc.ascii_lower(urls))
    symbols = np.insert(data, offsets[1:], _BOUNDARY_BYTE).astype(np.int64)
    offsets = offsets + np.arange(len(offsets))
    positions = (
        np.arange(len(symbols)) - offsets[ragged.offsets_to_row_indices(offsets)]
    )
    lagged = (
        np.where(positions >= lag, np.roll(symbols, lag), _BOUNDARY_BYTE) << 8 * lag
        for lag in range(order + 1)
    )
    return sum(lagged), offsets


def _order_marker_bit(order: int) -> int:
    """Return the bit just above an n-gram with `order` context bytes, which keeps different orders from colliding."""
    return 1 << 8 * (order + 1)


class MarkovPair:
    """Two Witten-Bell smoothed byte-level models, built from sorted n-grams and their (accepted, rejected) counts.

    An unseen context backs off entirely to the next shorter one, and the shortest is interpolated with a uniform
    distribution, so every URL has a finite log-likelihood.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        contexts, starts = np.unique(grams >> 8, return_index=True)
        self._counts = self._lookup_table(grams, counts)
        self._totals = self._lookup_table(
            contexts, np.add.reduceat(np.hstack([counts, counts > 0]), starts)
        )

    @staticmethod
    def _lookup_table(
        keys: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.append(keys, np.iinfo(np.int64).max), np.pad(values, ((0, 1), (0, 0)))

    @staticmethod
    def _look_up(
        table: tuple[np.ndarray, np.ndarray], query_keys: np.ndarray
    ) -> np.ndarray:
        keys, values = table
        indices = np.searchsorted(keys, query_keys)
        return values[np.where(keys[indices] == query_keys, indices, -1)]

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context, under both models."""
        probs = np.full((len(grams), 2), 1 / 256)
        for order in range(self.order + 1):
            gram = grams % _order_marker_bit(order) + _order_marker_bit(order)
            total, num_distinct = np.hsplit(self._look_up(self._totals, gram >> 8), 2)
            smoothed = (
                self._look_up(self._counts, gram) + num_distinct * probs
            ) / np.maximum(total + num_distinct, 1)
            probs = np.where(total > 0, smoothed, probs)
        return probs

    def depths(self, grams: np.ndarray) -> np.ndarray:
        """Count each n-gram's contexts stored in this model. If a context is stored, so are all its suffixes."""
        contexts = (
            (grams % _order_marker_bit(order) + _order_marker_bit(order)) >> 8
            for order in range(self.order + 1)
        )
        return sum(
            self._look_up(self._totals, context).any(axis=1) for context in contexts
        )

    def log_ratio(self, urls: pa.Array) -> np.ndarray:
        """Return each URL's log-likelihood ratio (rejected minus accepted) per predicted byte."""
        grams, offsets = _extract_ngrams(urls, self.order)
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        accepted, rejected = np.log(self.chances(unique_grams)).T
        return np.add.reduceat((rejected - accepted)[inverse], offsets[:-1]) / np.diff(
            offsets
        )

    def open_grams(self, urls: pa.Array) -> pa.ListArray:
        """Return each URL's unresolved n-grams: those whose longest context is not stored in this model."""
        grams, offsets = _extract_ngrams(urls, self.order)
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        is_unresolved = (self.depths(unique_grams) <= self.order)[inverse]
        return ragged.lists(
            ragged.counts_to_offsets(is_unresolved)[offsets], grams[is_unresolved]
        )


class UrlModel(NamedTuple):
    """A fitted URL classifier. `markov` holds the most frequent contexts and `rare` the counts of the rest, if any."""

    markov: MarkovPair
    calibration: Calibration
    rare: DataFrame | None = None


def _count_contexts(examples_df: DataFrame, order: int) -> DataFrame:
    """Return one row per context with its frequency (`seen`) and its n-gram counts (`grams`, at most 256).

    Lower-order counts are rolled up from the highest-order n-grams.
    """

    def extract_batch_ngrams(urls: pa.Array):
        grams, offsets = _extract_ngrams(urls, order)
        return [ragged.lists(offsets, grams)]

    grams_df = with_arrow_columns(
        examples_df, extract_batch_ngrams, "grams array<long>", "url"
    ).select(explode("grams").alias("gram"), "is_rejected")
    max_order_df = grams_df.groupBy("gram").agg(
        count_if(~col("is_rejected")).alias("accepted"),
        count_if("is_rejected").alias("rejected"),
    )
    suffixes = array(
        *[
            col("gram") % _order_marker_bit(length) + _order_marker_bit(length)
            for length in range(order + 1)
        ]
    )
    counts_df = (
        max_order_df.withColumn("gram", explode(suffixes))
        .groupBy("gram")
        .sum("accepted", "rejected")
    )
    counts_df = counts_df.toDF("gram", "accepted", "rejected")
    by_context = counts_df.groupBy(shiftright("gram", 8).alias("context"))
    frequency = F.sum(col("accepted") + col("rejected"))
    return stage(
        by_context.agg(
            frequency.alias("seen"),
            collect_list(struct(*counts_df.columns)).alias("grams"),
        )
    )


def _split_contexts(
    contexts_df: DataFrame, order: int, max_grams: int
) -> tuple[MarkovPair, DataFrame | None]:
    """Split contexts into a model of the most frequent (at most `max_grams` n-grams in total) and a table of the rest.

    Contexts with equal frequency fall on the same side of the split. A context is never more frequent than its
    suffixes, so the model always includes them too.
    """
    # Safe to collect: counts that sum to n have fewer than sqrt(2n) distinct values.
    histogram = (
        contexts_df.groupBy("seen").agg(F.sum(size("grams")).alias("size")).toArrow()
    )
    frequencies, sizes = (
        column.to_numpy()
        for column in histogram.sort_by([("seen", "descending")]).columns
    )
    cutoff = int(frequencies[np.cumsum(sizes) > max_grams].max(initial=0))
    frequent = (
        contexts_df.filter(col("seen") > cutoff)
        .select(inline("grams"))
        .toArrow()
        .sort_by("gram")
    )
    markov = MarkovPair(
        frequent["gram"].to_numpy(),
        np.column_stack([frequent["accepted"], frequent["rejected"]]),
        order,
    )
    return markov, contexts_df.filter(col("seen") <= cutoff) if cutoff else None


def _smoothing_terms(label: str) -> Column:
    """Compute one model's Witten-Bell terms for the last byte of `gram` from a context's `grams`."""

    def sum_over_grams(value_fn) -> Column:
        return aggregate(
            "grams", lit(0).cast("long"), lambda acc, entry: acc + value_fn(entry)
        )

    return struct(
        sum_over_grams(
            lambda entry: when(
                entry.gram % 256 == col("gram") % 256, entry[label]
            ).otherwise(0)
        ).alias("hits"),
        sum_over_grams(lambda entry: entry[label]).alias("total"),
        sum_over_grams(lambda entry: (entry[label] > 0).cast("long")).alias("kinds"),
    ).alias(label)


def _log_prob_adjustment(label: str) -> Column:
    """Return the change in one model's log probability from applying the longer contexts in `levels`."""

    def smooth(prob: Column, level: Column) -> Column:
        interpolated = (level.hits + level.kinds * prob) / (level.total + level.kinds)
        return when(level.total > 0, interpolated).otherwise(prob)

    return log(aggregate(col("levels")[label], col(label), smooth) / col(label))


def _rare_context_corrections(
    grams: DataFrame, markov_bc: Broadcast, rare_df: DataFrame, order: int
) -> DataFrame:
    """Compute the log-ratio correction for each of the distinct `grams` that has a rare context."""

    def score_batch(batch: pa.Array):
        flat_grams = batch.flatten().to_numpy()
        return markov_bc.value.depths(flat_grams), *np.ascontiguousarray(
            markov_bc.value.chances(flat_grams).T
        )

    base_probs_df = with_arrow_columns(
        grams, score_batch, "depth int, accepted double, rejected double", array("gram")
    )
    contexts = array(
        *[
            shiftright(
                col("gram") % _order_marker_bit(length) + _order_marker_bit(length), 8
            )
            for length in range(order + 1)
        ]
    )
    lookups_df = base_probs_df.withColumn(
        "context", explode(F.slice(contexts, col("depth") + 1, order + 1))
    )
    level = struct(
        "context", _smoothing_terms("accepted"), _smoothing_terms("rejected")
    )
    by_gram = (
        lookups_df.join(rare_df, "context")
        .withColumn("level", level)
        .groupBy("gram", "accepted", "rejected")
    )
    # The order marker bits make shorter contexts sort first.
    levels_df = by_gram.agg(sort_array(collect_list("level")).alias("levels"))
    return levels_df.select(
        "gram",
        (_log_prob_adjustment("rejected") - _log_prob_adjustment("accepted")).alias(
            "correction"
        ),
    )


def _with_corrections(
    pages: DataFrame,
    url_text: Column,
    output_col: str,
    markov_bc: Broadcast,
    rare_df: DataFrame,
    order: int,
) -> DataFrame:
    """Add each URL's log-ratio correction from rare contexts, computed once per distinct n-gram and URL.

    To limit skew, the n-gram join is salted so a hot host is spread across tasks, and the most frequent URLs are
    broadcast so no key in the final shuffle join holds more than 1 / _MAX_HOT_URLS of the rows.
    """
    join_key = unique_column_name(pages, "_url")
    digest = unhex(sha2(url_text, 256))
    url_counts_df = pages.groupBy(url_text.alias("url"), digest.alias(join_key)).count()
    unresolved_df = with_arrow_columns(
        url_counts_df,
        lambda urls: [markov_bc.value.open_grams(urls)],
        "grams array<long>",
        "url",
    )
    unresolved_df = stage(unresolved_df.drop("url"))
    grams_df = unresolved_df.select(join_key, explode("grams").alias("gram"))
    corrections_df = _rare_context_corrections(
        grams_df.select("gram").distinct(), markov_bc, rare_df, order
    )
    # Sum as decimals so the result does not depend on row order.
    total_correction = F.sum(col("correction").cast("decimal(18, 14)")).cast("double")
    per_url_df = stage(
        salted_join(grams_df, corrections_df, ["gram"], [join_key])
        .groupBy(join_key)
        .agg(total_correction.alias(output_col))
    )

    hot_urls_df = (
        unresolved_df.select(join_key, "count")
        .orderBy(desc("count"), join_key)
        .limit(_MAX_HOT_URLS)
        .drop("count")
    )
    hot_urls_df = broadcast(stage(hot_urls_df.join(per_url_df, join_key, "left")))
    keyed_df = pages.withColumn(join_key, digest)
    return (
        keyed_df.join(hot_urls_df, join_key, "left_anti")
        .join(per_url_df, join_key, "left")
        .union(keyed_df.join(hot_urls_df, join_key))
        .drop(join_key)
    )


def _with_log_ratio(
    pages: DataFrame, markov: MarkovPair, rare_df: DataFrame | None, url_col: str
) -> DataFrame:
    """Add `log_ratio`, scored with the broadcast contexts and corrected with the rare ones, if any."""
    markov_bc = share(pages.sparkSession, markov)
    url_text = sanitize_text(url_col)
    correction_col = unique_column_name(pages, "_correction")

    def score_urls(df: DataFrame) -> DataFrame:
        return with_arrow_columns(
            df,
            lambda urls: [markov_bc.value.log_ratio(urls)],
            "log_ratio double",
            url_text,
        )

    if rare_df is None:
        return score_urls(pages)
    corrected_ratio = col("log_ratio") + or_zero(col(correction_col)) / (
        octet_length(url_text) + 1
    )
    corrected_df = _with_corrections(
        pages, url_text, correction_col, markov_bc, rare_df, markov.order
    )
    return (
        score_urls(corrected_df)
        .withColumn("log_ratio", corrected_ratio)
        .drop(correction_col)
    )


def fit_url_model(
    labeled_df: DataFrame,
    url_col: str = "url",
    verdict_col: str = "verdict",
    order: int = 5,
    max_grams: int = 500_000,
    held_out_share: float = 0.2,
) -> UrlModel:
    """Fit a URL model on all rows whose verdict is "allow" or "block". Duplicate URLs count once per occurrence.

    A hash-based sample of URLs is held out of the counts to calibrate the ratio. Contexts have up to `order` bytes.
    At most `max_grams` n-grams are broadcast and the rest are joined, so the limit affects speed but not the ratios.
    """
    require(0 <= order <= 6, "the order must lie between 0 and 6")
    examples_df = labeled_df.filter(col(verdict_col).isin("allow", "block")).select(
        sanitize_text(url_col).alias("url"),
        (col(verdict_col) == "block").alias("is_rejected"),
    )
    is_held_out = uniform("calibration", "url") < held_out_share
    markov, rare_df = _split_contexts(
        _count_contexts(examples_df.filter(~is_held_out), order), order, max_grams
    )
    scored_df = _with_log_ratio(examples_df.filter(is_held_out), markov, rare_df, "url")
    return UrlModel(
        markov, fit_calibration(scored_df, "log_ratio", "is_rejected"), rare_df
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Classify URLs, adding the `apply_rules` columns, `log_ratio`, `block_probability` and a non-null `verdict`.

    A URL that matches no rule is blocked only if its probability is strictly above `threshold`. Without a `model`, one
    is trained on the URLs that match a rule; if there are none, the probability is 0.5.

    Null URLs are scored as empty strings and long URLs are not truncated. Duplicate rows get the same verdict, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    labeled_df = apply_rules(pages, rules, url_col)
    model = model or fit_url_model(labeled_df, url_col)
    probability = model.calibration.probability("log_ratio")
    verdict = coalesce(
        "verdict", when(probability > threshold, "block").otherwise("allow")
    )
    scored_df = _with_log_ratio(labeled_df, model.markov, model.rare, url_col)
    return scored_df.withColumns({"block_probability": probability, "verdict": verdict})
