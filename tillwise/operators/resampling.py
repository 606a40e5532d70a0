"""Compute weighted totals for thousands of resamples in a single pass.

Each unit gets an independent random weight in each replicate: Poisson for the bootstrap (Hanley and
MacGibbon 2006), or Bernoulli for a random split. Units with equal values are pre-aggregated and their combined
weight is sampled once, so cost scales with the number of distinct values and the many zeros collapse to one row.
Tasks multiply small weight matrices by the values; the full units-by-replicates table is never materialized.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from tillwise.functions.columns import Col, or_zero
from tillwise.functions.hashing import (
    Seed,
    build_inverse_cdf_table,
    poisson_cdf,
    seeded_hash,
    sample_from_table,
)
from tillwise.functions.vectors import to_matrix
from tillwise.operators.relational import Keys
from tillwise.session import parallelism

_WEIGHTS_PER_BATCH = 2**16
# Within these limits, 16 random bits give enough precision to sample weights from an inverse CDF lookup table.
_LOOKUP_MIN_RATE = 0.05
_LOOKUP_MAX_WEIGHT = 32


class ResamplingScheme(NamedTuple):
    """The CDF and NumPy sampling function for the combined weight of `count` units at a given rate."""

    cdf: Callable[[int, float], np.ndarray]
    draw: Callable[[np.random.Generator, int, float, int], np.ndarray]


def _binomial_cdf(count: int, rate: float) -> np.ndarray:
    return np.cumsum(
        [
            math.comb(count, k) * rate**k * (1 - rate) ** (count - k)
            for k in range(count + 1)
        ]
    )


WITH_REPLACEMENT = ResamplingScheme(
    lambda count, rate: poisson_cdf(count * rate),
    lambda rng, count, rate, size: rng.poisson(count * rate, size),
)
RANDOM_SPLIT = ResamplingScheme(
    _binomial_cdf, lambda rng, count, rate, size: rng.binomial(count, rate, size)
)


def _weighted_sums(
    group_batch: pa.RecordBatch, replicates: int, scheme: ResamplingScheme
) -> np.ndarray:
    """Return one group's weighted sums as a matrix with one row per measure and one column per replicate."""
    keys = group_batch["_key"].to_numpy().view(np.uint64)
    counts = group_batch["_count"].to_numpy()
    values = to_matrix(group_batch["_values"])
    rate = group_batch["_rate"][0].as_py()
    sums = np.zeros((values.shape[1], replicates))
    for count in np.unique(counts).tolist():
        indices = np.flatnonzero(counts == count)
        if rate >= _LOOKUP_MIN_RATE and count * max(rate, 1) <= _LOOKUP_MAX_WEIGHT:
            lookup_table = build_inverse_cdf_table(scheme.cdf(count, rate))
            for chunk in np.array_split(
                indices, math.ceil(len(indices) * replicates / _WEIGHTS_PER_BATCH)
            ):
                sums += values[chunk].T @ sample_from_table(
                    lookup_table, keys[chunk], replicates
                )
        else:
            for i in indices:
                sums += np.outer(
                    values[i],
                    scheme.draw(
                        np.random.default_rng(keys[i]), count, rate, replicates
                    ),
                )
    return sums


def replicate_totals(
    df: DataFrame,
    columns: Keys,
    replicates: int,
    by: Keys = (),
    totals: Mapping[str, Col] | None = None,
    rate: Column | float = 1.0,
    scheme: ResamplingScheme = WITH_REPLACEMENT,
    seed: Seed = 0,
) -> DataFrame:
    """Return the total weight `n` and each numeric column's weighted sum, per group and 1-based `replicate`.

    If given, `totals` maps output names to expressions over `columns` to sum instead.
    `rate` is the expected weight of a unit in its group.
    """
    totals = totals or {name: name for name in columns}
    sum_cols = ["n", *totals]
    group_cols = [*by, "_rate"]

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        replicate_ids = np.arange(1, replicates + 1, dtype=np.int32)
        for batch in batches:
            indexed = pa.table(batch.select(group_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            for indices in indexed.group_by(group_cols, use_threads=False).aggregate(
                [("_row", "list")]
            )["_row_list"]:
                group_batch = batch.take(indices.values)
                group_values = {
                    key: pa.repeat(group_batch[key][0], replicates) for key in by
                }
                sums = _weighted_sums(group_batch, replicates, scheme)
                yield pa.record_batch(
                    {
                        **group_values,
                        "replicate": replicate_ids,
                        **dict(zip(sum_cols, sums)),
                    }
                )

    # Compare values at six decimal places and seven significant digits, so summation order doesn't affect grouping.
    rounded = [
        expr(f"struct(float(`{name}`), rint(`{name}` * 1e6))") for name in columns
    ]
    key = seeded_hash(f"{seed}:replicate", *by, *rounded).alias("_key")
    grouped = df.groupBy(*by, lit(rate).cast("double").alias("_rate"), key)
    grouped = grouped.agg(
        F.count("*").alias("_count"), *[F.min(name).alias(name) for name in columns]
    )
    values = array(
        lit(1.0), *[or_zero(total).cast("double") for total in totals.values()]
    )
    sorted_df = grouped.repartitionByRange(
        parallelism(df.sparkSession), *by, "_key"
    ).sortWithinPartitions(*by, "_key")
    schema = df.select(
        *by, lit(0).alias("replicate"), *[lit(0.0).alias(name) for name in sum_cols]
    ).schema
    partial_df = sorted_df.select(
        *group_cols, "_key", "_count", values.alias("_values")
    ).mapInArrow(compute_partial_totals, schema)
    return partial_df.groupBy(*by, "replicate").agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
