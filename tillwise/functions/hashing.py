"""Deterministic pseudo-random values derived from key hashes.

Each draw depends only on the seed and the row's keys, so it is reproducible regardless of
partitioning, row order or task retries.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    cos,
    lit,
    log,
    md5,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.columns import Col, as_column

Seed = int | str


def seeded_hash(seed: Seed, *keys: Col) -> Column:
    return xxhash64(lit(str(seed)), *keys)


def uniform(seed: Seed, *keys: Col) -> Column:
    """Draw a uniform value from the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, *keys), 12) + 0.5) / float(2**52)


def uniform_index(size: Column | int, seed: Seed, *keys: Col) -> Column:
    """Draw a uniform integer from 0 to size - 1."""
    return pmod(seeded_hash(seed, *keys), lit(size))


def standard_normal(seed: Seed, *keys: Col) -> Column:
    radius = sqrt(-2 * log(uniform(f"{seed}:radius", *keys)))
    return radius * cos(2 * math.pi * uniform(f"{seed}:angle", *keys))


def uniform_vector(dimension: int, bound: float, seed: Seed, *keys: Col) -> Column:
    """Return an array of independent uniform draws from (-bound, bound)."""
    return transform(
        sequence(lit(1), lit(dimension)),
        lambda i: (2 * uniform(seed, *keys, i) - 1) * bound,
    )


def poisson_cdf(rate: float) -> np.ndarray:
    """Return P(X <= 0), P(X <= 1), ..., truncated once the tail probability is negligible."""
    if rate <= 0:
        return np.ones(1)
    counts = np.arange(1, int(rate + 8 * math.sqrt(rate)) + 8)
    log_pmf = np.concatenate([[0.0], np.cumsum(np.log(rate / counts))]) - rate
    return np.cumsum(np.exp(log_pmf))


def poisson(rate: float, draw: Col) -> Column:
    """Convert a uniform draw to a Poisson count by inverse transform sampling."""
    first_bound, *other_bounds = poisson_cdf(rate).tolist()
    count = when(as_column(draw) <= first_bound, 0)
    for value, bound in enumerate(other_bounds, start=1):
        count = count.when(as_column(draw) <= bound, value)
    return count.otherwise(len(other_bounds) + 1)


def build_inverse_cdf_table(cdf: np.ndarray) -> np.ndarray:
    """Build a lookup table that maps each 16-bit integer to a count by inverting a discrete CDF."""
    widths = np.diff(np.round(cdf[:-1] * 2**16).astype(int), prepend=0, append=2**16)
    return np.arange(len(cdf), dtype=np.float64).repeat(widths)


def sample_from_table(table: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Draw `count` samples per hashed key from a `build_inverse_cdf_table` table using SplitMix64. Runs on executors."""
    counters = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64)
    state = keys.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    state ^= state >> np.uint64(30)
    state *= np.uint64(0xBF58476D1CE4E5B9)
    state ^= state >> np.uint64(27)
    state *= np.uint64(0x94D049BB133111EB)
    state ^= state >> np.uint64(31)
    return table.take(state.view(np.uint16)[:, :count])


def hash_bucket(
    key: Col, buckets: int, salt: str | int = "", scheme: str = "append"
) -> Column:
    """Return the key's full 128-bit MD5 hash modulo `buckets`, matching what a service outside Spark would compute.

    With scheme "append", the salt is a string appended to the key before hashing. With "add", it is an
    integer added to the hash, which only renumbers the buckets.
    """
    if scheme not in ("append", "add"):
        raise ValueError(f"unknown salting scheme {scheme!r}; use 'append' or 'add'")
    if not 0 < buckets < 2**31:
        raise ValueError("buckets must lie between 1 and 2^31 - 1")
    digest = md5(
        concat(
            as_column(key).cast("string"), lit(str(salt) if scheme == "append" else "")
        )
    )
    remainder = lit(0).cast("long")
    for start in range(1, 33, 8):
        remainder = (
            remainder * 2**32 + conv(substring(digest, start, 8), 16, 10).cast("long")
        ) % buckets
    if scheme == "add":
        remainder = (remainder + int(salt or 0) % buckets) % buckets
    return remainder.cast("int")
