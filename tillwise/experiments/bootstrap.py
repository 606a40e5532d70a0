"""Bootstrap confidence intervals. Replicates with an undefined statistic, such as from an empty arm, are skipped."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tillwise.experiments.significance import ARMS, in_arm
from tillwise.functions.columns import (
    lookup,
    nan_to_null,
    stack_variants,
    has_multiple_values,
)
from tillwise.functions.hashing import Seed, poisson, seeded_hash, uniform
from tillwise.operators.ordered import with_row_numbers
from tillwise.operators.relational import Keys, join_group_values
from tillwise.operators.resampling import replicate_totals
from tillwise.session import parallelism
from tillwise.sources.storage import checkpoint

Aggregate = Callable[[Column], Column]


def _percentile_interval(
    replicates_df: DataFrame, stat_col: str, by: Keys, alpha: float, prefix: str
) -> DataFrame:
    """Compute the percentile interval of a statistic for each group.

    `percentile` buffers its input in memory, which is safe here because each group has only one row per replicate.
    """
    bounds = percentile(stat_col, [alpha / 2, 1 - alpha / 2])
    return replicates_df.groupBy(*by).agg(
        bounds[0].alias(f"{prefix}_low"), bounds[1].alias(f"{prefix}_high")
    )


def stratified_bootstrap(
    df: DataFrame,
    stratum_col: str,
    value_col: str,
    weights: Mapping,
    by: Keys = (),
    replicates: int = 2000,
    alpha: float = 0.05,
    seed: Seed = 0,
) -> DataFrame:
    """Compute the stratum-weighted `difference` in means and its confidence interval.

    Units are resampled within each arm and stratum. Groups missing a stratum in either arm are dropped.
    """
    stratum_keys = [*by, "pilot", stratum_col]
    is_valid = lookup(stratum_col, weights).isNotNull() & col(value_col).isNotNull()
    units_df = checkpoint(df.where(is_valid).select(*stratum_keys, value_col))
    signed_term = (
        when(col("pilot"), 1).otherwise(-1)
        * lookup(stratum_col, weights)
        * try_divide("total", "n")
    )
    difference = when(count(signed_term) == 2 * len(weights), F.sum(signed_term)).alias(
        "difference"
    )

    totals_df = units_df.groupBy(*stratum_keys).agg(
        count("*").alias("n"), F.sum(value_col).alias("total")
    )
    observed_df = totals_df.groupBy(*by).agg(
        *[F.sum(in_arm(arm, "n")).alias(f"n_{arm}") for arm in ARMS], difference
    )
    resampled_df = replicate_totals(
        units_df, [value_col], replicates, stratum_keys, {"total": value_col}, seed=seed
    )
    ci_df = _percentile_interval(
        resampled_df.groupBy(*by, "replicate").agg(difference),
        "difference",
        by,
        alpha,
        "ci",
    )
    return join_group_values(
        observed_df.where(col("difference").isNotNull()), ci_df, by
    )


def _bootstrap_quantile_ranks(
    size: int, seed: int, quantile: float, replicates: int
) -> list[list[int]]:
    """Return the pair of ranks that bracket the quantile, first for the observed data and then for each replicate.

    The k-th order statistic of n uniform draws follows Beta(k, n - k + 1), so the ranks can be sampled directly
    without materializing the resample.
    """
    rng = np.random.default_rng(seed % 2**64)
    lower_rank = math.floor((size - 1) * quantile) + 1
    lower_draws = rng.beta(lower_rank, size - lower_rank + 1, replicates)
    upper_draws = (
        lower_draws + (1 - lower_draws) * rng.beta(1, size - lower_rank, replicates)
        if lower_rank < size
        else lower_draws
    )
    sampled_ranks = (
        np.ceil(np.column_stack([lower_draws, upper_draws]) * size)
        .clip(1, size)
        .astype(int)
    )
    return [[lower_rank, min(lower_rank + 1, size)], *sampled_ranks.tolist()]


def _rank_within_arms(df: DataFrame, value_col: str, by: Keys) -> DataFrame:
    arm_keys = [*by, "pilot"]
    return with_row_numbers(
        df.select(*arm_keys, value_col).dropna(subset=["pilot", value_col]),
        arm_keys,
        [value_col],
    )


def _compare_arms(stats_df: DataFrame, by: Keys, alpha: float) -> DataFrame:
    """Compute the observed difference and its confidence interval from each arm's `n` and `value` per replicate.

    Replicate 0 is the observed data.
    """
    arm_aggs = [
        F.max(in_arm(arm, name)).alias(f"{name}_{arm}")
        for name in ("n", "value")
        for arm in ARMS
    ]
    replicates_df = (
        stats_df.groupBy(*by, "replicate")
        .agg(*arm_aggs)
        .dropna(subset=[f"n_{arm}" for arm in ARMS])
    )
    replicates_df = checkpoint(
        replicates_df.withColumn(
            "difference", col("value_pilot") - col("value_control")
        )
    )
    ci_df = _percentile_interval(
        replicates_df.where(col("replicate") > 0), "difference", by, alpha, "ci"
    )
    return join_group_values(
        replicates_df.where(col("replicate") == 0).drop("replicate"), ci_df, by
    )


def quantile_bootstrap(
    df: DataFrame,
    value_col: str,
    quantile: float,
    by: Keys,
    replicates: int,
    alpha: float,
    seed: Seed,
) -> DataFrame:
    """Compute each arm's interpolated quantile, their `difference` and its confidence interval.

    Groups missing an arm are dropped.
    """

    @pandas_udf("array<array<bigint>>")
    def sample_ranks(sizes: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_quantile_ranks(*size_and_seed, quantile, replicates)
                for size_and_seed in zip(sizes.tolist(), seeds.tolist())
            ]
        )

    arm_keys = [*by, "pilot"]
    ranked_df = checkpoint(_rank_within_arms(df, value_col, by))
    sizes_df = ranked_df.groupBy(*arm_keys).agg(count("*").alias("n"))
    sampled_df = sizes_df.select(
        "*",
        posexplode(sample_ranks("n", seeded_hash(seed, *arm_keys))).alias(
            "replicate", "ranks"
        ),
    )
    bounds_df = join_group_values(
        sampled_df.withColumn("rank", explode("ranks")),
        ranked_df,
        [*arm_keys, "rank"],
        "inner",
    )
    interpolated = F.min(value_col) + (F.max(value_col) - F.min(value_col)) * (
        (col("n") - 1) * quantile % 1
    )
    return _compare_arms(
        bounds_df.groupBy(*arm_keys, "replicate", "n").agg(interpolated.alias("value")),
        by,
        alpha,
    )


def aggregate_bootstrap(
    df: DataFrame,
    value_col: str,
    agg_func: Aggregate,
    by: Keys,
    replicates: int,
    alpha: float,
    seed: Seed,
) -> DataFrame:
    """Run a Poisson bootstrap of any Spark aggregate, returning the same columns as `quantile_bootstrap`.

    Each unit is repeated a Poisson-distributed number of times per replicate. The repeated rows feed directly into
    partial aggregation, so only the aggregation buffers are shuffled. Prefer aggregates with a small buffer, such as
    `stddev` or `percentile_approx`.
    """
    arm_keys = [*by, "pilot"]
    units_df = _rank_within_arms(df, value_col, by).select(
        *arm_keys, value_col, seeded_hash(seed, *arm_keys, "rank").alias("_unit")
    )
    repartitioned_df = units_df.repartition(parallelism(df.sparkSession), "_unit")
    replicates_df = repartitioned_df.withColumn(
        "replicate", explode(sequence(lit(0), lit(replicates)))
    )
    repeat_count = when(col("replicate") == 0, 1).otherwise(
        poisson(1.0, uniform("copies", "_unit", "replicate"))
    )
    resampled_df = replicates_df.withColumn(
        value_col, explode(array_repeat(value_col, repeat_count))
    )
    statistic = nan_to_null(agg_func(col(value_col)).cast("double")).alias("value")
    return _compare_arms(
        resampled_df.groupBy(*arm_keys, "replicate").agg(
            count("*").alias("n"), statistic
        ),
        by,
        alpha,
    )


def excludes_zero() -> Column:
    """Return whether the interval from `ci_low` to `ci_high` excludes 0, or false if the interval is null."""
    return coalesce((col("ci_low") > 0) | (col("ci_high") < 0), lit(False))


def bootstrap_diff_test(
    df: DataFrame,
    value_col: str,
    by: Keys = (),
    replicates: int = 1000,
    alpha: float = 0.05,
    seed: Seed = 0,
    stat: str | float | Aggregate = "mean",
) -> DataFrame:
    """Bootstrap the difference in a statistic between arms. It is `significant` if its confidence interval excludes 0.

    `stat` is "mean", "median", a quantile, or an aggregate function to apply to the value column, such as `F.stddev`.
    """
    if stat == "mean":
        single_stratum_df = df.withColumn("_stratum", lit(0))
        result_df = stratified_bootstrap(
            single_stratum_df,
            "_stratum",
            value_col,
            {0: 1.0},
            by,
            replicates,
            alpha,
            seed,
        )
    elif stat == "median" or (isinstance(stat, float) and 0 <= stat <= 1):
        result_df = quantile_bootstrap(
            df,
            value_col,
            0.5 if stat == "median" else stat,
            by,
            replicates,
            alpha,
            seed,
        )
    elif callable(stat):
        result_df = aggregate_bootstrap(
            df, value_col, stat, by, replicates, alpha, seed
        )
    else:
        raise ValueError(
            f"unknown statistic {stat!r}; use 'mean', 'median', a quantile in [0.0, 1.0] or a function"
        )
    return result_df.drop("value_control", "value_pilot").withColumn(
        "significant", excludes_zero()
    )


def _shape_statistics() -> Column:
    """Return a generator column that emits one row for the mean and one for the skewness.

    Both are derived from `m1` to `m3`, the power sums of the deviations from `centre`.
    """
    m1, m2, m3 = (try_divide(f"m{power}", "n") for power in (1, 2, 3))
    variance = m2 - m1**2
    skewness = when(
        variance > 1e-12 * m2, (m3 - 3 * m1 * m2 + 2 * m1**3) / variance**1.5
    )
    return stack_variants(
        "statistic", "estimate", {"mean": col("centre") + m1, "skewness": skewness}
    )


def bootstrap_ci(
    df: DataFrame,
    value_col: str,
    by: Keys = (),
    replicates: int = 2000,
    alpha: float = 0.05,
    seed: Seed = 0,
) -> DataFrame:
    """Compute percentile and basic (reflected) bootstrap intervals for the mean and skewness of a column."""
    units_df = checkpoint(df.select(*by, value_col).dropna(subset=[value_col]))
    means_df = checkpoint(
        units_df.groupBy(*by).agg(
            when(has_multiple_values(value_col), avg(value_col))
            .otherwise(F.min(value_col))
            .alias("centre")
        )
    )
    centred_df = join_group_values(units_df, means_df, by).withColumn(
        "distance", col(value_col) - col("centre")
    )
    powers = {f"m{power}": col("distance") ** power for power in (1, 2, 3)}
    power_sums = [F.sum(expr).alias(name) for name, expr in powers.items()]
    totals_df = centred_df.groupBy(*by, "centre").agg(
        count("*").alias("n"), *power_sums
    )
    resampled_df = join_group_values(
        replicate_totals(centred_df, ["distance"], replicates, by, powers, seed=seed),
        means_df,
        by,
    )

    keys = [*by, "statistic"]
    ci_df = _percentile_interval(
        resampled_df.select(*by, _shape_statistics()), "estimate", keys, alpha, "pct"
    )
    twice_estimate = 2 * col("estimate")
    return join_group_values(
        totals_df.select(*by, _shape_statistics()), ci_df, keys
    ).withColumns(
        {
            "reflected_low": twice_estimate - col("pct_high"),
            "reflected_high": twice_estimate - col("pct_low"),
        }
    )
