"""Estimate a test's error rates on a given metric by resampling and randomly re-splitting the observed units."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    percentile,
    try_divide,
    when,
)

from tillwise.experiments.significance import (
    ARMS,
    Sample,
    compare_means,
    in_arm,
    is_significant,
    pivot_arms,
    t_test,
)
from tillwise.functions.columns import stack_variants
from tillwise.functions.hashing import Seed
from tillwise.operators.relational import (
    Keys,
    join_group_values,
    cross_join_values,
    alias_columns,
)
from tillwise.operators.resampling import RANDOM_SPLIT, replicate_totals
from tillwise.sources.storage import checkpoint


def resampled_error_rates(
    df: DataFrame,
    value_col: str,
    effects_pct: Sequence[float] = (0,),
    by: Keys = (),
    replicates: int = 10_000,
    alpha: float = 0.05,
    noise: float = 0.0,
    seed: Seed = 0,
) -> DataFrame:
    """Estimate the type I and type II error rates of Welch's t-test by resampling the observed arms.

    At effect 0, `error_rate` is the fraction of resamples that reject the null (type I). At other effects, the pilot
    arm is scaled first and it is the fraction that fail to reject (type II). With `noise`, the effect is instead added
    to each unit as a mean shift plus independent noise of `noise` times the pilot's standard deviation.
    Effects are applied to each resample's moments, so one pass covers them all. Each arm needs at least two units.
    """
    units_df = checkpoint(df.select(*by, "pilot", value_col).dropna(subset=[value_col]))
    sum_exprs = {"total": value_col, "squares": col(value_col) ** 2}
    totals_df = replicate_totals(
        units_df, [value_col], replicates, [*by, "pilot"], sum_exprs, seed=seed
    )
    moments_df = totals_df.select(
        *by,
        "replicate",
        "pilot",
        *alias_columns(Sample.of_totals("n", "total", "squares")._asdict()),
    )
    samples_df = cross_join_values(
        pivot_arms(moments_df, [*by, "replicate"], *Sample._fields),
        "effect_pct",
        effects_pct,
    )

    no_effect = col("effect_pct") == 0
    mean_factor = 1 + col("effect_pct") / 100
    variance_factor = (
        when(no_effect, 1.0).otherwise(1 + noise**2) if noise else mean_factor**2
    )
    shifted_df = samples_df.withColumns(
        {
            "mean_pilot": col("mean_pilot") * mean_factor,
            "var_pilot": col("var_pilot") * variance_factor,
        }
    )
    is_error = (is_significant(alpha=alpha) == no_effect).cast("int")
    rates_df = (
        compare_means(shifted_df, equal_var=False)
        .groupBy(*by, "effect_pct")
        .agg(avg(is_error).alias("error_rate"))
    )

    sizes_df = units_df.groupBy(*by).agg(
        *[count(in_arm(arm, value_col)).alias(f"n_{arm}") for arm in ARMS]
    )
    error_kind = when(no_effect, "type_one").otherwise("type_two").alias("error_kind")
    testable_df = join_group_values(rates_df, sizes_df, by).filter(
        least("n_control", "n_pilot") >= 2
    )
    return testable_df.select(
        *by, "effect_pct", "n_control", "n_pilot", error_kind, "error_rate"
    )


def random_split_tests(
    units_df: DataFrame,
    metrics: Keys,
    num_splits: int,
    by: Keys = (),
    pilot_fraction: float | None = None,
    seed: Seed = 0,
) -> DataFrame:
    """Run Student's t-test for each `metric` and random A/A split `split_no`, where the true effect is zero.

    Each unit is assigned to the pilot arm with probability `pilot_fraction`, by default the group's observed fraction.
    """
    sum_exprs = {
        f"{prefix}_{name}": col(name) ** power
        for name in metrics
        for prefix, power in (("sum", 1), ("squares", 2))
    }
    fraction_expr = (
        avg(col("pilot").cast("int")) if pilot_fraction is None else lit(pilot_fraction)
    )
    overall_df = units_df.groupBy(*by).agg(
        fraction_expr.alias("_share"),
        count("*").alias("all_n"),
        *[F.sum(expr).alias(f"all_{name}") for name, expr in sum_exprs.items()],
    )
    overall_df = checkpoint(overall_df)
    with_fraction_df = join_group_values(units_df, overall_df.select(*by, "_share"), by)
    pilot_totals_df = replicate_totals(
        with_fraction_df,
        metrics,
        num_splits,
        by,
        sum_exprs,
        col("_share"),
        RANDOM_SPLIT,
        seed,
    )

    stack_args = ", ".join(
        f"'{name}', `sum_{name}`, `squares_{name}`, `all_sum_{name}`, `all_squares_{name}`"
        for name in metrics
    )
    stack_expr = F.expr(
        f"stack({len(metrics)}, {stack_args}) AS (metric, sum, squares, all_sum, all_squares)"
    )
    long_df = join_group_values(pilot_totals_df, overall_df, by).select(
        *by, "replicate", "n", "all_n", stack_expr
    )
    pilot = Sample.of_totals("n", "sum", "squares")
    control = Sample.of_totals(
        *(col(f"all_{name}") - col(name) for name in ("n", "sum", "squares"))
    )
    samples_df = long_df.select(
        *by,
        col("replicate").alias("split_no"),
        "metric",
        col("all_n").alias("n_units"),
        (col("all_sum") / col("all_n")).alias("mean_overall"),
        *control.columns("control"),
        *pilot.columns("pilot"),
    )
    return compare_means(samples_df)


def aa_calibration(
    df: DataFrame, value_col: str, by: Keys = (), num_splits: int = 1000, seed: Seed = 0
) -> DataFrame:
    """Run A/A tests on random 50/50 splits. For a calibrated test, `p_value` agrees with its empirical CDF `p_ecdf`."""
    tests_df = random_split_tests(
        checkpoint(df.select(*by, value_col)), [value_col], num_splits, by, 0.5, seed
    )
    ecdf_window = Window.partitionBy(*by, "metric").orderBy("p_value")
    ecdf = when(
        col("p_value").isNotNull(), count("p_value").over(ecdf_window) / num_splits
    )
    return tests_df.withColumn("p_ecdf", ecdf)


class MetricCounts(NamedTuple):
    summary: DataFrame
    splits: DataFrame


def significant_metric_count(
    df: DataFrame,
    metrics: Keys,
    by: Keys = (),
    num_splits: int = 1000,
    alpha: float = 0.05,
    seed: Seed = 0,
) -> MetricCounts:
    """Test whether more of a group's correlated metrics improved significantly than expected by chance.

    In the result, `summary` compares `observed_count` with the 95th percentile of its null distribution under random
    splits, and `splits` holds each split's `significant_count` and `largest_lift`. Each arm needs at least two units.
    """
    units_df = checkpoint(
        df.select(*by, "pilot", *[col(name).cast("double") for name in metrics])
    )
    improved_count = count_if(
        is_significant(alpha=alpha) & (col("difference") > 0)
    ).cast("int")
    null_dist = random_split_tests(
        units_df, metrics, num_splits, by, seed=seed
    ).groupBy(*by, "split_no")
    largest_lift = F.max(try_divide("difference", "mean_control"))
    null_dist = checkpoint(
        null_dist.agg(
            improved_count.alias("significant_count"),
            largest_lift.alias("largest_lift"),
        )
    )

    long_df = units_df.select(
        *by,
        "pilot",
        stack_variants("metric", "value", {name: name for name in metrics}),
    )
    tests_df = t_test(long_df, "value", [*by, "metric"]).filter(
        least("n_control", "n_pilot") >= 2
    )
    observed_df = tests_df.groupBy(*by).agg(improved_count.alias("observed_count"))
    threshold_df = null_dist.groupBy(*by).agg(
        percentile("significant_count", 0.95).alias("chance_count")
    )
    summary_df = join_group_values(observed_df, threshold_df, by).withColumn(
        "exceeds_chance", col("observed_count") > col("chance_count")
    )
    return MetricCounts(summary_df, null_dist)
