"""Tests for ratio metrics, such as the average check, whose events are not independent.

Input has one row per user: `x` is the sum of their values, `y` the count and `xx` the sum of squares.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tillwise.experiments.significance import (
    ARMS,
    in_arm,
    pivot_arms,
    t_test,
    t_test_from_totals,
)
from tillwise.experiments.variance import cuped
from tillwise.functions.columns import stack_variants, has_multiple_values
from tillwise.functions.distributions import normal_two_sided_p
from tillwise.functions.hashing import Seed
from tillwise.operators.relational import (
    Keys,
    join_group_values,
    union_tagged,
    with_group_aggregates,
)
from tillwise.operators.resampling import replicate_totals
from tillwise.sources.storage import checkpoint


def ratio_measures(value: str) -> dict[str, Column]:
    """Return the aggregates that `period_totals` uses to build this module's input."""
    return {"x": F.sum(value), "y": count(value), "xx": F.sum(col(value) * col(value))}


def _arm_ratio(arm: str) -> Column:
    return try_divide(F.sum(in_arm(arm, "x")), F.sum(in_arm(arm, "y")))


def ratio_mean_tests(users: DataFrame, by: Keys = ()) -> DataFrame:
    """Run two naive baselines, labeled by `method`: Student's t-test on individual events and on per-user means."""
    tests = {
        "receipt": t_test_from_totals(users, "y", "x", "xx", by),
        "user_mean": t_test(users, try_divide("x", "y"), by),
    }
    value_cols = [col(f"mean_{arm}").alias(f"value_{arm}") for arm in ARMS]
    return union_tagged(tests, "method").select(
        *by, "method", *value_cols, col("t_stat").alias("statistic"), "p_value"
    )


def ratio_delta_test(users: DataFrame, by: Keys = ()) -> DataFrame:
    """Run a z-test of sum(x) / sum(y) with delta-method variance, over users who have events."""
    x, y = (when(col("y") > 0, col(name)) for name in ("x", "y"))
    mean_x, mean_y = avg(x), avg(y)
    unit_variance = (
        var_pop(x) / mean_y**2
        + mean_x**2 * var_pop(y) / mean_y**4
        - 2 * mean_x * covar_samp(x, y) / mean_y**3
    )
    arm_stats = users.groupBy(*by, "pilot").agg(
        (F.sum(x) / F.sum(y)).alias("value"),
        try_divide(unit_variance, count(y)).alias("variance"),
    )
    variance = col("variance_control") + col("variance_pilot")
    statistic = when(
        variance > 0, (col("value_pilot") - col("value_control")) / sqrt(variance)
    )
    results = pivot_arms(arm_stats, by, "value", "variance").withColumn(
        "statistic", statistic
    )
    return results.select(
        *by,
        "value_control",
        "value_pilot",
        "statistic",
        normal_two_sided_p("statistic").alias("p_value"),
    )


def ratio_bootstrap_test(
    users: DataFrame, by: Keys = (), replicates: int = 1000, seed: Seed = 0
) -> DataFrame:
    """Run a z-test of the ratio with a user-level bootstrap standard error. Each arm needs two active users."""
    active_users = checkpoint(users.filter(col("y") > 0).select(*by, "pilot", "x", "y"))
    difference = (_arm_ratio("pilot") - _arm_ratio("control")).alias("difference")
    user_ratio = col("x") / col("y")
    observed = active_users.groupBy(*by).agg(
        *[count(in_arm(arm, "x")).alias(f"n_{arm}") for arm in ARMS],
        difference,
        (
            has_multiple_values(in_arm("control", user_ratio))
            | has_multiple_values(in_arm("pilot", user_ratio))
        ).alias("_varies"),
    )
    resampled = replicate_totals(
        active_users, ["x", "y"], replicates, [*by, "pilot"], seed=seed
    )
    bootstrap_std = (
        resampled.groupBy(*by, "replicate")
        .agg(difference)
        .groupBy(*by)
        .agg(stddev_pop("difference").alias("_std"))
    )
    return (
        join_group_values(
            observed.filter(least("n_control", "n_pilot") >= 2), bootstrap_std, by
        )
        .withColumn("std_error", when(col("_varies"), col("_std")).otherwise(0.0))
        .withColumn("z_stat", try_divide("difference", "std_error"))
        .withColumn("p_value", normal_two_sided_p("z_stat"))
        .drop("_varies", "_std")
    )


def linearize_metric(
    users: DataFrame, by: Keys = (), kappa: float | None = None, arm: str | None = None
) -> DataFrame:
    """Add `kappa` and `linearized` = x - kappa * y, a per-user proxy for the ratio (Budylin et al. 2018).

    `kappa` defaults to the ratio of the whole group, or of `arm` within the group if specified.
    """
    if kappa is not None:
        with_kappa = users.withColumn("kappa", lit(float(kappa)))
    else:
        kappa_estimate = _arm_ratio(arm) if arm else try_divide(F.sum("x"), F.sum("y"))
        with_kappa = with_group_aggregates(checkpoint(users), by, kappa=kappa_estimate)
    return with_kappa.withColumn("linearized", col("x") - col("kappa") * col("y"))


def linearized_test(
    users: DataFrame, by: Keys = (), kappa: float | None = None
) -> DataFrame:
    """Run Student's t-test on the linearized `metric`, estimating kappa from the control arm by default.

    If the input has `pre_x` and `pre_y`, the pre-experiment period is linearized with the same kappa and a
    second row tests the CUPED-adjusted metric.
    """
    linearized = linearize_metric(users, by, kappa, arm="control")
    metrics = {"linearized": "linearized"}
    if {"pre_x", "pre_y"} <= set(users.columns):
        with_covariate = linearized.withColumn(
            "_earlier", col("pre_x") - col("kappa") * col("pre_y")
        )
        linearized = cuped(with_covariate, "linearized", "_earlier", by)
        metrics = metrics | {"cuped": "linearized_cuped"}
    unpivoted = linearized.select(
        *by, "pilot", "kappa", stack_variants("metric", "value", metrics)
    )
    return t_test(unpivoted, "value", [*by, "metric", "kappa"])
