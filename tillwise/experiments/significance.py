"""Significance tests and confidence intervals computed from per-arm aggregates."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from tillwise.functions.columns import (
    Col,
    as_column,
    clamp,
    stack_variants,
    total,
    has_multiple_values,
)
from tillwise.functions.distributions import normal_two_sided_p, student_p
from tillwise.functions.hashing import hash_bucket
from tillwise.operators.ordered import RunningAggregate, scan
from tillwise.operators.relational import Keys, join_group_values

ARMS = {"control": False, "pilot": True}
Z_95 = 1.96


def in_arm(arm: str, value: Col) -> Column:
    """Return `value` for rows in the given arm and null otherwise."""
    return when(col("pilot") == ARMS[arm], as_column(value))


def pivot_arms(per_arm: DataFrame, by: Keys, *columns: str) -> DataFrame:
    """Pivot one row per arm into `<column>_control` and `<column>_pilot` columns."""
    return per_arm.groupBy(*by).agg(
        *[
            F.max(in_arm(arm, name)).alias(f"{name}_{arm}")
            for name in columns
            for arm in ARMS
        ]
    )


class Sample(NamedTuple):
    """An arm's size, mean and sample variance; the variance is null for fewer than two values."""

    n: Column
    mean: Column
    var: Column

    @classmethod
    def of_arm(cls, arm: str) -> "Sample":
        return cls(*(col(f"{field}_{arm}") for field in cls._fields))

    @classmethod
    def of_values(cls, value: Column) -> "Sample":
        """Build the statistics as aggregate expressions over a column."""
        variance = when(has_multiple_values(value), var_samp(value)).when(
            count(value) > 1, 0.0
        )
        return cls(count(value), avg(value), variance)

    @classmethod
    def of_totals(cls, n: Col, value_sum: Col, sum_squares: Col) -> "Sample":
        """Build the statistics from a count, sum and sum of squares. Variance within rounding error is set to 0."""
        n, value_sum, sum_squares = map(as_column, (n, value_sum, sum_squares))
        mean = try_divide(value_sum, n)
        centered_squares = sum_squares - value_sum * mean
        return cls(
            n,
            mean,
            when(
                n > 1,
                when(
                    centered_squares > 1e-13 * sum_squares, centered_squares / (n - 1)
                ).otherwise(0.0),
            ),
        )

    def columns(self, arm: str) -> list[Column]:
        return [
            column.alias(f"{field}_{arm}") for field, column in zip(self._fields, self)
        ]


def summarize_arms(df: DataFrame, value: Col, by: Keys = ()) -> DataFrame:
    """Compute both arms' `n_`, `mean_` and `var_` columns per group, ignoring null values."""
    value = as_column(value).cast("double")
    return df.groupBy(*by).agg(
        *[
            column
            for arm in ARMS
            for column in Sample.of_values(in_arm(arm, value)).columns(arm)
        ]
    )


def welch_dof(control_variance: Column, pilot_variance: Column) -> Column:
    """Compute the Welch-Satterthwaite degrees of freedom from the variances of the two means."""
    denominator = try_divide(control_variance**2, col("n_control") - 1) + try_divide(
        pilot_variance**2, col("n_pilot") - 1
    )
    return try_divide((control_variance + pilot_variance) ** 2, denominator)


def compare_means(arm_stats: DataFrame, equal_var: bool = True) -> DataFrame:
    """Run Student's or Welch's t-test on the output of `summarize_arms`.

    Adds `difference`, `std_error`, `dof`, `t_stat` and `p_value`. The statistic is null if an arm has fewer
    than two values or both arms are constant.
    """
    control = Sample.of_arm("control")
    pilot = Sample.of_arm("pilot")
    if equal_var:
        dof = (control.n + pilot.n - 2).cast("double")
        pooled_variance = try_divide(
            (control.n - 1) * control.var + (pilot.n - 1) * pilot.var, dof
        )
        variance = try_divide(pooled_variance, control.n) + try_divide(
            pooled_variance, pilot.n
        )
    else:
        mean_variances = try_divide(control.var, control.n), try_divide(
            pilot.var, pilot.n
        )
        dof = welch_dof(*mean_variances)
        variance = mean_variances[0] + mean_variances[1]
    return (
        arm_stats.withColumns(
            {
                "difference": pilot.mean - control.mean,
                "std_error": sqrt(variance),
                "dof": dof,
            }
        )
        .withColumn("t_stat", try_divide("difference", "std_error"))
        .withColumn("p_value", student_p("t_stat", "dof"))
    )


def t_test(
    df: DataFrame, value: Col, by: Keys = (), equal_var: bool = True
) -> DataFrame:
    return compare_means(summarize_arms(df, value, by), equal_var)


def t_test_from_totals(
    df: DataFrame, n: Col, value_sum: Col, sum_squares: Col, by: Keys = ()
) -> DataFrame:
    """Run Student's t-test on pre-aggregated rows, each holding a count, sum and sum of squares."""
    samples = {
        arm: Sample.of_totals(
            *(total(in_arm(arm, stat)) for stat in (n, value_sum, sum_squares))
        )
        for arm in ARMS
    }
    return compare_means(
        df.groupBy(*by).agg(
            *[
                column
                for arm, sample in samples.items()
                for column in sample.columns(arm)
            ]
        )
    )


def zero_padded_t_test(
    df: DataFrame, value: str, arm_sizes: DataFrame, by: Keys = ()
) -> DataFrame:
    """Run Student's t-test when only buyers are logged, padding each arm with zeros to its `size` in `arm_sizes`."""
    arm_keys = [*by, "pilot"]
    buyer_totals = df.groupBy(*arm_keys).agg(
        F.sum(value).alias("_sum"), F.sum(col(value) ** 2).alias("_squares")
    )
    return t_test_from_totals(
        join_group_values(arm_sizes, buyer_totals, arm_keys),
        "size",
        "_sum",
        "_squares",
        by,
    )


def bucket_test(
    df: DataFrame,
    key: str,
    value: str,
    by: Keys = (),
    buckets: int = 100,
    salt: str = "bucket",
) -> DataFrame:
    """Run Student's t-test on hash-bucket totals, scaled to a per-unit mean so arms of unequal size are comparable.

    Empty buckets count as zeros. Groups missing either arm are omitted.
    """
    bucket_totals = df.groupBy(*by, "pilot", hash_bucket(key, buckets, salt))
    bucket_totals = bucket_totals.agg(
        count("*").alias("units"), total(value).alias("amount")
    )
    scale = buckets / F.sum("units")
    arm_totals = bucket_totals.groupBy(*by, "pilot").agg(
        (F.sum("amount") * scale).alias("_sum"),
        (F.sum(col("amount") ** 2) * scale**2).alias("_squares"),
    )
    return t_test_from_totals(arm_totals, lit(buckets), "_sum", "_squares", by).filter(
        col("difference").isNotNull()
    )


def is_significant(p_value: Col = "p_value", alpha: float = 0.05) -> Column:
    """Return whether the p-value is below `alpha`; a null p-value is not significant."""
    return coalesce(as_column(p_value) < alpha, lit(False))


def experiment_report(
    df: DataFrame, metrics: Mapping[str, Col], by: Keys = (), alpha: float = 0.05
) -> DataFrame:
    """Run Student's and Welch's t-tests on each named metric. Units with a null value are excluded from that metric."""
    metric_cols = {
        name: as_column(metric).cast("double") for name, metric in metrics.items()
    }
    arm_stats = summarize_arms(
        df.select(*by, "pilot", stack_variants("metric", "value", metric_cols)),
        "value",
        [*by, "metric"],
    )
    student_results = compare_means(arm_stats).withColumnsRenamed(
        {"t_stat": "student_t", "p_value": "student_p"}
    )
    return compare_means(student_results, equal_var=False).select(
        *by,
        "metric",
        "n_control",
        "n_pilot",
        "mean_control",
        "mean_pilot",
        "student_t",
        "student_p",
        col("t_stat").alias("welch_t"),
        col("dof").alias("welch_df"),
        col("p_value").alias("welch_p"),
        is_significant("student_p", alpha).alias("has_effect"),
    )


def proportion_ci(df: DataFrame, success: Col, by: Keys = ()) -> DataFrame:
    """Compute the success `rate` and its 95% normal-approximation confidence interval, clipped to [0, 1]."""
    counts = df.groupBy(*by).agg(
        count("*").alias("n_trials"), count_if(success).alias("n_successes")
    )
    rate = try_divide("n_successes", "n_trials")
    margin = Z_95 * sqrt(try_divide(rate * (1 - rate), "n_trials"))
    return counts.withColumns(
        {
            "rate": rate,
            "ci_low": clamp(rate - margin, 0.0, 1.0),
            "ci_high": clamp(rate + margin, 0.0, 1.0),
        }
    )


def mann_whitney(df: DataFrame, value: Col, by: Keys = ()) -> DataFrame:
    """Run a two-sided Mann-Whitney U test with tie and continuity corrections, using counts per distinct value."""
    counts = df.filter(as_column(value).isNotNull()).groupBy(
        *by, as_column(value).alias("value")
    )
    counts = counts.agg(
        count_if(~col("pilot")).alias("controls"), count_if("pilot").alias("pilots")
    )
    ranked = scan(
        counts,
        by,
        ["value"],
        lower_controls=RunningAggregate("sum", "controls", "before"),
    )
    tie_count = (col("controls") + col("pilots")).cast("double")
    rank_stats = ranked.groupBy(*by).agg(
        F.sum("controls").alias("n_control"),
        F.sum("pilots").alias("n_pilot"),
        F.sum(col("pilots") * (col("lower_controls") + col("controls") / 2)).alias(
            "u_pilot"
        ),
        when(count("*") > 1, F.sum(tie_count**3 - tie_count)).alias("_ties"),
    )
    n_total = (col("n_control") + col("n_pilot")).cast("double")
    n_pairs = col("n_control").cast("double") * col("n_pilot")
    variance = (
        n_pairs / 12 * (n_total + 1 - try_divide("_ties", n_total * (n_total - 1)))
    )
    u_deviation = greatest(F.abs(col("u_pilot") - n_pairs / 2) - 0.5, lit(0.0))
    results = rank_stats.withColumn(
        "z_stat", try_divide(u_deviation, sqrt(variance))
    ).drop("_ties")
    return results.withColumn("p_value", normal_two_sided_p("z_stat"))
