"""Variance reduction: post-stratification, CUPED (Deng et al. 2013) and learned proxy metrics."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_samp,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from tillwise.experiments.metrics import before, enrollment_period, period_totals
from tillwise.experiments.significance import (
    Z_95,
    Sample,
    pivot_arms,
    t_test,
    welch_dof,
)
from tillwise.experiments.sweep import (
    normal_equations_by_period,
    compute_constant_intervals,
    join_interval_totals,
)
from tillwise.functions.columns import lookup, or_zero, has_multiple_values
from tillwise.functions.distributions import student_p
from tillwise.functions.hashing import Seed
from tillwise.models.ridge import (
    as_square,
    fit_ridge,
    linear_prediction,
    normal_equations,
    r_squared,
    solve_groups,
    solve_ridge,
)
from tillwise.operators.ordered import with_row_numbers
from tillwise.operators.relational import (
    Keys,
    join_group_values,
    alias_columns,
    with_group_aggregates,
)
from tillwise.operators.sampling import random_label
from tillwise.sources.storage import checkpoint

_HISTORY_DAYS = 91


def stratified_estimate(
    df: DataFrame, stratum: str, value: str, weights: Mapping, by: Keys = ()
) -> DataFrame:
    """Return the sample size `n`, the weighted `mean` and the `variance` of that mean, given known stratum weights.

    Units in strata missing from `weights` are ignored. Mean and variance are null unless every stratum has at least
    two units.
    """
    strata = df.filter(lookup(stratum, weights).isNotNull()).groupBy(*by, stratum)
    strata = strata.agg(
        *alias_columns(Sample.of_values(col(value))._asdict())
    ).withColumn("weight", lookup(stratum, weights))
    has_all_strata = count("var") == len(weights)
    return strata.groupBy(*by).agg(
        F.sum("n").alias("n"),
        when(has_all_strata, F.sum(col("weight") * col("mean"))).alias("mean"),
        when(has_all_strata, F.sum(col("weight") * col("var")) / F.sum("n")).alias(
            "variance"
        ),
    )


def poststratified_test(
    df: DataFrame, stratum: str, value: str, weights: Mapping, by: Keys = ()
) -> DataFrame:
    """Compare the arms' stratified means, with a 95% confidence interval and a two-sided Welch's t-test."""
    arms = pivot_arms(
        stratified_estimate(df, stratum, value, weights, [*by, "pilot"]),
        by,
        "n",
        "mean",
        "variance",
    )
    difference = col("mean_pilot") - col("mean_control")
    std_error = sqrt(col("variance_pilot") + col("variance_control"))
    dof = welch_dof(col("variance_control"), col("variance_pilot"))
    return arms.fillna(0, ["n_control", "n_pilot"]).select(
        *by,
        "n_control",
        "n_pilot",
        difference.alias("difference"),
        std_error.alias("std_error"),
        (difference - Z_95 * std_error).alias("ci_low"),
        (difference + Z_95 * std_error).alias("ci_high"),
        student_p(try_divide(difference, std_error), dof).alias("p_value"),
    )


def cuped(df: DataFrame, value: str, covariate: str, by: Keys = ()) -> DataFrame:
    """Add `theta` and `<value>_cuped` = value - theta * covariate.

    Theta is the group's sample covariance divided by the covariate's population variance, or 0 for a constant covariate.
    The covariate is not centred, which shifts both arms equally.
    """
    theta = when(
        has_multiple_values(covariate),
        try_divide(covar_samp(covariate, value), var_pop(covariate)),
    ).otherwise(0.0)
    adjusted = col(value) - col("theta") * col(covariate)
    return with_group_aggregates(checkpoint(df), by, theta=theta).withColumn(
        f"{value}_cuped", adjusted
    )


def _apply_cuped_models(
    df: DataFrame, models: DataFrame, features: Sequence[str], value: str, by: Keys
) -> DataFrame:
    prediction = or_zero(linear_prediction(features, col("coefficients")))
    predicted = join_group_values(df, models, by).withColumn("covariate", prediction)
    return cuped(predicted.drop("coefficients"), value, "covariate", by)


def cuped_predicted(
    df: DataFrame,
    training: DataFrame,
    features: Sequence[str],
    value: str,
    by: Keys = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Apply CUPED with a ridge prediction as the `covariate`, fitted per group on units outside the experiment."""
    return _apply_cuped_models(
        df, fit_ridge(training, features, value, by, penalty), features, value, by
    )


def _stable_difference(whole: Column, part: Column) -> Column:
    """Subtract two sums, returning 0 when the difference is within floating-point error."""
    difference = whole - or_zero(part)
    return when(F.abs(difference) > 1e-13 * F.abs(whole), difference).otherwise(0.0)


def spend_with_predicted_covariate(
    enrolled: DataFrame, shoppers: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return members' `spend`, CUPED-adjusted by a prediction from their profile and purchase history.

    Each experiment's model is trained on all shoppers not enrolled in it. Its normal equations are those of all
    shoppers in the period, computed for every period in one sweep, minus those of the members.
    """
    experiment_keys = ["experiment_id"]
    period_keys = ["start_day", "n_offer_days"]
    calendar = enrolled.groupBy(*experiment_keys).agg(
        F.min(struct(*period_keys)).alias("period")
    )
    calendar = checkpoint(calendar.select(*experiment_keys, "period.*"))
    periods = checkpoint(
        with_row_numbers(
            calendar.select(*period_keys).distinct(), [], period_keys[::-1], "number"
        )
    )
    period_numbers = calendar.join(periods, period_keys).select(
        *experiment_keys, "number"
    )

    start = col("start_day")
    windows = {
        "": enrollment_period(),
        "recent_": before(),
        "usual_": (start - _HISTORY_DAYS, start),
    }
    measures = {"spend": F.sum("purchase_sum"), "purchases": count("*")}
    intervals = checkpoint(
        compute_constant_intervals(receipts, periods, measures, windows)
    )
    age = when(col("age").between(1, 110), col("age"))
    profiles = shoppers.select(
        "customer_id",
        "gender",
        age.alias("age"),
        age.isNotNull().cast("int").alias("has_age"),
    )

    features = [
        "gender",
        "age",
        "has_age",
        "recent_spend",
        "recent_purchases",
        "usual_spend",
        "usual_purchases",
    ]
    members = join_group_values(
        enrolled.select(*experiment_keys, "customer_id"),
        period_numbers,
        experiment_keys,
    ).join(profiles, "customer_id")
    member_grams = normal_equations(
        join_interval_totals(members, intervals), features, "spend", experiment_keys
    )
    grams = period_numbers.join(
        normal_equations_by_period(profiles, intervals, periods, features, "spend"),
        "number",
    )
    grams = grams.join(
        member_grams.toDF(*experiment_keys, "inside"), experiment_keys, "left"
    )
    non_member_grams = grams.select(
        *experiment_keys, zip_with("gram", "inside", _stable_difference).alias("gram")
    )
    models = solve_groups(non_member_grams.filter(col("gram")[0] > 0))
    units = period_totals(enrolled, receipts, measures, windows).join(
        profiles, "customer_id", "left"
    )
    return _apply_cuped_models(units, models, features, "spend", experiment_keys)


def with_t_stat(df: DataFrame, value: str, by: Keys = ()) -> DataFrame:
    """Add the group's t-statistic to each row as `t_stat`."""
    return join_group_values(df, t_test(df, value, by).select(*by, "t_stat"), by)


class ProxyModel(NamedTuple):
    features: tuple[str, ...]
    coefficients: list[float]
    held_out_r2: float | None

    def predict(self) -> Column:
        return linear_prediction(self.features, self.coefficients)


def fit_proxy_models(
    history: DataFrame,
    key: str,
    subsets: Sequence[Sequence[str]],
    target: str,
    test_fraction: float = 0.2,
    penalty: float = 1.0,
    seed: Seed = 0,
) -> list[ProxyModel]:
    """Fit a ridge model of a long-term target on each subset of early features, sorted by best held-out R-squared.

    A single aggregation covers all subsets, since each model's Gram matrix is a submatrix of the full one.
    """
    features = list(dict.fromkeys(name for subset in subsets for name in subset))
    labelled = history.withColumn(
        "sample", random_label([key], {"test": test_fraction}, seed=seed)
    )
    grams = dict.fromkeys(("train", "test"), np.zeros((len(features) + 2,) * 2))
    grams |= {
        row.sample: as_square(row.gram)
        for row in normal_equations(labelled, features, target, ["sample"]).collect()
    }
    models = []
    for subset in subsets:
        indices = [0, *(features.index(name) + 1 for name in subset), -1]
        coefficients = solve_ridge(grams["train"][np.ix_(indices, indices)], penalty)
        test_r2 = r_squared(grams["test"][np.ix_(indices, indices)], coefficients)
        models.append(ProxyModel(tuple(subset), coefficients.tolist(), test_r2))
    return sorted(
        models,
        key=lambda model: np.inf if model.held_out_r2 is None else -model.held_out_r2,
    )


def proxy_metric_test(
    df: DataFrame, model: ProxyModel, is_active: Column, output_col: str, by: Keys = ()
) -> DataFrame:
    """Add each unit's predicted long-term metric (0 for inactive units) and the group's `t_stat` for that metric."""
    predicted = checkpoint(
        df.withColumn(output_col, when(is_active, model.predict()).otherwise(0.0))
    )
    return with_t_stat(predicted, output_col, by)
