"""Average treatment effect estimation, uplift ranking metrics and audience selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tillwise.functions.columns import (
    Col,
    as_column,
    floor_div,
    floor_fraction,
    stack_variants,
)
from tillwise.functions.hashing import Seed, poisson, uniform
from tillwise.operators.ordered import (
    RunningAggregate,
    group_size,
    running_row_number,
    scan,
)
from tillwise.operators.relational import Keys, replicate_rows, with_group_aggregates
from tillwise.operators.resampling import replicate_totals
from tillwise.sources.storage import checkpoint


def _arm_mean(w: int, total: Col = "y", count: Col | None = None) -> Column:
    """Return an aggregate expression for an arm's mean outcome, from individual rows or partial sums and counts."""
    in_arm = col("w") == w
    arm_values = when(in_arm, as_column(total))
    return (
        avg(arm_values)
        if count is None
        else try_divide(F.sum(arm_values), F.sum(when(in_arm, as_column(count))))
    )


def _effect_columns(treated_mean: Column, control_mean: Column) -> list[Column]:
    return [
        (treated_mean - control_mean).alias("ate"),
        try_divide(treated_mean, control_mean).alias("ratio"),
    ]


def treatment_effect(df: DataFrame, outcomes: Mapping[str, Col]) -> DataFrame:
    """Return the treated and control means, their difference (`ate`) and their `ratio` for each named `outcome`."""
    long_df = df.select(
        "w",
        stack_variants(
            "outcome",
            "y",
            {name: as_column(y).cast("double") for name, y in outcomes.items()},
        ),
    )
    treated_mean = _arm_mean(1)
    control_mean = _arm_mean(0)
    return long_df.groupBy("outcome").agg(
        treated_mean.alias("mean_treated"),
        control_mean.alias("mean_control"),
        *_effect_columns(treated_mean, control_mean),
    )


def treatment_effect_ci(
    df: DataFrame,
    outcomes: Mapping[str, Col],
    sample_size: int = 5000,
    replicates: int = 30,
    seed: Seed = 0,
) -> DataFrame:
    """Return `treatment_effect` with bootstrap confidence intervals.

    Each interval is the mean plus or minus two standard deviations over resamples of `sample_size` units per arm.
    """
    units_df = checkpoint(
        df.select(
            "w",
            *[as_column(y).cast("double").alias(name) for name, y in outcomes.items()],
        )
    )
    outcome_cols = {name: name for name in outcomes}
    with_arm_size_df = with_group_aggregates(units_df, ["w"], _size=F.count("*"))
    totals_df = replicate_totals(
        with_arm_size_df,
        list(outcome_cols),
        replicates,
        ["w"],
        rate=sample_size / col("_size"),
        seed=seed,
    )
    long_df = totals_df.select(
        "replicate", "w", "n", stack_variants("outcome", "y", outcome_cols)
    )
    replicate_effects_df = long_df.groupBy("outcome", "replicate").agg(
        *_effect_columns(_arm_mean(1, "y", "n"), _arm_mean(0, "y", "n"))
    )
    ci_bounds = [
        (avg(effect) + z_score * stddev_pop(effect)).alias(f"{effect}_{bound}")
        for effect in ("ate", "ratio")
        for bound, z_score in (("low", -2), ("high", 2))
    ]
    return treatment_effect(units_df, outcome_cols).join(
        replicate_effects_df.groupBy("outcome").agg(*ci_bounds), "outcome"
    )


def _add_rank_columns(df: DataFrame, order_by: Sequence[Col], by: Keys) -> DataFrame:
    """Add the group `size` and each row's rank within its group (`overall`) and within its arm (`per_arm`)."""
    ranked_df = scan(
        df,
        by,
        order_by,
        overall=running_row_number(),
        _treated=RunningAggregate("sum", "w"),
        size=group_size(),
    )
    arm_rank = when(col("w") == 1, col("_treated")).otherwise(
        col("overall") - col("_treated")
    )
    return ranked_df.withColumn("per_arm", arm_rank)


def uplift_at_k(
    df: DataFrame,
    order_by: Sequence[Col],
    k: float = 0.3,
    strategy: str = "per_arm",
    by: Keys = (),
) -> DataFrame:
    """Compute `score`, the treated mean minus the control mean over the top floor(k * N) rows.

    N counts both arms. The "overall" strategy ranks both arms together; "per_arm" takes that many rows from each arm.
    """
    if strategy not in ("overall", "per_arm"):
        raise ValueError(f"unknown strategy {strategy!r}; use 'overall' or 'per_arm'")
    top_k_outcome = when(col(strategy) <= floor_fraction("size", k), col("y"))
    return (
        _add_rank_columns(df, order_by, by)
        .groupBy(*by)
        .agg((_arm_mean(1, top_k_outcome) - _arm_mean(0, top_k_outcome)).alias("score"))
    )


def uplift_curve(
    df: DataFrame, order_by: Sequence[Col], by: Keys = (), size: int | None = None
) -> DataFrame:
    """Compute both `uplift_at_k` strategies and the cumulative gain at each whole percent of the row count or `size`.

    Rows are pre-aggregated by the lowest cutoff that includes them, so 100 cutoffs cost no more than one.
    """
    ranked_df = _add_rank_columns(df, order_by, by)
    if size is not None:
        ranked_df = ranked_df.withColumn("size", lit(size))
    long_df = ranked_df.select(
        *by,
        "w",
        "y",
        "size",
        stack_variants("view", "place", {"overall": "overall", "per_arm": "per_arm"}),
    )
    first_cutoff = when(
        col("size") > 0, floor_div(col("place") * 100 + col("size") - 1, col("size"))
    )
    cutoff_bins = long_df.groupBy(
        *by, "size", "view", "w", first_cutoff.alias("first_cutoff")
    )
    cutoff_bins = replicate_rows(
        cutoff_bins.agg(F.sum("y").alias("total"), F.count("y").alias("count")),
        "cutoff_pct",
        100,
    )

    def compute_uplift(strategy: str) -> Column:
        is_included = (col("view") == strategy) & (
            col("first_cutoff") <= col("cutoff_pct")
        )
        partial_aggs = when(is_included, col("total")), when(is_included, col("count"))
        return (_arm_mean(1, *partial_aggs) - _arm_mean(0, *partial_aggs)).alias(
            f"uplift_{strategy}"
        )

    n_top = floor_div(col("size").cast("long") * col("cutoff_pct"), 100).alias("n_top")
    curve_df = cutoff_bins.groupBy(*by, "cutoff_pct", n_top).agg(
        compute_uplift("overall"), compute_uplift("per_arm")
    )
    return curve_df.withColumn("cumulative_gain", col("uplift_overall") * col("n_top"))


def uplift_cutoff_curve(
    df: DataFrame,
    key: str,
    order_by: Sequence[Col],
    replicates: int = 30,
    fraction: float = 0.05,
    seed: Seed = 0,
) -> DataFrame:
    """Compute the mean and standard deviation of the per-arm uplift at cutoffs from 1% to 99%.

    Uses Poisson bootstrap resamples, each drawing about `fraction` of the rows.
    """
    units_df = checkpoint(df)
    row_count, sample_size = units_df.agg(
        F.count("*"), floor_fraction(F.count("*"), fraction)
    ).first()
    replicated_df = replicate_rows(units_df, "replicate", replicates).withColumn(
        "_luck", uniform(f"{seed}:cutoffs", key, "replicate")
    )
    resampled_df = replicate_rows(
        replicated_df, "_copy", poisson(sample_size / max(row_count, 1), "_luck")
    )
    curves_df = uplift_curve(
        resampled_df, [*order_by, "_copy"], ["replicate"], sample_size
    )
    stats_df = curves_df.groupBy("cutoff_pct").agg(
        avg("uplift_per_arm").alias("uplift_mean"),
        stddev_pop("uplift_per_arm").alias("uplift_std"),
    )
    cutoffs_df = df.sparkSession.range(1, 100, numPartitions=1)
    cutoffs_df = cutoffs_df.select(
        col("id").cast("int").alias("cutoff_pct"),
        lit(sample_size).cast("long").alias("replicate_size"),
    )
    return cutoffs_df.join(stats_df, "cutoff_pct", "left")


def audience_column(cutoff: float) -> str:
    return f"in_top_{cutoff * 100:g}".replace(".", "_")


def select_audience(
    scored_df: DataFrame, key: str, cutoffs: Sequence[float], threshold: float = 0.0
) -> DataFrame:
    """Rank the customers whose uplift exceeds the threshold, and flag the top fraction of them for each cutoff."""
    flagged_df = scored_df.withColumn(
        "_eligible", coalesce(col("uplift") > threshold, lit(False))
    )
    ranked_df = scan(
        flagged_df,
        ["_eligible"],
        [desc("uplift"), key],
        _place=running_row_number(),
        _size=group_size(),
    )
    is_eligible = col("_eligible")
    rank = col("_place")
    audience_flags = [
        (is_eligible & (rank <= floor_fraction("_size", cutoff))).alias(
            audience_column(cutoff)
        )
        for cutoff in cutoffs
    ]
    return ranked_df.select(
        *scored_df.columns,
        when(is_eligible, rank).alias("audience_rank"),
        *audience_flags,
    )
