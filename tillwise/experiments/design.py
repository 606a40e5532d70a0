"""Experiment design: sample size, power analysis, group selection and user assignment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    avg,
    bround,
    ceil,
    col,
    concat,
    explode,
    explode_outer,
    format_string,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    try_divide,
    var_pop,
    when,
)

from tillwise.functions.columns import (
    lookup,
    or_zero,
    floor_fraction,
    has_multiple_values,
)
from tillwise.functions.distributions import normal_cdf, normal_quantile
from tillwise.functions.hashing import Seed, hash_bucket, uniform_index
from tillwise.operators.ordered import with_row_numbers
from tillwise.operators.relational import (
    Keys,
    join_group_values,
    cross_join_values,
    replicate_rows,
    union_tagged,
    with_group_aggregates,
)
from tillwise.operators.sampling import shuffle_within
from tillwise.sources.storage import checkpoint

MIN_TYPE_II_ERROR = 1e-9


def _baseline_stats(df: DataFrame, metric: str, by: Keys) -> DataFrame:
    stddev = when(has_multiple_values(metric), stddev_pop(metric)).when(
        F.count(metric) > 0, 0.0
    )
    return df.groupBy(*by).agg(
        F.count(metric).alias("n"), avg(metric).alias("mean"), stddev.alias("std")
    )


def sample_size(
    df: DataFrame,
    metric: str,
    effects_pct: Sequence[float],
    alphas_pct: Sequence[float] = (5,),
    betas_pct: Sequence[float] = (20,),
    by: Keys = (),
    base: float | None = None,
) -> DataFrame:
    """Compute the required sample size per arm for each combination of effect, alpha and beta, given in percent.

    Effects are percentages of the metric's mean, or of `base`; a base of 100 makes them absolute.
    """
    grid = cross_join_values(_baseline_stats(df, metric, by), "effect_pct", effects_pct)
    grid = cross_join_values(
        cross_join_values(grid, "alpha_pct", alphas_pct), "beta_pct", betas_pct
    )
    z_alpha = lookup(
        "alpha_pct", {alpha: normal_quantile(1 - alpha / 200) for alpha in alphas_pct}
    )
    z_beta = lookup(
        "beta_pct", {beta: normal_quantile(1 - beta / 100) for beta in betas_pct}
    )
    absolute_effect = (col("mean") if base is None else lit(base)) * (
        col("effect_pct") / 100
    )
    return grid.withColumn(
        "sample_size",
        ceil(
            try_divide(
                (z_alpha + z_beta) ** 2 * 2 * col("std") ** 2, absolute_effect**2
            )
        ),
    )


def minimum_detectable_effect(
    df: DataFrame, metric: str, by: Keys = (), alpha: float = 0.05, beta: float = 0.2
) -> DataFrame:
    """Compute the `mde` of a two-sided test, assuming each arm has the group's size and variance."""
    stats = _baseline_stats(df, metric, by).withColumn(
        "std_error", col("std") * sqrt(try_divide(lit(2), "n"))
    )
    return stats.withColumn(
        "mde",
        (normal_quantile(1 - alpha / 2) + normal_quantile(1 - beta)) * col("std_error"),
    )


def power_curve(
    df: DataFrame,
    metric: str,
    effects_pct: Sequence[float],
    by: Keys = (),
    alpha: float = 0.05,
    beta: float = 0.2,
    two_sided: bool = True,
) -> DataFrame:
    """Compute the `mde` and the type II error rate for each relative effect, using the normal approximation."""
    curve = cross_join_values(
        minimum_detectable_effect(df, metric, by, alpha, beta),
        "effect_pct",
        effects_pct,
    )
    z_effect = try_divide(col("mean") * col("effect_pct") / 100, "std_error")
    z_critical = normal_quantile(1 - alpha / 2 if two_sided else 1 - alpha)
    type_ii_error = normal_cdf(z_critical - z_effect) - (
        normal_cdf(-z_critical - z_effect) if two_sided else 0
    )
    return curve.withColumn(
        "type_two_error",
        when(z_effect.isNotNull(), greatest(type_ii_error, lit(MIN_TYPE_II_ERROR))),
    )


def select_stratified_groups(
    df: DataFrame,
    key: str,
    strata: Keys,
    size: int | float,
    weights: DataFrame | None = None,
    seed: Seed = 0,
) -> DataFrame:
    """Add `quota` and `arm`, assigning `quota` units per stratum to each of 'pilot' and 'control' and null to the rest.

    `size` is the size of one group: a count, or a fraction of all units if it is a float. `weights` holds the
    strata columns and a `weight`, and defaults to the population proportions. If a stratum is too small for
    both groups, the job fails with an error that names it.
    """
    counts = df.groupBy(*strata).agg(F.count("*").alias("_available"))
    if weights is not None:
        counts = counts.unionByName(weights, allowMissingColumns=True).groupBy(*strata)
        counts = counts.agg(
            or_zero(F.sum("_available")).alias("_available"),
            or_zero(F.sum("weight")).alias("weight"),
        )
    arm_size = floor_fraction("_units", size) if isinstance(size, float) else lit(size)
    raw_quota = (
        col("_available").cast("double") * arm_size / col("_units")
        if weights is None
        else col("weight") * arm_size
    )
    quota = bround(raw_quota).cast("long")
    error_message = format_string(
        "stratum %s has %d units, too few for two groups of %d",
        to_json(struct(*strata)),
        "_available",
        quota,
    )
    quotas = with_group_aggregates(counts, [], _units=F.sum("_available")).select(
        *strata,
        when(2 * quota <= col("_available"), quota)
        .otherwise(raise_error(error_message))
        .alias("quota"),
    )
    arm = when(col("draw") <= col("quota"), "pilot").when(
        col("draw") <= 2 * col("quota"), "control"
    )
    return join_group_values(
        shuffle_within(df, [key], strata, seed), quotas, strata
    ).select(*df.columns, "quota", arm.alias("arm"))


def assign_experiments(
    users: DataFrame,
    key: str,
    slot_map: Mapping[str, Sequence[int]],
    num_slots: int,
    slot_salt: str,
    arm_salt: str,
) -> DataFrame:
    """Assign users by double hashing: one hash picks the `slot`, another the `arm` in each experiment of that slot.

    `slot_map` lists each experiment's slots. Users in an unused slot get the experiment 'none' and a null arm.
    """
    if invalid_slots := {
        slot for slot_ids in slot_map.values() for slot in slot_ids
    } - set(range(num_slots)):
        raise ValueError(
            f"slots {sorted(invalid_slots)} are outside 0 to {num_slots - 1}"
        )
    slot_experiments = [
        [name for name, slot_ids in slot_map.items() if slot in slot_ids]
        for slot in range(num_slots)
    ]
    slot_lookup = array(
        *[lit(names).cast("array<string>") for names in slot_experiments]
    )
    slotted = users.withColumn("slot", hash_bucket(key, num_slots, slot_salt))
    slotted = slotted.withColumn(
        "experiment_id", explode_outer(slot_lookup[col("slot")])
    )
    arm_bucket = hash_bucket(
        concat(col(key).cast("string"), "experiment_id"), 2, arm_salt
    )
    arm = when(arm_bucket == 1, "pilot").when(
        col("experiment_id").isNotNull(), "control"
    )
    assigned = slotted.select(*users.columns, "experiment_id", "slot", arm.alias("arm"))
    return assigned.fillna({"experiment_id": "none"})


def _sample_distinct_offsets(
    population_size: Column, count: Column, seed: Seed, *keys: str
) -> Column:
    """Sample `count` distinct integers uniformly from [0, population_size) using Floyd's algorithm."""

    def append_offset(acc: Column, max_offset: Column) -> Column:
        candidate = uniform_index(max_offset + 1, seed, *keys, max_offset)
        return array_append(
            acc, when(array_contains(acc, candidate), max_offset).otherwise(candidate)
        )

    return aggregate(
        sequence(population_size - count, population_size - 1),
        array().cast("array<bigint>"),
        append_offset,
    )


def _draw_samples(
    pools: DataFrame, size: int, replicates: int, seed: Seed
) -> DataFrame:
    """Return the row number (`place`) of every sampled unit.

    Each pool covers `n` units starting at row number `first` and supplies the fraction `weight` of each sample.
    """
    num_draws = least(
        greatest(F.round(size * col("weight")).cast("long"), lit(1)), col("n")
    )
    return (
        replicate_rows(pools.filter(col("n") > 0), "replicate", replicates)
        .withColumn(
            "offset",
            explode(
                _sample_distinct_offsets(
                    col("n"), num_draws, seed, "scheme", "first", "replicate"
                )
            ),
        )
        .selectExpr("scheme", "replicate", "first + offset AS place")
    )


def _sample_estimates(
    samples: DataFrame, strata: DataFrame, stratum: str, value: str
) -> DataFrame:
    """Estimate the mean per `design` and replicate. Simple random samples are reused for post-stratification."""
    stratum_means = samples.groupBy("scheme", "replicate", stratum).agg(
        F.count("*").alias("drawn"), avg(value).alias("mean")
    )
    designs = lookup(
        "scheme", {"simple": ["simple", "poststratified"], "stratified": ["stratified"]}
    )
    weight = when(col("design") == "simple", col("drawn")).otherwise(col("weight"))
    return (
        join_group_values(stratum_means, strata.select(stratum, "weight"), [stratum])
        .withColumn("design", explode(designs))
        .groupBy("design", "replicate")
        .agg((F.sum(weight * col("mean")) / F.sum(weight)).alias("estimate"))
    )


def sampling_design_variance(
    df: DataFrame,
    key: str,
    stratum: str,
    value: str,
    size: int = 100,
    replicates: int = 1000,
    seed: Seed = 0,
) -> DataFrame:
    """Compute the expected and empirical variance of a mean under simple, post-stratified and stratified sampling.

    Units are numbered once and each sample is a set of row numbers, so the table is not scanned per replicate.
    """
    units = checkpoint(
        with_row_numbers(df.select(key, stratum, value), [], [stratum, key], "place")
    )
    summary_aggs = (
        F.count("*").alias("n"),
        F.min("place").alias("first"),
        var_pop(value).alias("variance"),
    )
    population_stats = checkpoint(
        units.agg(*summary_aggs, avg(value).alias("population_mean"))
    )
    strata = join_group_values(
        units.groupBy(stratum).agg(*summary_aggs),
        population_stats.select(col("n").alias("units")),
    )
    strata = checkpoint(strata.withColumn("weight", col("n") / col("units")))

    pools = union_tagged(
        {
            "simple": population_stats.withColumn("weight", lit(1.0)),
            "stratified": strata,
        },
        "scheme",
    )
    samples = _draw_samples(pools, size, replicates, seed).join(units, "place")
    empirical = (
        _sample_estimates(samples, strata, stratum, value)
        .groupBy("design")
        .agg(
            avg("estimate").alias("estimate_mean"),
            var_pop("estimate").alias("estimate_variance"),
        )
    )
    theoretical = join_group_values(
        population_stats,
        strata.agg(F.sum(col("weight") * col("variance")).alias("within")),
    )
    unit_variance = when(col("design") == "simple", col("variance")).otherwise(
        col("within")
    )
    expected_variance = ((1 / size - 1 / col("n")) * unit_variance).alias(
        "expected_variance"
    )
    return join_group_values(empirical, theoretical).select(
        "design",
        "population_mean",
        expected_variance,
        "estimate_mean",
        "estimate_variance",
    )
