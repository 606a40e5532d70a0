"""Overlap coefficient of the control and pilot distributions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    struct,
    when,
)

from tillwise.experiments.significance import ARMS, in_arm, pivot_arms
from tillwise.functions.columns import clamp, or_zero, total, has_multiple_values
from tillwise.operators.ordered import RunningAggregate, scan
from tillwise.operators.relational import Keys, join_group_values
from tillwise.sources.storage import checkpoint

BANDWIDTH_FACTOR = 1.059
_STEPS_PER_BANDWIDTH = 6
_KERNEL_RADIUS_STEPS = 26


def _gaussian_kernel(steps: Column) -> Column:
    """Evaluate the Gaussian kernel at a grid node `steps` away from a bin, truncated at about four bandwidths."""
    distance = (steps - col("off_centre")) / _STEPS_PER_BANDWIDTH
    density = exp(-distance * distance / 2) / (
        math.sqrt(2 * math.pi) * col("bandwidth")
    )
    return when(F.abs(steps) < _KERNEL_RADIUS_STEPS, col("mass") * density).otherwise(
        0.0
    )


def distribution_overlap(df: DataFrame, value: str, by: Keys = ()) -> DataFrame:
    """Compute the area under the minimum of the arms' Gaussian kernel density estimates, accurate to about 0.003.

    Each arm is binned on a sparse grid scaled to its own bandwidth, so neither outliers nor very unequal
    variances reduce accuracy. One ordered pass then integrates over both grids. Each arm needs at least two
    distinct values.
    """
    arm_keys = [*by, "pilot"]
    values = checkpoint(df.select(*arm_keys, value).dropna(subset=[value]))
    bandwidth = when(
        has_multiple_values(value),
        BANDWIDTH_FACTOR * stddev_samp(value) * count("*") ** -0.2,
    )
    arm_stats = checkpoint(
        values.groupBy(*arm_keys)
        .agg(count("*").alias("n"), bandwidth.alias("bandwidth"))
        .dropna(subset="bandwidth")
    )

    step = col("bandwidth") / _STEPS_PER_BANDWIDTH
    grid_position = col(value) / step
    bins = join_group_values(values, arm_stats, arm_keys, "inner").groupBy(
        *arm_keys, "bandwidth", rint(grid_position).alias("cell")
    )
    bins = bins.agg(
        F.sum(1 / col("n")).alias("mass"),
        avg(grid_position - rint(grid_position)).alias("off_centre"),
    )
    exploded = bins.withColumn(
        "steps",
        explode(sequence(lit(-_KERNEL_RADIUS_STEPS), lit(_KERNEL_RADIUS_STEPS))),
    )
    nodes = exploded.groupBy(
        *arm_keys, ((col("cell") + col("steps")) * step).alias("x")
    ).agg(
        F.sum(_gaussian_kernel(col("steps"))).alias("density"),
        F.sum(
            (_gaussian_kernel(col("steps") + 1) - _gaussian_kernel(col("steps"))) / step
        ).alias("slope"),
    )

    # Between adjacent nodes of the merged grid, interpolate each arm's density linearly from its own preceding node.
    segments = {
        f"line_{arm}": RunningAggregate(
            "last", in_arm(arm, struct("x", "density", "slope")), "before"
        )
        for arm in ARMS
    }
    intervals = scan(
        nodes,
        by,
        ["x", "pilot"],
        previous_x=RunningAggregate("last", "x", "before"),
        **segments,
    )
    midpoint = (col("x") + col("previous_x")) / 2
    densities = [
        or_zero(segment.density + segment.slope * (midpoint - segment.x))
        for segment in map(col, segments)
    ]
    area = total(least(*densities) * (col("x") - col("previous_x")))
    overlaps = intervals.groupBy(*by).agg(clamp(area, 0.0, 1.0).alias("overlap"))
    return join_group_values(
        pivot_arms(arm_stats, by, "n", "bandwidth").dropna(
            subset=["n_control", "n_pilot"]
        ),
        overlaps,
        by,
    )
