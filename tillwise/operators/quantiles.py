"""Exact percentiles and binning.

Spark's `percentile` holds all of a group's distinct values in one buffer. This module instead counts each value,
computes cumulative counts with a distributed scan, and selects the target positions with an ordinary aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    try_divide,
)

from tillwise.functions.columns import Col, as_column, cap, or_zero
from tillwise.operators.ordered import RunningAggregate, scan
from tillwise.operators.relational import (
    Keys,
    join_group_values,
    alias_columns,
    replicate_rows,
)
from tillwise.sources.storage import checkpoint


def value_distribution(
    df: DataFrame, value: Col, by: Keys = (), weight: Col | None = None
) -> DataFrame:
    """Return the `count`, cumulative count (`through`) and group `size` per group and distinct non-null `value`."""
    counts = df.filter(as_column(value).isNotNull()).groupBy(
        *by, as_column(value).alias("value")
    )
    counts = counts.agg(
        (count("*") if weight is None else F.sum(weight)).alias("count")
    )
    return scan(
        counts,
        by,
        ["value"],
        through=RunningAggregate("sum", "count"),
        size=RunningAggregate("sum", "count", "all"),
    )


def percentile_of(
    percent: float, cumulative_col: str = "through", size_col: str = "size"
) -> Column:
    """Return an aggregate expression for the linearly interpolated percentile of a `value_distribution`."""
    position = f"(({size_col} - 1) * {float(percent)}D / 100)"
    lower, upper = (
        f"min(if({cumulative_col} > {round_fn}({position}), value, null))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def percentiles(
    df: DataFrame, value: Col, percents: Sequence[float], by: Keys = ()
) -> DataFrame:
    """Return one row per group, with the exact percentiles in the array column `percentiles`."""
    percentile_array = array(*[percentile_of(percent) for percent in percents])
    return (
        value_distribution(df, value, by)
        .groupBy(*by)
        .agg(percentile_array.alias("percentiles"))
    )


def winsorize(
    df: DataFrame, column: str, percent: float, by: Keys = (), name: str | None = None
) -> DataFrame:
    """Cap a column at the given percentile of its values, preserving nulls."""
    with_caps = join_group_values(df, percentiles(df, column, [percent], by), by)
    return with_caps.withColumn(
        name or column, cap(column, col("percentiles")[0])
    ).drop("percentiles")


def histogram(
    df: DataFrame, column: str, bins: int, closed: str = "left", **aggregates: Column
) -> DataFrame:
    """Return the `count` and `share` of equal-width bins spanning the column's range, including empty bins.

    Bins are closed on the "left" or the "right"; the minimum and maximum always fall in the outer bins.
    """
    if closed not in ("left", "right"):
        raise ValueError(
            f"bins are closed on the 'left' or the 'right', not {closed!r}"
        )
    values = df.filter(col(column).isNotNull())
    stats = checkpoint(
        values.agg(
            F.min(column).alias("_low"),
            F.max(column).alias("_high"),
            count("*").alias("_n"),
        )
    )
    low = col("_low")
    span = col("_high") - col("_low")
    scaled = try_divide(bins * (col(column) - low), span)
    index = (
        least(floor(scaled), lit(bins - 1))
        if closed == "left"
        else greatest(ceil(scaled) - 1, lit(0))
    )
    binned = join_group_values(values, stats).groupBy(index.cast("int").alias("bin_no"))
    binned = binned.agg(count("*").alias("count"), *alias_columns(aggregates))
    spine = replicate_rows(stats.filter(col("_n") > 0), "bin_no", bins).withColumn(
        "bin_no", col("bin_no") - 1
    )
    return spine.join(binned, "bin_no", "left").select(
        "bin_no",
        (low + col("bin_no") * span / bins).alias("edge_low"),
        (low + (col("bin_no") + 1) * span / bins).alias("edge_high"),
        or_zero("count").alias("count"),
        (or_zero("count") / col("_n")).alias("share"),
        *aggregates,
    )


def quantile_bin_summary(
    df: DataFrame,
    column: str,
    bins: int = 10,
    split_by: Keys = (),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate by right-closed quantile bins, numbered from 1, and by the `split_by` columns.

    Values and edges are rounded to six decimals and edges are deduplicated, so equal values always share a bin.
    """
    values = checkpoint(
        df.withColumn("_value", F.round(column, 6)).filter(col("_value").isNotNull())
    )
    quantiles = percentiles(values, "_value", [100 * i / bins for i in range(bins + 1)])
    edges = quantiles.select(
        array_distinct(transform("percentiles", lambda edge: F.round(edge, 6))).alias(
            "_edges"
        )
    )
    bin_no = greatest(
        size(F.filter("_edges", lambda edge: edge < col("_value"))), lit(1)
    )
    binned = join_group_values(values, checkpoint(edges)).withColumn("bin_no", bin_no)
    edge_low = get("_edges", col("bin_no") - 1)
    edge_high = coalesce(get("_edges", col("bin_no")), edge_low)
    grouped = binned.groupBy(
        "bin_no", *split_by, edge_low.alias("edge_low"), edge_high.alias("edge_high")
    )
    return grouped.agg(*alias_columns(aggregates))
