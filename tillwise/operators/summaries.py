"""Grouped summary statistics, column profiling and correlation measures."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
    inline,
    lit,
    shiftright,
    sqrt,
    stddev,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from tillwise.functions.columns import (
    or_zero,
    stack_variants,
    total,
    has_multiple_values,
)
from tillwise.operators.ordered import RunningAggregate, build_id_index, scan
from tillwise.operators.quantiles import percentile_of, value_distribution
from tillwise.operators.relational import (
    Keys,
    join_group_values,
    cross_join_values,
    with_group_aggregates,
)
from tillwise.sources.storage import checkpoint

AGGREGATES = {
    "count": count,
    "sum": total,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "var": var_samp,
    "distinct": count_distinct,
}


def group_summary(
    df: DataFrame, by: Keys, spec: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `n_rows` per group, plus a `<column>_<aggregate>` column for each aggregate in `spec`."""
    if unknown := {name for names in spec.values() for name in names} - set(AGGREGATES):
        raise ValueError(
            f"unknown aggregates {sorted(unknown)}; choose from {sorted(AGGREGATES)}"
        )
    agg_exprs = [
        AGGREGATES[name](column).alias(f"{column}_{name}")
        for column, names in spec.items()
        for name in names
    ]
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *agg_exprs)


def distinct_counts(df: DataFrame, by: Keys, columns: Keys) -> DataFrame:
    return group_summary(df, by, dict.fromkeys(columns, ["distinct"]))


def pivot_summary(
    df: DataFrame,
    index: Keys,
    column: str,
    labels: Mapping,
    measures: Mapping[str, tuple],
) -> DataFrame:
    """Pivot long to wide in one aggregation, producing `<measure>_<label>` for each labelled value of `column`.

    `measures` maps each measure name to an (aggregate name, source column) pair.
    """
    agg_exprs = [
        AGGREGATES[aggregate](when(col(column).eqNullSafe(value), col(source))).alias(
            f"{name}_{label}"
        )
        for name, (aggregate, source) in measures.items()
        for value, label in labels.items()
    ]
    return df.groupBy(*index).agg(*agg_exprs)


def value_shares(df: DataFrame, column: str, by: Keys = ()) -> DataFrame:
    """Return each value's `count` and its `share` of the rows in its group."""
    counts = with_group_aggregates(
        df.groupBy(*by, column).count(), by, _rows=F.sum("count")
    )
    return counts.withColumn("share", col("count") / col("_rows")).drop("_rows")


def missing_report(df: DataFrame, columns: Keys, by: Keys = ()) -> DataFrame:
    counts = df.groupBy(*by).agg(
        count("*").alias("_rows"), *[count(name).alias(name) for name in columns]
    )
    per_column = counts.select(
        *by,
        "_rows",
        stack_variants("column_name", "n_values", {name: name for name in columns}),
    )
    null_count = col("_rows") - col("n_values")
    return per_column.withColumns(
        {"n_missing": null_count, "missing_share": try_divide(null_count, "_rows")}
    ).drop("_rows")


def profile_columns(df: DataFrame, columns: Keys) -> DataFrame:
    """Profile numeric columns: null and distinct counts, mean, standard deviation, range, exact quartiles and mode."""
    long_df = df.select(
        stack_variants(
            "column_name", "value", {name: col(name).cast("double") for name in columns}
        )
    )
    moments = long_df.groupBy("column_name").agg(
        avg("value").alias("mean_value"), stddev("value").alias("std_value")
    )
    value_stats = (
        value_distribution(long_df, "value", ["column_name"])
        .groupBy("column_name")
        .agg(
            count("*").alias("n_distinct"),
            F.min("value").alias("min_value"),
            *[percentile_of(percent).alias(f"q{percent}") for percent in (25, 50, 75)],
            F.max("value").alias("max_value"),
            F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
        )
    )
    null_stats = missing_report(df, columns)
    profile = null_stats.join(moments, "column_name", "left").join(
        value_stats, "column_name", "left"
    )
    return profile.select(
        *null_stats.columns,
        or_zero("n_distinct").alias("n_distinct"),
        "mean_value",
        "std_value",
        *value_stats.columns[2:],
    )


def correlation_matrix(df: DataFrame, columns: Keys) -> DataFrame:
    """Compute the Pearson correlation for each pair of columns, using the rows where both are non-null."""
    pair_structs = []
    for a, b in combinations(columns, 2):
        x = when(col(b).isNotNull(), col(a).cast("double"))
        y = when(col(a).isNotNull(), col(b).cast("double"))
        pair_structs.append(
            struct(
                lit(a).alias("column_a"),
                lit(b).alias("column_b"),
                x.alias("x"),
                y.alias("y"),
            )
        )
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return (
        df.select(inline(array(*pair_structs)))
        .groupBy("column_a", "column_b")
        .agg(
            count("x").alias("n_rows"),
            when(has_multiple_values("x") & has_multiple_values("y"), pearson).alias(
                "correlation"
            ),
        )
    )


def _to_decimal(count_col: str) -> Column:
    """Cast a count to decimal, since pair counts overflow 64-bit integers at about four billion rows."""
    return col(count_col).cast("decimal(18,0)")


def _count_concordance(xy_counts: DataFrame, x: str, y: str, by: Keys) -> DataFrame:
    """Count `concordant` and `discordant` pairs from row counts grouped by (x, y).

    Values of x are encoded as ordered integers, and any two distinct codes have exactly one highest differing bit.
    For each bit, rows are partitioned by the higher bits and sorted by y. Running counts then give, for each row,
    the number of rows with the opposite bit value and a smaller y.
    """
    codes = checkpoint(build_id_index(xy_counts, x))
    num_bits = max(1, (codes.count() - 1).bit_length())
    shifted = expr("shiftright(code, bit)")
    counts_by_bit = (
        cross_join_values(xy_counts.join(codes, x), "bit", range(num_bits))
        .groupBy(*by, "bit", shiftright(shifted, 1).alias("branch"), y)
        .agg(
            F.sum((1 - shifted % 2) * col("count")).alias("low"),
            F.sum(shifted % 2 * col("count")).alias("high"),
        )
    )
    running_counts = {
        f"{side}_below": RunningAggregate("sum", side, "before")
        for side in ("low", "high")
    }
    return (
        scan(counts_by_bit, [*by, "bit", "branch"], [y], **running_counts)
        .groupBy(*by)
        .agg(
            F.sum(_to_decimal("high") * _to_decimal("low_below")).alias("concordant"),
            F.sum(_to_decimal("low") * _to_decimal("high_below")).alias("discordant"),
        )
    )


def _count_untied_pairs(
    xy_counts: DataFrame, column: str, by: Keys, output_col: str
) -> DataFrame:
    tie_groups = xy_counts.groupBy(*by, column).agg(F.sum("count").alias("count"))
    tie_size = _to_decimal("count")
    untied_pairs = (
        F.sum(tie_size) * F.sum(tie_size) - F.sum(tie_size * tie_size)
    ).cast("double") / 2
    return tie_groups.groupBy(*by).agg(
        untied_pairs.alias(output_col), F.sum("count").alias("n_rows")
    )


def kendall_tau(df: DataFrame, x: str, y: str, by: Keys = ()) -> DataFrame:
    """Compute Kendall's tau-b on unbinned values without a self-join. Pass the lower-cardinality column as `x`.

    Cost scales with the number of distinct (x, y) combinations times log2 of the number of distinct x values.
    """
    xy_counts = checkpoint(df.dropna(subset=[x, y]).groupBy(*by, x, y).count())
    pair_counts = join_group_values(
        _count_concordance(xy_counts, x, y, by),
        _count_untied_pairs(xy_counts, x, by, "untied_x"),
        by,
    )
    pair_counts = join_group_values(
        pair_counts,
        _count_untied_pairs(xy_counts, y, by, "untied_y").drop("n_rows"),
        by,
    )
    net_concordant = (col("concordant") - col("discordant")).cast("double")
    return pair_counts.select(
        *by,
        "n_rows",
        *[
            col(name).try_cast("long").alias(name)
            for name in ("concordant", "discordant")
        ],
        try_divide(net_concordant, sqrt(col("untied_x") * col("untied_y"))).alias(
            "tau_b"
        ),
    )
