"""Aggregate enrollment and purchase logs into one row of metrics per unit."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillwise.functions.columns import nan_to_null, or_zero, total, within
from tillwise.operators.quantiles import value_distribution
from tillwise.operators.relational import (
    join_group_values,
    date_spine,
    fill_spine,
    filter_period,
    flag_cohort,
    is_allowed,
    alias_columns,
)

Period = tuple[Column | int | date, Column | int | date]


def members(campaigns: DataFrame) -> DataFrame:
    """Return deduplicated enrollments, with the arm as the boolean column `pilot`."""
    pilot = (col("target_group_flag") == 1).alias("pilot")
    return campaigns.select(
        "experiment_id", "customer_id", pilot, "start_day", "n_offer_days"
    ).distinct()


def enrollment_period() -> Period:
    """Return the half-open range of days during which a member is enrolled."""
    return col("start_day"), col("start_day") + col("n_offer_days")


def before() -> Period:
    """Return the pre-experiment period, which is as long as the member's enrollment and ends at its start."""
    return col("start_day") - col("n_offer_days"), col("start_day")


def _filter_events_to_range(
    events: DataFrame, day: str, units: DataFrame, begin: Column, end: Column
) -> DataFrame:
    """Filter events to the units' overall day range; the bounds are pushed down to the scan as scalar subqueries."""
    return events.filter(
        within(day, units.agg(F.min(begin)).scalar(), units.agg(F.max(end)).scalar())
    )


def period_totals(
    units: DataFrame,
    events: DataFrame,
    measures: Mapping[str, Column],
    periods: Mapping[str, Period],
    key: str = "customer_id",
    day: str = "day_num",
) -> DataFrame:
    """Add `<prefix><measure>` to each distinct unit for every half-open period; units without events get 0.

    `measures` are aggregated per key and day, then summed over each period. Period bounds are constants or
    columns of `units`. Events are read once for all periods and pre-aggregated before the join, so even a
    heavily skewed key contributes only one row per day.
    """
    bounds = [bound for period in periods.values() for bound in period]
    output_specs = {
        prefix + name: (name, period)
        for prefix, period in periods.items()
        for name in measures
    }
    totals = [
        total(when(within("_day", *period), col(f"_{name}"))).alias(output_col)
        for output_col, (name, period) in output_specs.items()
    ]

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(col(key).alias("_key"), col(day).alias("_day")).agg(
            *[measure.alias(f"_{name}") for name, measure in measures.items()]
        )

    if not any(isinstance(bound, Column) for bound in bounds):
        daily = aggregate_daily(filter_period(events, day, min(bounds), max(bounds)))
        return fill_spine(
            units, daily.groupBy(col("_key").alias(key)).agg(*totals), [key]
        )
    range_start = least(*map(lit, bounds))
    range_end = greatest(*map(lit, bounds))
    daily = aggregate_daily(
        _filter_events_to_range(events, day, units, range_start, range_end)
    )
    joined = units.join(
        daily,
        (col(key) == col("_key")) & within("_day", range_start, range_end),
        "left",
    )
    return joined.groupBy(*units.columns).agg(*totals)


def user_metric(
    units: DataFrame,
    events: DataFrame,
    value: str,
    period: Period,
    name: str,
    aggregate: str = "sum",
    **columns: str,
) -> DataFrame:
    """Add each unit's "sum" or "mean" of a value in a period; inactive units get 0."""
    if aggregate == "sum":
        return period_totals(
            units, events, {name: F.sum(value)}, {"": period}, **columns
        )
    if aggregate != "mean":
        raise ValueError(f"unknown aggregate {aggregate!r}; use 'sum' or 'mean'")
    totals = period_totals(
        units,
        events,
        {name: F.sum(value), "_values": count(value)},
        {"": period},
        **columns,
    )
    return totals.withColumn(name, or_zero(try_divide(name, "_values"))).drop("_values")


def join_member_receipts(enrollments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Join each receipt to every enrollment of its customer that is active on the purchase day.

    Intended for receipt-level analyses. Adaptive query execution handles join skew from hot customer keys.
    """
    joined = _filter_events_to_range(
        receipts, "day_num", enrollments, *enrollment_period()
    ).join(enrollments, "customer_id")
    return joined.filter(within("day_num", *enrollment_period()))


def daily_sales_metrics(
    lines: DataFrame,
    cost: str,
    time: str,
    sale: str,
    begin: date,
    end: date,
    allowed: Mapping[str, Sequence] | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Compute daily revenue, purchase count, average check and items per purchase over [begin, end).

    Days without sales get 0. If `time` is stored in a table of sale `headers`, lines are aggregated per sale
    before the join.
    """
    amount = nan_to_null(cost)
    totals = total(amount).alias("amount"), count(amount).alias("items")
    sale_date = col(time).cast("date").alias("sale_date")
    if headers is None:
        sales = (
            filter_period(lines, time, begin, end, allowed)
            .groupBy(sale_date, sale)
            .agg(*totals)
        )
    else:
        sale_dates = filter_period(headers, time, begin, end).select(sale, sale_date)
        sales = (
            lines.filter(is_allowed(allowed))
            .groupBy(sale)
            .agg(*totals)
            .join(sale_dates, sale)
        )
    daily_metrics = sales.groupBy("sale_date").agg(
        F.sum("amount").alias("revenue"),
        count("*").alias("number_purchases"),
        avg("amount").alias("average_check"),
        avg("items").alias("average_number_items"),
    )
    return fill_spine(
        date_spine(lines.sparkSession, "sale_date", begin, end),
        daily_metrics,
        ["sale_date"],
    )


def weekly_metric_quantiles(
    shoppers: DataFrame, receipts: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Compute weekly quantiles of the mean purchase per shopper, used to choose outlier caps.

    Shoppers with no purchases in a week are represented by a single weighted zero instead of one row each.
    """
    weekly = receipts.groupBy(
        "customer_id", floor(col("day_num") / 7).cast("int").alias("week_no")
    )
    weekly = flag_cohort(
        weekly.agg(or_zero(avg("purchase_sum")).alias("metric")),
        shoppers,
        "customer_id",
        "known",
    )
    counts = weekly.groupBy("week_no", "metric").agg(
        count_if("known").alias("shoppers")
    )
    buyer_counts = counts.groupBy("week_no").agg(F.sum("shoppers").alias("n_buyers"))
    inactive_counts = join_group_values(
        buyer_counts, shoppers.groupBy().count()
    ).select(
        "week_no",
        lit(0.0).alias("metric"),
        (col("count") - col("n_buyers")).alias("shoppers"),
        "n_buyers",
    )
    all_counts = counts.join(buyer_counts, "week_no").unionByName(inactive_counts)
    distribution = value_distribution(
        all_counts, "metric", ["week_no", "n_buyers"], weight="shoppers"
    )

    def quantile_struct(level: int) -> Column:
        reaches_level = (col("count") > 0) & (
            col("through") * 100 >= col("size") * level
        )
        return struct(
            *alias_columns(
                {
                    "level_pct": lit(level),
                    "quantile_value": F.min(when(reaches_level, col("value"))),
                }
            )
        )

    quantiles = distribution.groupBy("week_no", "n_buyers").agg(
        array(*map(quantile_struct, levels)).alias("levels")
    )
    return quantiles.select("week_no", "n_buyers", inline("levels"))
