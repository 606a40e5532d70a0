"""Customer feature tables, assembled from the feature builders listed in a config.

A builder takes the source tables and keyword-only arguments, including its `key`, and returns either a DataFrame
with one row per key or `AggregateFeatures`. Register custom builders with `@FEATURE_BUILDERS.register("name")`.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from tillwise.config import Registry, require
from tillwise.experiments.metrics import enrollment_period, members, period_totals
from tillwise.functions.columns import Col, or_zero, row_sum, total, within
from tillwise.models.encoders import TRANSFORMS
from tillwise.models.saving import Chain, fit_chain
from tillwise.operators.relational import (
    flag_cohort,
    join_feature_tables,
    alias_columns,
)
from tillwise.sources.storage import checkpoint

CUSTOMER_KEY = "customer_id"
FEATURE_BUILDERS = Registry("feature builder")
Tables = Mapping[str, DataFrame]


class AggregateFeatures(NamedTuple):
    """Per-key aggregates over the rows of `table` that match the `rows` predicate.

    All aggregate features on the same table share one scan and shuffle.
    """

    table: str
    rows: Column
    columns: dict[str, Column]


def compute_features(tables: Tables, config: Sequence[Mapping]) -> DataFrame:
    """Return the full outer join of the configured builders' features as a single lazy plan.

    Unknown builders, invalid arguments, mismatched keys and duplicate column names are rejected before any job runs.
    """
    builders = FEATURE_BUILDERS.choose_all(config)
    keys = {builder.keywords.get("key", CUSTOMER_KEY) for builder in builders}
    require(
        len(keys) == 1,
        f"feature builders must share exactly one key, but they have {sorted(keys)}",
    )
    key = keys.pop()
    outputs = [builder(tables) for builder in builders]
    feature_names = [
        name for output in outputs for name in output.columns if name != key
    ]
    duplicate_names = sorted(
        {name for name in feature_names if feature_names.count(name) > 1}
    )
    require(
        not duplicate_names, f"more than one feature builder defines {duplicate_names}"
    )

    feature_dfs = [output for output in outputs if isinstance(output, DataFrame)]
    agg_specs = [output for output in outputs if isinstance(output, AggregateFeatures)]
    for table in dict.fromkeys(spec.table for spec in agg_specs):
        table_specs = [spec for spec in agg_specs if spec.table == table]
        filtered_df = tables[table].filter(
            reduce(
                lambda left, right: left | right, (spec.rows for spec in table_specs)
            )
        )
        feature_dfs.append(
            filtered_df.groupBy(key).agg(
                *[
                    column
                    for spec in table_specs
                    for column in alias_columns(spec.columns)
                ]
            )
        )
    return join_feature_tables(feature_dfs, [key]).select(key, *feature_names)


def feature_mart(
    tables: Tables, *, builders: Sequence[Mapping], transforms: Sequence[Mapping] = ()
) -> tuple[DataFrame, Chain]:
    """Build and transform the configured features, and return them with the fitted transforms."""
    estimators = TRANSFORMS.choose_all(transforms)
    features_df = checkpoint(compute_features(tables, builders))
    fitted_chain = fit_chain(features_df, estimators)
    return fitted_chain.transform(features_df), fitted_chain


def in_lookback_window(time: str, date_to: int | date, days: int) -> Column:
    """Return a predicate for the `days` days before `date_to`, a day number or date matching the `time` column."""
    require(days > 0, f"a lookback needs a positive number of days, not {days}")
    return within(
        time,
        date_to - (timedelta(days) if isinstance(date_to, date) else days),
        date_to,
    )


def _receipt_aggregates(
    row_filter: Column, columns: Mapping[str, Column]
) -> AggregateFeatures:
    """Build receipt aggregates that are all null for keys with no receipts matching `row_filter`."""
    return AggregateFeatures(
        "receipts",
        row_filter,
        {name: when(bool_or(row_filter), column) for name, column in columns.items()},
    )


def _window_aggregates(date_to: int, days: int) -> dict[str, Column]:
    in_window = in_lookback_window("day_num", date_to, days)
    spend = when(in_window, col("purchase_sum"))
    day = when(in_window, col("day_num"))
    return {
        "n_receipts": count(day),
        "spend_sum": total(spend),
        "spend_min": F.min(spend),
        "spend_max": F.max(spend),
        "spend_mean": avg(spend),
        "discount_sum": total(when(in_window, col("discount"))),
        "first_day": F.min(day),
        "last_day": F.max(day),
        "mean_interval": try_divide(F.max(day) - F.min(day), count(day) - 1),
        "days_since_last": date_to - F.max(day),
    }


def purchase_window_features(
    receipts_df: DataFrame,
    date_to: int,
    lookbacks: Sequence[int],
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Return one row per customer and non-empty lookback window, computing all windows in a single aggregation."""
    window_structs = [
        struct(
            lit(days).alias("lookback_days"),
            *alias_columns(_window_aggregates(date_to, days)),
        )
        for days in lookbacks
    ]
    aggregated_df = (
        receipts_df.filter(in_lookback_window("day_num", date_to, max(lookbacks)))
        .groupBy(key)
        .agg(array(*window_structs).alias("all"))
    )
    return aggregated_df.select(key, inline("all")).filter(col("n_receipts") > 0)


def get_treated_customers(campaigns_df: DataFrame, start_day: int) -> DataFrame:
    return campaigns_df.filter(
        (col("start_day") == start_day) & (col("target_group_flag") == 1)
    )


def build_campaign_dataset(
    tables: Tables, start_day: int, days: int, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Return each shopper's profile, treatment flag `w` and campaign-period totals (0 if they have no receipts)."""
    require(days > 0, f"a campaign needs a positive number of days, not {days}")
    shoppers_df = flag_cohort(
        tables["shoppers"],
        get_treated_customers(tables["campaigns"], start_day),
        key,
        "w",
    )
    measures = {
        "purchases": count("*"),
        **{name: F.sum(name) for name in ("purchase_amt", "purchase_sum", "discount")},
    }
    totals_df = period_totals(
        shoppers_df,
        tables["receipts"],
        measures,
        {"": (start_day, start_day + days)},
        key,
    )
    return totals_df.withColumn("w", col("w").cast("int"))


def profit_target(
    sales: Col,
    discount: Col,
    treated: Col,
    margin: float,
    discount_rate: float = 1.0,
    contact_cost: float = 1.0,
) -> Column:
    """Compute the profit from a customer, net of discounts and contact cost. Nulls are treated as 0."""
    return (
        margin * or_zero(sales)
        - discount_rate * or_zero(discount)
        - contact_cost * or_zero(treated)
    )


@FEATURE_BUILDERS.register("profile")
def profile(
    tables: Tables, *, columns: Sequence[str], key: str = CUSTOMER_KEY
) -> DataFrame:
    missing_columns = sorted(set(columns) - set(tables["shoppers"].columns))
    require(not missing_columns, f"shoppers have no columns {missing_columns}")
    return tables["shoppers"].select(key, *columns)


@FEATURE_BUILDERS.register("campaign")
def campaign_targets(
    tables: Tables, *, start_day: int, days: int, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Return each shopper's treatment flag, and their purchase quantity and discount during the campaign."""
    column_mapping = {
        "w": "target_group_flag",
        "purchase_amt": "target_purchase_amt",
        "discount": "target_discount_sum",
    }
    return (
        build_campaign_dataset(tables, start_day, days, key)
        .select(key, *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


@FEATURE_BUILDERS.register("member_outcomes")
def member_outcomes(
    tables: Tables, *, experiment_id: str, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Return each experiment member's arm, and their receipt count, spend and discount in their enrollment period."""
    members_df = members(
        tables["campaigns"].filter(col("experiment_id") == experiment_id)
    )
    measures = {
        "target_count": count("*"),
        "target_spend": F.sum("purchase_sum"),
        "target_discount": F.sum("discount"),
    }
    totals_df = period_totals(
        members_df, tables["receipts"], measures, {"": enrollment_period()}, key
    )
    return totals_df.select(
        key, col("pilot").cast("int").alias("treatment_flg"), *measures
    )


@FEATURE_BUILDERS.register("purchase_totals")
def purchase_totals(
    tables: Tables,
    *,
    date_to: int | date,
    days: int,
    time: str = "day_num",
    key: str = CUSTOMER_KEY,
) -> AggregateFeatures:
    in_window = in_lookback_window(time, date_to, days)
    columns = {
        f"count_{days}d": count_if(in_window),
        f"sum_{days}d": total(when(in_window, col("purchase_sum"))),
    }
    return _receipt_aggregates(in_window, columns)


@FEATURE_BUILDERS.register("purchase_window")
def purchase_window(
    tables: Tables,
    *,
    date_to: int,
    days: int,
    columns: Sequence[str],
    key: str = CUSTOMER_KEY,
) -> AggregateFeatures:
    """Return the selected `purchase_window_features` columns, named `<column>_<days>d`."""
    window_aggs = _window_aggregates(date_to, days)
    require(
        set(columns) <= set(window_aggs),
        f"a purchase window offers {list(window_aggs)}, not all of {list(columns)}",
    )
    return _receipt_aggregates(
        in_lookback_window("day_num", date_to, days),
        {f"{name}_{days}d": window_aggs[name] for name in columns},
    )


@FEATURE_BUILDERS.register("recency")
def recency(
    tables: Tables, *, date_to: int, key: str = CUSTOMER_KEY
) -> AggregateFeatures:
    """Compute the days since the customer's last receipt before `date_to`, with no lookback limit."""
    is_before_cutoff = col("day_num") < date_to
    return AggregateFeatures(
        "receipts",
        is_before_cutoff,
        {"recency": date_to - F.max(when(is_before_cutoff, col("day_num")))},
    )


@FEATURE_BUILDERS.register("weekday_counts")
def weekday_counts(
    tables: Tables,
    *,
    date_to: int | date,
    days: int,
    time: str = "day_num",
    prefix: str = "wd",
    weekends: Sequence[int] = (),
    key: str = CUSTOMER_KEY,
) -> AggregateFeatures:
    """Count receipts per weekday and, if `weekends` is set, compute the weekend ratio.

    Monday is 0, and day numbers are taken modulo 7.
    """
    require(
        set(weekends) <= set(range(7)),
        f"weekdays run from 0 to 6, unlike {list(weekends)}",
    )
    in_window = in_lookback_window(time, date_to, days)
    weekday = F.weekday(time) if isinstance(date_to, date) else pmod(time, lit(7))
    columns = {
        f"{prefix}{day}": count_if(in_window & (weekday == day)) for day in range(7)
    }
    if weekends:
        columns["weekend_ratio"] = try_divide(
            row_sum(columns[f"{prefix}{day}"] for day in weekends), count_if(in_window)
        )
    return _receipt_aggregates(in_window, columns)


@FEATURE_BUILDERS.register("favourite_value")
def favourite_value(
    tables: Tables,
    *,
    column: str,
    date_to: int | date,
    days: int,
    time: str = "day_num",
    key: str = CUSTOMER_KEY,
) -> DataFrame:
    """Return each key's most frequent non-null value of a receipt column, breaking ties by the largest value."""
    receipts_df = tables["receipts"].filter(
        in_lookback_window(time, date_to, days) & col(column).isNotNull()
    )
    counts_df = receipts_df.groupBy(key, column).count()
    return counts_df.groupBy(key).agg(
        F.max(struct("count", column))[column].alias(f"favourite_{column}")
    )
