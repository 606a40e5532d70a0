"""SKU price forecasting with seasonal, changepoint trend, stacked and recursive models."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    least,
    lit,
    max_by,
    size,
    struct,
    when,
)

from tillwise.functions.columns import or_zero, row_max, stack_variants
from tillwise.operators.sampling import random_label
from tillwise.operators.series import (
    fill_days,
    lag_features,
    lag_names,
    split_by_time_quantile,
)
from tillwise.pricing.analytics import RIVAL_PRICES, per_day, undiscounted, with_week
from tillwise.pricing.bending import (
    ChangepointTrend,
    decompose,
    fit_changepoint_trends,
    with_holiday,
)
from tillwise.pricing.features import PriceModel, price_regressor, typical_price
from tillwise.pricing.seasonal import SeasonalModel, seasonal_forecast
from tillwise.sources.storage import checkpoint

SKU_DAY_KEYS = ["sku", "dates"]


def _build_daily_prices(transactions: DataFrame, weeks: DataFrame) -> DataFrame:
    daily = per_day(transactions.dropna(subset="price"), avg_price=avg("price"))
    return with_week(daily, weeks, "m:1").withColumn(
        "true_price", undiscounted("avg_price")
    )


def daily_undiscounted_prices(transactions: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return the mean undiscounted price per SKU and day as (sku, dates, actual_price), dropping rows with nulls."""
    return (
        _build_daily_prices(transactions, weeks)
        .select(*SKU_DAY_KEYS, col("true_price").alias("actual_price"))
        .dropna()
    )


def forecast_undiscounted_prices(
    transactions: DataFrame, weeks: DataFrame, model: SeasonalModel = SeasonalModel()
) -> DataFrame:
    """Fit each SKU's undiscounted price on its earliest 70% of days and forecast the rest with prediction intervals."""
    daily = daily_undiscounted_prices(transactions, weeks)
    forecasts = seasonal_forecast(
        split_by_time_quantile(daily, ["sku"], "dates"),
        ["sku"],
        "dates",
        "actual_price",
        model,
    )
    return forecasts.select(
        *daily.columns,
        col("forecast").alias("predicted_price"),
        "lower_bound",
        "upper_bound",
    )


class TrendForecast(NamedTuple):
    days: DataFrame
    models: DataFrame


def forecast_changepoint_trends(
    prices: DataFrame,
    holidays: DataFrame,
    config: ChangepointTrend = ChangepointTrend(),
    interval: float = 0.5,
) -> TrendForecast:
    """Decompose the output of `daily_undiscounted_prices` into trend, seasonality and holiday effect.

    `holidays` is a (holiday, dates) calendar. Models are fitted on each SKU's earliest 70% of days and applied to all
    days. Later prices are held out, so they can't leak into the fit.
    """
    daily = checkpoint(
        with_holiday(
            split_by_time_quantile(prices, ["sku"], "dates"), holidays, "dates"
        )
    )
    models = checkpoint(
        fit_changepoint_trends(
            daily.filter("is_train"), ["sku"], "dates", "actual_price", config
        )
    )
    decomposed = decompose(daily, models, ["sku"], "dates", config, interval).select(
        *SKU_DAY_KEYS,
        when(col("is_train"), "train").otherwise("test").alias("sample"),
        *("actual_price", "trend", "season", "holiday_effect"),
        col("forecast").alias("predicted_price"),
        *("lower_bound", "upper_bound"),
    )
    return TrendForecast(decomposed, models)


class StackedForecast(NamedTuple):
    predictions: DataFrame
    failures: DataFrame


def stacked_price_model(
    transactions: DataFrame,
    weeks: DataFrame,
    model: SeasonalModel = SeasonalModel(),
    seed: int = 0,
) -> StackedForecast:
    """Predict the paid price with boosted trees on the seasonal forecast, discount and highest competitor price.

    A SKU whose seasonal fit fails is listed in `failures` and falls back to its mean price over the training days.
    """
    daily = split_by_time_quantile(
        _build_daily_prices(transactions, weeks), ["sku"], "dates"
    ).select(
        *("sku", "dates", "avg_price", "true_price", "is_train"),
        or_zero("discount").alias("discount"),
        or_zero(row_max(RIVAL_PRICES)).alias("max_rival_price"),
        avg(when(col("is_train"), col("avg_price")))
        .over(Window.partitionBy("sku"))
        .alias("mean_price"),
    )
    seasonal_price = coalesce("forecast", "mean_price")
    sample = random_label(SKU_DAY_KEYS, {"valid": 0.175, "test": 0.175}, seed=seed)
    holdout = seasonal_forecast(daily, ["sku"], "dates", "true_price", model)
    holdout = checkpoint(
        holdout.withColumns(
            {
                "seasonal_price": seasonal_price,
                "level": seasonal_price,
                "sample": sample,
            }
        )
    )

    train_valid_df = holdout.filter(col("sample") != "test")
    is_valid = col("sample") == "valid"
    regressor = price_regressor(
        train_valid_df,
        SKU_DAY_KEYS,
        ["max_rival_price"],
        ["discount", "seasonal_price"],
        "avg_price",
        is_valid,
    )
    columns = (
        "sku",
        "dates",
        "avg_price",
        "discount",
        "max_rival_price",
        "seasonal_price",
        "sample",
        "predicted_price",
    )
    return StackedForecast(
        regressor.transform(holdout).select(*columns),
        holdout.select("sku", "failure").dropna().distinct(),
    )


def recursive_forecast(
    latest_lags: DataFrame, model: PriceModel, horizon: int
) -> DataFrame:
    """Forecast one step at a time from each SKU's latest lags, feeding each prediction back as the newest lag.

    Each step is a column in a single plan of narrow transformations, so it needs no shuffle or separate job.
    """
    lag_cols = model.prices
    step_cols = {step: f"step_{step}" for step in range(1, horizon + 1)}
    for step_col in step_cols.values():
        predicted = model.transform(
            latest_lags.withColumn("level", typical_price(lag_cols)), step_col
        )
        latest_lags = predicted.withColumns(
            dict(zip(lag_cols, map(col, [step_col, *lag_cols])))
        )
    return latest_lags.select(
        "sku", stack_variants("horizon", "predicted_price", step_cols)
    )


def forecast_next_days(
    transactions: DataFrame, first_day: date, horizon: int = 7, num_lags: int = 11
) -> DataFrame:
    """Forecast every priced SKU for `horizon` days from `first_day`, and join the actual price where available."""
    lag_cols = lag_names(num_lags)
    daily = checkpoint(per_day(transactions, price=avg("price")))
    history = fill_days(
        daily.filter(col("dates") < first_day), ["sku"], "dates", "price"
    ).dropna(subset="price")
    examples = split_by_time_quantile(
        lag_features(history, ["sku"], "dates", "price", num_lags), ["sku"], "dates"
    )
    examples = checkpoint(examples.withColumn("level", typical_price(lag_cols)))
    model = price_regressor(
        examples, SKU_DAY_KEYS, lag_cols, [], "price", valid=~col("is_train")
    )

    next_lags = struct(
        *[
            col(source).alias(name)
            for source, name in zip(["price", *lag_cols], lag_cols)
        ]
    )
    latest_lags = (
        examples.groupBy("sku")
        .agg(max_by(next_lags, "dates").alias("lags"))
        .select("sku", "lags.*")
    )
    forecast_date = date_add(lit(first_day - timedelta(1)), col("horizon"))
    forecasts = checkpoint(
        recursive_forecast(latest_lags, model, horizon).withColumn(
            "dates", forecast_date
        )
    )
    actuals = daily.filter(col("dates") >= first_day).withColumnRenamed(
        "price", "actual_price"
    )
    return forecasts.join(actuals, SKU_DAY_KEYS, "left")


def require_complete_forecasts(
    forecasts: DataFrame, requested: DataFrame, horizon: int
) -> None:
    """Raise ValueError unless each requested SKU has exactly one non-null forecast on each of `horizon` days."""
    counts = count("*"), count("predicted_price"), size(collect_set("dates"))
    per_sku = forecasts.groupBy("sku").agg(
        ((least(*counts) == horizon) & (counts[0] == horizon)).alias("complete")
    )
    incomplete = (
        requested.select("sku")
        .distinct()
        .join(per_sku.filter("complete"), "sku", "left_anti")
        .first()
    )
    if incomplete is not None:
        raise ValueError(
            f"SKU {incomplete.sku} doesn't have exactly one forecast for each of {horizon} days"
        )
