"""Piecewise linear trend, seasonality and holiday effects per series (Taylor and Letham 2018).

Fitting reduces each series to one row of parameters. A series has one row per day, so group size is bounded by the
date range. The fitted models are an ordinary DataFrame: `decompose` joins it to any past or future dates and computes
the components and the prediction interval with column expressions.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    coalesce,
    col,
    cos,
    date_from_unix_date,
    greatest,
    lit,
    sin,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.config import require
from tillwise.functions.columns import or_zero, row_sum
from tillwise.functions.distributions import normal_quantile
from tillwise.operators.relational import Keys, join_group_values, unique_column_name
from tillwise.pricing.seasonal import DAYS_PER_YEAR
from tillwise.session import parallelism

# Time is in years from `origin`, the last training day, where the trend has `level` and `slope`. `bends` holds each
# changepoint's `time` and slope `change`. `spread` holds the coefficients of the forecast variance, a cubic in time.
MODEL_SCHEMA = (
    "origin int, level double, slope double, bends array<struct<time: double, change: double>>, waves array<double>, "
    "holiday_effects map<string, double>, usual_holiday_effect double, spread array<double>, failure string"
)
# Prior standard deviations relative to the series level. They keep short series flat and their intervals realistic.
_ANNUAL_SLOPE_PRIOR_SCALE = 0.3
_SEASONALITY_PRIOR_SCALE = 0.05
_ANY_HOLIDAY, _ONE_HOLIDAY = 0.2, 0.02
_NOISE, _NOISE_PRIOR_DAYS = 0.03, 3
_HUBER_THRESHOLD = 2.0
_IRLS_ITERATIONS = 15


class ChangepointTrend(NamedTuple):
    """Trend model with up to `max_bends` changepoints, evenly spaced over the first `bend_share` of the training days.

    `flexibility` is the scale of the Laplace prior on slope changes, as a fraction of the series level per year: most
    changes stay near 0 and a few grow large. Seasonality is a Fourier series of order `harmonics` over `period` days.
    """

    max_bends: int = 25
    bend_share: float = 0.8
    flexibility: float = 0.05
    period: float = DAYS_PER_YEAR / 4
    harmonics: int = 5

    def frequencies(self) -> np.ndarray:
        return 2 * math.pi * np.arange(1, self.harmonics + 1) / self.period

    def bend_days(self, days: np.ndarray) -> np.ndarray:
        last_index = int(len(days) * self.bend_share) - 1
        return days[
            np.linspace(0, last_index, max(min(self.max_bends, last_index), 0) + 1)
            .round()
            .astype(int)[1:]
        ]

    def fit(self, days: np.ndarray, values: np.ndarray, holidays: np.ndarray) -> dict:
        """Fit one series and return its MODEL_SCHEMA row.

        `days` are ascending days since the Unix epoch, and `holidays` holds each day's holiday name or "".

        Iteratively reweighted ridge regression approximates the MAP estimate under Huber loss and the Laplace prior on
        slope changes. Each holiday's effect is a shared effect plus its own offset, so unseen holidays get an estimate.
        """
        if len(values) == 0:
            raise ValueError("no usable day to fit on")
        scale = np.median(np.abs(values)) or 1.0
        y = values / scale
        time = (days - days[-1]) / DAYS_PER_YEAR
        changepoints = (self.bend_days(days) - days[-1]) / DAYS_PER_YEAR
        angles = np.outer(days, self.frequencies())
        holiday_names = np.setdiff1d(holidays, [""])
        blocks = {
            "line": (
                np.column_stack([np.ones(len(y)), time]),
                [1e3, _ANNUAL_SLOPE_PRIOR_SCALE],
            ),
            "bends": (np.maximum(changepoints - time[:, None], 0), self.flexibility),
            "waves": (
                np.hstack([np.sin(angles), np.cos(angles)]),
                _SEASONALITY_PRIOR_SCALE / np.tile(np.arange(self.harmonics) + 1, 2),
            ),
            "usual": ((holidays != "")[:, None], _ANY_HOLIDAY),
            "own": (holidays[:, None] == holiday_names, _ONE_HOLIDAY),
        }
        x = np.hstack([columns for columns, _ in blocks.values()])
        block_labels = np.repeat(
            list(blocks), [columns.shape[1] for columns, _ in blocks.values()]
        )
        prior_vars = (
            np.concatenate(
                [
                    np.broadcast_to(prior, columns.shape[1])
                    for columns, prior in blocks.values()
                ]
            )
            ** 2
        )

        residuals = y - np.quantile(y, 0.5, method="lower")
        for _ in range(_IRLS_ITERATIONS):
            robust_std = 1.4826 * np.quantile(np.abs(residuals), 0.5, method="lower")
            noise_var = (len(y) * robust_std**2 + _NOISE_PRIOR_DAYS * _NOISE**2) / (
                len(y) + _NOISE_PRIOR_DAYS
            )
            weighted_xt = (
                x.T
                / np.maximum(
                    np.abs(residuals) / (_HUBER_THRESHOLD * math.sqrt(noise_var)), 1
                )
                / noise_var
            )
            precision = weighted_xt @ x + np.diag(1 / prior_vars)
            coefficients = np.linalg.solve(precision, weighted_xt @ y)
            residuals = y - x @ coefficients
            prior_vars[block_labels == "bends"] = self.flexibility * np.maximum(
                np.abs(coefficients[block_labels == "bends"]), 1e-6
            )

        (
            (level, slope),
            slope_changes,
            fourier_coefs,
            (shared_effect,),
            holiday_offsets,
        ) = (scale * coefficients[block_labels == name] for name in blocks)
        trend_cov = scale**2 * np.linalg.inv(precision)[:2, :2]
        # Model the future slope as a random walk: Laplace-distributed changes with the historical rate and mean size.
        slope_var_rate = (
            2
            * np.abs(slope_changes).sum() ** 2
            / max(len(slope_changes), 1)
            / max(-time[0], 1 / DAYS_PER_YEAR)
        )
        return {
            "origin": days[-1],
            "level": level,
            "slope": slope,
            "bends": list(zip(changepoints, slope_changes)),
            "waves": fourier_coefs,
            "holiday_effects": dict(
                zip(holiday_names, shared_effect + holiday_offsets)
            ),
            "usual_holiday_effect": shared_effect,
            "spread": [
                scale**2 * noise_var + trend_cov[0, 0],
                2 * max(trend_cov[0, 1], 0),
                trend_cov[1, 1],
                slope_var_rate / 3,
            ],
        }


def with_holiday(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Add `holiday` from a (holiday, dates) calendar: null if a date has none, the first by name if it has several."""
    # Deduplicate to one row per date, which bounds the broadcast size.
    holiday_by_date = calendar.groupBy(col("dates").alias(date_col)).agg(
        F.min("holiday").alias("holiday")
    )
    return df.drop("holiday").join(broadcast(holiday_by_date), date_col, "left")


def fit_changepoint_trends(
    daily: DataFrame,
    by: Keys,
    date_col: str,
    value_col: str,
    config: ChangepointTrend = ChangepointTrend(),
) -> DataFrame:
    """Fit each series in `daily` and return one MODEL_SCHEMA row per series.

    `daily` must have a `holiday` column. Days without a finite value are skipped. A series whose fit fails gets null
    parameters and the error message in `failure`; other series are unaffected.
    """
    require(
        0 < config.bend_share <= 1 and config.flexibility > 0,
        "bend_share must be in (0, 1], flexibility positive",
    )
    schema = StructType(
        [*daily.select(*by).schema, *StructType.fromDDL(MODEL_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fit_series(series: pa.Table) -> pa.Table:
        row = series.select(by).slice(0, 1).to_pylist()[0]
        finite_rows = series.filter(np.isfinite(series["_value"].to_numpy())).sort_by(
            "_day"
        )
        try:
            with np.errstate(over="raise", invalid="raise"):
                row |= config.fit(
                    *(
                        finite_rows[name].to_numpy()
                        for name in ("_day", "_value", "_holiday")
                    )
                )
        except (ValueError, FloatingPointError) as error:
            row["failure"] = str(error)
        return pa.Table.from_pylist([row], arrow_schema)

    input_cols = (
        unix_date(date_col),
        col(value_col).cast("double"),
        coalesce("holiday", lit("")),
    )
    input_df = (
        daily.dropna(subset=date_col)
        .select(*by, *input_cols)
        .toDF(*by, "_day", "_value", "_holiday")
    )
    return (
        input_df.repartition(parallelism(daily.sparkSession), *by)
        .groupBy(*by)
        .applyInArrow(fit_series, schema)
    )


def decompose(
    df: DataFrame,
    models: DataFrame,
    by: Keys,
    date_col: str,
    config: ChangepointTrend = ChangepointTrend(),
    interval: float = 0.5,
) -> DataFrame:
    """Add `trend`, `season`, `holiday_effect`, their sum `forecast`, and the bounds of its prediction `interval`.

    `df` must have a `holiday` column and may contain any dates. The interval covers observation noise and, after the
    last training day, uncertainty in the slope and future changepoints. A series without a fitted model gets nulls.
    """
    require(0 < interval < 1, "the interval is a probability between 0 and 1")
    model_col = unique_column_name(df, "_model")
    model = col(model_col)
    epoch_day = unix_date(date_col)
    time = (epoch_day - model.origin) / DAYS_PER_YEAR

    def apply_changepoint(trend: Column, changepoint: Column) -> Column:
        return trend + changepoint.change * greatest(changepoint.time - time, lit(0.0))

    fourier_terms = [
        trig_fn(epoch_day * float(frequency))
        for trig_fn in (sin, cos)
        for frequency in config.frequencies()
    ]
    holiday_effect = coalesce(
        model.holiday_effects[col("holiday")], model.usual_holiday_effect
    )
    components = {
        "trend": aggregate(
            model.bends, model.level + model.slope * time, apply_changepoint
        ),
        "season": row_sum(
            [lit(0.0), *(model.waves[i] * term for i, term in enumerate(fourier_terms))]
        ),
        "holiday_effect": or_zero(when(col("holiday") != "", holiday_effect)),
    }
    years_ahead = greatest(time, lit(0.0))
    margin = normal_quantile((1 + interval) / 2) * sqrt(
        row_sum(model.spread[n] * years_ahead**n for n in range(4))
    )
    forecast = row_sum(components)
    return (
        join_group_values(df, models.select(*by, struct("*").alias(model_col)), by)
        .withColumns(
            {
                name: when(model.level.isNotNull(), value)
                for name, value in components.items()
            }
        )
        .withColumns(
            {
                "forecast": forecast,
                "lower_bound": forecast - margin,
                "upper_bound": forecast + margin,
            }
        )
        .drop(model_col)
    )


def summarize_changepoints(models: DataFrame, by: Keys) -> DataFrame:
    """Return each fitted series' initial and final annual slope, and the date and size of its largest slope change."""
    with_magnitude = transform(
        "bends", lambda cp: struct(F.abs(cp.change).alias("size"), cp.alias("bend"))
    )
    largest = array_max(with_magnitude).bend
    return models.where(col("failure").isNull()).select(
        *by,
        aggregate("bends", col("slope"), lambda slope, cp: slope - cp.change).alias(
            "first_slope"
        ),
        col("slope").alias("last_slope"),
        date_from_unix_date(
            col("origin") + F.round(largest.time * DAYS_PER_YEAR).cast("int")
        ).alias("bend_date"),
        largest.change.alias("slope_change"),
    )
