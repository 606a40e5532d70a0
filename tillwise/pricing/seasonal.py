"""Additive trend and seasonality per series, in the spirit of Taylor and Letham (2018).

A series has one row per day, so the size of each group a task fits is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillwise.functions.distributions import normal_quantile
from tillwise.operators.relational import Keys
from tillwise.session import parallelism

DAYS_PER_YEAR = 365.25
# Prior standard deviations relative to the series level. They keep short series flat and their intervals realistic.
_ANNUAL_TREND_PRIOR_SCALE = 0.1
_SEASONALITY_PRIOR_SCALE = 0.05
_HOLIDAY_PRIOR_SCALE = 0.1
_NOISE_PRIOR_SCALE = 0.03
_NOISE_PRIOR_DAYS = 3
# Residuals beyond this many robust standard deviations are downweighted, which caps the influence of outliers.
_HUBER_THRESHOLD = 3.0
_IRLS_ITERATIONS = 6


class SeasonalModel(NamedTuple):
    """Additive model of linear trend, Fourier seasonality and holiday effects.

    `seasons` holds (period in days, number of harmonics) pairs. The dates in each `holidays` list share one effect.
    """

    seasons: Sequence[tuple[float, int]] = ((DAYS_PER_YEAR / 4, 5),)
    holidays: Sequence[Sequence[date]] = ()
    interval: float = 0.99

    def design(self, days: np.ndarray, centre: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the design matrix for `days` since the Unix epoch, and each coefficient's prior standard deviation."""
        terms = [
            (np.ones(len(days)), 1e3),
            ((days - centre) / DAYS_PER_YEAR, _ANNUAL_TREND_PRIOR_SCALE),
        ]
        for period, harmonics in self.seasons:
            for order in range(1, harmonics + 1):
                angle = 2 * np.pi * order * days / period
                terms += [
                    (np.sin(angle), _SEASONALITY_PRIOR_SCALE / order),
                    (np.cos(angle), _SEASONALITY_PRIOR_SCALE / order),
                ]
        for dates in self.holidays:
            terms.append(
                (
                    np.isin(days, np.array(dates, dtype="datetime64[D]").astype(int)),
                    _HOLIDAY_PRIOR_SCALE,
                )
            )
        columns, prior_scales = zip(*terms)
        return np.column_stack(columns), np.array(prior_scales)

    def forecast(
        self, days: np.ndarray, values: np.ndarray, future_days: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit a Bayesian ridge regression with Huber loss, and return predictions and interval half-widths."""
        if len(values) == 0:
            raise ValueError("no usable day to fit on")
        scale = np.median(np.abs(values)) or 1.0
        y = values / scale
        x, prior_scales = self.design(days, days.mean())
        residuals = y - np.quantile(y, 0.5, method="lower")
        is_holiday = x[:, x.shape[1] - len(self.holidays) :].any(axis=1)
        for _ in range(_IRLS_ITERATIONS):
            robust_std = max(
                1.4826 * np.quantile(np.abs(residuals), 0.5, method="lower"),
                _NOISE_PRIOR_SCALE,
            )
            weights = np.where(
                is_holiday,
                1.0,
                1 / np.maximum(np.abs(residuals) / (_HUBER_THRESHOLD * robust_std), 1),
            )
            clipped_residuals = weights * residuals
            noise_var = (
                clipped_residuals @ clipped_residuals
                + _NOISE_PRIOR_DAYS * _NOISE_PRIOR_SCALE**2
            ) / (len(y) + _NOISE_PRIOR_DAYS)
            covariance = np.linalg.inv(
                x.T * weights @ x / noise_var + np.diag(prior_scales**-2)
            )
            coefficients = covariance @ (x.T @ (weights * y)) / noise_var
            residuals = y - x @ coefficients
        x_future, _ = self.design(future_days, days.mean())
        forecast_std = np.sqrt(
            noise_var + ((x_future @ covariance) * x_future).sum(axis=1)
        )
        return scale * x_future @ coefficients, scale * forecast_std * normal_quantile(
            (1 + self.interval) / 2
        )


def seasonal_forecast(
    daily: DataFrame,
    by: Keys,
    date_col: str,
    value_col: str,
    model: SeasonalModel = SeasonalModel(),
) -> DataFrame:
    """Fit each series on its `is_train` rows and return the remaining rows with `forecast` and interval bounds.

    A series whose fit fails gets null forecasts and the error message in `failure`; other series are unaffected.
    """
    forecast_schema = StructType.fromDDL(
        "forecast double, lower_bound double, upper_bound double, failure string"
    )

    def forecast_series(series: pa.Table) -> pa.Table:
        series = series.sort_by(date_col)
        days = series[date_col].cast(pa.int32()).to_numpy()
        values = series[value_col].cast(pa.float64()).to_numpy()
        is_train = series["is_train"].to_numpy()
        fit_mask = is_train & np.isfinite(values)
        future = series.filter(~is_train)
        failure = None
        try:
            with np.errstate(over="raise", invalid="raise"):
                forecast, margin = model.forecast(
                    days[fit_mask], values[fit_mask], days[~is_train]
                )
        except (ValueError, FloatingPointError) as error:
            forecast = np.full(len(future), np.nan)
            margin = 0.0
            failure = str(error)
        for name, column_values in zip(
            forecast_schema.names, (forecast, forecast - margin, forecast + margin)
        ):
            future = future.append_column(
                name, pa.array(column_values, from_pandas=True)
            )
        return future.append_column(
            "failure", pa.array([failure] * len(future), pa.string())
        )

    repartitioned = daily.repartition(parallelism(daily.sparkSession), *by)
    return repartitioned.groupBy(*by).applyInArrow(
        forecast_series, StructType([*daily.schema, *forecast_schema]).toNullable()
    )
