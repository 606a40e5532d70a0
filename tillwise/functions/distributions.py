"""Normal and Student's t distribution functions, which Spark SQL lacks. Intended for already aggregated rows."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, pandas_udf
from pyspark.sql.types import DoubleType

from tillwise.functions.columns import Col

MIN_P_VALUE = 1e-12
_NORMAL_APPROX_DOF = 1e5


def _erfc(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, values), float, len(values))


def _lgamma(values: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.lgamma, values), float, len(values))


def normal_quantile(probability: float) -> float:
    return NormalDist().inv_cdf(probability)


def _incomplete_beta(
    a: np.ndarray, b: np.ndarray, x: np.ndarray, one_minus_x: np.ndarray
) -> np.ndarray:
    """Compute the regularised I_x(a, b) for x below the mode, evaluating its continued fraction by backward recurrence."""
    tail = np.ones_like(x)
    for m in range(100, 0, -1):
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        tail = 1 + even / (1 + odd / tail)
    log_prefactor = (
        a * np.log(x)
        + b * np.log(one_minus_x)
        + _lgamma(a + b)
        - _lgamma(a)
        - _lgamma(b)
    )
    return np.exp(log_prefactor) / a / (1 - (a + b) * x / (a + 1) / tail)


def student_two_sided_p(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return P(|T| >= |t|) for Student's t distribution, or NaN where an input is missing."""
    result = np.full(len(t), np.nan)
    is_large_dof = np.isfinite(t) & (dof >= _NORMAL_APPROX_DOF)
    z = (
        np.abs(t[is_large_dof])
        * (1 - 0.25 / dof[is_large_dof])
        / np.sqrt(1 + t[is_large_dof] ** 2 / (2 * dof[is_large_dof]))
    )
    result[is_large_dof] = _erfc(z / math.sqrt(2))

    is_small_dof = np.isfinite(t) & (dof > 0) & ~is_large_dof
    t_squared = t[is_small_dof] ** 2
    half_dof = dof[is_small_dof] / 2
    x = 2 * half_dof / (2 * half_dof + t_squared)
    y = t_squared / (2 * half_dof + t_squared)
    reflect = x > (half_dof + 1) / (half_dof + 2.5)
    with np.errstate(divide="ignore"):
        beta_cdf = _incomplete_beta(
            np.where(reflect, 0.5, half_dof),
            np.where(reflect, half_dof, 0.5),
            np.where(reflect, y, x),
            np.where(reflect, x, y),
        )
    result[is_small_dof] = np.where(reflect, 1 - beta_cdf, beta_cdf)
    return result


def student_p(statistic: Col, dof: Col) -> Column:
    """Return the two-sided p-value of a t-statistic, floored at MIN_P_VALUE, or null for a null statistic."""

    @pandas_udf(DoubleType())
    def two_sided_p(t: pd.Series, dof_values: pd.Series) -> pd.Series:
        return pd.Series(
            np.maximum(
                student_two_sided_p(t.to_numpy(float), dof_values.to_numpy(float)),
                MIN_P_VALUE,
            )
        )

    return two_sided_p(statistic, dof)


def normal_two_sided_p(statistic: Col) -> Column:
    """Return the two-sided p-value of a z-statistic, floored at MIN_P_VALUE."""
    return student_p(statistic, lit(math.inf))


def normal_cdf(value: Col) -> Column:
    @pandas_udf(DoubleType())
    def normal_probability(z: pd.Series) -> pd.Series:
        return pd.Series(0.5 * _erfc(-z.to_numpy(float) / math.sqrt(2)))

    return normal_probability(value)
