"""Ridge regression from aggregated normal equations.

A single `groupBy` reduces any number of rows to a small Gram matrix per group, so many models are fitted in one
pass, skewed groups cost nothing extra, and a saved fit can be updated incrementally with new rows.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pandas_udf

from tillwise.functions.columns import Col, as_column, or_zero, row_sum
from tillwise.operators.relational import Keys


def normal_equations(
    df: DataFrame, features: Sequence[Col], target: Col, by: Keys = ()
) -> DataFrame:
    """Compute `gram`, the flattened Gram matrix of (1, features..., target), per group. Null features count as 0."""
    terms = [lit(1), *map(or_zero, features), as_column(target)]
    training_df = df.where(as_column(target).isNotNull())
    training_df = training_df.select(
        *by, *[term.cast("double").alias(f"_x{i}") for i, term in enumerate(terms)]
    )
    indices = range(len(terms))
    sums_sql = ", ".join(
        f"coalesce(sum(_x{min(i, j)} * _x{max(i, j)}), 0D)"
        for i in indices
        for j in indices
    )
    return training_df.groupBy(*by).agg(expr(f"array({sums_sql})").alias("gram"))


def as_square(gram: Sequence[float]) -> np.ndarray:
    dim = round(len(gram) ** 0.5)
    return np.asarray(gram, dtype=float).reshape(dim, dim)


def penalised_inverse(
    gram: np.ndarray, penalty: float, penalise_constant: bool = False
) -> np.ndarray:
    """Return the pseudo-inverse of X'X + penalty, rescaling the features first for numerical stability."""
    penalties = np.full(len(gram) - 1, float(penalty))
    penalties[0] *= penalise_constant
    matrix = gram[:-1, :-1] + np.diag(penalties)
    norms = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1.0))
    scale = np.outer(norms, norms)
    return np.linalg.pinv(matrix / scale, hermitian=True) / scale


def solve_ridge(
    gram: np.ndarray, penalty: float, penalise_constant: bool = False
) -> np.ndarray:
    """Return the intercept followed by one coefficient per feature."""
    return penalised_inverse(gram, penalty, penalise_constant) @ gram[:-1, -1]


def r_squared(gram: np.ndarray, coefficients: np.ndarray) -> float | None:
    """Return R-squared on the rows summarised by `gram`, or None if their target is constant."""
    residual_weights = np.append(-coefficients, 1.0)
    ss_total = gram[-1, -1] - gram[0, -1] ** 2 / gram[0, 0] if gram[0, 0] else 0.0
    return (
        float(1 - residual_weights @ gram @ residual_weights / ss_total)
        if ss_total > 0
        else None
    )


def solve_groups(equations_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Solve each group's normal equations, replacing `gram` with `coefficients`."""

    @pandas_udf("array<double>")
    def ridge_coefficients(grams: pd.Series) -> pd.Series:
        return grams.map(lambda gram: solve_ridge(as_square(gram), penalty))

    return equations_df.withColumn("coefficients", ridge_coefficients("gram")).drop(
        "gram"
    )


def fit_ridge(
    df: DataFrame,
    features: Sequence[Col],
    target: Col,
    by: Keys = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per group and return one row of `coefficients` for each."""
    return solve_groups(normal_equations(df, features, target, by), penalty)


def linear_prediction(
    features: Sequence[Col], coefficients: Column | Sequence[float]
) -> Column:
    return coefficients[0] + row_sum(
        or_zero(feature) * coefficients[i]
        for i, feature in enumerate(features, start=1)
    )
