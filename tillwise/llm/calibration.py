"""Convert raw classifier scores to probabilities using Platt scaling."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp

from tillwise.functions.columns import Col, as_column, clamp

# Raw scores are clamped to this bound and binned in steps of 0.01, which limits the rows collected to the driver.
_SCORE_BOUND = 100.0
_L2_PENALTY = 1e-3


class Calibration(NamedTuple):
    """A logistic function that maps a raw score to a probability."""

    slope: float
    intercept: float

    def probability(self, raw_score: Col) -> Column:
        return 1 / (1 + exp(-(self.slope * as_column(raw_score) + self.intercept)))


def _fit_logistic(
    design: np.ndarray, target: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression using Newton's method with step halving."""

    def loss(coefficients: np.ndarray) -> float:
        logit = design @ coefficients
        return (
            weight @ (np.logaddexp(0, logit) - target * logit)
            + _L2_PENALTY / 2 * coefficients @ coefficients
        )

    params = np.zeros(design.shape[1])
    for _ in range(100):
        prob = np.exp(-np.logaddexp(0, -design @ params))
        hessian = design.T * (
            weight * prob * (1 - prob)
        ) @ design + _L2_PENALTY * np.eye(len(params))
        step = np.linalg.solve(
            hessian, design.T @ (weight * (prob - target)) + _L2_PENALTY * params
        )
        while loss(params - step) > loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return params


def fit_calibration(scored_df: DataFrame, raw_score: Col, label: Col) -> Calibration:
    """Fit the probability of a positive label to raw scores. The rows must be held out from classifier training.

    Targets are smoothed by class size (Platt, 1999), so separable scores give finite coefficients. The curve is
    non-decreasing: scores that correlate negatively with the label give the base rate, and empty input gives 0.5.
    """
    counts = scored_df.groupBy(
        F.round(clamp(raw_score, -_SCORE_BOUND, _SCORE_BOUND), 2),
        as_column(label).cast("int"),
    ).count()
    score, positive, weight = (
        np.array(sorted(map(tuple, counts.collect())), float).reshape(-1, 3).T
    )
    n_positive = weight @ positive
    n_negative = weight @ (1 - positive)
    target = np.where(
        positive > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([score, np.ones_like(score)])
    slope, intercept = _fit_logistic(design, target, weight)
    if slope < 0 or not (n_positive and n_negative):
        slope, (intercept,) = 0.0, _fit_logistic(design[:, 1:], target, weight)
    return Calibration(float(slope), float(intercept))
