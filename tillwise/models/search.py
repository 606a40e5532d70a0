"""Hyperparameter search. Each fit is a distributed job, and independent fits run concurrently."""

import itertools
import random
from collections.abc import Callable, Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.models.saving import Chain, Fitted
from tillwise.operators.relational import union_tagged
from tillwise.session import run_concurrently
from tillwise.sources.storage import checkpoint


class Trial(NamedTuple):
    setting: dict
    fold_scores: list[float | None]

    @property
    def score(self) -> float | None:
        """The mean score over the folds where the metric is defined."""
        valid_scores = [score for score in self.fold_scores if score is not None]
        return fmean(valid_scores) if valid_scores else None


def parameter_settings(
    search_space: Mapping[str, Sequence], limit: int | None = None, seed: int = 0
) -> list[dict]:
    """Return the full parameter grid, or a seeded random sample of `limit` combinations."""
    grid = [
        dict(zip(search_space, values))
        for values in itertools.product(*search_space.values())
    ]
    return (
        grid
        if limit is None or limit >= len(grid)
        else random.Random(seed).sample(grid, limit)
    )


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest score. Ties go to the earliest trial."""
    return max(
        trials, key=lambda trial: float("-inf") if trial.score is None else trial.score
    )


def predict_without_outcomes(
    model: Fitted, df: DataFrame, outcome_cols: Sequence[str]
) -> DataFrame:
    """Apply a model with the outcome columns temporarily renamed, to prevent target leakage through encoders."""
    temp_names = {name: f"_hidden_{name}" for name in outcome_cols}
    return model.transform(df.withColumnsRenamed(temp_names)).withColumnsRenamed(
        {v: k for k, v in temp_names.items()}
    )


def param_search(
    df: DataFrame,
    num_folds: int,
    param_grid: Sequence[dict],
    fit_model: Callable[[DataFrame, dict], Fitted],
    metric: Callable[[DataFrame, Sequence[str]], DataFrame],
    outcome_cols: Sequence[str],
    fit_transforms: Callable[[DataFrame], Fitted] = lambda df: Chain([]),
) -> list[Trial]:
    """Cross-validate each parameter combination using the DataFrame's `fold` column, numbered from 1.

    `fit_transforms` is called once per fold, on that fold's training split only. `metric` takes scored rows and
    grouping columns and returns those columns plus a `score`, where higher is better.
    """
    spark = df.sparkSession
    fold_ids = range(1, num_folds + 1)

    def prepare_fold(fold: int) -> tuple[Fitted, DataFrame]:
        training_df = df.filter(col("fold") != fold).drop("fold")
        transforms = fit_transforms(training_df)
        return transforms, checkpoint(transforms.transform(training_df))

    prepared_folds = dict(
        zip(fold_ids, run_concurrently(spark, prepare_fold, fold_ids))
    )

    def predict_held_out(params: dict, fold: int) -> DataFrame:
        transforms, training_df = prepared_folds[fold]
        held_out_df = df.filter(col("fold") == fold).drop("fold")
        return predict_without_outcomes(
            Chain([transforms, fit_model(training_df, params)]),
            held_out_df,
            outcome_cols,
        )

    def run_trial(params: dict) -> Trial:
        predictions = run_concurrently(
            spark, lambda fold: predict_held_out(params, fold), fold_ids
        )
        scores = dict(
            metric(union_tagged(dict(zip(fold_ids, predictions)), "fold"), ["fold"])
            .select("fold", "score")
            .collect()
        )
        return Trial(params, [scores.get(fold) for fold in fold_ids])

    return run_concurrently(spark, run_trial, param_grid, threads=2)
