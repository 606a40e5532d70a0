"""Registry of uplift models: the uplift forest and meta-learners built on any MLlib regressor.

The S-, T- and X-learners follow Künzel et al. (2019) and the R-learner follows Nie and Wager (2021).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, try_divide

from tillwise.config import Registry, require
from tillwise.functions.columns import clamp, row_sum
from tillwise.functions.hashing import uniform_index
from tillwise.models.saving import Fitted
from tillwise.models.trees import Regressor, fit_regressor, random_forest
from tillwise.operators.relational import union_all
from tillwise.session import run_concurrently
from tillwise.uplift.forest import fit_uplift_forest

MODELS = Registry("uplift model")
MODELS.register("forest")(fit_uplift_forest)

BaseLearner = Estimator | Mapping | None
X_LEARNER_COLUMNS = ("propensity", "effect_control", "effect_treated", "uplift")


def _resolve_base_learner(base: BaseLearner) -> Estimator:
    """Return `base` if it is an MLlib estimator; otherwise build a random forest with it as the hyperparameters."""
    return (
        base
        if isinstance(base, Estimator)
        else random_forest(**{"depth": 4, **(base or {})})
    )


@dataclass(frozen=True)
class MetaLearner(Fitted):
    """Predicts `uplift` as a weighted sum of model predictions.

    Models that use the treatment as a feature are scored with it fixed at their entry in `assumed_w`.
    """

    models: list[Regressor]
    weights: list[float]
    assumed_w: list[int] | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        scored_df = df
        for i, model in enumerate(self.models):
            input_df = (
                scored_df.withColumn("_w", lit(self.assumed_w[i]))
                if self.assumed_w
                else scored_df
            )
            scored_df = model.transform(input_df, f"_part_{i}")
        uplift = row_sum(
            col(f"_part_{i}") * weight for i, weight in enumerate(self.weights)
        )
        return scored_df.select(*df.columns, uplift.alias("uplift"))


@dataclass(frozen=True)
class XLearner(Fitted):
    """Combines one treatment effect model per arm, weighted by the propensity score.

    `propensity` is a model, a constant or a column name. Scoring requires the features and the propensity column,
    if any, but not the treatment or the outcome.
    """

    control: Regressor
    treated: Regressor
    propensity: Regressor | float | str

    def _scored(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        scored_df = self.treated.transform(
            self.control.transform(df, "_control"), "_treated"
        )
        if isinstance(self.propensity, Regressor):
            scored_df = self.propensity.transform(scored_df, "_chance")
            propensity = col("_chance")
        else:
            propensity = (
                col(self.propensity)
                if isinstance(self.propensity, str)
                else lit(self.propensity)
            )
        propensity = clamp(propensity, 0.0, 1.0)
        control = col("_control")
        treated = col("_treated")
        output_exprs = dict(
            zip(
                X_LEARNER_COLUMNS,
                (
                    propensity,
                    control,
                    treated,
                    propensity * control + (1 - propensity) * treated,
                ),
            )
        )
        return scored_df.withColumns(
            {name: output_exprs[name] for name in output_cols}
        ).drop("_control", "_treated", "_chance")

    def transform(self, df: DataFrame) -> DataFrame:
        return self._scored(df, ["uplift"])

    def explain(self, df: DataFrame) -> DataFrame:
        """Add `uplift` and its components: `propensity`, `effect_control` and `effect_treated`."""
        return self._scored(df, X_LEARNER_COLUMNS)


@MODELS.register("s_learner")
def s_learner(
    df: DataFrame, features: Sequence[str], key: str, *, base: BaseLearner = None
) -> MetaLearner:
    """Fit one model with the treatment as a feature; uplift is its treated minus its control prediction."""
    model = fit_regressor(
        df.withColumn("_w", col("w")),
        [key],
        [*features, "_w"],
        "y",
        _resolve_base_learner(base),
    )
    return MetaLearner([model, model], [-1.0, 1.0], [0, 1])


@MODELS.register("t_learner")
def t_learner(
    df: DataFrame, features: Sequence[str], key: str, *, base: BaseLearner = None
) -> MetaLearner:
    """Fit one outcome model per arm; uplift is the difference between their predictions."""
    arm_dfs = [df.filter(col("w") == w) for w in (0, 1)]
    models = run_concurrently(
        df.sparkSession,
        lambda arm_df: fit_regressor(
            arm_df, [key], features, "y", _resolve_base_learner(base)
        ),
        arm_dfs,
    )
    return MetaLearner(models, [-1.0, 1.0])


def fit_x_learner_second_stage(
    df: DataFrame,
    key: str,
    first_stage: MetaLearner,
    base: BaseLearner = None,
    propensity: float | str | None = 0.5,
) -> XLearner:
    """Fit the X-learner's effect models, using a fitted T-learner as the first stage."""

    def fit_effect_model(w: int) -> Regressor:
        other_arm_model = first_stage.models[1 - w]
        imputed_df = other_arm_model.transform(df.filter(col("w") == w), "_otherwise")
        return fit_regressor(
            imputed_df,
            [key],
            other_arm_model.features,
            (2 * w - 1) * (col("y") - col("_otherwise")),
            _resolve_base_learner(base),
        )

    is_valid_propensity = not isinstance(propensity, str) or propensity in (
        "fitted",
        *df.columns,
    )
    require(
        is_valid_propensity, "a propensity is a number, a column, 'fitted' or absent"
    )
    control, treated = run_concurrently(df.sparkSession, fit_effect_model, (0, 1))
    if propensity == "fitted":
        return XLearner(
            control,
            treated,
            fit_regressor(
                df, [key], control.features, "w", _resolve_base_learner(base)
            ),
        )
    return XLearner(
        control,
        treated,
        df.agg(avg("w")).first()[0] if propensity is None else propensity,
    )


@MODELS.register("x_learner")
def x_learner(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    *,
    base: BaseLearner = None,
    propensity: float | str | None = 0.5,
) -> XLearner:
    """Fit an X-learner: one model per arm, trained on treatment effects imputed from the other arm's outcome model.

    `propensity` is a number, a column name, "fitted" to estimate it from the features, or None to use the overall
    treatment rate.
    """
    return fit_x_learner_second_stage(
        df, key, t_learner(df, features, key, base=base), base, propensity
    )


@MODELS.register("r_learner")
def r_learner(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    *,
    base: BaseLearner = None,
    folds: int = 4,
    seed: int = 0,
) -> MetaLearner:
    """Regress cross-fitted outcome residuals on treatment residuals, using the treatment rate as the propensity."""
    fold = uniform_index(folds, f"{seed}:cross-fit", key)

    def predict_out_of_fold(holdout_fold: int) -> DataFrame:
        model = fit_regressor(
            df.filter(fold != holdout_fold),
            [key],
            features,
            "y",
            _resolve_base_learner(base),
        )
        return model.transform(df.filter(fold == holdout_fold), "_expected")

    out_of_fold_df = union_all(
        run_concurrently(df.sparkSession, predict_out_of_fold, range(folds))
    )
    treatment_residual = col("w") - (df.agg(avg("w")).first()[0] or 0.0)
    pseudo_outcome = try_divide(col("y") - col("_expected"), treatment_residual)
    model = fit_regressor(
        out_of_fold_df,
        [key],
        features,
        pseudo_outcome,
        _resolve_base_learner(base),
        weight=treatment_residual**2,
    )
    return MetaLearner([model], [1.0])
