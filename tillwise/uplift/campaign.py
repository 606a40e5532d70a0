"""Campaign pipeline. The featurise, train and inference tasks run separately and share one working directory.

<work>/data/shoppers.csv, campaigns.csv, receipts.parquet     inputs
<work>/features/<name>                                        feature tables
<work>/models/<name>                                          transforms and model, as one artifact
<work>/metrics/<name>/{search,histogram,cutoffs,examples}     training reports
<work>/audiences/<name>/in_top_<percent>                      customers to target
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc

from tillwise.config import Registry, bind_arguments, load_config, require
from tillwise.models.encoders import TRANSFORMS
from tillwise.models.saving import Chain, Fitted, fit_chain, load_model, save_model
from tillwise.models.search import (
    best_trial,
    param_search,
    parameter_settings,
    predict_without_outcomes,
)
from tillwise.operators.quantiles import histogram
from tillwise.operators.sampling import split_stratified
from tillwise.session import run_concurrently
from tillwise.sources.files import (
    write_versioned_table,
    read_delimited,
    read_latest_version,
    publish_metrics,
)
from tillwise.sources.storage import checkpoint
from tillwise.sources.tables import SCHEMAS, load
from tillwise.uplift.evaluation import (
    audience_column,
    select_audience,
    uplift_at_k,
    uplift_cutoff_curve,
)
from tillwise.uplift.features import (
    CUSTOMER_KEY,
    Tables,
    compute_features,
    profit_target,
)
from tillwise.uplift.learners import MODELS

TASKS = Registry("task")
TARGET_COLUMNS = ("target_group_flag", "target_purchase_amt", "target_discount_sum")
MARGIN_PER_GRAM = 28


def run_task(
    spark: SparkSession, name: str, task: str, config: str | Mapping, work_dir: str
) -> DataFrame:
    """Run one task under the given run name. `config` is a mapping, a YAML path or the name of a packaged config."""
    return TASKS.choose(task, load_config(config))(spark, name, work_dir)


def read_sources(spark: SparkSession, folder: str, multiline: bool = True) -> Tables:
    """Read a campaign's raw inputs: shoppers and campaigns from CSV, receipts from Parquet.

    Disabling `multiline` makes the shoppers CSV splittable across tasks, but its fields must not contain line breaks.
    """
    return {
        "shoppers": read_delimited(
            spark, f"{folder}/shoppers.csv", SCHEMAS["shoppers"], multiline=multiline
        ),
        "campaigns": read_delimited(
            spark, f"{folder}/campaigns.csv", SCHEMAS["campaigns"]
        ),
        "receipts": load(spark, folder, "receipts"),
    }


def build_training_examples(
    features: DataFrame, margin: float = MARGIN_PER_GRAM
) -> DataFrame:
    """Replace the target columns with the treatment flag `w` and profit `y`, and fill numeric nulls with 0."""
    y = profit_target(
        "target_purchase_amt", "target_discount_sum", "target_group_flag", margin
    )
    return (
        features.fillna(0)
        .withColumns({"w": col("target_group_flag"), "y": y})
        .drop(*TARGET_COLUMNS)
    )


def _uplift_sort_order() -> list[Column]:
    return [desc("uplift"), asc(CUSTOMER_KEY)]


@TASKS.register("featurise")
def featurise(
    spark: SparkSession,
    name: str,
    work_dir: str,
    *,
    builders: Sequence[Mapping],
    multiline: bool = True,
) -> DataFrame:
    """Build and write the configured feature table, and return the written rows."""
    tables = read_sources(spark, f"{work_dir}/data", multiline)
    return write_versioned_table(
        compute_features(tables, builders), f"{work_dir}/features/{name}"
    )


def _publish_evaluation(
    scored: DataFrame,
    folder: str,
    seed: int,
    *,
    bins: int = 50,
    replicates: int = 30,
    replicate_share: float = 0.05,
) -> None:
    test_df = scored.filter(col("sample") == "test").select(
        CUSTOMER_KEY, "w", "y", "uplift"
    )
    bootstrap_args = replicates, replicate_share, seed
    report_builders = {
        "histogram": lambda: histogram(test_df, "uplift", bins).orderBy("bin_no"),
        "cutoffs": lambda: uplift_cutoff_curve(
            test_df, CUSTOMER_KEY, _uplift_sort_order(), *bootstrap_args
        ).orderBy("cutoff_pct"),
        "examples": lambda: scored,
    }
    run_concurrently(
        scored.sparkSession,
        lambda report: write_versioned_table(
            report_builders[report](), f"{folder}/{report}", "csv"
        ),
        report_builders,
    )


@TASKS.register("train")
def train(
    spark: SparkSession,
    name: str,
    work_dir: str,
    *,
    features: str,
    model: Mapping,
    search: Mapping,
    transformers: Sequence[Mapping] = (),
    selectors: Sequence[Mapping] = (),
    max_trials: int | None = None,
    folds: int = 3,
    test_share: float = 0.3,
    top_share: float = 0.3,
    margin: float = MARGIN_PER_GRAM,
    evaluation: Mapping | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate the hyperparameters in `search`, then refit, save and evaluate the best model.

    Evaluation uses held-out customers. Returns `sample`, `w`, `y` and `uplift` for every customer.
    """
    require(
        0 < test_share < 1 and 0 < top_share <= 1 and folds > 1,
        "shares lie between 0 and 1, and folds exceed 1",
    )
    require(
        all(isinstance(values, list) and values for values in search.values()),
        "search lists each argument's values",
    )
    transforms = TRANSFORMS.choose_all([*transformers, *selectors])
    publish_evaluation = bind_arguments(
        _publish_evaluation, evaluation, "the evaluation"
    )
    param_grid = parameter_settings(search, max_trials, seed)
    learners = MODELS.choose_all(
        [
            {**model, "args": {**model.get("args", {}), **params}}
            for params in param_grid
        ]
    )

    def fit_preprocessor(df: DataFrame) -> Chain:
        return fit_chain(df, transforms)

    def fit_model(df: DataFrame, params: dict) -> Fitted:
        return learners[param_grid.index(params)](
            df, df.drop(CUSTOMER_KEY, "w", "y").columns, CUSTOMER_KEY
        )

    def score_predictions(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return uplift_at_k(
            df.select(*by, CUSTOMER_KEY, "w", "y", "uplift"),
            _uplift_sort_order(),
            top_share,
            by=by,
        )

    examples_df = build_training_examples(
        read_latest_version(
            spark, f"{work_dir}/features/{features}", what="feature table"
        ),
        margin,
    )
    split_df = checkpoint(
        split_stratified(
            examples_df,
            [CUSTOMER_KEY],
            {"test": test_share},
            ["w"],
            folds=folds,
            seed=seed,
        )
    )
    train_df = split_df.filter(col("sample") == "train").select(
        *examples_df.columns, "fold"
    )
    trials = param_search(
        train_df,
        folds,
        param_grid,
        fit_model,
        score_predictions,
        ["w", "y"],
        fit_preprocessor,
    )
    best = best_trial(trials)

    preprocessor = fit_preprocessor(train_df.drop("fold"))
    pipeline_model = Chain(
        [
            preprocessor,
            fit_model(preprocessor.transform(train_df.drop("fold")), best.setting),
        ]
    )
    save_model(spark, pipeline_model, f"{work_dir}/models/{name}")

    scored_df = checkpoint(
        predict_without_outcomes(
            pipeline_model, split_df.select(*examples_df.columns, "sample"), ["w", "y"]
        )
    )
    test_score = (
        score_predictions(scored_df.filter(col("sample") == "test"), []).first().score
    )
    trial_metrics = [
        {
            **t._asdict(),
            "mean_score": t.score,
            "test_score": test_score if t is best else None,
        }
        for t in trials
    ]
    publish_metrics(spark, trial_metrics, f"{work_dir}/metrics/{name}/search")
    publish_evaluation(scored_df, f"{work_dir}/metrics/{name}", seed)
    return scored_df.select(CUSTOMER_KEY, "sample", "w", "y", "uplift")


@TASKS.register("inference")
def inference(
    spark: SparkSession,
    name: str,
    work_dir: str,
    *,
    features: str,
    cutoffs: Sequence[float],
) -> DataFrame:
    """Score a feature table with the run's saved model and write the customer IDs of each audience."""
    require(
        bool(cutoffs) and all(0 < cutoff <= 1 for cutoff in cutoffs),
        "cutoffs are shares above 0 and up to 1",
    )
    model = load_model(spark, f"{work_dir}/models/{name}", f"model of the run {name!r}")
    customers_df = (
        read_latest_version(
            spark, f"{work_dir}/features/{features}", what="feature table"
        )
        .drop(*TARGET_COLUMNS)
        .fillna(0)
    )
    audiences_df = checkpoint(
        select_audience(
            checkpoint(model.transform(customers_df).select(CUSTOMER_KEY, "uplift")),
            CUSTOMER_KEY,
            cutoffs,
        )
    )
    for audience_col in map(audience_column, cutoffs):
        write_versioned_table(
            audiences_df.filter(audience_col).select(CUSTOMER_KEY),
            f"{work_dir}/audiences/{name}/{audience_col}",
            "csv",
        )
    return audiences_df
