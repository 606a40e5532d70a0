"""Cleaning, ranking and price prediction for flat listings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_format,
    desc,
    lit,
    month,
    when,
    year,
)

from tillwise.models.encoders import Expressions
from tillwise.models.saving import Chain, batch_score, save_model
from tillwise.models.trees import (
    FoldEnsemble,
    boosted_trees,
    fit_cv_ensemble,
    fit_regressor,
    max_concurrent_fits,
    random_forest,
    rmse,
)
from tillwise.operators.cleaning import (
    Cap,
    CapAtPercentile,
    Drop,
    Replace,
    Rule,
    clean_by_rules,
)
from tillwise.operators.ordered import top_k_per_group, top_n
from tillwise.operators.relational import (
    flag_cohort,
    union_all,
    union_tagged,
    with_group_aggregates,
)
from tillwise.operators.sampling import assign_folds, split_stratified
from tillwise.session import run_concurrently
from tillwise.sources.files import write_versioned_table, publish_metrics
from tillwise.sources.storage import checkpoint

NUMERIC_FEATURES = [
    "full_sq",
    "life_sq",
    "floor_num",
    "num_room",
    "build_year",
    "apartment_condition",
]
DROP_INVALID_AREA = Drop("full_sq IS NULL OR full_sq <= 1")
# Living area is usually 62% of the total, and no listed flat was built after 2014.
REPAIR_LIVING_AREA = Replace(
    "life_sq", "life_sq = 0 OR life_sq > full_sq", "0.62D * full_sq"
)
YEAR_CAP = Cap("build_year", 2014)
REPAIR_RULES = [REPAIR_LIVING_AREA, YEAR_CAP]
PRICE_CAP = CapAtPercentile("price", 99.5)
CLEANING_TRIALS = {
    "drop_tiny": [Drop("full_sq <= 1")],
    "drop_huge": [Drop("full_sq > 250")],
    "repair_living": [REPAIR_LIVING_AREA],
    "cap_year": [YEAR_CAP],
    "cap_price": [PRICE_CAP],
}


def clean_flats(flats: DataFrame) -> DataFrame:
    """Apply the cleaning rules and add `life_sq_imputed`, the living area with nulls replaced by its mean."""
    repaired = with_group_aggregates(
        clean_by_rules(flats, [DROP_INVALID_AREA, *REPAIR_RULES]),
        [],
        _mean=avg("life_sq"),
    )
    return (
        PRICE_CAP.apply(repaired)
        .withColumn("life_sq_imputed", coalesce("life_sq", "_mean"))
        .drop("_mean")
    )


def top_flats(flats: DataFrame, n_by_price: int = 10, n_by_area: int = 5) -> DataFrame:
    """Return the top flats by price ('dearest') and by area ('largest'), and each month's most expensive flat.

    Ties are broken by ascending `flat_id`.
    """

    def select_measure(list_name, measure_col: str) -> DataFrame:
        return flats.select(
            lit(list_name).alias("list_name"),
            "flat_id",
            col(measure_col).alias("measure"),
        ).dropna()

    order = [desc("measure"), "flat_id"]
    rankings = [
        top_n(select_measure("dearest", "price"), order, n_by_price),
        top_n(select_measure("largest", "full_sq"), order, n_by_area),
        top_k_per_group(
            select_measure(date_format("sold_on", "yyyy-MM"), "price"),
            ["list_name"],
            order,
            1,
        ),
    ]
    return union_all(rankings).select("list_name", "rank", "flat_id", "measure")


def _with_sale_month(flats: DataFrame) -> DataFrame:
    return flats.withColumn("sale_month", year("sold_on") * 12 + month("sold_on"))


def _fit_price_ensemble(
    train_df: DataFrame, folds: int, seed: int, max_trees: int
) -> FoldEnsemble:
    estimator = boosted_trees(max_trees, depth=4, rate=0.2, seed=seed)
    return fit_cv_ensemble(
        train_df,
        ["flat_id"],
        ["sale_month", "sub_area", *NUMERIC_FEATURES],
        "price",
        estimator,
        folds,
    )


def value_flats(
    flats: DataFrame, folds: int = 5, seed: int = 0, max_trees: int = 500
) -> tuple[DataFrame, FoldEnsemble]:
    """Return every flat's `predicted_price` (out-of-fold for training rows) and the fitted ensemble."""
    listings = checkpoint(_with_sale_month(clean_by_rules(flats, REPAIR_RULES)))
    labeled = clean_by_rules(
        listings, [Drop("price IS NULL"), DROP_INVALID_AREA, PRICE_CAP]
    )
    train_df = checkpoint(assign_folds(labeled, ["flat_id"], folds, seed=seed))
    ensemble = _fit_price_ensemble(train_df, folds, seed, max_trees)
    with_folds = listings.join(train_df.select("flat_id", "fold"), "flat_id", "left")
    return (
        ensemble.transform(with_folds, "predicted_price").select(
            "flat_id", "price", "fold", "predicted_price"
        ),
        ensemble,
    )


def compare_cleaning_rules(
    flats: DataFrame,
    trials: Mapping[str, Sequence[Rule]],
    output_dir: str,
    folds: int = 5,
    seed: int = 0,
    max_trees: int = 500,
) -> DataFrame:
    """Refit the price ensemble for each named rule set and a 'baseline' with no rules, and score all priced flats.

    All trials share the same folds and the 30% test set used for `rmse`. Rules that drop rows or change prices apply
    only to the training set, so no trial gets an easier test set; feature repairs apply to all rows.
    Predictions are written to `<output_dir>/predictions/<trial>` as CSV, and metrics to `<output_dir>/trials`.
    """
    spark, trials = flats.sparkSession, {"baseline": [], **trials}
    labeled = _with_sale_month(flats.dropna(subset="price"))
    split_df = checkpoint(
        split_stratified(labeled, ["flat_id"], {"test": 0.3}, folds=folds, seed=seed)
    )
    is_test = col("sample") == "test"

    def run_trial(name: str) -> tuple[DataFrame, float | None]:
        train_df = checkpoint(clean_by_rules(split_df.filter(~is_test), trials[name]))
        feature_rules = [
            rule
            for rule in trials[name]
            if not isinstance(rule, Drop) and rule.column != "price"
        ]
        listings = flag_cohort(
            clean_by_rules(split_df.drop("fold"), feature_rules),
            train_df,
            "flat_id",
            "trained",
        )
        scored = _fit_price_ensemble(train_df, folds, seed, max_trees).transform(
            listings, "predicted_price"
        )
        sample = (
            when(is_test | col("trained"), col("sample"))
            .otherwise("dropped")
            .alias("sample")
        )
        scored = checkpoint(
            scored.select("flat_id", sample, "price", "predicted_price")
        )
        write_versioned_table(
            scored.select("flat_id", "predicted_price"),
            f"{output_dir}/predictions/{name}",
            "csv",
        )
        test_rmse = (
            scored.filter(is_test).agg(rmse("predicted_price", "price")).first()[0]
        )
        return (
            scored.select(
                lit(name).alias("trial"),
                "*",
                lit(test_rmse).cast("double").alias("rmse"),
            ),
            test_rmse,
        )

    concurrency = max_concurrent_fits(split_df.filter(~is_test).count() * folds)
    predictions, rmses = zip(*run_concurrently(spark, run_trial, trials, concurrency))
    metrics = [
        {"trial": name, "rmse": test_rmse, "baseline_rmse": rmses[0]}
        for name, test_rmse in zip(trials, rmses)
    ]
    publish_metrics(spark, metrics, f"{output_dir}/trials")
    return union_all(predictions)


def sweep_forest_sizes(
    flats: DataFrame, output_dir: str, sizes: Sequence[int] = (10, 20), seed: int = 0
) -> DataFrame:
    """Fit and save a random forest of each size, and score the priced flats with the reloaded models.

    Models are saved to `<output_dir>/models/trees_<size>`, and trial metrics to `<output_dir>/trials`.
    """
    spark = flats.sparkSession
    split_df = checkpoint(
        split_stratified(
            flats.dropna(subset="price"), ["flat_id"], {"test": 0.3}, seed=seed
        )
    )
    date_encoder = Expressions({"sale_day": "unix_date(sold_on)"}, [])
    train_df = date_encoder.transform(split_df.filter(col("sample") == "train"))

    def run_trial(size: int) -> tuple[DataFrame, dict]:
        estimator = random_forest(size, depth=8, min_leaf=5, seed=seed)
        model_path = f"{output_dir}/models/trees_{size}"
        forest = fit_regressor(
            train_df,
            ["flat_id"],
            ["sale_day", "sub_area", *NUMERIC_FEATURES],
            "price",
            estimator,
        )
        save_model(spark, Chain([date_encoder, forest]), model_path)
        scored = batch_score(split_df, model_path).select(
            "flat_id", "sample", "price", col("prediction").alias("predicted_price")
        )
        squared_error = (col("predicted_price") - col("price")) ** 2
        test_mse = (
            scored.filter(col("sample") == "test").agg(avg(squared_error)).first()[0]
        )
        metrics = {
            "n_trees": size,
            "max_depth": estimator.getMaxDepth(),
            "test_mse": test_mse,
            "model_path": model_path,
        }
        return scored.withColumn("test_mse", lit(test_mse).cast("double")), metrics

    predictions, trial_metrics = zip(*run_concurrently(spark, run_trial, sizes))
    publish_metrics(spark, trial_metrics, f"{output_dir}/trials")
    return union_tagged(dict(zip(sizes, predictions)), "n_trees")
