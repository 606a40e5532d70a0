"""Profit targeting: train an uplift model on the previous campaign to select customers for the next one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillwise.operators.sampling import split_stratified
from tillwise.sources.files import write_versioned_table
from tillwise.sources.storage import checkpoint
from tillwise.uplift.campaign import read_sources
from tillwise.uplift.evaluation import uplift_curve
from tillwise.uplift.features import (
    CUSTOMER_KEY,
    Tables,
    build_campaign_dataset,
    compute_features,
    profit_target,
)
from tillwise.uplift.learners import r_learner

_WINDOW_COLUMNS = [
    "n_receipts",
    "mean_interval",
    "spend_sum",
    "spend_min",
    "spend_max",
    "spend_mean",
]


def build_features_as_of(tables: Tables, as_of_day: int) -> DataFrame:
    """Build point-in-time features for every customer from data before `as_of_day`.

    Training and serving share this definition to avoid training-serving skew.
    """
    window_args = [
        {"date_to": as_of_day, "days": days, "columns": _WINDOW_COLUMNS}
        for days in (5, 100)
    ]
    feature_specs = [
        {"name": "recency", "args": {"date_to": as_of_day}},
        *({"name": "purchase_window", "args": args} for args in window_args),
    ]
    return (
        tables["shoppers"]
        .select(CUSTOMER_KEY, "age")
        .join(compute_features(tables, feature_specs), CUSTOMER_KEY, "left")
        .fillna(0)
    )


def target_next_campaign(
    spark: SparkSession,
    sources: str,
    output: str,
    campaign_day: int = 102,
    profit_days: int = 30,
    next_day: int = 250,
    margin: float = 0.35,
    min_uplift: float = 5.0,
    seed: int = 0,
    multiline: bool = True,
) -> DataFrame:
    """Select customers for the campaign on `next_day` by predicted profit uplift.

    Fits an R-learner on half the customers and computes its gain curve on the other half. Writes `gain_curve` and
    the `selected` customer IDs as CSV under `output`, and returns every customer's scores.
    """
    tables = read_sources(spark, sources, multiline)
    outcomes_df = build_campaign_dataset(tables, campaign_day, profit_days)
    outcomes_df = outcomes_df.select(
        CUSTOMER_KEY,
        "w",
        profit_target("purchase_sum", "discount", "w", margin).alias("y"),
    )
    features_df = build_features_as_of(tables, campaign_day)
    labeled_df = checkpoint(
        split_stratified(
            outcomes_df.join(features_df, CUSTOMER_KEY),
            [CUSTOMER_KEY],
            {"fit": 0.5},
            rest="valid",
            seed=seed,
        )
    )
    model = r_learner(
        labeled_df.filter(col("sample") == "fit"),
        features_df.columns[1:],
        CUSTOMER_KEY,
        seed=seed,
    )

    historical_scores_df = model.transform(labeled_df).select(
        CUSTOMER_KEY, "w", "y", "sample", col("uplift").alias("score")
    )
    serving_scores_df = model.transform(build_features_as_of(tables, next_day)).select(
        CUSTOMER_KEY, col("uplift").alias("serve_score")
    )
    scored_df = checkpoint(
        historical_scores_df.join(serving_scores_df, CUSTOMER_KEY).withColumn(
            "selected", col("serve_score") > min_uplift
        )
    )

    curve_df = uplift_curve(
        scored_df.filter(col("sample") == "valid"), [desc("score"), CUSTOMER_KEY]
    )
    write_versioned_table(
        curve_df.select("cutoff_pct", "n_top", "cumulative_gain").orderBy("cutoff_pct"),
        f"{output}/gain_curve",
        "csv",
    )
    write_versioned_table(
        scored_df.filter("selected").select(CUSTOMER_KEY), f"{output}/selected", "csv"
    )
    return scored_df.withColumnRenamed("y", "profit")
