"""Customer features and uplift evaluation for the offer that started on day 102."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, struct

from tillwise.config import bind_arguments, load_config
from tillwise.experiments.metrics import (
    enrollment_period,
    members,
    period_totals,
    user_metric,
)
from tillwise.functions.columns import total, has_multiple_values
from tillwise.models import encoders
from tillwise.models.saving import Chain, save_model
from tillwise.operators.quantiles import quantile_bin_summary
from tillwise.operators.relational import (
    flag_cohort,
    new_entities,
    union_tagged,
    with_group_aggregates,
)
from tillwise.operators.sampling import random_label, split_stratified
from tillwise.session import run_concurrently
from tillwise.sources.files import write_versioned_table, publish_metrics
from tillwise.sources.storage import checkpoint, new_temp_path
from tillwise.sources.tables import load
from tillwise.uplift import evaluation, features, learners, tree
from tillwise.uplift.campaign import MARGIN_PER_GRAM, build_training_examples
from tillwise.uplift.features import CUSTOMER_KEY

OFFER = "offer_102"
OFFER_DAY = 102
OFFER_DAYS = 7
TREE_FEATURES = ["age", "count_30d", "sum_30d", "count_60d", "sum_60d"]


def _load_tables(spark: SparkSession, data_dir: str) -> features.Tables:
    return {
        name: load(spark, data_dir, name)
        for name in ("shoppers", "campaigns", "receipts")
    }


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's treatment flag `w` and profit `y` during the offer."""
    dataset = features.build_campaign_dataset(
        _load_tables(spark, data_dir), OFFER_DAY, OFFER_DAYS
    )
    return dataset.withColumn(
        "y", features.profit_target("purchase_amt", "discount", "w", MARGIN_PER_GRAM)
    )


def _build_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_examples(
        features.compute_features(
            _load_tables(spark, data_dir), load_config("campaign_features")["builders"]
        )
    )


def _build_member_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolments in two-arm experiments with treatment `w`, profit `y` and 60-day pre-period purchase totals."""
    profiles = (
        load(spark, data_dir, "shoppers")
        .select(CUSTOMER_KEY, "age", "gender")
        .fillna(0)
    )
    enrolled = members(load(spark, data_dir, "campaigns")).join(profiles, CUSTOMER_KEY)
    enrolled = checkpoint(
        with_group_aggregates(
            enrolled, ["experiment_id"], two_arms=has_multiple_values("pilot")
        ).filter("two_arms")
    )
    aggregations = {
        "count": count("*"),
        **{name: F.sum(name) for name in ("purchase_sum", "purchase_amt", "discount")},
    }
    periods = {
        "": enrollment_period(),
        "pre_": (col("start_day") - 60, col("start_day")),
    }
    totals = period_totals(
        enrolled, load(spark, data_dir, "receipts"), aggregations, periods
    )
    profit = features.profit_target("purchase_amt", "discount", "w", MARGIN_PER_GRAM)
    return totals.withColumn("w", col("pilot").cast("int")).withColumn("y", profit)


def _youngest_first() -> list:
    return [asc_nulls_last("age"), CUSTOMER_KEY]


def purchase_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's purchases over the 5, 15, 50 and 100 days before the offer."""
    return features.purchase_window_features(
        load(spark, data_dir, "receipts"), OFFER_DAY, (5, 15, 50, 100)
    )


def shopper_feature_mart(
    spark: SparkSession,
    data_dir: str,
    config: str = "shopper_mart",
    output: str | None = None,
) -> DataFrame:
    """Build the configured features and encodings for each customer. Saves the fitted transforms to `output`."""
    mart, transforms = bind_arguments(
        features.feature_mart, load_config(config), "the feature mart"
    )(_load_tables(spark, data_dir))
    save_model(
        spark, transforms, f"{output or new_temp_path(spark, 'mart')}/transforms"
    )
    return mart


def shopper_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute age and gender and encode gender and location for all shoppers, fitting only on those in the offer.

    Writes the fitted transforms and the list of columns that are constant among enrolled shoppers to `output`.
    """
    output = output or new_temp_path(spark, "encoding")
    shoppers = load(spark, data_dir, "shoppers").withColumn(
        "age", col("age").cast("double")
    )
    enrolled = load(spark, data_dir, "campaigns").filter(col("experiment_id") == OFFER)
    train_df = checkpoint(shoppers.join(enrolled, CUSTOMER_KEY, "left_semi"))
    config = [
        {"name": "impute", "args": {"columns": ["age"], "value": 0, "suffix": "_zero"}},
        {
            "name": "impute",
            "args": {"columns": ["age"], "strategy": "mean", "suffix": "_mean"},
        },
        {
            "name": "impute",
            "args": {"columns": ["age"], "strategy": "median", "suffix": "_median"},
        },
        {
            "name": "impute",
            "args": {"columns": ["gender"], "strategy": "mode", "suffix": "_mode"},
        },
        {"name": "one_hot", "args": {"column": "gender", "levels": [0, 1]}},
        {
            "name": "label_encode",
            "args": {
                "column": "location_name",
                "order": CUSTOMER_KEY,
                "output": "location_code",
            },
        },
        {"name": "drop_constant"},
    ]
    *stages, drop_constant_stage = run_concurrently(
        spark, lambda fit: fit(train_df), encoders.TRANSFORMS.choose_all(config)
    )
    save_model(spark, Chain(stages), f"{output}/transforms")
    publish_metrics(
        spark,
        [{"constant_columns": drop_constant_stage.columns}],
        f"{output}/constant_columns",
    )
    return Chain(stages).transform(shoppers).drop("age", "gender", "location_name")


def stratified_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each experiment's members 70/30, stratified by arm, and divide the training set into three folds."""
    enrolled = (
        load(spark, data_dir, "campaigns")
        .select("experiment_id", CUSTOMER_KEY, "target_group_flag")
        .distinct()
    )
    return split_stratified(
        enrolled,
        [CUSTOMER_KEY],
        {"test": 0.3},
        ["experiment_id", "target_group_flag"],
        folds=3,
    )


def treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the offer's average treatment effect on profit, spend and visits, with bootstrap intervals."""
    outcomes = {"profit": "y", "spend": "purchase_sum", "visit": col("purchases") > 0}
    return evaluation.treatment_effect_ci(_load_outcomes(spark, data_dir), outcomes)


def uplift_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an uplift tree on age and recent purchases and return its nodes. Writes gains and scores to `output`."""
    output = output or new_temp_path(spark, "uplift-tree")
    examples = checkpoint(
        _build_training_examples(spark, data_dir).select(
            CUSTOMER_KEY, "w", "y", *TREE_FEATURES
        )
    )
    model, gains = tree.grow_uplift_tree(examples, TREE_FEATURES)
    write_versioned_table(gains, f"{output}/gains")
    write_versioned_table(
        model.transform(examples).select(CUSTOMER_KEY, "node_id", "uplift"),
        f"{output}/scores",
    )
    return model.table(spark)


def uplift_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uplift gain of each candidate split that has treated and control customers on both sides."""
    return tree.uplift_split_gains(
        _build_training_examples(spark, data_dir),
        TREE_FEATURES,
        tree.MinLeafSizes(2, 1, 1),
    )


def uplift_meta_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shopper's uplift with S-, T- and X-learners fitted on the same 70% training split."""
    examples = _build_training_examples(spark, data_dir).join(
        load(spark, data_dir, "shoppers"), CUSTOMER_KEY, "left_semi"
    )
    split_df = checkpoint(
        split_stratified(examples, [CUSTOMER_KEY], {"test": 0.3}, ["w"])
    )
    train_df = split_df.filter(col("sample") == "train")
    feature_cols = examples.drop(CUSTOMER_KEY, "w", "y").columns
    s_model, t_model = run_concurrently(
        spark,
        lambda fit: fit(train_df, feature_cols, CUSTOMER_KEY),
        (learners.s_learner, learners.t_learner),
    )
    models = {
        "s": s_model,
        "t": t_model,
        "x": learners.fit_x_learner_second_stage(train_df, CUSTOMER_KEY, t_model),
    }
    scored = union_tagged(
        {name: model.transform(split_df) for name, model in models.items()}, "learner"
    )
    return scored.select("learner", CUSTOMER_KEY, "sample", "w", "y", "uplift")


def propensity_weighted_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's uplift from the offer using an X-learner with fitted propensity scores."""
    examples = checkpoint(_build_training_examples(spark, data_dir))
    model = learners.x_learner(
        examples,
        examples.drop(CUSTOMER_KEY, "w", "y").columns,
        CUSTOMER_KEY,
        propensity="fitted",
    )
    return model.explain(examples).select(
        CUSTOMER_KEY, "w", "y", "propensity", "uplift"
    )


def propensity_x_learner(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each member's uplift across experiments with imbalanced arms, using one X-learner.

    The model uses fitted propensity scores, is trained on about 70% of the members and is saved to `output`.
    """
    key_cols = ["experiment_id", CUSTOMER_KEY]
    feature_cols = ["age", "gender", "pre_count", "pre_purchase_sum"]
    derived_cols = random_label(key_cols, {"test": 0.3}).alias("sample"), struct(
        *key_cols
    ).alias("member")
    examples = checkpoint(
        _build_member_examples(spark, data_dir).select(
            *key_cols, *derived_cols, "w", "y", *feature_cols
        )
    )
    train_df = examples.filter(col("sample") == "train")
    forest_params = {"depth": 6, "features": "all"}
    model = learners.x_learner(
        train_df,
        ["experiment_id", *feature_cols],
        "member",
        base=forest_params,
        propensity="fitted",
    )
    save_model(spark, model, f"{output or new_temp_path(spark, 'x-learner')}/model")
    return model.explain(examples).select(
        *key_cols, "sample", "w", "y", *learners.X_LEARNER_COLUMNS
    )


def uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uplift and cumulative gain at each percentile cutoff when targeting the youngest shoppers first."""
    return evaluation.uplift_curve(
        _load_outcomes(spark, data_dir).select(CUSTOMER_KEY, "age", "w", "y"),
        _youngest_first(),
    )


def uplift_cutoff_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the uncertainty of the uplift at each cutoff when targeting the youngest shoppers first."""
    shoppers = _load_outcomes(spark, data_dir).select(CUSTOMER_KEY, "age", "w", "y")
    return evaluation.uplift_cutoff_curve(shoppers, CUSTOMER_KEY, _youngest_first())


def outcome_by_spend_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean treated and control profit by decile of spend in the 30 days before the offer."""
    shoppers = _load_outcomes(spark, data_dir).select(CUSTOMER_KEY, "w", "y")
    receipts = load(spark, data_dir, "receipts")
    pre_period_spend = user_metric(
        shoppers, receipts, "purchase_sum", (OFFER_DAY - 30, OFFER_DAY), "earlier_spend"
    )
    return quantile_bin_summary(
        pre_period_spend,
        "earlier_spend",
        10,
        ["w"],
        n_shoppers=count("*"),
        mean_y=avg("y"),
    )


def new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who first purchased during the offer, flagging whether they have a profile and were treated."""
    tables = _load_tables(spark, data_dir)
    aggregations = {"n_receipts": count("*"), "spend": total("purchase_sum")}
    buyers = new_entities(
        tables["receipts"],
        CUSTOMER_KEY,
        "day_num",
        OFFER_DAY,
        OFFER_DAY + OFFER_DAYS,
        **aggregations,
    )
    flagged_buyers = flag_cohort(
        buyers.withColumnRenamed("first_seen", "first_day"),
        tables["shoppers"],
        CUSTOMER_KEY,
        "has_profile",
    )
    return flag_cohort(
        flagged_buyers,
        features.get_treated_customers(tables["campaigns"], OFFER_DAY),
        CUSTOMER_KEY,
        "treated",
    )
