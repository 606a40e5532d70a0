"""Jobs that test every experiment in a group assignment table for a treatment effect in a single run.

Shoppers and receipts are CSV exports; the assignment table is Parquet with the `campaigns` schema. If no shopper field
contains a line break, disable `multiline` so that Spark can split each file across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.experiments.metrics import enrollment_period, members, user_metric
from tillwise.experiments.significance import is_significant, t_test
from tillwise.experiments.variance import poststratified_test
from tillwise.functions.columns import cap, stack_variants
from tillwise.sources.files import read_delimited
from tillwise.sources.tables import SCHEMAS, read_parquet

# Precomputed from pre-experiment data: the cap on a user's mean purchase, and the proportions of genders 0 and 1.
OUTLIER_CAP = 1090.844079
GENDER_SHARES = (0.570202, 0.429798)


def _load_mean_purchases(
    spark: SparkSession, shoppers: str, receipts: str, groups: str, multiline: bool
) -> DataFrame:
    shoppers_df = read_delimited(
        spark, shoppers, SCHEMAS["shoppers"], multiline=multiline
    )
    receipts_df = read_delimited(spark, receipts, SCHEMAS["receipts"])
    members_df = members(read_parquet(spark, groups, SCHEMAS["campaigns"]))
    metrics_df = user_metric(
        members_df,
        receipts_df,
        "purchase_sum",
        enrollment_period(),
        "metric",
        aggregate="mean",
    )
    return metrics_df.join(shoppers_df.select("customer_id", "gender"), "customer_id")


def check_experiments(
    spark: SparkSession,
    shoppers: str,
    receipts: str,
    groups: str,
    outlier_cap: float = OUTLIER_CAP,
    alpha: float = 0.05,
    multiline: bool = True,
) -> DataFrame:
    """Run Student's t-test on the mean purchase per user, both raw ('plain') and with outliers capped ('capped')."""
    variants = stack_variants(
        "method", "value", {"plain": "metric", "capped": cap("metric", outlier_cap)}
    )
    metrics_df = _load_mean_purchases(
        spark, shoppers, receipts, groups, multiline
    ).select("*", variants)
    tests_df = t_test(metrics_df, "value", ["experiment_id", "method"])
    stat_cols = (
        "n_control",
        "n_pilot",
        "mean_control",
        "mean_pilot",
        "t_stat",
        "p_value",
    )
    return tests_df.select(
        "experiment_id",
        "method",
        *stat_cols,
        is_significant(alpha=alpha).alias("has_effect")
    )


def check_experiments_stratified(
    spark: SparkSession,
    shoppers: str,
    receipts: str,
    groups: str,
    weights: Sequence[float] = GENDER_SHARES,
    alpha: float = 0.05,
    multiline: bool = True,
) -> DataFrame:
    """Test the mean purchase per user, post-stratified by gender to correct for chance imbalance between the arms."""
    metrics_df = _load_mean_purchases(spark, shoppers, receipts, groups, multiline)
    tests_df = poststratified_test(
        metrics_df, "gender", "metric", dict(enumerate(weights)), ["experiment_id"]
    )
    return tests_df.withColumn("has_effect", is_significant(alpha=alpha))
