"""Experiment design and analysis on the shoppers, campaigns and receipts tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, when

from tillwise.experiments import (
    bootstrap,
    calibration,
    design,
    metrics,
    multiple,
    overlap,
    ratio,
    sequential,
    variance,
)
from tillwise.experiments import significance as tests
from tillwise.experiments.check import GENDER_SHARES
from tillwise.experiments.metrics import (
    before,
    enrollment_period,
    period_totals,
    user_metric,
)
from tillwise.functions.columns import bucketize, stack_variants, within
from tillwise.operators.relational import filter_by_cohort, union_tagged
from tillwise.operators.summaries import pivot_summary, value_shares
from tillwise.session import run_concurrently
from tillwise.sources.files import write_versioned_table, publish_metrics
from tillwise.sources.storage import checkpoint, new_temp_path
from tillwise.sources.tables import load

EXPERIMENT = ["experiment_id"]
PLANNING_WEEK = (42, 49)
SLOT_MAP = {"exp_1": (0, 1), "exp_2": (0, 1), "exp_3": (0, 1, 2, 3)}
# Purchases average about 15 g with variance 81, so a 3% lift is 0.45 and a paired difference has variance 162.
LARGER_PURCHASE = sequential.WaldTest.normal(effect=0.45, variance=162.0)


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.members(load(spark, data_dir, "campaigns"))


def _member_totals(
    spark: SparkSession, data_dir: str, measures: dict, earlier: bool = False
) -> DataFrame:
    periods = (
        {"": enrollment_period(), "pre_": before()}
        if earlier
        else {"": enrollment_period()}
    )
    return period_totals(
        _load_members(spark, data_dir),
        load(spark, data_dir, "receipts"),
        measures,
        periods,
    )


def _member_spend(
    spark: SparkSession, data_dir: str, earlier: bool = False
) -> DataFrame:
    return _member_totals(spark, data_dir, {"spend": F.sum("purchase_sum")}, earlier)


def _planning_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    shoppers = load(spark, data_dir, "shoppers").select("customer_id")
    return user_metric(
        shoppers,
        load(spark, data_dir, "receipts"),
        "purchase_sum",
        PLANNING_WEEK,
        "spend",
    )


def _join_shopper_attribute(
    df: DataFrame, spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return df.join(
        load(spark, data_dir, "shoppers").select("customer_id", column).dropna(),
        "customer_id",
    )


def _difference_if_testable():
    return when(col("std_error").isNotNull(), col("difference")).alias("difference")


def daily_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, purchases, average order value and items per purchase (1995-2001, return flags A, N)."""
    return metrics.daily_sales_metrics(
        load(spark, data_dir, "lineitem"),
        cost="l_extendedprice",
        time="o_orderdate",
        sale="l_orderkey",
        begin=date(1995, 1, 1),
        end=date(2002, 1, 1),
        allowed={"l_returnflag": ("A", "N")},
        headers=load(spark, data_dir, "orders").withColumnRenamed(
            "o_orderkey", "l_orderkey"
        ),
    )


def daily_arm_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily receipt counts and revenue per experiment, pivoted into control and pilot columns."""
    daily = load(spark, data_dir, "receipts").groupBy("customer_id", "day_num")
    daily = daily.agg(count("*").alias("n"), F.sum("purchase_sum").alias("amount"))
    member_daily = metrics.join_member_receipts(_load_members(spark, data_dir), daily)
    measures = {"receipts": ("sum", "n"), "revenue": ("sum", "amount")}
    return pivot_summary(
        member_daily,
        [*EXPERIMENT, "day_num"],
        "pilot",
        {False: "control", True: "pilot"},
        measures,
    )


def weekly_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of the weekly mean purchase per shopper, for choosing outlier caps."""
    shoppers = load(spark, data_dir, "shoppers")
    receipts = load(spark, data_dir, "receipts")
    quantiles = metrics.weekly_metric_quantiles(
        shoppers, receipts, levels=(50, 90, 95, 99)
    )
    return quantiles.select("week_no", "level_pct", "n_buyers", "quantile_value")


def sample_size_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size per arm to detect a 1% to 10% lift in weekly spend, at several alpha and beta levels."""
    error_rates = (5, 10, 15, 20)
    grid = design.sample_size(
        _planning_spend(spark, data_dir),
        "spend",
        range(1, 11),
        error_rates,
        error_rates,
    )
    grid = grid.withColumnsRenamed({"mean": "mean_spend", "std": "std_spend"})
    return grid.select(
        "effect_pct", "alpha_pct", "beta_pct", "mean_spend", "std_spend", "sample_size"
    )


def experiment_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's minimum detectable effect on spend and type II error rate for effects of 1% to 10%."""
    curve = design.power_curve(
        _member_spend(spark, data_dir).filter(~col("pilot")),
        "spend",
        range(1, 11),
        EXPERIMENT,
    )
    curve = curve.withColumnsRenamed(
        {"n": "n_control", "mean": "mean_spend", "std": "std_spend"}
    )
    return curve.select(
        *EXPERIMENT,
        "effect_pct",
        "n_control",
        "mean_spend",
        "std_spend",
        "mde",
        "type_two_error",
    )


def stratified_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample pilot and control groups of 10% of shoppers each, stratified by gender and location."""
    shoppers = load(spark, data_dir, "shoppers").select(
        "customer_id", "gender", "location_name"
    )
    return design.select_stratified_groups(
        shoppers, "customer_id", ["gender", "location_name"], size=0.1
    )


def sampling_design_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much stratifying by prior purchase frequency reduces the variance of mean spend at n = 100."""
    shoppers = load(spark, data_dir, "shoppers").select("customer_id")
    measures = {"spend": F.sum("purchase_sum"), "purchases": count("*")}
    totals = period_totals(
        shoppers,
        load(spark, data_dir, "receipts"),
        measures,
        {"pre_": (0, 49), "": (49, 98)},
    )
    stratified = totals.withColumn("frequency", bucketize("pre_purchases", [2, 4]))
    return design.sampling_design_variance(
        stratified, "customer_id", "frequency", "spend"
    )


def experiment_assignment(
    spark: SparkSession, data_dir: str, slot_map: dict = SLOT_MAP, slots: int = 6
) -> DataFrame:
    """Assign each shopper to a slot, and to an arm of each experiment running in that slot."""
    shoppers = load(spark, data_dir, "shoppers").select("customer_id")
    return design.assign_experiments(
        shoppers, "customer_id", slot_map, slots, slot_salt="salt1", arm_salt="salt2"
    )


def experiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's and Welch's t-tests on spend, purchases, conversion and spend per buyer for each experiment."""
    totals = _member_totals(
        spark, data_dir, {"spend": F.sum("purchase_sum"), "purchases": count("*")}
    )
    is_buyer = col("purchases") > 0
    metric_exprs = {
        "spend": "spend",
        "purchases": "purchases",
        "conversion": is_buyer,
        "buyer_spend": when(is_buyer, col("spend")),
    }
    return tests.experiment_report(totals, metric_exprs, EXPERIMENT)


def arm_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender distribution in each experiment arm, as a randomization balance check."""
    profiles = _load_members(spark, data_dir).join(
        load(spark, data_dir, "shoppers"), "customer_id", "left"
    )
    return value_shares(profiles, "gender", [*EXPERIMENT, "pilot"]).withColumnRenamed(
        "count", "n_members"
    )


def zero_padded_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test on discount received, using buyer rows and arm sizes. Non-buyers count as zeros."""
    members = _load_members(spark, data_dir)
    daily = (
        load(spark, data_dir, "receipts")
        .groupBy("customer_id", "day_num")
        .agg(F.sum("discount").alias("given"))
    )
    buyers = metrics.join_member_receipts(members, daily).groupBy(
        *EXPERIMENT, "pilot", "customer_id"
    )
    arm_sizes = members.groupBy(*EXPERIMENT, "pilot").agg(count("*").alias("size"))
    result = tests.zero_padded_t_test(
        buyers.agg(F.sum("given").alias("given")), "given", arm_sizes, EXPERIMENT
    )
    return result.select(
        *EXPERIMENT,
        "n_control",
        "n_pilot",
        "mean_control",
        "mean_pilot",
        "t_stat",
        "p_value",
    )


def conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's conversion rate with a 95% confidence interval."""
    totals = _member_totals(spark, data_dir, {"purchases": count("*")})
    arms = totals.withColumn("arm", when(col("pilot"), "pilot").otherwise("control"))
    rates = tests.proportion_ci(arms, col("purchases") > 0, [*EXPERIMENT, "arm"])
    return rates.withColumnsRenamed(
        {"n_trials": "n_members", "n_successes": "n_converted"}
    )


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on spend for each experiment. The test is rank-based, so it is robust to outliers."""
    return tests.mann_whitney(
        _member_spend(spark, data_dir), F.round("spend", 6), EXPERIMENT
    )


def bucket_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's t-test on spend aggregated into 100 hash buckets per arm."""
    result = tests.bucket_test(
        _member_spend(spark, data_dir), "customer_id", "spend", EXPERIMENT
    )
    return result.select(*EXPERIMENT, "mean_control", "mean_pilot", "t_stat", "p_value")


def distribution_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the arms' purchase size distributions, from 0 (disjoint) to 1 (identical)."""
    member_receipts = metrics.join_member_receipts(
        _load_members(spark, data_dir), load(spark, data_dir, "receipts")
    )
    return overlap.distribution_overlap(member_receipts, "purchase_amt", EXPERIMENT)


def bootstrap_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's difference in mean spend with a 95% bootstrap confidence interval."""
    return bootstrap.bootstrap_diff_test(
        _member_spend(spark, data_dir), "spend", EXPERIMENT
    )


def median_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's difference in median buyer spend with a 95% bootstrap confidence interval."""
    buyers = _member_spend(spark, data_dir).filter(col("spend") > 0)
    return bootstrap.bootstrap_diff_test(buyers, "spend", EXPERIMENT, stat="median")


def bootstrap_quantile_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's difference in median and p90 buyer spend with 95% bootstrap confidence intervals."""
    totals = _member_totals(
        spark,
        data_dir,
        {"spend": F.sum("purchase_sum"), "purchases": count("purchase_sum")},
    )
    buyers = checkpoint(
        totals.filter(col("purchases") > 0).select(*EXPERIMENT, "pilot", "spend")
    )
    quantiles = {"median": 0.5, "p90": 0.9}

    def compare_arms(quantile: float) -> DataFrame:
        return bootstrap.quantile_bootstrap(
            buyers, "spend", quantile, EXPERIMENT, replicates=1000, alpha=0.05, seed=0
        )

    results = union_tagged(
        dict(zip(quantiles, run_concurrently(spark, compare_arms, quantiles.values()))),
        "statistic",
    )
    stat_cols = [
        "n_control",
        "n_pilot",
        "value_control",
        "value_pilot",
        "difference",
        "ci_low",
        "ci_high",
    ]
    return results.select(
        *EXPERIMENT,
        "statistic",
        *stat_cols,
        bootstrap.excludes_zero().alias("significant"),
    )


def stratified_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gender-weighted difference in spend, with a confidence interval from resampling within gender."""
    spend = _join_shopper_attribute(
        _member_spend(spark, data_dir), spark, data_dir, "gender"
    )
    result = bootstrap.stratified_bootstrap(
        spend, "gender", "spend", dict(enumerate(GENDER_SHARES)), EXPERIMENT
    )
    return result.select(*EXPERIMENT, "difference", "ci_low", "ci_high")


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentile and basic (reflected) bootstrap intervals for the mean and skewness of weekly spend."""
    return bootstrap.bootstrap_ci(_planning_spend(spark, data_dir), "spend")


def resampled_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's type I error, and type II error for effects of 1% to 20%, from 10,000 resamples."""
    spend = _member_spend(spark, data_dir)
    return calibration.resampled_error_rates(
        spend, "spend", (0, 1, 3, 5, 10, 20), EXPERIMENT
    )


def aa_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1,000 A/A tests on weekly spend. Uniform p-values indicate that the type I error rate is calibrated."""
    return calibration.aa_calibration(_planning_spend(spark, data_dir), "spend").select(
        "split_no",
        col("n_units").alias("n_shoppers"),
        col("mean_overall").alias("mean_spend"),
        col("n_control").cast("long").alias("n_a"),
        col("n_pilot").cast("long").alias("n_b"),
        col("mean_control").alias("mean_a"),
        col("mean_pilot").alias("mean_b"),
        "p_value",
        "p_ecdf",
    )


def significant_metric_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test whether more of the 14 weekday metrics improved than under random splits. Write the splits to `output`."""
    measures = {}
    for weekday in range(7):
        on_weekday = pmod("day_num", lit(7)) == weekday
        measures[f"purchases_{weekday}"] = count_if(on_weekday)
        measures[f"spend_{weekday}"] = F.sum(when(on_weekday, col("purchase_sum")))
    totals = _member_totals(spark, data_dir, measures)
    counts = calibration.significant_metric_count(totals, list(measures), EXPERIMENT)
    write_versioned_table(
        counts.splits, f"{output or new_temp_path(spark, 'metric-count')}/splits"
    )
    return counts.summary


def cuped_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's spend, pre-experiment spend and CUPED-adjusted spend."""
    spend = _member_spend(spark, data_dir, earlier=True).select(
        *EXPERIMENT, "customer_id", "spend", "pre_spend"
    )
    return variance.cuped(spend, "spend", "pre_spend", EXPERIMENT)


def cuped_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run t-tests on raw and CUPED-adjusted spend per customer for each experiment."""
    spend = _member_spend(spark, data_dir, earlier=True).select(
        *EXPERIMENT, "pilot", "spend", "pre_spend"
    )
    adjusted = variance.cuped(spend, "spend", "pre_spend", EXPERIMENT)
    long_df = adjusted.select(
        "*", stack_variants("metric", "value", {"raw": "spend", "cuped": "spend_cuped"})
    )
    return tests.t_test(long_df, "value", [*EXPERIMENT, "metric"]).select(
        *EXPERIMENT,
        "metric",
        "n_control",
        "n_pilot",
        _difference_if_testable(),
        "std_error",
        "t_stat",
        "p_value",
    )


def cuped_predicted_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CUPED using predictions from a model trained on non-members, and add each experiment's t-statistic."""
    shoppers = load(spark, data_dir, "shoppers")
    receipts = load(spark, data_dir, "receipts")
    adjusted = variance.spend_with_predicted_covariate(
        _load_members(spark, data_dir), shoppers, receipts
    )
    result = variance.with_t_stat(adjusted, "spend_cuped", EXPERIMENT)
    return result.select(
        *EXPERIMENT, "customer_id", "spend", "covariate", "spend_cuped", "t_stat"
    )


def proxy_metric_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test each experiment on a proxy metric: six-week spend predicted from each member's first week."""
    receipts = load(spark, data_dir, "receipts")
    measures = {"spend": F.sum("purchase_sum"), "receipts": count("*"), "days": lit(1)}
    shoppers = load(spark, data_dir, "shoppers").select("customer_id")
    early_buyers = filter_by_cohort(
        shoppers, receipts.filter(within("day_num", 0, 7)), "customer_id"
    )
    history = period_totals(
        early_buyers, receipts, measures, {"week_": (0, 7), "later_": (0, 42)}
    )
    feature_sets = [
        ["week_spend"],
        ["week_receipts", "week_days"],
        ["week_spend", "week_receipts"],
        ["week_spend", "week_receipts", "week_days"],
    ]
    models = variance.fit_proxy_models(
        history, "customer_id", feature_sets, "later_spend"
    )
    model_metrics = [
        {"features": list(model.features), "held_out_r2": model.held_out_r2}
        for model in models
    ]
    publish_metrics(
        spark,
        model_metrics,
        f"{output or new_temp_path(spark, 'proxy-metric')}/proxy_models",
    )

    first_week = {"week_": (col("start_day"), col("start_day") + 7)}
    week_totals = period_totals(
        _load_members(spark, data_dir), receipts, measures, first_week
    )
    result = variance.proxy_metric_test(
        week_totals, models[0], col("week_receipts") > 0, "predicted_spend", EXPERIMENT
    )
    return result.select(
        *EXPERIMENT,
        "customer_id",
        "week_receipts",
        "week_spend",
        "predicted_spend",
        "t_stat",
    )


def ratio_metric_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test average order value with the delta method, alongside the naive receipt-level and user-mean tests."""
    totals = checkpoint(
        _member_totals(spark, data_dir, ratio.ratio_measures("purchase_sum"))
    )
    delta_result = ratio.ratio_delta_test(totals, EXPERIMENT).withColumn(
        "method", lit("delta")
    )
    return ratio.ratio_mean_tests(totals, EXPERIMENT).unionByName(delta_result)


def ratio_bootstrap_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test average order value with a member-level bootstrap."""
    totals = _member_totals(spark, data_dir, ratio.ratio_measures("purchase_sum"))
    return ratio.ratio_bootstrap_test(totals, EXPERIMENT)


def linearized_test(
    spark: SparkSession, data_dir: str, kappa: float | None = None
) -> DataFrame:
    """Test linearized average order value per member, with and without adjusting for the pre-experiment period."""
    totals = _member_totals(
        spark, data_dir, ratio.ratio_measures("purchase_sum"), earlier=True
    )
    result = ratio.linearized_test(
        totals.select(*EXPERIMENT, "pilot", "x", "y", "pre_x", "pre_y"),
        EXPERIMENT,
        kappa,
    )
    return result.select(
        *EXPERIMENT, "metric", "kappa", _difference_if_testable(), "t_stat", "p_value"
    )


def linearized_metric(
    spark: SparkSession, data_dir: str, kappa: float | None = None
) -> DataFrame:
    """Return each member's linearized average order value, for use in any user-level analysis."""
    totals = _member_totals(spark, data_dir, ratio.ratio_measures("purchase_sum"))
    linearized = ratio.linearize_metric(
        totals.select(*EXPERIMENT, "customer_id", "x", "y"), EXPERIMENT, kappa
    )
    return linearized.withColumnsRenamed({"x": "spend", "y": "n_checks"})


def multiple_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test on spend per experiment and location, and apply four multiple testing corrections."""
    spend = _join_shopper_attribute(
        _member_spend(spark, data_dir), spark, data_dir, "location_name"
    )
    keys = [*EXPERIMENT, "location_name"]
    adjusted = multiple.adjust_p_values(
        tests.t_test(spend, "spend", keys).select(*keys, "p_value"),
        EXPERIMENT,
        ["location_name"],
    )
    reject_cols = [name for name in adjusted.columns if name.startswith("reject_")]
    return adjusted.select(*keys, "n_tests", "p_value", "p_bonferroni", *reject_cols)


def decision_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rates of predicting `label >= 2` from `served_score > 1`, with one test family per query."""
    docs = load(spark, data_dir, "judged_docs")
    return multiple.decision_error_rates(
        docs,
        ["query_id"],
        col("served_score") > 1,
        col("label") >= 2,
        ["partition_type"],
    )


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequential.get_member_observations(
        _load_members(spark, data_dir), load(spark, data_dir, "receipts")
    )


def sequential_t_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the t-test on purchase size after each new pair of receipts, to illustrate the peeking problem."""
    return sequential.sequential_t_path(
        _load_observations(spark, data_dir),
        "value",
        sequential.ARRIVAL_ORDER,
        EXPERIMENT,
    )


def sprt_decisions(
    spark: SparkSession, data_dir: str, test: sequential.WaldTest = LARGER_PURCHASE
) -> DataFrame:
    """Return each experiment's SPRT decision on a 3% lift in purchase size, and the number of receipt pairs used."""
    experiments = load(spark, data_dir, "campaigns").select(*EXPERIMENT).distinct()
    return sequential.sprt(
        _load_observations(spark, data_dir),
        "value",
        sequential.ARRIVAL_ORDER,
        test,
        experiments,
    )
