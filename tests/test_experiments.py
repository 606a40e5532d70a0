import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, stddev_pop

from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.experiments import (
    bootstrap,
    calibration,
    check,
    design,
    metrics,
    multiple,
    overlap,
    ratio,
    sequential,
    significance,
    variance,
)
from tillwise.sources.files import write_table
from tillwise.sources.tables import SCHEMAS

ARM_SCHEMA = "g string, pilot boolean, v double"


def two_arms(control, pilot, group: str = "e") -> list[tuple]:
    return [
        (group, is_pilot, float(v))
        for is_pilot, values in ((False, control), (True, pilot))
        for v in values
    ]


def test_user_metric_uses_half_open_period_and_fills_zeros(table):
    units_df = table(
        [(1, 10, 5), (2, 10, 5)], "customer_id int, start_day int, n_offer_days int"
    )
    events_df = table(
        [(1, 9, 1.0), (1, 10, 2.0), (1, 10, 2.0), (1, 14, None), (1, 15, 8.0)],
        "customer_id int, day_num int, v double",
    )
    for period in (metrics.enrollment_period(), (10, 15)):
        assert collect_sorted_rows(
            metrics.user_metric(units_df, events_df, "v", period, "m", "mean"),
            "customer_id",
            "m",
        ) == [(1, 2.0), (2, 0.0)]


def test_daily_sales_ignore_time_of_day_and_nan(table):
    line_items = [
        (1, datetime(2021, 4, 1, 9), 10.0),
        (1, datetime(2021, 4, 1, 23), math.nan),
        (2, datetime(2021, 4, 1), 30.0),
        (3, datetime(2021, 4, 3), 5.0),
    ]
    result_df = metrics.daily_sales_metrics(
        table(line_items, "sale int, at timestamp_ntz, cost double"),
        "cost",
        "at",
        "sale",
        date(2021, 4, 1),
        date(2021, 4, 3),
    )
    assert collect_sorted_rows(result_df) == [
        (date(2021, 4, 1), 40.0, 2, 20.0, 1.0),
        (date(2021, 4, 2), 0.0, 0, 0.0, 0.0),
    ]


def test_t_test_returns_null_when_undefined(table):
    rows = (
        two_arms([1, 3], [4, 8], "fine")
        + two_arms([0.1] * 9, [0.3] * 7, "constant")
        + two_arms([1], [2, 3], "short")
        + two_arms([], [1, 2], "empty")
    )
    t = 4 / math.sqrt(5)
    result_df = significance.t_test(table(rows, ARM_SCHEMA), "v", ["g"]).select(
        "g", "t_stat", "p_value"
    )
    assert_same_rows(
        result_df,
        [
            ("fine", t, 1 - t / math.sqrt(2 + t * t)),
            *((g, None, None) for g in ("constant", "short", "empty")),
        ],
    )


def test_statistics_match_worked_examples(table):
    flags_df = table([(i < 50,) for i in range(100)], "hit boolean")
    assert_same_rows(
        significance.proportion_ci(flags_df, "hit").select("ci_low", "ci_high"),
        [(0.402, 0.598)],
    )
    assert (
        design.sample_size(table([(9.0,), (11.0,)], "v double"), "v", [3])
        .first()
        .sample_size
        == 175
    )
    adjusted_df = variance.cuped(
        table([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "x double, y double"), "y", "x"
    )
    assert_same_rows(
        adjusted_df.select("theta", "y_cuped"), [(3.0, -1.0), (3.0, -2.0), (3.0, -3.0)]
    )
    users_df = table([(4.0, 2), (8.0, 1), (0.0, 0)], "x double, y int")
    assert collect_sorted_rows(ratio.linearize_metric(users_df), "linearized") == [
        (-4.0,),
        (0.0,),
        (4.0,),
    ]
    assert collect_sorted_rows(
        ratio.linearize_metric(users_df, kappa=2), "linearized"
    ) == [(0.0,), (0.0,), (6.0,)]


def test_step_up_rejects_more_than_step_down(table):
    adjusted_df = multiple.adjust_p_values(
        table([(1, 0.01), (2, 0.04), (3, 0.045), (4, None)], "id int, p_value double"),
        [],
        ["id"],
    )
    rejection_counts_df = adjusted_df.agg(
        *[
            count_if(f"reject_{method}")
            for method in ("plain", "bonferroni", "holm", "bh_stepdown", "bh")
        ]
    )
    assert tuple(rejection_counts_df.first()) == (3, 1, 1, 1, 3)


def test_explicit_weights_set_quotas_and_undersized_stratum_raises(table):
    units_df = table(
        [(i, "ios" if i < 20 else None) for i in range(100)], "id int, os string"
    )

    def select_groups(*weights):
        return design.select_stratified_groups(
            units_df, "id", ["os"], 10, table(weights, "os string, weight double")
        )

    counts_df = (
        select_groups(("ios", 0.75), (None, 0.25))
        .dropna(subset="arm")
        .groupBy("os", "arm")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("ios", "control", 8),
        ("ios", "pilot", 8),
        (None, "control", 2),
        (None, "pilot", 2),
    ]
    with pytest.raises(
        Exception, match='"os":"web".* has 0 units, too few for two groups of 5'
    ):
        select_groups(("ios", 0.5), ("web", 0.5)).collect()


@pytest.mark.parametrize("batch, pairs", [(1, 6), (4, 8)])
def test_sprt_stops_at_first_batch_that_crosses_a_boundary(table, batch, pairs):
    rows = (
        two_arms([0] * 12, [1] * 10, "up")
        + two_arms([0] * 9, [0] * 9, "flat")
        + two_arms([0] * 4, [0.5] * 9, "open")
        + two_arms([], [1], "lone")
    )
    observations_df = table(
        [(*row, i) for i, row in enumerate(rows)], f"{ARM_SCHEMA}, i int"
    )
    result_df = sequential.sprt(
        observations_df,
        "v",
        ["i"],
        sequential.WaldTest.normal(1, 1, batch=batch),
        observations_df.select("g").distinct(),
    )
    assert_same_rows(
        result_df,
        [
            ("up", 1.0, pairs, pairs / 2),
            ("flat", 0.0, 4, -2.0),
            ("open", 0.5, 4, 0.0),
            ("lone", 0.5, 0, 0.0),
        ],
    )


@pytest.fixture(scope="module")
def spend() -> tuple[np.ndarray, np.ndarray]:
    """Return skewed, zero-inflated spend samples for the control and pilot arms."""
    rng = np.random.default_rng(0)
    return tuple(
        rng.exponential(mean, size).round() * (rng.random(size) < 0.5)
        for mean, size in ((100, 400), (115, 300))
    )


def bootstrap_samples(values: np.ndarray, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(values, (8000, len(values)))


def test_bootstrap_difference_matches_numpy_resampling(table, spend):
    (result,) = bootstrap.bootstrap_diff_test(
        table(two_arms(*spend) + two_arms([], [1], "lone"), ARM_SCHEMA), "v", ["g"]
    ).collect()
    differences = bootstrap_samples(spend[1], 1).mean(axis=1) - bootstrap_samples(
        spend[0], 2
    ).mean(axis=1)
    assert result.difference == pytest.approx(spend[1].mean() - spend[0].mean())
    assert [
        (differences < bound).mean() for bound in (result.ci_low, result.ci_high)
    ] == pytest.approx([0.025, 0.975], abs=0.02)


def test_skewness_ci_matches_numpy_resampling(table, spend):
    result = bootstrap.bootstrap_ci(
        table(
            two_arms(spend[0] + 1e6, []) + two_arms([0.1] * 7, [], "flat"), ARM_SCHEMA
        ),
        "v",
        ["g"],
    )
    result = {
        row.g: row for row in result.filter(col("statistic") == "skewness").collect()
    }
    samples = bootstrap_samples(spend[0], 3)
    skewness = ((samples - samples.mean(axis=1, keepdims=True)) ** 3).mean(
        axis=1
    ) / samples.std(axis=1) ** 3
    assert [
        (skewness < bound).mean()
        for bound in (result["e"].pct_low, result["e"].pct_high)
    ] == pytest.approx([0.025, 0.975], abs=0.02)
    assert result["flat"].estimate is None and result["flat"].pct_low is None


def test_error_rates_match_numpy_resampling(table, spend):
    control = bootstrap_samples(spend[0], 4)
    pilot = bootstrap_samples(spend[1], 5)

    def rejection_rate(factor: float) -> float:
        std_error = np.sqrt(
            control.var(axis=1, ddof=1) / 400
            + factor**2 * pilot.var(axis=1, ddof=1) / 300
        )
        return (
            np.abs(factor * pilot.mean(axis=1) - control.mean(axis=1))
            > 1.964 * std_error
        ).mean()

    result_df = calibration.resampled_error_rates(
        table(two_arms(*spend), ARM_SCHEMA), "v", [0, 20]
    )
    assert dict(
        collect_sorted_rows(result_df, "effect_pct", "error_rate")
    ) == pytest.approx({0: rejection_rate(1), 20: 1 - rejection_rate(1.2)}, abs=0.03)


def test_overlap_matches_numerical_integration(table):
    rng = np.random.default_rng(1)
    cases = {
        "shifted": (rng.normal(0, 1, 300), rng.normal(1, 2, 200)),
        "outlier": (rng.normal(0, 1, 300), [*rng.normal(0, 1, 50), 400]),
        "atoms": ([0] * 90 + [1] * 10, [0] * 80 + [1] * 11),
    }

    def integrate_kde_overlap(arms) -> float:
        grid = np.concatenate(
            [
                np.arange(-200, -10, 0.1),
                np.arange(-10, 10, 0.002),
                np.arange(10, 600, 0.1),
            ]
        )
        bandwidths = [1.059 * np.std(arm, ddof=1) * len(arm) ** -0.2 for arm in arms]
        densities = [
            np.exp(-(((grid[:, None] - arm) / h) ** 2) / 2).mean(axis=1) / h
            for arm, h in zip(arms, bandwidths)
        ]
        return np.trapezoid(np.minimum(*densities), grid) / math.sqrt(2 * math.pi)

    rows = [
        row for name, arms in cases.items() for row in two_arms(*arms, name)
    ] + two_arms([1, 1], [1, 2], "constant")
    actual = dict(
        collect_sorted_rows(
            overlap.distribution_overlap(table(rows, ARM_SCHEMA), "v", ["g"]),
            "g",
            "overlap",
        )
    )
    assert actual == pytest.approx(
        {name: integrate_kde_overlap(arms) for name, arms in cases.items()}, abs=0.003
    )


def test_in_experiment_spend_does_not_leak_into_covariate(table):
    shoppers_df = table(
        [(i, 20 + i % 30, i % 2, None) for i in range(60)], SCHEMAS["shoppers"]
    )
    enrolled_df = metrics.members(
        table([(i, "e", 10, 5, i % 2) for i in [*range(20), 99]], SCHEMAS["campaigns"])
    )

    def compute_covariates(extra_member_spend: float):
        amounts = [
            (i, day, i * day + extra_member_spend * (i < 20 and day > 10))
            for i in range(60)
            for day in (7, 12)
        ]
        receipts_df = table(
            amounts, "customer_id bigint, day_num int, purchase_sum double"
        )
        return collect_sorted_rows(
            variance.spend_with_predicted_covariate(
                enrolled_df, shoppers_df, receipts_df
            ),
            "customer_id",
            "covariate",
        )

    baseline = compute_covariates(0.0)
    assert_same_rows(compute_covariates(500.0), baseline)
    assert [covariate for _, covariate in baseline[:20]] == pytest.approx(
        [12 * i for i in range(20)], abs=0.1
    )


def test_informative_proxy_ranks_first_by_held_out_r2(table):
    history_df = table(
        [(i, float(i), float(i % 3), 5.0 + 2 * i) for i in range(200)],
        "id int, a double, b double, later double",
    )
    best, worst = variance.fit_proxy_models(history_df, "id", [["b"], ["a"]], "later")
    assert best.features == ("a",) and best.coefficients == pytest.approx(
        [5, 2], abs=0.01
    )
    assert best.held_out_r2 > 0.999 and worst.held_out_r2 < 0.1


def test_check_experiments_reads_csv_and_parquet_inputs(spark, table, tmp_path):
    amounts = {
        1: 100.0,
        2: 300.0,
        3: 200.0,
        5: 500.0,
        6: 700.0,
        7: 600.0,
        8: 5000.0,
        99: 1e6,
    }
    tables = {
        "shoppers.csv": [(i, 30, i % 2, 'Town, "old"') for i in range(1, 9)],
        "receipts.csv": [
            (i, i, 1, datetime(2019, 1, 1), 3, 1.0, amount, None)
            for i, amount in amounts.items()
        ],
        "campaigns.parquet": [
            (i, "e", 0, 7, int(i > 4)) for i in [*range(1, 9), 8, 99]
        ],
    }
    for filename, rows in tables.items():
        name, file_format = filename.split(".")
        write_table(table(rows, SCHEMAS[name]), f"{tmp_path}/{filename}", file_format)
    paths = [f"{tmp_path}/{filename}" for filename in tables]

    unstratified_df = check.check_experiments(spark, *paths, outlier_cap=800.0)
    assert collect_sorted_rows(
        unstratified_df, "method", "n_pilot", "mean_control", "mean_pilot", "has_effect"
    ) == [
        ("capped", 4, 150.0, 650.0, True),
        ("plain", 4, 150.0, 1700.0, False),
    ]
    stratified_df = check.check_experiments_stratified(
        spark, *paths, weights=[0.1, 0.9]
    )
    assert stratified_df.first().difference == pytest.approx(
        0.1 * (2850 - 150) + 0.9 * (550 - 150)
    )


def test_median_bootstrap_matches_numpy_resampling(table):
    rng = np.random.default_rng(4)
    control = rng.exponential(size=200)
    pilot = 0.5 + rng.exponential(size=301)
    rows = (
        two_arms(control.tolist(), pilot.tolist())
        + two_arms([1.0], [4.0], "single")
        + two_arms([], [1.0], "lone")
    )
    result_df = bootstrap.bootstrap_diff_test(
        table(rows, ARM_SCHEMA), "v", ["g"], replicates=4000, stat="median"
    )
    medians = [
        np.median(rng.choice(arm, (4000, len(arm))), axis=1) for arm in (control, pilot)
    ]

    regular_group, singleton_group = collect_sorted_rows(result_df)
    assert regular_group[:4] == (
        "e",
        200,
        301,
        pytest.approx(np.median(pilot) - np.median(control)),
    )
    assert regular_group[4:6] == pytest.approx(
        np.quantile(medians[1] - medians[0], [0.025, 0.975]), abs=0.02
    )
    assert singleton_group == ("single", 1, 1, 3.0, 3.0, 3.0, True)


@pytest.mark.parametrize(
    "stat, exact",
    [
        (stddev_pop, lambda x: x.std(axis=-1)),
        (0.9, lambda x: np.quantile(x, 0.9, axis=-1)),
    ],
)
def test_custom_statistic_bootstrap_matches_numpy_resampling(table, stat, exact):
    rng = np.random.default_rng(1)
    control = rng.normal(10, 1, 300).round(1)
    pilot = rng.normal(10, 3, 200).round(1)
    rows = [(False, x) for x in control.tolist()] + [
        (True, x) for x in [*pilot.tolist(), None]
    ]
    result = bootstrap.bootstrap_diff_test(
        table(rows, "pilot boolean, x double"), "x", stat=stat
    ).first()
    assert (result.n_control, result.n_pilot, result.significant) == (300, 200, True)
    assert result.difference == pytest.approx(exact(pilot) - exact(control))
    reference_diffs = exact(rng.choice(pilot, (20_000, 200))) - exact(
        rng.choice(control, (20_000, 300))
    )
    ci_low_min, ci_low_max, ci_high_min, ci_high_max = np.percentile(
        reference_diffs, [0.5, 6, 94, 99.5]
    )
    assert (
        ci_low_min <= result.ci_low <= ci_low_max
        and ci_high_min <= result.ci_high <= ci_high_max
    )
