"""Tests comparing the sweep-line aggregation against a dense reference with one row per customer and period."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count, expr

from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.experiments import metrics, sweep, variance
from tillwise.models.ridge import normal_equations
from tillwise.sources.tables import SCHEMAS

RECEIPT_SCHEMA = "customer_id bigint, day_num int, purchase_sum double"
PERIOD_SCHEMA = "number bigint, start_day int, n_offer_days int"
MEASURES = {"spend": "sum(purchase_sum)", "purchases": "count(*)"}
SPANS = [
    *((start, 7) for start in range(-10, 70)),
    (3, 0),
    (20, 30),
    (25, 30),
    (500, 30),
    (0, 10**8),
]
PERIODS = [(number, *span) for number, span in enumerate(SPANS, start=1)]


@pytest.fixture(scope="module")
def receipts(table):
    rng = np.random.default_rng(0)
    rows = [
        (int(rng.integers(40)), int(rng.integers(60)), float(rng.normal(50, 40)))
        for _ in range(80)
    ]
    return table(
        [*rows, *rows[:5], (3, 9, None), *((99, day % 60, 0.1) for day in range(200))],
        RECEIPT_SCHEMA,
    )


def compute_sweep_and_reference(table, receipts_df):
    measures = {name: expr(sql) for name, sql in MEASURES.items()}
    windows = {"": metrics.enrollment_period(), "recent_": metrics.before()}
    rows = [(id_, *period) for id_ in (*range(45), 99) for period in PERIODS]
    customer_periods_df = table(rows, f"customer_id bigint, {PERIOD_SCHEMA}")
    intervals_df = sweep.compute_constant_intervals(
        receipts_df, table(PERIODS, PERIOD_SCHEMA), measures, windows
    )
    return (
        customer_periods_df,
        intervals_df,
        metrics.period_totals(customer_periods_df, receipts_df, measures, windows),
    )


def test_intervals_reproduce_period_totals_with_fewer_rows(table, receipts):
    customer_periods_df, intervals_df, reference_df = compute_sweep_and_reference(
        table, receipts
    )
    assert_same_rows(
        sweep.join_interval_totals(customer_periods_df, intervals_df),
        reference_df.collect(),
    )
    assert intervals_df.count() < customer_periods_df.count() / 8
    assert intervals_df.filter("purchases + recent_purchases = 0").isEmpty()


@pytest.mark.parametrize("kept", ["true", "false"], ids=["receipts", "no_receipts"])
def test_normal_equations_include_inactive_customers(table, receipts, kept):
    _, intervals_df, reference_df = compute_sweep_and_reference(
        table, receipts.filter(kept)
    )
    profiles_df = table(
        [(id_, None if id_ % 7 == 0 else 20 + id_) for id_ in range(45)],
        "customer_id bigint, age int",
    )
    features = ["recent_spend", "age", "recent_purchases"]
    actual_df = sweep.normal_equations_by_period(
        profiles_df, intervals_df, table(PERIODS, PERIOD_SCHEMA), features, "spend"
    )
    expected_df = normal_equations(
        reference_df.join(profiles_df, "customer_id"), features, "spend", ["number"]
    )
    assert_same_rows(actual_df, expected_df.collect(), tolerance=1e-8)


def test_staggered_experiments_each_train_on_their_unenrolled_customers(
    table, receipts
):
    periods = {
        "early": (10, 7),
        "next_day": (11, 7),
        "same_days": (11, 7),
        "long": (30, 25),
    }
    enrolled_ids = {name: range(5 * i, 5 * i + 12) for i, name in enumerate(periods)}
    rows = [
        (id_, name, *period, id_ % 2)
        for name, period in periods.items()
        for id_ in range(45)
    ]
    shoppers_df = table(
        [(id_, 20 + id_ % 9, id_ % 2, None) for id_ in range(45)], SCHEMAS["shoppers"]
    )
    enrolled_df, unenrolled_df = (
        metrics.members(
            table(
                [
                    row
                    for row in rows
                    if (row[0] in enrolled_ids[row[1]]) == is_enrolled
                ],
                SCHEMAS["campaigns"],
            )
        )
        for is_enrolled in (True, False)
    )
    measures = {name: expr(sql) for name, sql in MEASURES.items()}
    start_day = col("start_day")
    windows = {
        "": metrics.enrollment_period(),
        "recent_": metrics.before(),
        "usual_": (start_day - 91, start_day),
    }
    units_df, train_df = (
        metrics.period_totals(cohort_df, receipts, measures, windows).join(
            shoppers_df, "customer_id"
        )
        for cohort_df in (enrolled_df, unenrolled_df)
    )
    features = [
        "gender",
        "age",
        "recent_spend",
        "recent_purchases",
        "usual_spend",
        "usual_purchases",
    ]
    expected_df = variance.cuped_predicted(
        units_df, train_df, features, "spend", ["experiment_id"]
    )
    columns = "experiment_id", "customer_id", "spend", "covariate", "spend_cuped"
    actual_df = variance.spend_with_predicted_covariate(
        enrolled_df, shoppers_df, receipts
    )
    assert_same_rows(
        actual_df.select(*columns),
        collect_sorted_rows(expected_df, *columns),
        tolerance=1e-7,
    )


def test_partition_count_scales_with_change_points_not_input_bytes(spark):
    events_df = spark.range(1_100_000).selectExpr(
        "id % 100 AS customer_id", "int(id % 3) AS day_num"
    )
    periods_df = spark.range(1, 25).selectExpr(
        "id AS number", "int(id % 2 * 10) AS start_day", "5 AS n_offer_days"
    )
    intervals_df = sweep.compute_constant_intervals(
        events_df,
        periods_df,
        {"purchases": count("*")},
        {"": metrics.enrollment_period()},
    )
    assert intervals_df.rdd.getNumPartitions() >= 24 * 1.1
    assert collect_sorted_rows(intervals_df.groupBy("purchases").count()) == [
        (11_000, 1200)
    ]
