import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, median

from tests.support import data_dir, collect_sorted_rows
from tillwise.operators.cleaning import Cap, Drop
from tillwise.pricing import bandits, flats, forecast
from tillwise.pricing.seasonal import SeasonalModel, seasonal_forecast
from tillwise.sources.files import read_latest_version, write_table
from tillwise.sources.tables import SCHEMAS, load

START = date(2018, 1, 1)


def median_relative_error(df, predicted_col: str, actual_col: str) -> float:
    return df.agg(median(F.abs(col(predicted_col) / col(actual_col) - 1))).first()[0]


@pytest.fixture
def as_csv(table, tmp_path):
    def write_csv(name: str, rows: list, suffix: str = "") -> str:
        write_table(
            table(rows, SCHEMAS[name]).coalesce(1), f"{tmp_path}/{name}{suffix}", "csv"
        )
        return f"{tmp_path}/{name}{suffix}"

    return write_csv


def test_forecast_recovers_seasonality_and_holidays_and_reports_failed_series(table):
    days = np.arange(500)
    true_prices = (
        100
        + 0.02 * days
        + 6 * np.sin(2 * np.pi * days / (365.25 / 4))
        + 20 * (days % 50 == 0)
    )
    observed_prices = (
        true_prices + np.random.default_rng(0).normal(0, 1, 500)
    ) * np.where(days % 97 == 5, 10, 1)
    rows = [
        ("long", START + timedelta(day), price, day < 400)
        for day, price in enumerate(observed_prices.tolist())
    ]
    rows += [
        (sku, START + timedelta(day), price, day == 0)
        for sku, price in (("short", 7.0), ("broken", None))
        for day in (0, 30)
    ]
    model = SeasonalModel(
        holidays=[[START + timedelta(day) for day in range(0, 500, 50)]]
    )
    result = seasonal_forecast(
        table(rows, "sku string, day date, price double, is_train boolean"),
        ["sku"],
        "day",
        "price",
        model,
    )
    result = result.toPandas().sort_values("day").set_index("sku")

    assert result.forecast["long"].tolist() == pytest.approx(true_prices[400:], abs=1.5)
    assert result.loc["long"].eval("lower_bound <= price <= upper_bound").mean() > 0.95
    assert (
        result.lower_bound["short"]
        < result.forecast["short"]
        == pytest.approx(7, abs=0.01)
    )
    assert result.failure.dropna().to_dict() == {"broken": "no usable day to fit on"}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> dict[str, str]:
    export_dir = tmp_path_factory.mktemp("exports")
    paths = {
        name: f"{export_dir}/{name}"
        for name in ("sku_transactions", "sku_weeks", "flats")
    }
    for name, path in paths.items():
        write_table(load(spark, data_dir("sf0.01"), name), path, "csv")
    return paths


def test_bandit_policies_select_unplayed_arms_and_explore_at_expected_rates(spark):
    state = {
        "pulls": 2,
        "n_1": 1,
        "wins_1": 1,
        "n_2": 1,
        "wins_2": 0,
        "n_3": 0,
        "wins_3": 0,
    }
    state_df = spark.range(6000).withColumns(
        {name: lit(count) for name, count in state.items()}
    )
    choices = (
        bandits.greedy() == 3,
        bandits.ucb1() == 3,
        bandits.epsilon_greedy("id") == 3,
        bandits.thompson_sampling("id") == 1,
    )
    selection_rates = state_df.agg(
        *[avg(choice.cast("int")) for choice in choices]
    ).first()
    # A Beta(2, 1) sample exceeds both a Beta(1, 2) sample and a uniform sample with probability 0.6.
    assert tuple(selection_rates) == pytest.approx((1, 1, 0.9 + 0.1 / 3, 0.6), abs=0.02)


def test_forecast_responds_to_recent_level_shift():
    days = np.arange(400)
    flat_prices, shifted_prices = (
        np.where(days < 300, 100.0, level) for level in (100.0, 150.0)
    )
    flat_forecast, shifted_forecast = (
        SeasonalModel().forecast(days, prices, np.array([410]))[0]
        for prices in (flat_prices, shifted_prices)
    )
    assert shifted_forecast > flat_forecast + 15


def test_cleaning_trials_share_unmodified_test_set(spark, tmp_path):
    listings_df = load(spark, data_dir("sf0.001"), "flats").dropna(subset="price")
    rule_sets = {"harsh": [Drop("flat_id % 2 = 0"), Cap("price", 1.0)]}
    result = flats.compare_cleaning_rules(
        listings_df, rule_sets, str(tmp_path), folds=2, max_trees=2
    ).toPandas()
    baseline, candidate = (
        result[result.trial == name].set_index("flat_id").sort_index()
        for name in ("baseline", "harsh")
    )
    is_test = baseline["sample"] == "test"
    assert is_test.sum() == int(0.3 * len(baseline)) and is_test.equals(
        candidate["sample"] == "test"
    )
    assert (candidate["sample"] == "dropped").equals(
        ~is_test & (candidate.index % 2 == 0)
    )
    assert candidate.price.to_dict() == dict(
        collect_sorted_rows(listings_df, "flat_id", "price")
    )
    assert np.allclose(candidate.predicted_price, 1.0)
    assert np.allclose(
        candidate.rmse, np.sqrt(((candidate.price[is_test] - 1) ** 2).mean())
    )
    report = json.loads(
        next(tmp_path.glob("trials/*/report.json")).read_text().splitlines()[1]
    )
    assert report == {
        "trial": "harsh",
        "rmse": candidate.rmse.iloc[0],
        "baseline_rmse": baseline.rmse.iloc[0],
    }
    assert read_latest_version(
        spark, f"{tmp_path}/predictions/harsh", "csv"
    ).count() == len(candidate)
