"""Test changepoint trend models on series with known components. All prices and holidays are synthetic."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.pricing import bending, forecast
from tillwise.sources.files import read_latest_version, write_table
from tillwise.sources.tables import SCHEMAS

START = date(2018, 1, 1)
PRICE = "sku bigint, dates date, actual_price double"
CALENDAR = "holiday string, dates date"
HOLIDAYS = {
    "fair": (40, 41, 42, 405, 406, 407, 690),
    "sale": (100, 300, 465, 650),
    "unseen": (600,),
}
HOLIDAY_EFFECTS = {"fair": 20.0, "sale": 10.0, "unseen": 15.0}
HOLIDAY_BY_DAY = {day: name for name, days in HOLIDAYS.items() for day in days}


def true_trend(day):
    return 100 + 0.1 * np.abs(day - 200)


def make_price_series(sku: int, days, test_period_factor: float = 1.0) -> list[tuple]:
    noise = np.random.default_rng(0).normal(0, 1, 730)
    base_prices = (
        true_trend(np.arange(730))
        + 4 * np.sin(8 * math.pi * np.arange(730) / 365.25)
        + noise
    )
    prices = {
        day: base_prices[day] + HOLIDAY_EFFECTS.get(HOLIDAY_BY_DAY.get(day), 0)
        for day in days
    }
    factors = {
        day: 10 if day % 97 == 5 else test_period_factor if day > 510 else 1
        for day in days
    }
    return [
        (sku, START + timedelta(day), float(prices[day] * factors[day])) for day in days
    ]


@pytest.fixture(scope="module")
def calendar(table):
    rows = [(name, START + timedelta(day)) for day, name in HOLIDAY_BY_DAY.items()]
    return table(
        [*rows, rows[0], ("zzz", rows[0][1]), (None, START), ("undated", None)],
        CALENDAR,
    )


@pytest.fixture(scope="module")
def result(table, calendar):
    rows = [
        *make_price_series(1, range(730)),
        *make_price_series(2, range(730), 3.0),
        *make_price_series(3, [7]),
        *make_price_series(4, [7, 40, 400]),
    ]
    rows += [(5, START + timedelta(day), math.inf) for day in range(3)] + [
        (6, START + timedelta(9), 0.0)
    ]
    return forecast.forecast_changepoint_trends(table(rows, PRICE), calendar)


@pytest.fixture(scope="module")
def days(result):
    return {
        sku: rows
        for sku, rows in result.days.orderBy("dates").toPandas().groupby("sku")
    }


def test_recovers_trend_and_changepoint_despite_outliers(result, days):
    assert np.abs(days[1].trend - true_trend(np.arange(730))).max() < 2.5
    changepoint = (
        bending.summarize_changepoints(result.models, ["sku"]).where("sku = 1").first()
    )
    assert abs((changepoint.bend_date - START).days - 200) <= 16
    assert (changepoint.first_slope, changepoint.last_slope) == pytest.approx(
        (-36.5, 36.5), abs=4
    )


def test_at_most_25_changepoints_within_first_80_percent_of_training_days(days):
    changepoints = np.flatnonzero(np.abs(np.diff(days[1].trend, 2)) > 1e-11) + 1
    assert (
        1 <= len(changepoints) <= 25
        and changepoints.max() < 0.8 * (days[1]["sample"] == "train").sum()
    )


def test_each_holiday_has_one_effect_and_unseen_holiday_gets_average_effect(days):
    effects = days[1].holiday_effect.to_numpy()
    assert sorted(np.flatnonzero(effects)) == sorted(HOLIDAY_BY_DAY)
    for name, holiday_days in HOLIDAYS.items():
        (effect,) = set(effects[list(holiday_days)])
        assert effect == pytest.approx(HOLIDAY_EFFECTS[name], abs=1.5)


def test_components_sum_to_prediction_and_interval_covers_about_half_of_test_days(days):
    rows = days[1]
    assert (rows.trend + rows.season + rows.holiday_effect).tolist() == pytest.approx(
        rows.predicted_price.tolist()
    )
    assert (
        np.abs(rows.season - 4 * np.sin(8 * math.pi * np.arange(730) / 365.25)).max()
        < 0.6
    )
    first_test_rows = rows[rows["sample"] == "test"].head(40)
    assert (
        0.3
        <= first_test_rows.actual_price.between(
            first_test_rows.lower_bound, first_test_rows.upper_bound
        ).mean()
        <= 0.75
    )


def test_held_out_prices_do_not_leak_into_model(days):
    columns = ["trend", "season", "holiday_effect", "lower_bound", "upper_bound"]
    assert days[1][columns].to_numpy() == pytest.approx(days[2][columns].to_numpy())


def test_forecasts_short_series_and_isolates_fit_failures(result, days):
    for sku in (3, 4, 6):
        assert days[sku].notna().all(axis=None)
        assert (days[sku].lower_bound < days[sku].predicted_price).all()
    assert days[3].predicted_price.item() == pytest.approx(
        days[3].actual_price.item(), rel=1e-6
    )
    assert collect_sorted_rows(result.models.select("sku", "failure").dropna()) == [
        (5, "no usable day to fit on")
    ]
    assert days[5].predicted_price.isna().all()


def test_empty_input_returns_no_rows(table, calendar):
    assert_same_rows(
        forecast.forecast_changepoint_trends(table([], PRICE), calendar).days, []
    )
