"""Test the analyses against hand-computed results on small datasets with nulls, ties, duplicates and empty arms."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from tillwise.cli import ANALYSES
from tillwise.sources.tables import SCHEMAS, table_path


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# In "mixed", the pilot customers spend 8 and 2 and the control customers spend 2 and 0.
# "pilots" has no control arm, and "idle" has no receipts.
EXPERIMENTS = {
    "campaigns": make_records(
        "customer_id experiment_id start_day n_offer_days target_group_flag",
        *[
            (customer_id, "mixed", 10, 2, int(customer_id <= 2))
            for customer_id in (1, 2, 2, 3, 4)
        ],
        *[
            (customer_id, "idle", 50, 2, int(customer_id <= 2))
            for customer_id in (1, 2, 3, 4)
        ],
        (1, "pilots", 10, 2, 1),
    ),
    "receipts": make_records(
        "receipt_id customer_id day_num purchase_sum",
        (1, 1, 10, 4.0),
        (1, 1, 10, 4.0),
        (2, 2, 11, 2.0),
        (3, 3, 10, 2.0),
        (4, 3, 11, None),
        (5, 4, 12, 9.0),
        (6, 1, 9, 4.0),
        (7, 3, 7, 5.0),
    ),
}
# Ordered by date and then ID, the offers for SKU 1 are 9, 2, 3, 4 and 5.
OFFERS = make_records(
    "tr_id dates sku user_id price action_id bought",
    (9, date(2019, 1, 1), 1, 7, None, 1, 0),
    (2, date(2019, 1, 2), 1, 7, 5.0, 2, 1),
    (2, date(2019, 1, 2), 1, 7, 5.0, 2, 1),
    (3, date(2019, 1, 2), 1, None, None, 1, 1),
    (4, date(2019, 1, 6), 1, 8, 6.0, 1, 0),
    (5, date(2019, 1, 6), 1, 8, None, 3, None),
    (6, date(2019, 1, 7), 2, 7, None, None, 1),
)


@pytest.fixture
def analyse(spark, tmp_path):
    """Return a function that runs an analysis on the given tables. Columns missing from the records are null."""

    def run_analysis(name: str, **tables: list[dict]):
        for table_name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                table_path(str(tmp_path), table_name),
            )
        return ANALYSES[name](spark, str(tmp_path))

    return run_analysis


def test_conversion_intervals_deduplicate_members_and_clip_bounds(analyse):
    expected = [
        ("idle", "control", 2, 0, 0.0, 0.0, 0.0),
        ("idle", "pilot", 2, 0, 0.0, 0.0, 0.0),
        ("mixed", "control", 2, 1, 0.5, 0.0, 1.0),
        ("mixed", "pilot", 2, 2, 1.0, 1.0, 1.0),
        ("pilots", "pilot", 1, 1, 1.0, 1.0, 1.0),
    ]
    assert_same_rows(analyse("conversion_intervals", **EXPERIMENTS), expected)


def test_daily_revenue_is_zero_for_empty_arms_and_null_amounts(analyse):
    expected = [
        ("mixed", 10, 1, 2, 2.0, 8.0),
        ("mixed", 11, 1, 1, 0.0, 2.0),
        ("pilots", 10, 0, 2, 0.0, 8.0),
    ]
    assert_same_rows(analyse("daily_arm_revenue", **EXPERIMENTS), expected)


def test_mann_whitney_counts_ties_as_half_and_requires_both_arms_and_variance(analyse):
    z = (3.5 - 2 - 0.5) / math.sqrt(1.5)
    expected = [
        ("idle", 2, 2, 2.0, None, None),
        ("mixed", 2, 2, 3.5, z, math.erfc(z / math.sqrt(2))),
        ("pilots", 0, 1, 0.0, None, None),
    ]
    assert_same_rows(analyse("mann_whitney_test", **EXPERIMENTS), expected)


def test_experiment_report_zero_fills_non_buyers_and_returns_null_for_undefined_tests(
    analyse,
):
    def expected_stats(t: float, welch_dof: float) -> tuple:
        """Return the expected test statistics, using Student's closed-form p-value for two degrees of freedom."""
        return t, 1 - t / math.sqrt(t**2 + 2), t, welch_dof, False

    null_stats = None, None, None, None, False
    expected = [
        (
            "mixed",
            "spend",
            2,
            2,
            1.0,
            5.0,
            *expected_stats(4 / math.sqrt(10), 100 / 82),
        ),
        (
            "mixed",
            "purchases",
            2,
            2,
            1.0,
            1.5,
            *expected_stats(math.sqrt(0.2), 25 / 17),
        ),
        ("mixed", "conversion", 2, 2, 0.5, 1.0, *expected_stats(1.0, 1.0)),
        ("mixed", "buyer_spend", 1, 2, 2.0, 5.0, *null_stats),
        ("pilots", "spend", 0, 1, None, 8.0, *null_stats),
        ("pilots", "purchases", 0, 1, None, 2.0, *null_stats),
        ("pilots", "conversion", 0, 1, None, 1.0, *null_stats),
        ("pilots", "buyer_spend", 0, 1, None, 8.0, *null_stats),
        *[
            ("idle", metric, 2, 2, 0.0, 0.0, *null_stats)
            for metric in ("spend", "purchases", "conversion")
        ],
        ("idle", "buyer_spend", 0, 0, None, None, *null_stats),
    ]
    assert_same_rows(
        analyse("experiment_report", **EXPERIMENTS).drop("welch_p"), expected
    )


def test_cuped_uses_previous_period_and_ignores_constant_covariate(analyse):
    theta = (20 / 3) / 3
    expected = [
        ("mixed", 1, 8.0, 4.0, theta, 8 - 4 * theta),
        ("mixed", 2, 2.0, 0.0, theta, 2.0),
        ("mixed", 3, 2.0, 0.0, theta, 2.0),
        ("mixed", 4, 0.0, 0.0, theta, 0.0),
        ("pilots", 1, 8.0, 4.0, 0.0, 8.0),
        *[("idle", customer_id, 0.0, 0.0, 0.0, 0.0) for customer_id in (1, 2, 3, 4)],
    ]
    assert_same_rows(analyse("cuped_metric", **EXPERIMENTS), expected)


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(analyse):
    counts = dict.fromkeys(range(50), 0) | {0: 2, 14: 3, 21: 1, 49: 1}
    expected = [
        (bin_index, 2 + 0.14 * bin_index, 2.14 + 0.14 * bin_index, n, n / 7)
        for bin_index, n in counts.items()
    ]
    assert_same_rows(analyse("receipt_histogram", **EXPERIMENTS), expected)


def test_new_buyers_have_first_purchase_in_campaign_week(analyse):
    result_df = analyse(
        "new_buyers",
        shoppers=make_records("customer_id", (1,), (3,)),
        campaigns=make_records(
            "customer_id experiment_id start_day n_offer_days target_group_flag",
            (1, "offer_102", 102, 7, 1),
            (1, "offer_102", 102, 7, 1),
            (2, "earlier", 50, 7, 1),
        ),
        receipts=make_records(
            "receipt_id customer_id day_num purchase_sum",
            (1, 1, 102, 3.0),
            (1, 1, 102, 3.0),
            (2, 1, 109, 50.0),
            (3, 2, 108, None),
            (4, 3, 101, 1.0),
            (5, 3, 103, 1.0),
            (6, 4, 109, 1.0),
        ),
    )
    assert_same_rows(
        result_df, [(1, 102, 2, 6.0, True, True), (2, 108, 1, 0.0, False, False)]
    )


def test_prices_are_forward_filled_by_date_within_each_sku(analyse):
    expected = [
        (9, None, False),
        (2, 5.0, False),
        (3, 5.0, True),
        (4, 6.0, False),
        (5, 6.0, True),
        (6, None, False),
    ]
    assert_same_rows(
        analyse("price_forward_fill", sku_transactions=OFFERS).drop("sku", "dates"),
        expected,
    )


def test_price_series_gaps_use_distinct_dates_and_are_null_for_single_date(analyse):
    expected = [
        (1, 6, 3, 0.5, 3, date(2019, 1, 6), 4, 2.5),
        (2, 1, 1, 1.0, 1, date(2019, 1, 7), None, None),
    ]
    assert_same_rows(analyse("price_series_gaps", sku_transactions=OFFERS), expected)


def test_cumulative_regret_sums_prior_pulls_and_skips_offers_without_feedback(analyse):
    expected = [
        (9, 1, 1, 1, 0.0),
        (2, 1, 2, 2, 2 / 3),
        (3, 1, 1, 3, 2 / 3),
        (4, 1, 1, 4, 4 / 3),
    ]
    assert_same_rows(analyse("cumulative_regret", sku_transactions=OFFERS), expected)


def test_buyer_segment_bounds_are_inclusive(analyse):
    segments = {
        74: "light",
        75: "regular",
        200: "regular",
        201: "other",
        350: "heavy",
        500: "heavy",
        501: "other",
    }
    purchases = [
        {"sku": 1, "user_id": count, "bought": 1}
        for count in segments
        for _ in range(count)
    ]
    expected = [
        (7, 3, 2, "light"),
        *[(count, count, 1, segment) for count, segment in segments.items()],
    ]
    assert_same_rows(
        analyse("buyer_segments", sku_transactions=OFFERS + purchases), expected
    )


def test_top_flats_skip_nulls_and_break_ties_by_lowest_id(analyse):
    flats = make_records(
        "flat_id sold_on full_sq price",
        (2, date(2013, 7, 1), 40.0, 9.0),
        (1, date(2013, 7, 31), None, 9.0),
        (3, date(2013, 8, 1), 50.0, None),
    )
    expected = [
        ("dearest", 1, 1, 9.0),
        ("dearest", 2, 2, 9.0),
        ("largest", 1, 3, 50.0),
        ("largest", 2, 2, 40.0),
        ("2013-07", 1, 1, 9.0),
    ]
    assert_same_rows(analyse("top_flats", flats=flats), expected)


def test_ranking_metrics_break_ties_by_id_and_sort_null_scores_last(analyse):
    rows = (2, 1, 2, 5.0), (1, 1, 0, 5.0), (0, 1, 1, None), (3, 2, 0, 1.0)
    docs = make_records("doc_id query_id label served_score", *rows)
    rank2_discount = 1 / math.log2(3)
    dcg = 3 * rank2_discount + 0.5
    linear_ndcg = (2 * rank2_discount + 0.5) / (2 + rank2_discount)
    pfound = 0.85 / 2 + 0.85**2 / 8
    expected = [
        (1, 3, dcg, dcg / (3 + rank2_discount), linear_ndcg, 0.5, 1.0, 7 / 12, pfound),
        (2, 1, *[0.0] * 4, -1.0, -1.0, 0.0),
    ]
    assert_same_rows(analyse("ranking_metrics", judged_docs=docs), expected)


def test_concordance_excludes_ties_and_is_null_for_constant_labels(analyse):
    docs = make_records(
        "doc_id partition_type label served_score",
        (1, "train", 0, 1.0),
        (2, "train", 1, 1.0),
        (3, "train", 1, 2.0),
        (4, "train", 2, 0.0),
        (5, "train", 3, None),
        (6, "test", 1, 1.0),
        (7, "test", 1, 2.0),
    )
    expected = [("train", 4, 1, 3, -2 / 5), ("test", 2, 0, 0, None)]
    assert_same_rows(analyse("label_score_concordance", judged_docs=docs), expected)
