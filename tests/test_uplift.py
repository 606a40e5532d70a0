import json
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    collect_sorted_rows,
)
from tillwise.config import ConfigError, load_config
from tillwise.models.saving import batch_score, load_model, save_model
from tillwise.plans.uplift_sql import CAMPAIGN_FEATURES
from tillwise.sources.files import (
    write_versioned_table,
    read_latest_version,
    write_table,
)
from tillwise.sources.tables import SCHEMAS, load
from tillwise.uplift import evaluation, features, tree
from tillwise.uplift.campaign import run_task
from tillwise.uplift.learners import MODELS, x_learner
from tillwise.uplift.targeting import target_next_campaign

TRIAL_SCHEMA = "id bigint, w int, y double, a double, b double"


@pytest.fixture(scope="module")
def trial() -> np.ndarray:
    """Simulate a randomized trial with a treatment effect of 10 where a > 0 and b = 2, and 4 elsewhere where a > 0."""
    rng = np.random.default_rng(0)
    w = rng.integers(2, size=3000)
    a = rng.normal(size=3000).round(2)
    b = rng.integers(3, size=3000)
    y = 3 * b + w * (a > 0) * np.where(b == 2, 10, 4) + rng.normal(size=3000)
    return np.column_stack([np.arange(3000), w, y, a, b])


def make_trial_df(table, rows: np.ndarray):
    return table(
        [(int(i), int(w), *rest) for i, w, *rest in rows.tolist()], TRIAL_SCHEMA
    )


def reference_tree(rows: np.ndarray, node_id: int = 1) -> list[tuple]:
    """Build the expected uplift tree recursively in memory."""

    def treatment_effect(subset: np.ndarray) -> float:
        return subset[subset[:, 1] == 1, 2].mean() - subset[subset[:, 1] == 0, 2].mean()

    splits = []
    for feature, values in (("a", rows[:, 3]), ("b", rows[:, 4])):
        is_low_cardinality = len(np.unique(values)) <= 10
        for threshold in np.percentile(
            np.unique(values) if is_low_cardinality else values,
            [10, 50, 90] if is_low_cardinality else tree.PERCENTILES,
        ).round(6):
            children = rows[values <= threshold], rows[values > threshold]
            if node_id < 4 and all(
                len(child) >= 200 and 80 <= child[:, 1].sum() <= len(child) - 80
                for child in children
            ):
                splits.append(
                    (
                        abs(
                            treatment_effect(children[0])
                            - treatment_effect(children[1])
                        ),
                        feature,
                        threshold,
                        children,
                    )
                )
    if not splits:
        return [(node_id, len(rows), treatment_effect(rows), None, None)]
    _, feature, threshold, (left, right) = max(splits, key=lambda split: split[0])
    return [
        (node_id, len(rows), treatment_effect(rows), feature, threshold),
        *reference_tree(left, 2 * node_id),
        *reference_tree(right, 2 * node_id + 1),
    ]


def test_uplift_tree_matches_in_memory_reference(table, trial):
    df = make_trial_df(table, trial)
    model, gains_df = tree.grow_uplift_tree(
        df, ["a", "b"], 2, tree.MinLeafSizes(200, 80, 80)
    )
    assert_same_rows(model.nodes, reference_tree(trial))
    leaves = [
        (node_id, effect, size)
        for node_id, size, effect, feature, _ in model.nodes
        if feature is None
    ]
    assert_same_rows(model.transform(df).groupBy("node_id", "uplift").count(), leaves)
    assert collect_sorted_rows(gains_df.select("node_id").distinct()) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize("name", sorted(MODELS.functions))
def test_models_recover_true_effect_on_holdout(spark, table, trial, tmp_path, name):
    save_model(
        spark,
        MODELS.choose(name)(make_trial_df(table, trial[:2400]), ["a", "b"], "id"),
        str(tmp_path),
    )
    holdout_df = make_trial_df(table, trial[2400:]).drop("w", "y")
    predicted = np.array(
        collect_sorted_rows(batch_score(holdout_df, str(tmp_path)), "id", "uplift")
    )[:, 1]
    expected = (trial[2400:, 3] > 0) * np.where(trial[2400:, 4] == 2, 10, 4)
    assert np.abs(predicted - expected).mean() < 1


def test_forest_fits_binary_outcomes_with_kl_criterion(table, trial):
    df = make_trial_df(table, trial).withColumn(
        "y", (col("y") - 3 * col("b") > 2).cast("int")
    )
    scored_df = MODELS.choose("forest", {"criterion": "kl", "depth": 2})(
        df, ["a", "b"], "id"
    ).transform(df)
    assert dict(
        scored_df.groupBy(col("a") > 0).avg("uplift").collect()
    ) == pytest.approx({False: 0, True: 0.95}, abs=0.15)


def test_uplift_at_k_per_arm_and_overall(table):
    df = table(
        [(1, 1, 4.0), (2, 0, 1.0), (3, 1, 2.0), (4, 0, 3.0)],
        "place int, w int, y double",
    )
    assert [
        evaluation.uplift_at_k(df, ["place"], 0.5, strategy).first().score
        for strategy in ("per_arm", "overall")
    ] == [1, 3]


def test_select_audience_flags_top_fraction_of_positive_scores(table):
    scored_df = table(
        [(1, 0.0), (2, 5.0), (3, 5.0), (4, 9.0), (5, 1.0), (6, -2.0)],
        "id int, uplift double",
    )
    expected = [
        (4, 1, True),
        (2, 2, True),
        (3, 3, False),
        (5, 4, False),
        (1, None, False),
        (6, None, False),
    ]
    assert_same_rows(
        evaluation.select_audience(scored_df, "id", [0.5]).select(
            "id", "audience_rank", "in_top_50"
        ),
        expected,
    )


@pytest.fixture
def tables(table) -> features.Tables:
    receipts = [
        (i, 1, store, datetime(2019, 1, 5), 5, 1.0, 10.0, 0.0)
        for i, store in enumerate([3, 3, 7, 7, None, None, None])
    ]
    return {
        "shoppers": table([(2, 30, 0, "x")], SCHEMAS["shoppers"]),
        "receipts": table(receipts, SCHEMAS["receipts"]),
    }


def test_custom_feature_builder_can_be_registered(tables, monkeypatch):
    monkeypatch.setattr(
        features.FEATURE_BUILDERS,
        "functions",
        dict(features.FEATURE_BUILDERS.functions),
    )

    @features.FEATURE_BUILDERS.register("age_in")
    def build_future_age(sources, *, years: int):
        return sources["shoppers"].select(
            "customer_id", (col("age") + years).alias("future_age")
        )

    config = [
        {"name": "age_in", "args": {"years": 5}},
        {
            "name": "favourite_value",
            "args": {"column": "store_id", "date_to": 6, "days": 1},
        },
    ]
    assert_same_rows(
        features.compute_features(tables, config), [(2, 35, None), (1, None, 7)]
    )


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ({"days": 3, "key": "store_id"}, "share exactly one key"),
        ({"days": 0}, "positive number of days"),
        ({"days": 7}, "more than one feature builder"),
    ],
)
def test_conflicting_builders_are_rejected(tables, arguments, complaint):
    config = [
        {"name": "purchase_totals", "args": {"date_to": 9, **args}}
        for args in ({"days": 7}, arguments)
    ]
    with pytest.raises(ConfigError, match=complaint):
        features.compute_features(tables, config)


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("campaign")
    for name, file_format in (
        ("shoppers", "csv"),
        ("campaigns", "csv"),
        ("receipts", "parquet"),
    ):
        write_table(
            load(spark, data_dir("sf0.01"), name),
            f"{work_dir}/data/{name}.{file_format}",
            file_format,
        )
    return work_dir


def top_segment_uplift_gain(scored_df, score_col: str, outcome_col: str) -> float:
    """Return the treatment effect in the top 30% by score minus the overall treatment effect."""
    pdf = scored_df.toPandas().sort_values(score_col, ascending=False)
    top_effect, overall_effect = (
        subset.groupby("w")[outcome_col].mean().diff().iloc[1]
        for subset in (pdf[: 3 * len(pdf) // 10], pdf)
    )
    return top_effect - overall_effect


def test_campaign_pipeline_end_to_end(spark, work):
    with pytest.raises(FileNotFoundError, match="model of the run 'forest'"):
        run_task(spark, "forest", "inference", "campaign_audiences", str(work))
    features_df = run_task(spark, "base", "featurise", "campaign_features", str(work))
    assert_same_rows(
        features_df,
        connect_duckdb(data_dir("sf0.01")).execute(CAMPAIGN_FEATURES).fetchall(),
    )

    scored_df = run_task(spark, "forest", "train", "campaign_forest", str(work))
    assert (
        top_segment_uplift_gain(scored_df.where("sample = 'test'"), "uplift", "y") > 100
    )
    search_trials = [
        json.loads(line)
        for line in next(work.glob("metrics/forest/search/*/report.json"))
        .read_text()
        .splitlines()
    ]
    assert [len(trial["fold_scores"]) for trial in search_trials] == [3, 3]
    row_counts = [
        read_latest_version(spark, f"{work}/metrics/forest/{name}", "csv").count()
        for name in ("histogram", "cutoffs", "examples")
    ]
    assert row_counts == [50, 99, features_df.count()]

    audiences_df = run_task(
        spark, "forest", "inference", "campaign_audiences", str(work)
    )
    assert_same_rows(
        audiences_df.select("customer_id", "uplift"),
        collect_sorted_rows(scored_df, "customer_id", "uplift"),
        tolerance=0,
    )
    audience_size = read_latest_version(
        spark, f"{work}/audiences/forest/in_top_30", "csv"
    ).count()
    assert audience_size == 3 * audiences_df.where("uplift > 0").count() // 10


def test_target_encoding_does_not_leak_test_outcomes(spark, table, trial, tmp_path):
    config = {
        **load_config("campaign_x_learner"),
        "search": {"base": [{"depth": 2, "trees": 3}]},
        "folds": 2,
    }
    customers_df = make_trial_df(table, trial[:600]).selectExpr(
        "id AS customer_id",
        "w AS target_group_flag",
        "y AS target_purchase_amt",
        "0D AS target_discount_sum",
        "a",
        "string(b) AS location_name",
    )

    def train_and_score(df):
        write_versioned_table(df, f"{tmp_path}/features/base")
        return collect_sorted_rows(
            run_task(spark, "x", "train", config, str(tmp_path)),
            "customer_id",
            "sample",
            "uplift",
        )

    baseline = train_and_score(customers_df)
    in_test_set = col("customer_id").isin(
        [customer_id for customer_id, sample, _ in baseline if sample == "test"]
    )
    assert_same_rows(
        train_and_score(
            customers_df.withColumn(
                "target_discount_sum", in_test_set.cast("double") * 1e6
            )
        ),
        baseline,
    )


def test_unknown_search_parameter_fails_before_reading_data(spark):
    config = {**load_config("campaign_x_learner"), "search": {"colour": [1, 2]}}
    with pytest.raises(ConfigError, match="has no arguments"):
        run_task(spark, "run", "train", config, "/nowhere")


def test_profit_targeting_selects_responsive_shoppers(spark, work, tmp_path):
    scored_df = target_next_campaign(spark, f"{work}/data", str(tmp_path))
    assert (
        top_segment_uplift_gain(scored_df.where("sample = 'valid'"), "score", "profit")
        > 100
    )
    assert (
        read_latest_version(spark, f"{tmp_path}/selected", "csv").count()
        == scored_df.where("serve_score > 5").count()
        > 0
    )


def test_x_learner_fits_per_row_propensity_scores(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 2 AS a", "int(id % 10 IN (0, 3, 5, 7, 9)) AS w"
    )
    model = x_learner(
        df.withColumn("y", 3.0 * col("w")), ["a"], "id", propensity="fitted"
    )
    scored_df = model.propensity.transform(model.transform(df), "chance")
    assert_same_rows(
        scored_df.select("a", F.round("chance", 1), "uplift").distinct(),
        [(0, 0.2, 3.0), (1, 0.8, 3.0)],
    )


def test_saved_x_learner_weights_effects_by_known_propensity_on_unlabeled_data(
    spark, tmp_path
):
    df = spark.range(400).selectExpr(
        "id", "id % 7 AS a", "int(id % 2) AS w", "id % 5 / 4 AS known", "id % 11 AS y"
    )
    save_model(
        spark,
        x_learner(df, ["a"], "id", base={"trees": 2}, propensity="known"),
        str(tmp_path),
    )
    model = load_model(spark, str(tmp_path))
    unlabeled_df = df.drop("w", "y")
    for learner, get_propensity in (
        (model, lambda row: row.known),
        (replace(model, propensity=0.25), lambda row: 0.25),
    ):
        for row in learner.explain(unlabeled_df).collect():
            expected_uplift = (
                get_propensity(row) * row.effect_control
                + (1 - get_propensity(row)) * row.effect_treated
            )
            assert (row.propensity, row.uplift) == pytest.approx(
                (get_propensity(row), expected_uplift)
            )
