import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.config import ConfigError
from tillwise.models import encoders, ridge, saving, search, trees

PEOPLE_SCHEMA = "id int, town string, age int, y double, same int"
ROWS = [
    (3, "b", 10, 1.0, 7),
    (1, "B ", 20, 2.0, 7),
    (2, "b", None, 6.0, None),
    (4, None, 90, 3.0, 7),
    (5, "b", 20, 2.0, 7),
]


def test_saved_pipeline_transforms_new_data(spark, table, tmp_path):
    imputers = [
        {
            "name": "impute",
            "args": {"columns": ["age"], "strategy": s, "suffix": f"_{s}"},
        }
        for s in ("mean", "median", "mode")
    ]
    config = [
        *imputers,
        {"name": "label_encode", "args": {"column": "town", "order": "id"}},
        {"name": "drop_constant"},
    ]
    saving.save_model(
        spark,
        encoders.fit_transform_pipeline(table(ROWS, PEOPLE_SCHEMA), config),
        str(tmp_path),
    )
    new_df = table([(8, "b", None, None, 1), (9, "unseen", 5, None, 2)], PEOPLE_SCHEMA)
    assert_same_rows(
        saving.batch_score(new_df, str(tmp_path)).drop("age", "y"),
        [(8, 1, 35.0, 20.0, 20), (9, None, 5.0, 5.0, 5)],
    )


def test_target_encoding_applies_leave_one_out_only_to_labelled_rows(table):
    encoder = encoders.loo_target_encode(
        table(ROWS, PEOPLE_SCHEMA), column="town", target="y"
    )
    assert_same_rows(
        encoder.transform(table(ROWS, PEOPLE_SCHEMA)).select("id", "town"),
        [(3, 4.0), (2, 1.5), (5, 3.5), (1, 2.8), (4, 2.8)],
    )
    unlabelled_df = table([(1, "b"), (2, None), (3, "unseen")], "id int, town string")
    assert_same_rows(encoder.transform(unlabelled_df), [(1, 3.0), (2, 3.0), (3, 2.8)])
    assert collect_sorted_rows(
        search.predict_without_outcomes(encoder, table(ROWS[:1], PEOPLE_SCHEMA), ["y"]),
        "town",
        "y",
    ) == [(3.0, 1.0)]


@pytest.mark.parametrize(
    "entry, complaint",
    [
        ({"name": "nothing"}, "unknown transform 'nothing'"),
        ({"name": "impute", "args": {"colour": 1}}, "has no arguments"),
        ({"name": "impute", "args": {"columns": "age"}}, "can't use 'age' as columns"),
        ({"name": "label_encode", "args": {"column": "town"}}, "needs the arguments"),
        ({"name": "impute", "arguments": {}}, "name and args"),
    ],
)
def test_invalid_config_raises_before_reading_data(entry, complaint):
    with pytest.raises(ConfigError, match=complaint):
        encoders.fit_transform_pipeline(None, [entry])


def test_ridge_matches_closed_form_per_group(table):
    rng = np.random.default_rng(0)
    x = np.column_stack([np.ones(40), rng.normal(size=(40, 2)) * [1, 1e4]])
    y = rng.normal(size=40)
    rows = [(i % 2 or None, *x[i, 1:].tolist(), float(y[i])) for i in range(40)] + [
        (1, 5.0, 5.0, None)
    ]
    result_df = ridge.fit_ridge(
        table(rows, "g int, a double, b double, y double"),
        ["a", "b"],
        "y",
        ["g"],
        penalty=3,
    )
    groups = [(g, x[start::2], y[start::2]) for g, start in ((None, 0), (1, 1))]
    assert_same_rows(
        result_df,
        [
            (g, np.linalg.solve(a.T @ a + np.diag([0, 3, 3]), a.T @ b).tolist())
            for g, a, b in groups
        ],
    )


def test_trees_handle_null_and_categorical_features_after_reload(
    spark, table, tmp_path
):
    rows = [
        (
            i,
            "abc"[i % 3],
            None if i % 5 == 0 else float(i),
            10.0 * (i % 3 == 1) + 100.0 * (i % 5 == 0),
        )
        for i in range(300)
    ]
    df = table(rows, "id int, kind string, x double, y double")
    model = trees.fit_regressor(
        df,
        ["id"],
        ["kind", "x"],
        "y",
        trees.boosted_trees(trees=3, depth=3),
        valid=col("id") >= 240,
    )
    saving.save_model(spark, model, str(tmp_path))
    assert_same_rows(
        saving.batch_score(df, str(tmp_path)).select("id", "prediction"),
        [(row[0], row[3]) for row in rows],
    )
    assert model.importance()["x"] > model.importance()["kind"] > 0


def test_random_search_samples_distinct_grid_points():
    param_grid = {"depth": [1, 2, 3], "trees": [5, 10]}
    sampled_params = search.parameter_settings(param_grid, limit=4)
    assert len({tuple(params.items()) for params in sampled_params}) == 4
    assert all(
        params in search.parameter_settings(param_grid) for params in sampled_params
    )
    trials = [
        search.Trial({"id": 0}, [None]),
        search.Trial({"id": 1}, [9.0, -9.0]),
        search.Trial({"id": 2}, [1.0, None]),
    ]
    assert search.best_trial(trials).setting == {"id": 2}


def test_random_forest_handles_high_cardinality_categorical_feature(spark):
    flats_df = spark.range(9000).selectExpr(
        "id", "string(id % 300) AS district", "double(id % 300) AS price"
    )
    model = trees.fit_regressor(
        flats_df,
        ["id"],
        ["district"],
        "price",
        trees.random_forest(2, depth=8, min_leaf=1),
    )
    assert (
        model.transform(flats_df)
        .agg(F.max(F.abs(col("prediction") - col("price"))))
        .first()[0]
        < 6
    )


def test_bin_edges_match_percentiles_of_full_dataset(spark):
    df = spark.range(40_001).select(array("id", -col("id")).alias("x"))
    assert trees.bin_edges(df, "x", 4).tolist() == [
        [10_000, 20_000, 30_000],
        [-30_000, -20_000, -10_000],
    ]


def test_folds_train_in_parallel_only_when_data_fits_in_cache(spark, monkeypatch):
    active_fits = []

    def fake_fit(*_, **__) -> int:
        active_fits.append(1)
        time.sleep(0.5)
        concurrency = len(active_fits)
        active_fits.pop()
        return concurrency

    monkeypatch.setattr(trees, "fit_regressor", fake_fit)
    small_concurrency, large_concurrency = (
        trees.fit_cv_ensemble(spark.range(n), ["id"], [], "id", None, 3).models
        for n in (10, 15_000_000)
    )
    assert max(small_concurrency) > 1 and large_concurrency == [1, 1, 1]
