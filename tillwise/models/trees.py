"""Tree ensembles: MLlib wrappers that handle nulls and string categories, and a compact array-backed format."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tillwise.functions.columns import Col, as_column, or_zero, row_sum
from tillwise.functions.hashing import uniform_index
from tillwise.functions.vectors import to_matrix
from tillwise.models.saving import Fitted
from tillwise.operators.quantiles import percentiles
from tillwise.operators.relational import join_group_values
from tillwise.operators.sampling import repartition_for_training
from tillwise.session import run_concurrently
from tillwise.sources.storage import checkpoint

# Sentinel below every real value, so a single split can isolate missing values.
MISSING = -1e12
# Target-encoding smoothing: the weight, in rows, that shrinks a category's mean towards the global mean.
_PRIOR_ROWS = 2
_ENCODING_FOLDS = 10
_CACHED_ROWS, _MOST_FITS = 20_000_000, 6


def boosted_trees(
    trees: int = 500,
    depth: int = 5,
    rate: float = 0.15,
    min_leaf: int = 10,
    seed: int = 0,
) -> Estimator:
    """Create a GBT regressor with up to `trees` trees. It stops early when given validation rows."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=depth,
        stepSize=rate,
        minInstancesPerNode=min_leaf,
        validationTol=1e-3,
        seed=seed,
    )


def random_forest(
    trees: int = 20,
    depth: int = 5,
    min_leaf: int = 20,
    features: str = "0.7",
    seed: int = 0,
) -> Estimator:
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy=features,
        seed=seed,
    )


def rmse(predicted: Col, actual: Col) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring rows where either value is null."""
    return sqrt(avg((as_column(predicted) - as_column(actual)) ** 2))


def feature_vector(values: Column, names: Sequence[str]) -> Column:
    """Convert an array column to an MLlib `_features` vector, with metadata that declares its size."""
    attributes = [{"idx": index, "name": name} for index, name in enumerate(names)]
    metadata = {"ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(names)}}
    return array_to_vector(values).alias("_features", metadata=metadata)


@dataclass(frozen=True)
class CategoryMeans(Fitted):
    """Target encoding: each category's smoothed mean target minus the global mean. Null is its own category."""

    column: str
    table: DataFrame

    @property
    def output(self) -> str:
        return self.table.columns[-1]

    def transform(self, df: DataFrame) -> DataFrame:
        return join_group_values(df, self.table, [self.column])


def _target_encode_out_of_fold(
    df: DataFrame, column: str, target: Col
) -> tuple[DataFrame, CategoryMeans]:
    """Target-encode a column out of fold to avoid leakage. Rows with a null `_fold` are excluded from the means."""
    label = when(col("_fold").isNotNull(), as_column(target).cast("double"))
    stats = checkpoint(
        df.groupBy(column, "_fold").agg(
            F.count(label).alias("_n"), F.sum(label).alias("_sum")
        )
    )
    global_mean = stats.agg(or_zero(try_divide(F.sum("_sum"), F.sum("_n")))).first()[0]
    fold_count = col("_n")
    fold_residual = or_zero("_sum") - global_mean * col("_n")
    count, residual = (
        F.sum(stat).over(Window.partitionBy(column))
        for stat in (fold_count, fold_residual)
    )
    full_mean = (residual / (count + _PRIOR_ROWS)).alias(f"_mean_{column}")
    encoder = CategoryMeans(
        column, checkpoint(stats.select(column, full_mean).distinct())
    )
    oof = (residual - fold_residual) / (count - fold_count + _PRIOR_ROWS)
    return (
        join_group_values(
            df,
            stats.select(column, "_fold", oof.alias(encoder.output)),
            [column, "_fold"],
        ),
        encoder,
    )


@dataclass(frozen=True)
class Regressor(Fitted):
    """A fitted tree ensemble. If the training set was empty, `model` is None and every prediction is 0."""

    features: list[str]
    categories: list[CategoryMeans]
    model: Model | None = None

    def values(self) -> Column:
        encoded = {
            encoder.column: f"coalesce(`{encoder.output}`, 0D)"
            for encoder in self.categories
        }
        exprs = [
            encoded.get(name, f"coalesce(cast(`{name}` as double), {MISSING}D)")
            for name in self.features
        ]
        return expr(f"array({', '.join(exprs)})")

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        if self.model is None:
            return df.withColumn(output, lit(0.0))
        for encoder in self.categories:
            df = encoder.transform(df)
        scored = self.model.transform(
            df.select("*", feature_vector(self.values(), self.features))
        )
        encoded_cols = [encoder.output for encoder in self.categories]
        return scored.drop("_features", *encoded_cols).withColumnRenamed(
            "_prediction", output
        )

    def importance(self) -> dict[str, float]:
        importances = (
            self.model.featureImportances.toArray().tolist()
            if self.model
            else [0.0] * len(self.features)
        )
        return dict(zip(self.features, importances))


def fit_regressor(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: Col,
    estimator: Estimator,
    weight: Col | None = None,
    valid: Column | None = None,
) -> Regressor:
    """Fit on the rows with a non-null target. `keys` identify a row; `valid` rows are used only for early stopping."""
    df = df.filter(as_column(target).isNotNull())
    fold = uniform_index(_ENCODING_FOLDS, "encoding", *keys)
    df, encoders = (
        df.withColumn("_fold", fold if valid is None else when(~valid, fold)),
        [],
    )
    for name in [
        name for name, dtype in df.select(*features).dtypes if dtype == "string"
    ]:
        df, encoder = _target_encode_out_of_fold(df, name, target)
        encoders.append(encoder)
    unfitted = Regressor(list(features), encoders)

    ml_cols = {"labelCol": as_column(target).cast("double")}
    if weight is not None:
        ml_cols["weightCol"] = as_column(weight).cast("double")
    if valid is not None:
        ml_cols["validationIndicatorCol"] = valid
    prepared = checkpoint(
        df.withColumns(ml_cols).select(
            *keys, unfitted.values().alias("values"), *ml_cols
        )
    )
    n_train = (
        prepared if valid is None else prepared.filter(~col("validationIndicatorCol"))
    ).count()
    if n_train == 0:
        return unfitted

    params = {
        **{param: param for param in ml_cols},
        "featuresCol": "_features",
        "predictionCol": "_prediction",
    }
    if estimator.hasParam("maxBins"):
        params["maxBins"] = 512 if encoders else 64
    data = repartition_for_training(prepared, keys, n_train).select(
        feature_vector(col("values"), features), *ml_cols
    )
    model = estimator.fit(
        data, {estimator.getParam(name): value for name, value in params.items()}
    )
    return Regressor(unfitted.features, encoders, model)


@dataclass(frozen=True)
class FoldEnsemble(Fitted):
    """A cross-validation ensemble with one model per held-out fold."""

    models: list[Regressor]

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the out-of-fold prediction for rows with a `fold`, and the mean of all models for other rows."""
        scored = df
        fold_cols = [f"_fold_{index}" for index in range(len(self.models))]
        for model, fold_col in zip(self.models, fold_cols):
            scored = model.transform(scored, fold_col)
        out_of_fold = (
            get(array(*fold_cols), col("fold") - 1)
            if "fold" in df.columns
            else lit(None)
        )
        return scored.select(
            *df.columns,
            coalesce(out_of_fold, row_sum(fold_cols) / len(fold_cols)).alias(output),
        )

    def importance(self) -> dict[str, float]:
        fold_importances = [model.importance() for model in self.models]
        return {
            name: fmean(importances[name] for importances in fold_importances)
            for name in fold_importances[0]
        }


def max_concurrent_fits(n_rows: int) -> int:
    """Return how many fits of `n_rows` rows each can run concurrently.

    MLlib caches a few hundred bytes per row and rereads them for every level of every tree, from disk if they spill.
    """
    return min(max(1, _CACHED_ROWS // max(n_rows, 1)), _MOST_FITS)


def fit_cv_ensemble(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    estimator: Estimator,
    folds: int,
) -> FoldEnsemble:
    """Fit one boosted model per value of `fold`, holding that fold out for early stopping."""

    def fit_fold(fold: int) -> Regressor:
        return fit_regressor(
            df, keys, features, target, estimator, valid=col("fold") == fold
        )

    return FoldEnsemble(
        run_concurrently(
            df.sparkSession,
            fit_fold,
            range(1, folds + 1),
            max_concurrent_fits(df.count()),
        )
    )


def bin_edges(df: DataFrame, values: str, bins: int) -> np.ndarray:
    """Return the edges that split each feature of an array column into `bins` equal-frequency bins."""
    exploded = df.select(posexplode(values).alias("feature", "x"))
    feature_edges = percentiles(
        exploded, "x", [100 * i / bins for i in range(1, bins)], ["feature"]
    ).collect()
    return np.array([edges for _, edges in sorted(feature_edges)])


def traverse_tree(
    x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, levels: int
) -> np.ndarray:
    """Return the node each row reaches at depth `levels` of a `HeapTrees` tree, as a 0-based index in that level."""
    node = np.ones(len(x), dtype=np.int64)
    for _ in range(levels):
        node = 2 * node + (x[np.arange(len(x)), feature[node]] > threshold[node])
    return node - 2**levels


@dataclass(frozen=True)
class HeapTrees(Fitted):
    """Complete binary trees of equal depth in heap layout, with one list per tree.

    Node k (1-based) routes a row to node 2k + 1 if its `feature` exceeds its `threshold`, and to node 2k otherwise.
    A node that doesn't split has an infinite threshold. `leaf` holds the leaf values from left to right.
    """

    feature: list[list[int]]
    threshold: list[list[float]]
    leaf: list[list[float]]

    @classmethod
    def together(cls, ensembles: Sequence["HeapTrees"]) -> "HeapTrees":
        fields = zip(
            *(
                (ensemble.feature, ensemble.threshold, ensemble.leaf)
                for ensemble in ensembles
            )
        )
        return cls(*(list(chain(*field)) for field in fields))

    def total(self, values: Col) -> Column:
        """Return the sum of all trees' predictions for a feature array column."""
        trees = [
            tuple(map(np.array, tree))
            for tree in zip(self.feature, self.threshold, self.leaf)
        ]
        depth = len(self.leaf[0]).bit_length() - 1

        @arrow_udf("double")
        def sum_of_trees(batch: pa.Array) -> pa.Array:
            x = to_matrix(batch)
            return pa.array(
                sum(
                    leaf[traverse_tree(x, feature, threshold, depth)]
                    for feature, threshold, leaf in trees
                )
            )

        return sum_of_trees(values)
