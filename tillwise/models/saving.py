"""Fitted models and their persistence.

A fitted model is a dataclass. Its plain fields are saved as JSON, its DataFrames as Parquet and its MLlib
models in MLlib's format, all under one directory. Nothing is pickled.
"""

import dataclasses
import importlib
import json
from collections.abc import Callable, Sequence

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources.storage import (
    get_latest_version,
    mark_complete,
    new_version_path,
    read_text,
    write_text,
)


class Fitted:
    """Base class for fitted models that can be saved."""

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError


@dataclasses.dataclass(frozen=True)
class Chain(Fitted):
    """A pipeline of fitted stages, applied in order."""

    stages: list[Fitted]

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df


def fit_chain(df: DataFrame, fit_fns: Sequence[Callable[[DataFrame], Fitted]]) -> Chain:
    """Fit each stage on the output of the previous stages. `fit_fns` may include an MLlib estimator's `fit` method."""
    stages = []
    for fit_fn in fit_fns:
        stages.append(fit_fn(df))
        df = stages[-1].transform(df)
    return Chain(stages)


def _serialize(value, version_path: str, field_path: str) -> dict:
    class_name = f"{type(value).__module__}:{type(value).__name__}"
    if isinstance(value, Fitted):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {
            "class": class_name,
            "fields": {
                k: _serialize(v, version_path, f"{field_path}.{k}")
                for k, v in fields.items()
            },
        }
    if isinstance(value, DataFrame):
        value.write.parquet(f"{version_path}/{field_path}")
        return {"table": field_path, "schema": value.schema.jsonValue()}
    if isinstance(value, MLWritable):
        value.save(f"{version_path}/{field_path}")
        return {"class": class_name, "mllib": field_path}
    if isinstance(value, list) and any(
        isinstance(item, Fitted | MLWritable) for item in value
    ):
        return {
            "items": [
                _serialize(item, version_path, f"{field_path}.{i}")
                for i, item in enumerate(value)
            ]
        }
    return {"value": value}


def _resolve_model_class(qualified_name: str, base_class: type) -> type:
    module_name, _, class_name = qualified_name.partition(":")
    model_class = getattr(importlib.import_module(module_name), class_name)
    if not (isinstance(model_class, type) and issubclass(model_class, base_class)):
        raise TypeError(f"{qualified_name} is not a model class")
    return model_class


def _deserialize(spark: SparkSession, entry: dict, version_path: str):
    if "fields" in entry:
        fields = {
            name: _deserialize(spark, field_entry, version_path)
            for name, field_entry in entry["fields"].items()
        }
        return _resolve_model_class(entry["class"], Fitted)(**fields)
    if "table" in entry:
        return spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            f"{version_path}/{entry['table']}"
        )
    if "mllib" in entry:
        return _resolve_model_class(entry["class"], MLReadable).load(
            f"{version_path}/{entry['mllib']}"
        )
    if "items" in entry:
        return [_deserialize(spark, item, version_path) for item in entry["items"]]
    return entry["value"]


def save_model(spark: SparkSession, model: Fitted, model_dir: str) -> str:
    """Save the model as a new version under `model_dir` and return that version's path."""
    version_path = new_version_path(model_dir)
    write_text(
        spark,
        f"{version_path}/model.json",
        json.dumps(_serialize(model, version_path, "model")),
    )
    mark_complete(spark, version_path)
    return version_path


def load_model(
    spark: SparkSession, model_dir: str, description: str = "model"
) -> Fitted:
    """Load the latest model under `model_dir`. If there is none, raise FileNotFoundError mentioning `description`."""
    version_path = get_latest_version(spark, model_dir, description)
    return _deserialize(
        spark, json.loads(read_text(spark, f"{version_path}/model.json")), version_path
    )


def batch_score(df: DataFrame, model_dir: str) -> DataFrame:
    """Score a DataFrame with the latest saved model."""
    return load_model(df.sparkSession, model_dir).transform(df)
