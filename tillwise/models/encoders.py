"""Feature transforms that are fitted on one DataFrame and applied to others. Configs select them by name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, try_divide
from pyspark.sql.types import NumericType

from tillwise.config import Registry, require
from tillwise.functions.columns import (
    one_hot,
    or_zero,
    stack_variants,
    has_multiple_values,
)
from tillwise.models.saving import Chain, Fitted, fit_chain
from tillwise.operators.ordered import with_row_numbers
from tillwise.operators.quantiles import percentiles
from tillwise.operators.relational import join_group_values, derive_columns
from tillwise.sources.storage import checkpoint

TRANSFORMS = Registry("transform")


def fit_transform_pipeline(df: DataFrame, config: Sequence[Mapping]) -> Chain:
    """Fit the configured transforms in order."""
    return fit_chain(df, TRANSFORMS.choose_all(config))


@dataclass(frozen=True)
class Expressions(Fitted):
    columns: dict[str, str]
    drop: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return derive_columns(df, self.columns).drop(*self.drop)


@TRANSFORMS.register("expression")
def expressions(
    df: DataFrame, *, columns: Mapping, drop: Sequence[str] = ()
) -> Expressions:
    """Derive columns from Spark SQL expressions, then remove the columns listed in `drop`."""
    return Expressions(dict(columns), list(drop))


@dataclass(frozen=True)
class OneHot(Fitted):
    column: str
    levels: list

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(one_hot(self.column, self.levels))


@TRANSFORMS.register("one_hot")
def one_hot_encode(
    df: DataFrame, *, column: str, levels: Sequence[int | str]
) -> OneHot:
    return OneHot(column, list(levels))


@dataclass(frozen=True)
class Fills(Fitted):
    values: dict[str, float | None]
    suffix: str

    def transform(self, df: DataFrame) -> DataFrame:
        fill_values = {
            name: value for name, value in self.values.items() if name in df.columns
        }
        return df.withColumns(
            {
                name + self.suffix: coalesce(name, lit(value))
                for name, value in fill_values.items()
            }
        )


def _most_frequent_value(df: DataFrame, column: str):
    top_row = (
        df.select(column)
        .dropna()
        .groupBy(column)
        .count()
        .orderBy(desc("count"), column)
        .first()
    )
    return None if top_row is None else top_row[0]


@TRANSFORMS.register("impute")
def impute(
    df: DataFrame,
    *,
    columns: Sequence[str] | None = None,
    strategy: str = "constant",
    value: float = 0,
    suffix: str = "",
) -> Fills:
    """Fill nulls with a "constant", or with the "mean", exact "median" or "mode" (the smallest on ties).

    By default every numeric column is filled. An all-null column has no statistic and keeps its nulls.
    """
    require(
        strategy in ("constant", "mean", "median", "mode"),
        f"unknown imputation strategy {strategy!r}",
    )
    columns = columns or [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if strategy == "mean":
        return Fills(
            df.agg(*[avg(name).alias(name) for name in columns]).first().asDict(),
            suffix,
        )
    if strategy == "mode":
        return Fills({name: _most_frequent_value(df, name) for name in columns}, suffix)
    if strategy == "median":
        unpivoted_df = df.select(
            stack_variants(
                "name", "value", {name: col(name).cast("double") for name in columns}
            )
        )
        medians = {
            name: median
            for name, (median,) in percentiles(
                unpivoted_df, "value", [50], ["name"]
            ).collect()
        }
        return Fills({name: medians.get(name) for name in columns}, suffix)
    return Fills(dict.fromkeys(columns, value), suffix)


@dataclass(frozen=True)
class LabelCodes(Fitted):
    column: str
    output: str
    codes: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        encoded_df = df.join(self.codes, self.column, "left").select(
            *df.columns, "_code"
        )
        return encoded_df.withColumn(self.output, col("_code") - 1).drop("_code")


@TRANSFORMS.register("label_encode")
def label_encode(
    df: DataFrame, *, column: str, order: str, output: str | None = None
) -> LabelCodes:
    """Assign zero-based codes in order of first appearance. Null and unseen values are encoded as null.

    The mapping is stored as a DataFrame rather than collected to the driver.
    """
    first_seen_df = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order).alias("_first"))
    )
    codes_df = with_row_numbers(first_seen_df, [], ["_first", column], "_code").drop(
        "_first"
    )
    return LabelCodes(column, output or column, checkpoint(codes_df))


@dataclass(frozen=True)
class TargetMeans(Fitted):
    column: str
    target: str
    output: str
    totals: DataFrame

    def transform(self, df: DataFrame) -> DataFrame:
        row_target = (
            col(self.target) if self.target in df.columns else lit(None).cast("double")
        )
        loo_mean = try_divide(
            col("_sum") - or_zero(row_target),
            col("_count") - row_target.isNotNull().cast("int"),
        )
        global_mean = self.totals.agg(
            try_divide(F.sum("_sum"), F.sum("_count"))
        ).scalar()
        encoded_df = join_group_values(df, self.totals, [self.column]).withColumn(
            self.output, coalesce(loo_mean, global_mean)
        )
        return encoded_df.drop("_sum", "_count")


@TRANSFORMS.register("target_encode")
def loo_target_encode(
    df: DataFrame, *, column: str, target: str, output: str | None = None
) -> TargetMeans:
    """Encode each category, including null, as its leave-one-out target mean.

    A row with a non-null target is treated as a training row and excluded from its own mean. Unseen categories
    and categories with no other rows fall back to the global mean.
    """
    totals_df = df.groupBy(column).agg(
        F.sum(target).cast("double").alias("_sum"), count(target).alias("_count")
    )
    return TargetMeans(column, target, output or column, checkpoint(totals_df))


@dataclass(frozen=True)
class DroppedColumns(Fitted):
    columns: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.columns)


@TRANSFORMS.register("drop_constant")
def drop_constant_columns(df: DataFrame, *, keep: Sequence[str] = ()) -> DroppedColumns:
    """Drop the columns with at most one distinct non-null value, except those in `keep`."""
    is_varying = df.agg(
        *[has_multiple_values(name).alias(name) for name in df.columns]
    ).first()
    return DroppedColumns(
        [name for name in df.columns if not is_varying[name] and name not in keep]
    )
