"""Data cleaning with ordered Spark SQL rules. A condition that evaluates to null is treated as false."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwise.functions.columns import cap
from tillwise.operators.quantiles import winsorize


class Drop(NamedTuple):
    when: str

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(~expr(self.when).eqNullSafe(True))


class Replace(NamedTuple):
    column: str
    when: str
    value: str

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.column,
            F.when(expr(self.when), expr(self.value)).otherwise(col(self.column)),
        )


class Cap(NamedTuple):
    column: str
    bound: float

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, cap(self.column, self.bound))


class CapAtPercentile(NamedTuple):
    column: str
    percent: float

    def apply(self, df: DataFrame) -> DataFrame:
        return winsorize(df, self.column, self.percent)


Rule = Drop | Replace | Cap | CapAtPercentile


def clean_by_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules in order, each to the output of the previous one."""
    for rule in rules:
        df = rule.apply(df)
    return df
