"""Small general-purpose column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    isnan,
    lit,
    log1p,
    pandas_udf,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType

Col = Column | str


def as_column(value: Col) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def or_zero(value: Col) -> Column:
    return coalesce(as_column(value), lit(0))


def total(value: Col) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def has_multiple_values(value: Col) -> Column:
    """Aggregate function: check for at least two distinct values, without the rounding error of a variance check."""
    return coalesce(F.min(value) != F.max(value), lit(False))


def nan_to_null(value: Col) -> Column:
    return when(~isnan(value), as_column(value))


def cap(value: Col, bound: Column | float) -> Column:
    """Cap the value at an upper bound. Unlike `least`, this preserves nulls."""
    return when(as_column(value) > bound, bound).otherwise(as_column(value))


def clamp(value: Col, low: float, high: float) -> Column:
    """Clamp the value to [low, high], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def within(value: Col, start, end) -> Column:
    """Check whether the value is in the half-open interval [start, end)."""
    return (as_column(value) >= start) & (as_column(value) < end)


def floor_div(value: Col, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers. The result is exact even beyond double precision."""
    return call_function(
        "div", as_column(value).cast("long"), lit(divisor).cast("long")
    )


def floor_fraction(count: Col, fraction: float) -> Column:
    """Compute floor(count * fraction) with integer arithmetic, so that 29% of 100 is 29 and not 28."""
    ratio = Fraction(fraction).limit_denominator(10**6)
    return floor_div(as_column(count).cast("long") * ratio.numerator, ratio.denominator)


def sigmoid(value: Column) -> Column:
    return 1 / (1 + exp(-value))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def row_sum(values: Iterable[Col]) -> Column:
    """Return the sum across columns, or null if any is null."""
    return reduce(operator.add, map(as_column, values))


def row_max(values: Sequence[Col]) -> Column:
    """Return the maximum across columns, or null if any is null."""
    return when(
        all_of(as_column(value).isNotNull() for value in values),
        array_max(array(*values)),
    )


def bucketize(value: Col, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending `edges` less than or equal to the value."""
    return row_sum((as_column(value) >= edge).cast("int") for edge in edges)


def label_by_range(
    value: Col, ranges: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Return the label of the first inclusive range that contains the value, or `default` if none does."""
    cases = [
        when(as_column(value).between(low, high), label)
        for label, (low, high) in ranges.items()
    ]
    return coalesce(*cases, lit(default))


def lookup(value: Col, mapping: Mapping) -> Column:
    """Map values through a small dictionary, e.g. for ordinal encoding. Unmapped values become null."""
    return coalesce(
        *[
            when(as_column(value).eqNullSafe(key), lit(item))
            for key, item in mapping.items()
        ]
    )


def one_hot(column: str, levels: Sequence) -> dict[str, Column]:
    """Return a 0/1 indicator column `is_<column>_<level>` per level. Null matches no level."""
    return {
        f"is_{column}_{level}": col(column).eqNullSafe(level).cast("int")
        for level in levels
    }


def stack_variants(label: str, value: str, variants: Mapping[object, Col]) -> Column:
    """Unpivot to one row per variant, with its name in the `label` column and its expression in the `value` column."""
    rows = [
        struct(lit(name).alias(label), as_column(expr).alias(value))
        for name, expr in variants.items()
    ]
    return inline(array(*rows))


def literal_array(values: Iterable, element_type: str = "double") -> Column:
    """Build a large numeric array from a single literal to keep the query plan small."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def apply_function(
    value: Col, function: Callable, result_type: DataType | str
) -> Column:
    """Apply a user-supplied Python function to each non-null value using a pandas UDF."""

    @pandas_udf(result_type)
    def map_values(values: pd.Series) -> pd.Series:
        return values.map(function, na_action="ignore")

    return map_values(value)
