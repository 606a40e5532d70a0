"""Ranks and running aggregates that stay parallel under group skew.

A window function processes a whole group in one task. `scan` instead range-partitions and sorts the data,
splits it into blocks of bounded size, runs the window within each block, and merges in the carry-over from
earlier blocks of the same group. Only per-block summary rows are ever partitioned by group alone.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillwise.functions.columns import Col, as_column, or_zero
from tillwise.operators.relational import Keys
from tillwise.sources.storage import checkpoint

BLOCK_BITS = 15
# Up to this k, Spark's window group limit keeps only the top k rows per group in each partition before the shuffle.
_PARTIAL_LIMIT = 1000

_FRAME_END = {"before": -1, "through": 0, "all": Window.unboundedFollowing}
_OVER_FRAME = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "last": lambda value: last(value, ignorenulls=True),
}
_MERGE = {
    "sum": lambda carry, local: coalesce(carry + local, local, carry),
    "min": least,
    "max": greatest,
    "last": lambda carry, local: coalesce(local, carry),
}


class RunningAggregate(NamedTuple):
    """A "sum", "min", "max" or "last" (non-null) aggregate over a window frame within the row's group.

    `span` sets the frame: the rows "through" the current one, those "before" it, or "all" rows. An empty sum is 0.
    """

    kind: str
    value: Col
    span: str = "through"

    def of_block(self) -> Column:
        value = as_column(self.value)
        if self.kind == "last":
            return max_by(value, when(value.isNotNull(), col("_row")))
        return _OVER_FRAME[self.kind](value)

    def from_other_blocks(self, summary_col: str) -> Column:
        """Aggregate a group's block summaries over the preceding blocks, or over every block if `span` is "all"."""
        frame_end = Window.unboundedFollowing if self.span == "all" else -1
        window = (
            Window.partitionBy("_group")
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return _OVER_FRAME[self.kind](summary_col).over(window)

    def of_row(self, carry: Column) -> Column:
        window = Window.partitionBy("_block", "_group").orderBy("_row")
        local = _OVER_FRAME[self.kind](self.value).over(
            window.rowsBetween(Window.unboundedPreceding, _FRAME_END[self.span])
        )
        merged = (
            coalesce(carry, local)
            if self.span == "all"
            else _MERGE[self.kind](carry, local)
        )
        return or_zero(merged) if self.kind == "sum" else merged


def running_row_number() -> RunningAggregate:
    """Return a running aggregate for the 1-based row number within each group."""
    return RunningAggregate("sum", lit(1))


def group_size() -> RunningAggregate:
    return RunningAggregate("sum", lit(1), "all")


def _sort_into_blocks(df: DataFrame, by: Keys, order: Sequence[Col]) -> DataFrame:
    """Sort globally and add the `_group` key, a monotonically increasing `_row` ID and its `_block` ID.

    The result is checkpointed so that downstream stages and retried tasks all see the same blocks.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    group_key = struct(*by) if by else lit(True)
    indexed = checkpoint(
        sorted_df.withColumns(
            {"_group": group_key, "_row": monotonically_increasing_id()}
        )
    )
    return indexed.withColumn("_block", shiftright("_row", BLOCK_BITS))


def scan(
    df: DataFrame, by: Keys, order: Sequence[Col], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each group's rows sorted by `order`, which should have no ties."""
    blocks = _sort_into_blocks(df, by, order)
    carry_cols = [
        spec.from_other_blocks(name).alias(f"_carried_{name}")
        for name, spec in aggregates.items()
    ]
    # Only a block's first and last groups can span other blocks, so this has at most two rows per block.
    carry_df = (
        blocks.groupBy("_block", "_group")
        .agg(*[spec.of_block().alias(name) for name, spec in aggregates.items()])
        .select(
            "_block",
            "_group",
            count("*").over(Window.partitionBy("_group")).alias("_blocks"),
            *carry_cols,
        )
        .filter(col("_blocks") > 1)
    )
    result_cols = [
        spec.of_row(col(f"_carried_{name}")).alias(name)
        for name, spec in aggregates.items()
    ]
    passthrough_cols = [name for name in df.columns if name not in aggregates]
    return blocks.join(carry_df, ["_block", "_group"], "left").select(
        *passthrough_cols, *result_cols
    )


def with_row_numbers(
    df: DataFrame, by: Keys, order: Sequence[Col], name: str = "rank"
) -> DataFrame:
    return scan(df, by, order, **{name: running_row_number()})


def build_id_index(df: DataFrame, column: str, name: str = "code") -> DataFrame:
    """Map a column's distinct non-null values one-to-one to contiguous 0-based codes, in ascending order."""
    values = df.select(column).dropna().distinct()
    return with_row_numbers(values, [], [column], name).withColumn(name, col(name) - 1)


def top_n(df: DataFrame, order: Sequence[Col], n: int, name: str = "rank") -> DataFrame:
    """Return the top n rows overall, with their rank."""
    return (
        df.orderBy(*order)
        .limit(n)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Keys, order: Sequence[Col], k: int, name: str = "rank"
) -> DataFrame:
    """Return the top k rows per group, with their rank. For small k, skewed groups are pruned before the shuffle."""
    if k < _PARTIAL_LIMIT:
        ranked = df.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_row_numbers(df, by, order, name)
    return ranked.filter(col(name) <= k).withColumn(name, col(name).cast("int"))


def forward_fill(
    df: DataFrame, by: Keys, order: Sequence[Col], column: str, name: str | None = None
) -> DataFrame:
    """Fill nulls with the group's last non-null value, across gaps of any length. Leading nulls stay null."""
    return scan(df, by, order, **{name or column: RunningAggregate("last", column)})


def with_previous_value(
    df: DataFrame, by: Keys, order: Sequence[Col], column: str, name: str, default=None
) -> DataFrame:
    """Add the column lagged by one row within each group, using `default` if that value is null or missing."""
    lagged = scan(
        df, by, order, **{name: RunningAggregate("last", struct(column), "before")}
    )
    return lagged.withColumn(name, coalesce(col(name)[column], lit(default)))


def collect_ordered_list(item: Col, order: Col, keep: Column | None = None) -> Column:
    """Return an aggregate expression that collects the group's items into an array sorted by ascending `order`."""
    entry = struct(as_column(order).alias("place"), as_column(item).alias("item"))
    return sort_array(collect_list(entry if keep is None else when(keep, entry)))[
        "item"
    ]


def collect_sequences(
    df: DataFrame, by: Keys, item: str, order: Sequence[Col], name: str
) -> DataFrame:
    """Collect each group's items into one ordered array.

    Blocks are sorted and collected in parallel; the final aggregation only concatenates the per-block arrays.
    """
    chunks = (
        _sort_into_blocks(df, by, order)
        .groupBy(*by, "_block")
        .agg(collect_ordered_list(item, "_row").alias("_piece"))
    )
    return chunks.groupBy(*by).agg(
        flatten(collect_ordered_list("_piece", "_block")).alias(name)
    )


def explode_sequences(
    df: DataFrame, column: str, item: str, name: str = "rank"
) -> DataFrame:
    """Explode an array into one row per item with its 1-based position. The inverse of `collect_sequences`."""
    exploded = df.select("*", posexplode(column).alias(name, item)).drop(column)
    return exploded.withColumn(name, col(name) + 1)
