"""Deterministic shuffle into equal-sized shards, using a Feistel permutation of the global row numbers.

Implemented entirely with DataFrame expressions. Rows are numbered by a range-partitioned sort, so each task handles
only its own partition, and a row's shard and slot are then derived from its row number alone.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from tillwise.config import require
from tillwise.functions.columns import Col, floor_div
from tillwise.operators.relational import unique_column_name
from tillwise.sources.storage import stage

_FEISTEL_ROUNDS = 8
# monotonically_increasing_id stores the row's position in this many low bits and the partition id in the bits above.
_POSITION_BITS = 33


def permute_index(index: Column, size: int, seed: int = 0) -> Column:
    """Map `index` through a pseudo-random permutation of 0 .. size - 1.

    The Feistel network permutes the cells of the smallest near-square grid with at least `size` cells (Black and
    Rogaway, 2002). An out-of-range result is re-encrypted until it falls in range (cycle walking). A walk visits each
    padding cell at most once, so the padding count, which is below sqrt(size), is an exact bound on the iterations.
    """
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(-(-size // height), 1)
    n_padding = height * width - size

    def feistel_round(cell: Column, round_key: Column) -> Column:
        left, right = floor_div(cell, width), cell % width
        return (
            right * height
            + (left + pmod(xxhash64(lit(seed), round_key, right), lit(height))) % height
        )

    def encrypt(cell: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), cell, feistel_round)

    def cycle_walk_step(cell: Column, _: Column) -> Column:
        return when(cell < size, cell).otherwise(encrypt(cell))

    def cycle_walk(cell: Column) -> Column:
        return when(cell < size, cell).otherwise(
            aggregate(array_repeat(cell, n_padding), cell, cycle_walk_step)
        )

    return transform(array(encrypt(index.cast("long"))), cycle_walk)[0]


def _with_row_numbers(
    df: DataFrame, order: Sequence[Col], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based global row numbers and return the row count. Rows are staged so numbers survive task retries."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    staged = stage(sorted_df.withColumn(output_col, monotonically_increasing_id()))
    partition_col = unique_column_name(staged, "_part")
    offset_col = unique_column_name(staged, "_before")
    staged = staged.withColumn(partition_col, shiftright(output_col, _POSITION_BITS))
    # One row per sort partition, which keeps both the unpartitioned window and the broadcast small.
    sizes = staged.groupBy(partition_col).count()
    offsets = sizes.select(
        partition_col,
        (F.sum("count").over(Window.orderBy(partition_col)) - col("count")).alias(
            offset_col
        ),
    )
    numbered = staged.join(broadcast(offsets), partition_col).withColumn(
        output_col, col(offset_col) + col(output_col) % 2**_POSITION_BITS
    )
    return numbered.drop(partition_col, offset_col), staged.count()


def assign_shards(
    df: DataFrame, shards: int, order: Sequence[Col] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add a zero-based `shard` and a `slot` that numbers each shard's rows consecutively from 0.

    Shard sizes differ by at most one row. The result depends on the rows, `order` and the seed, not on the
    partitioning. Nulls sort first. Rows that tie on `order`, such as duplicates, each get a distinct slot but may swap
    slots between runs, so `order` should uniquely identify distinct rows. Empty and very long texts pass through
    unchanged. Empty input returns no rows, and existing `shard` and `slot` columns are overwritten.
    """
    require(shards >= 1, "there must be at least one shard")
    position_col = unique_column_name(df, "_position")
    numbered, n_rows = _with_row_numbers(df, order, position_col)
    shuffled = numbered.withColumn(
        position_col, permute_index(col(position_col), n_rows, seed)
    )
    shard_columns = {
        "shard": (col(position_col) % shards).cast("int"),
        "slot": floor_div(position_col, shards),
    }
    return shuffled.withColumns(shard_columns).drop(position_col)


def write_shards(df: DataFrame, uri: str) -> None:
    """Write the output of `assign_shards` to a new path as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in filename order returns the rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(uri)
