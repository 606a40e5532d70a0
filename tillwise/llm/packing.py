"""Bin packing of document pieces into fixed-capacity training sequences, without further splitting.

Only the length histogram (at most one row per length) is collected to the driver to plan the packing. The plan gives
the number of sequences for each configuration. Pieces get a distributed row number within their length, and each
piece's sequence and offset are computed from that number, so a skewed length distribution is not a bottleneck.
"""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, when

from tillwise.config import require
from tillwise.functions.columns import Col, floor_div
from tillwise.llm.configurations import Configuration, plan_packing
from tillwise.operators.ordered import collect_ordered_list, with_row_numbers
from tillwise.sources.files import small_table
from tillwise.sources.storage import checkpoint

log = logging.getLogger(__name__)

_SLOT_SCHEMA = "length long, first_number long, last_number long, copies long, first_sequence long, first_offset long"


def _generate_slots(
    sequence_counts: Mapping[Configuration, int],
) -> Iterator[tuple[int, ...]]:
    """Yield _SLOT_SCHEMA rows, each mapping a range of same-length pieces to consecutive sequences, `copies` each."""
    n_assigned, first_sequence = Counter(), 0
    for configuration, count in sorted(sequence_counts.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            yield length, n_assigned[length] + 1, n_assigned[
                length
            ] + count * copies, copies, first_sequence, offset
            n_assigned[length] += count * copies
            offset += length * copies
        first_sequence += count


def pack(
    pieces: DataFrame,
    capacity: int,
    order: Sequence[Col] = ("doc_id", "piece"),
    length: str = "length",
) -> DataFrame:
    """Pack pieces into as few sequences as the planner can find, adding `sequence_id` and `offset` columns.

    Sequence ids are consecutive from 0, and pieces are contiguous within a sequence. The result depends on the rows
    and `order`, not on the partitioning. All columns go through one sort, so drop the token ids first if only the
    assignments are needed. The number of sequences and its lower bound are logged.

    Rows whose length is null, below 1 or above `capacity` cannot be packed and get nulls. Nulls in `order` sort first.
    Rows that tie on `order`, such as duplicates, each get a distinct position but may swap positions between runs.
    Empty input returns no rows, and existing `sequence_id` and `offset` columns are overwritten.
    """
    require(capacity >= 1, "a sequence must hold at least one token")
    valid_length = when(col(length).between(1, capacity), col(length).cast("long"))
    keyed = checkpoint(
        pieces.select(valid_length, struct(*order), struct("*")).toDF(
            "length", "place", "piece"
        )
    )
    plan = plan_packing(
        dict(keyed.dropna(subset="length").groupBy("length").count().collect()),
        capacity,
    )
    log.info(
        "packing into %d sequences; no packing has fewer than %d",
        plan.sequences.total(),
        plan.lower_bound,
    )

    # Safe to broadcast: each configuration exhausts one of a length's few steps or its remainder, so the capacity
    # bounds the size of this table.
    slots = broadcast(
        small_table(
            pieces.sparkSession, list(_generate_slots(plan.sequences)), _SLOT_SCHEMA
        )
    )
    numbered = with_row_numbers(keyed, ["length"], ["place"], "number")
    join_condition = (numbered["length"] == slots["length"]) & col("number").between(
        slots.first_number, slots.last_number
    )
    index_in_slot = col("number") - col("first_number")
    packed_piece = (
        col("piece")
        .withField(
            "sequence_id",
            col("first_sequence") + floor_div(index_in_slot, col("copies")),
        )
        .withField(
            "offset",
            col("first_offset") + index_in_slot % col("copies") * slots["length"],
        )
    )
    return (
        numbered.join(slots, join_condition, "left")
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Aggregate the output of `pack` into one row per sequence, with concatenated `ids` and a `segments` list.

    Each segment holds a piece's key, start and length, which a trainer needs to mask attention across document
    boundaries. Group size is bounded by the sequence capacity.
    """
    segments = collect_ordered_list(struct(key, "start", "length"), "offset").alias(
        "segments"
    )
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"), segments
    )
