"""Sequential testing of running experiments. The i-th `look` (interim analysis) adds each arm's i-th observation."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from tillwise.experiments.metrics import join_member_receipts
from tillwise.experiments.significance import (
    Sample,
    compare_means,
    is_significant,
    pivot_arms,
)
from tillwise.operators.ordered import (
    RunningAggregate,
    running_row_number,
    with_row_numbers,
    scan,
)
from tillwise.operators.relational import (
    Keys,
    join_group_values,
    alias_columns,
    with_group_aggregates,
)
from tillwise.sources.storage import checkpoint

NO_EFFECT = 0.0
UNDECIDED = 0.5
EFFECT = 1.0
ARRIVAL_ORDER = ("transaction_datetime", "receipt_id")


def get_member_observations(
    enrollments: DataFrame, receipts: DataFrame, value: str = "purchase_amt"
) -> DataFrame:
    """Return members' receipts with a non-null value, deduplicated per experiment."""
    member_receipts = join_member_receipts(
        enrollments, receipts.filter(col(value).isNotNull())
    )
    return member_receipts.select(
        "experiment_id", "pilot", *ARRIVAL_ORDER, col(value).alias("value")
    ).distinct()


def sequential_t_path(
    df: DataFrame, value: str, order: Keys, by: Keys = (), alpha: float = 0.05
) -> DataFrame:
    """Run Student's t-test at every look after the first.

    `stopped` is true from the first significant look onward, simulating early stopping due to peeking.
    """
    arm_keys = [*by, "pilot"]
    # Subtract the arm's first value so the running sum of squares is numerically stable,
    # and exactly 0 for a constant prefix.
    with_first_value = with_group_aggregates(
        checkpoint(df), arm_keys, _first=min_by(value, struct(*order))
    )
    shifted_value = col(value) - col("_first")
    running_sums = scan(
        with_first_value,
        arm_keys,
        order,
        look=running_row_number(),
        _sum=RunningAggregate("sum", shifted_value),
        _squares=RunningAggregate("sum", shifted_value**2),
    )
    sample = Sample.of_totals("look", "_sum", "_squares")
    running_stats = running_sums.select(
        *arm_keys,
        "look",
        *alias_columns(sample._replace(mean=sample.mean + col("_first"))._asdict()),
    )
    looks = pivot_arms(running_stats, [*by, "look"], *Sample._fields).dropna(
        subset=["var_control", "var_pilot"]
    )
    results = checkpoint(
        compare_means(looks).select(
            *by, "look", "t_stat", is_significant(alpha=alpha).alias("significant")
        )
    )
    results = with_group_aggregates(
        results, by, _stop=F.min(when(col("significant"), col("look")))
    )
    return results.withColumn(
        "stopped", coalesce(col("look") >= col("_stop"), lit(False))
    ).drop("_stop")


class WaldTest(NamedTuple):
    """Wald's sequential probability ratio test (1945).

    `evidence` maps a pair's difference to its log-likelihood ratio. The stopping boundaries are checked after
    every `batch` pairs; a partial batch is not evaluated until it is complete.
    """

    evidence: Callable[[Column], Column]
    alpha: float = 0.05
    beta: float = 0.2
    batch: int = 1

    @classmethod
    def normal(cls, effect: float, variance: float, **kwargs) -> "WaldTest":
        """Create a test of mean 0 against mean `effect` for normally distributed differences with known variance."""
        return cls(
            lambda difference: effect * (difference - effect / 2) / variance, **kwargs
        )

    def decide(self, log_ratio: Column) -> Column:
        lower = math.log(self.beta / (1 - self.alpha))
        upper = math.log((1 - self.beta) / self.alpha)
        return (
            when(log_ratio < lower, NO_EFFECT)
            .when(log_ratio > upper, EFFECT)
            .otherwise(UNDECIDED)
        )


def advance_sprt(
    df: DataFrame,
    value: str,
    order: Keys,
    test: WaldTest,
    by: Keys,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Run the SPRT over each group's pairs until it reaches a decision or the pairs are exhausted.

    Returns `decision`, `n_pairs`, `log_ratio` and the order columns of each arm's last consumed observation
    (`last_control`, `last_pilot`). `initial_state` holds the `n_pairs` and `log_ratio` from which groups resume.
    Groups without a complete batch are omitted.
    """
    numbered = with_row_numbers(
        df.select(*by, "pilot", *order, value), [*by, "pilot"], order, "look"
    )
    pairs = pivot_arms(numbered, [*by, "look"], value, *order).dropna(
        subset=[f"{value}_control", f"{value}_pilot"]
    )
    pair_log_ratio = test.evidence(col(f"{value}_pilot") - col(f"{value}_control"))
    batch_ends = scan(
        pairs, by, ["look"], _evidence=RunningAggregate("sum", pair_log_ratio)
    ).filter(col("look") % test.batch == 0)
    default_state = {"n_pairs": lit(0), "log_ratio": lit(0.0)}
    batch_ends = (
        batch_ends.withColumns(default_state)
        if initial_state is None
        else join_group_values(
            batch_ends, initial_state.select(*by, *default_state), by
        )
    )

    log_ratio = col("log_ratio") + col("_evidence")
    state = struct(
        test.decide(log_ratio).alias("decision"),
        (col("n_pairs") + col("look")).alias("n_pairs"),
        log_ratio.alias("log_ratio"),
        *[
            struct(*[col(f"{c}_{arm}").alias(c) for c in order]).alias(f"last_{arm}")
            for arm in ("control", "pilot")
        ],
    )
    first_decided_state = min_by(
        "_state", when(col("_state.decision") != UNDECIDED, col("look"))
    )
    grouped = batch_ends.withColumn("_state", state).groupBy(*by)
    return grouped.agg(
        coalesce(first_decided_state, max_by("_state", "look")).alias("_state")
    ).select(*by, "_state.*")


def get_group_decisions(groups: DataFrame, state: DataFrame) -> DataFrame:
    """Return each group's `decision`, `n_pairs` and `log_ratio`; groups missing from `state` are undecided."""
    joined = join_group_values(
        groups,
        state.select(*groups.columns, "decision", "n_pairs", "log_ratio"),
        groups.columns,
    )
    return joined.fillna({"decision": UNDECIDED, "n_pairs": 0, "log_ratio": 0.0})


def sprt(
    df: DataFrame, value: str, order: Keys, test: WaldTest, groups: DataFrame
) -> DataFrame:
    """Return each group's SPRT decision (0 no effect, 1 effect, 0.5 undecided) and the number of pairs used."""
    return get_group_decisions(
        groups, advance_sprt(df, value, order, test, groups.columns)
    )
