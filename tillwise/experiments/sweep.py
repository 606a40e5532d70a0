"""Statistics over all customers for many periods at once, without materialising a row per customer and period.

Periods are numbered so that consecutive periods overlap. From one period to the next, a customer's totals change only
if one of their purchase days enters or leaves a window. A sweep-line pass over these change points yields one row per
interval of periods with constant totals, and no rows while the customer is inactive. A sum over all customers is then a
cumulative sum that adds each interval's values at its start and subtracts them at its end.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from tillwise.experiments.metrics import Period
from tillwise.functions.columns import or_zero, total, within
from tillwise.models.ridge import normal_equations
from tillwise.operators.ordered import RunningAggregate, collect_ordered_list, scan
from tillwise.operators.relational import (
    join_group_values,
    hint_build_side,
    alias_columns,
)
from tillwise.session import shard_count
from tillwise.sources.storage import checkpoint

_FEWEST_TASK_MOVES = 100_000
_MOST_TASK_MOVES = 1_000_000


def _explode_boundary_events(start: str, stop: str) -> Column:
    """Explode an interval into two (`number`, `sign`) rows: sign 1 at its start and sign -1 at its exclusive end."""
    return expr(
        f"inline(array(struct({start} AS number, 1 AS sign), struct({stop} AS number, -1 AS sign)))"
    )


def _window_day_deltas(
    periods: DataFrame, windows: Sequence[Period], day_range: DataFrame
) -> DataFrame:
    """Return (day, number, move_0, ...): whether the day enters (1) or leaves (-1) each window at that period."""
    bounds = [lit(bound) for window in windows for bound in window]
    first = greatest(least(*bounds), "first_day")
    last = least(greatest(*bounds), "last_day")
    days = join_group_values(periods, day_range).withColumn(
        "day", explode(when(first <= last, sequence(first, last)))
    )
    in_window = {
        f"move_{i}": within("day", *window).cast("int")
        for i, window in enumerate(windows)
    }
    boundaries = days.select(
        "day",
        *alias_columns(in_window),
        _explode_boundary_events("number", "number + 1"),
    )
    deltas = boundaries.groupBy("day", "number").agg(
        *[F.sum(col(name) * col("sign")).alias(name) for name in in_window]
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in in_window))


def compute_constant_intervals(
    events: DataFrame,
    periods: DataFrame,
    measures: Mapping[str, Column],
    windows: Mapping[str, Period],
    key: str = "customer_id",
    day: str = "day_num",
) -> DataFrame:
    """Return each key's totals, as `<prefix><measure>` columns, per interval [`first`, `stop`) of period numbers.

    `periods` must have a consecutive `number` column and the columns referenced by the half-open `windows`. The totals
    match `metrics.period_totals`. A key has no row for periods in which none of its events falls in any window. The
    output is smallest when the periods are numbered by length and then by start.
    """
    day_range = events.agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day")
    ).fillna(0)
    day_deltas = checkpoint(
        _window_day_deltas(periods, list(windows.values()), day_range)
    )
    daily = (
        events.groupBy(key, col(day).alias("day"))
        .agg(*alias_columns(measures))
        .withColumn("_days", lit(1))
    )
    delta_aggs = {
        prefix + name: total(col(f"move_{i}") * col(name))
        for i, prefix in enumerate(windows)
        for name in (*measures, "_days")
    }
    day_deltas = hint_build_side(day_deltas, day_deltas.count(), 64)
    # The join fans out, so size partitions by its output. The aggregation and the window need no further shuffle.
    (n_join_rows,) = (
        events.groupBy(col(day).alias("day"))
        .count()
        .join(day_deltas, "day")
        .agg(total("count"))
        .first()
    )
    by_key = daily.repartition(
        shard_count(
            events.sparkSession, n_join_rows, _FEWEST_TASK_MOVES, _MOST_TASK_MOVES
        ),
        key,
    )
    change_points = (
        by_key.join(day_deltas, "day")
        .groupBy(key, "number")
        .agg(*alias_columns(delta_aggs))
    )

    # A key has at most one change point per period, regardless of its event count.
    key_window = Window.partitionBy(key).orderBy("number")
    bounds = {"first": col("number"), "stop": lead("number").over(key_window)}
    intervals = change_points.select(
        key,
        *alias_columns(bounds),
        *[F.sum(name).over(key_window).alias(name) for name in delta_aggs],
    )
    # Day counts are exact, so use them to set empty windows to 0 instead of leaving floating-point residue.
    has_events = {prefix: col(f"{prefix}_days") > 0 for prefix in windows}
    totals = {
        prefix + name: or_zero(when(has_events[prefix], col(prefix + name)))
        for prefix in windows
        for name in measures
    }
    return intervals.filter(array_max(array(*has_events.values()))).select(
        key, *bounds, *alias_columns(totals)
    )


def join_interval_totals(
    units: DataFrame, intervals: DataFrame, key: str = "customer_id"
) -> DataFrame:
    """Left-join each unit to its key's totals for the period `number`, filling with 0 where the key is inactive."""
    total_cols = [
        name for name in intervals.columns if name not in (key, "first", "stop")
    ]
    join_condition = (col(key) == col("_key")) & within(
        "number", col("first"), col("stop")
    )
    joined = units.join(
        intervals.withColumnRenamed(key, "_key"), join_condition, "left"
    )
    return joined.select(*units.columns, *total_cols).fillna(0, total_cols)


def normal_equations_by_period(
    profiles: DataFrame,
    intervals: DataFrame,
    periods: DataFrame,
    features: Sequence[str],
    target: str,
    key: str = "customer_id",
) -> DataFrame:
    """Return (number, gram): the `normal_equations` over all `profiles` for each period.

    Each feature and the target is a column of `profiles` or `intervals`. Products of two profile columns are constant
    across periods and are summed once. All other products are 0 for inactive customers, so they need only the intervals.
    """
    terms = [*features, target]
    inactive_terms = [
        col(name) if name in profiles.columns else lit(0) for name in terms
    ]
    inactive_gram = normal_equations(
        profiles, inactive_terms[:-1], inactive_terms[-1]
    ).toDF("when_idle")
    is_constant = [True, *(name in profiles.columns for name in terms)]
    cell_is_constant = lit(
        [row and column for row in is_constant for column in is_constant]
    )

    boundaries = intervals.join(profiles, key).select(
        *terms, _explode_boundary_events("first", "stop")
    )
    cells = normal_equations(boundaries, features, target, ["number", "sign"])
    cells = cells.select("number", "sign", posexplode("gram").alias("cell", "amount"))
    query_rows = periods.select(
        "number", lit(2), posexplode(array_repeat(lit(0.0), len(is_constant) ** 2))
    )
    running_sum = RunningAggregate("sum", col("sign") * col("amount"))
    cumulative = scan(
        cells.union(query_rows), ["cell"], ["number", "sign"], so_far=running_sum
    ).filter("sign = 2")
    grams = join_group_values(
        cumulative.groupBy("number").agg(
            collect_ordered_list("so_far", "cell").alias("gram")
        ),
        inactive_gram,
    )

    def fill_constant_cell(active_sum: Column, cell: Column) -> Column:
        return when(cell_is_constant[cell], col("when_idle")[cell]).otherwise(
            active_sum
        )

    return grams.select("number", transform("gram", fill_constant_cell).alias("gram"))
