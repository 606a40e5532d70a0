"""Wald's sequential probability ratio test (SPRT) for each experiment, updated incrementally as receipts arrive.

All observations are stored. An experiment normally resumes from its last pair and reads only unpaired receipts.
A late-arriving receipt shifts every subsequent pair, so the affected experiment alone is replayed from the start,
which may change its decision. The result always matches the batch test on the receipts seen so far.

Each experiment tracks its `first_batch` and its `open_batch`, the oldest batch with an unpaired receipt. Only batches
from that point on are read, so the cost of an update does not grow with the age of the stream.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, lit, max_by, struct, when

from tillwise.experiments.metrics import members
from tillwise.experiments.sequential import (
    ARRIVAL_ORDER,
    UNDECIDED,
    WaldTest,
    advance_sprt,
    get_group_decisions,
    get_member_observations,
)
from tillwise.operators.relational import hint_build_side
from tillwise.session import shard_count
from tillwise.sources.storage import checkpoint
from tillwise.sources.tables import SCHEMAS, read_parquet
from tillwise.streaming.sinks import (
    BATCH_BYTES,
    UpsertTable,
    by_bucket,
    read_batches,
    read_inbox,
    run_stream,
    write_batch_once,
)

_EXPERIMENT_KEY = ["experiment_id"]
_POSITION_SCHEMA = "struct<transaction_datetime: timestamp_ntz, receipt_id: bigint>"
_PROGRESS_SCHEMA = (
    "experiment_id string, decision double, n_pairs bigint, log_ratio double, "
    f"last_control {_POSITION_SCHEMA}, last_pilot {_POSITION_SCHEMA}, open_batch bigint, first_batch bigint"
)
_TEST_STATE_COLUMNS = ["decision", "n_pairs", "log_ratio", "last_control", "last_pilot"]
_START_STATE_BYTES = 256
_FEWEST_TASK_ROWS = 20_000
_MOST_TASK_ROWS = 500_000


def _is_unpaired() -> Column:
    """Return whether an observation comes after the last paired observation in its arm."""
    last_paired = when(col("pilot"), col("last_pilot")).otherwise(col("last_control"))
    return last_paired.isNull() | (struct(*ARRIVAL_ORDER) > last_paired)


def _get_start_states(
    incoming_df: DataFrame, progress_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the starting state of each experiment that the batch can affect."""
    earliest_df = incoming_df.groupBy(*_EXPERIMENT_KEY, "pilot").agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("first")
    )
    joined_df = earliest_df.select(*_EXPERIMENT_KEY, "pilot", "first.*").join(
        progress_df, _EXPERIMENT_KEY, "left"
    )
    is_in_order = bool_and(_is_unpaired())
    start_states_df = joined_df.groupBy(*_EXPERIMENT_KEY).agg(
        *[
            when(is_in_order, F.max(name)).alias(name)
            for name in (*_TEST_STATE_COLUMNS, "open_batch")
        ],
        coalesce(F.max("first_batch"), lit(batch_id)).alias("first_batch"),
    )
    start_states_df = start_states_df.withColumn(
        "open_batch", coalesce("open_batch", "first_batch")
    )
    return start_states_df.fillna(
        {"decision": UNDECIDED, "n_pairs": 0, "log_ratio": 0.0}
    ).filter(col("decision") == UNDECIDED)


def _get_pending_observations(
    observations_df: DataFrame, start_states_df: DataFrame
) -> DataFrame:
    """Return the unpaired observations of the experiments to run, deduplicated to keep the latest `batch`."""
    last_paired_time_sql = (
        "least(last_control.transaction_datetime, last_pilot.transaction_datetime)"
    )
    min_timestamp = start_states_df.selectExpr(
        f"min(coalesce({last_paired_time_sql}, timestamp_ntz'0001-01-01'))"
    ).scalar()
    recent_df = observations_df.filter(col("transaction_datetime") >= min_timestamp)
    unpaired_df = recent_df.join(
        hint_build_side(start_states_df, start_states_df.count(), _START_STATE_BYTES),
        _EXPERIMENT_KEY,
    ).filter(_is_unpaired())
    # Repartition by receipt to avoid skew: reusing the join's partitioning would put a whole experiment in one task.
    num_partitions = shard_count(
        observations_df.sparkSession,
        observations_df.count(),
        _FEWEST_TASK_ROWS,
        _MOST_TASK_ROWS,
    )
    repartitioned_df = unpaired_df.repartition(
        num_partitions, *_EXPERIMENT_KEY, *ARRIVAL_ORDER
    )
    return checkpoint(
        repartitioned_df.groupBy(*observations_df.drop("batch").columns).agg(
            F.max("batch").alias("batch")
        )
    )


def _update_progress(
    pending_df: DataFrame, start_states_df: DataFrame, test: WaldTest, batch_id: int
) -> DataFrame:
    """Pair the pending observations and return the updated progress of each experiment in `start_states_df`."""
    advanced_df = advance_sprt(
        pending_df, "value", ARRIVAL_ORDER, test, _EXPERIMENT_KEY, start_states_df
    )
    grouped_states = advanced_df.unionByName(
        start_states_df, allowMissingColumns=True
    ).groupBy(*_EXPERIMENT_KEY)
    latest_state = max_by(struct(*_TEST_STATE_COLUMNS), "n_pairs").alias("state")
    states_df = grouped_states.agg(
        latest_state, F.max("first_batch").alias("first_batch")
    )
    states_df = checkpoint(states_df.select(*_EXPERIMENT_KEY, "state.*", "first_batch"))
    last_positions_df = pending_df.groupBy(*_EXPERIMENT_KEY, "pilot", "batch").agg(
        F.max(struct(*ARRIVAL_ORDER)).alias("last")
    )
    per_batch_df = states_df.join(
        last_positions_df.select(*_EXPERIMENT_KEY, "pilot", "batch", "last.*"),
        _EXPERIMENT_KEY,
        "left",
    )
    open_batch = coalesce(F.min(when(_is_unpaired(), col("batch"))), lit(batch_id + 1))
    return per_batch_df.groupBy(*states_df.columns).agg(open_batch.alias("open_batch"))


def update_sequential_tests(
    spark: SparkSession,
    inbox: str,
    groups: str,
    state: str,
    effect: float = 0.45,
    variance: float = 162.0,
    interval: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Test whether the pilot group buys `effect` more per receipt, given Parquet receipts and group assignments.

    Each micro-batch reads up to `max_bytes` and publishes its decisions to the `<state>/decisions` table.
    """
    test = WaldTest.normal(effect, variance)
    members_df = members(read_parquet(spark, groups, SCHEMAS["campaigns"]))
    progress_table = UpsertTable(
        spark,
        f"{state}/decisions",
        _PROGRESS_SCHEMA,
        _EXPERIMENT_KEY,
        by_bucket(*_EXPERIMENT_KEY),
    )
    observations_path = f"{state}/observations"

    def process_batch(receipts_df: DataFrame, batch_id: int) -> None:
        if progress_table.has(batch_id):
            return
        observations_df = get_member_observations(members_df, receipts_df).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        incoming_df = write_batch_once(
            observations_df, observations_path, batch_id, "parquet"
        )
        start_states_df = checkpoint(
            _get_start_states(incoming_df, progress_table.read(), batch_id)
        )
        (oldest_open_batch,) = start_states_df.agg(F.min("open_batch")).first()
        if oldest_open_batch is not None:
            pending_df = _get_pending_observations(
                read_batches(
                    spark, observations_path, incoming_df.schema, oldest_open_batch
                ),
                start_states_df,
            )
            progress_table.upsert(
                _update_progress(pending_df, start_states_df, test, batch_id), batch_id
            )

    run_stream(
        read_inbox(spark, inbox, "parquet", SCHEMAS["receipts"], max_bytes),
        process_batch,
        state,
        interval,
    )
    return get_group_decisions(
        members_df.select(*_EXPERIMENT_KEY).distinct(), progress_table.read()
    )
