"""Streaming updates to the state of each SKU's pricing bandit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwise.pricing.bandits import is_valid_pull
from tillwise.sources.storage import checkpoint
from tillwise.streaming.sinks import (
    BATCH_BYTES,
    UpsertTable,
    by_bucket,
    read_inbox,
    run_stream,
    stateful_session,
)

FEEDBACK_SCHEMA = "tr_id bigint, sku bigint, action_id int, bought int"
_STATE_SCHEMA = (
    "sku bigint, action_id int, pulls bigint, reward_sum bigint, mean_reward double, "
    "posterior_a bigint, posterior_b bigint"
)


def update_bandit_state(
    spark: SparkSession,
    inbox: str,
    state: str,
    interval: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Aggregate Parquet feedback files into pull counts, rewards and a Beta posterior per SKU and action.

    Each micro-batch reads up to `max_bytes`. There is no watermark, because feedback must be counted and
    deduplicated however late it arrives. Seen transaction IDs are kept in Spark's state store, partitioned by ID.
    """
    feedback_df = read_inbox(
        stateful_session(spark), inbox, "parquet", FEEDBACK_SCHEMA, max_bytes
    )
    pulls_df = feedback_df.filter(is_valid_pull()).dropDuplicates(["tr_id"])
    pull_count = count("*")
    reward_sum = F.sum("bought")
    arm_stats_df = pulls_df.groupBy("sku", "action_id").agg(
        pull_count.alias("pulls"),
        reward_sum.alias("reward_sum"),
        (reward_sum / pull_count).alias("mean_reward"),
        (1 + reward_sum).alias("posterior_a"),
        (1 + pull_count - reward_sum).alias("posterior_b"),
    )
    arms_table = UpsertTable(
        spark, f"{state}/arms", _STATE_SCHEMA, ["sku", "action_id"], by_bucket("sku")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store only commits once the batch is computed, so materialize it even on a replay.
        arms_table.upsert(checkpoint(batch_df), batch_id)

    run_stream(arm_stats_df, upsert_batch, state, interval, mode="update")
    return arms_table.read()
