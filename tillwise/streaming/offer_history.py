"""Maintain an offer history table from streamed prices and purchase feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from tillwise.sources.storage import checkpoint
from tillwise.streaming.sinks import (
    BATCH_BYTES,
    UpsertTable,
    by_week,
    read_inbox,
    run_stream,
)

OFFER_SCHEMA = (
    "tr_id bigint, dates date, sku bigint, user_id bigint, price double, bought int"
)
_KEY_COLUMNS = ["dates", "sku", "user_id"]
_VALUE_COLUMNS = ("price", "bought")
_HISTORY_SCHEMA = (
    "dates date, sku bigint, user_id bigint, first_tr_id bigint, "
    "price double, bought int, price_tr_id bigint, bought_tr_id bigint"
)


def merge_offers(offers_df: DataFrame) -> DataFrame:
    """Merge offers into one row per key, taking each column's non-null value with the lowest transaction ID.

    Each value retains its source transaction ID, so the merge is commutative, associative and idempotent.
    """
    return offers_df.groupBy(*_KEY_COLUMNS).agg(
        F.min("first_tr_id").alias("first_tr_id"),
        *[min_by(name, f"{name}_tr_id").alias(name) for name in _VALUE_COLUMNS],
        *[F.min(f"{name}_tr_id").alias(f"{name}_tr_id") for name in _VALUE_COLUMNS],
    )


def update_offer_history(
    spark: SparkSession,
    inbox: str,
    state: str,
    interval: str | None = None,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert JSON records into the offer history, keyed by date, SKU and user.

    Each micro-batch reads up to `max_bytes`. Records with a null `user_id` are dropped.
    """
    history_table = UpsertTable(
        spark, f"{state}/history", _HISTORY_SCHEMA, _KEY_COLUMNS, by_week("dates")
    )
    source_id_columns = {
        f"{name}_tr_id": when(col(name).isNotNull(), col("tr_id"))
        for name in _VALUE_COLUMNS
    }
    offers_df = read_inbox(spark, inbox, "json", OFFER_SCHEMA, max_bytes).filter(
        col("user_id").isNotNull()
    )
    offers_df = offers_df.withColumns(source_id_columns).withColumnRenamed(
        "tr_id", "first_tr_id"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = checkpoint(batch_df)
        existing_df = history_table.read(beside=incoming_df).join(
            incoming_df, _KEY_COLUMNS, "left_semi"
        )
        history_table.upsert(
            merge_offers(existing_df.unionByName(incoming_df)), batch_id
        )

    run_stream(offers_df, upsert_batch, state, interval)
    return history_table.read().drop(*source_id_columns)
