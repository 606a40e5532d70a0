"""Tests that streaming jobs match their batch equivalents, including across restarts between micro-batches."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.experiments import metrics, sequential
from tillwise.sources.files import write_table
from tillwise.sources.tables import SCHEMAS
from tillwise.streaming import offer_history, sequential_test

DAY = date(2019, 12, 1)


@pytest.fixture
def deliver(table, tmp_path):
    def append_rows(dir_name: str, rows: list, schema: str, file_format: str) -> str:
        table(rows, schema).coalesce(1).write.mode("append").format(file_format).save(
            f"{tmp_path}/{dir_name}"
        )
        return f"{tmp_path}/{dir_name}"

    return append_rows


def test_backlog_is_split_into_micro_batches(spark, deliver, tmp_path):
    deliver("inbox", [(2, DAY, 1, 5, 20.0, None)], offer_history.OFFER_SCHEMA, "json")
    input_dir = deliver(
        "inbox", [(3, DAY, 1, 5, None, 1)], offer_history.OFFER_SCHEMA, "json"
    )
    history_df = offer_history.update_offer_history(
        spark, input_dir, f"{tmp_path}/state", max_bytes=100
    )
    assert collect_sorted_rows(history_df) == [(DAY, 1, 5, 2, 20.0, 1)]
    assert len(list(tmp_path.glob("state/offsets/commits/[0-9]"))) == 2


def test_job_with_trigger_interval_keeps_running(spark, deliver, tmp_path):
    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(list(tmp_path.glob("state/offsets/commits/[0-9]"))) < count:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    input_dir = deliver(
        "inbox", [(2, DAY, 1, 5, 20.0, None)], offer_history.OFFER_SCHEMA, "json"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            offer_history.update_offer_history,
            spark,
            input_dir,
            f"{tmp_path}/state",
            "1 second",
        )
        try:
            wait_for_batches(1)
            deliver(
                "inbox", [(3, DAY, 1, 5, None, 1)], offer_history.OFFER_SCHEMA, "json"
            )
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result()) == [(DAY, 1, 5, 2, 20.0, 1)]


def test_streaming_sprt_matches_batch_after_each_micro_batch(
    spark, table, deliver, tmp_path
):
    rng = np.random.default_rng(0)
    groups_df = table(
        [
            (1, "a", 0, 9, 1),
            (2, "a", 0, 9, 0),
            (2, "b", 0, 9, 1),
            (3, "b", 0, 9, 0),
            (4, "idle", 0, 9, 1),
        ],
        SCHEMAS["campaigns"],
    )
    write_table(groups_df, f"{tmp_path}/groups")

    def make_receipt(minute: int, customer_id: int, amount: float | None) -> tuple:
        return (
            1000 + minute,
            customer_id,
            1,
            datetime(2019, 1, 1) + timedelta(minutes=minute),
            1,
            amount,
            None,
            None,
        )

    regular_receipts = [
        make_receipt(minute, int(c), 10.0 - 0.5 * c + rng.normal(0, 0.1))
        for minute, c in enumerate(rng.integers(1, 4, 40))
    ]
    decisive_receipt = make_receipt(41, 1, 90.0)
    late_receipt = make_receipt(-5, 1, -90.0)
    ingested_rows = []
    for batch in (
        regular_receipts[:15],
        [*regular_receipts[15:], decisive_receipt, make_receipt(42, 3, None)],
        [late_receipt, regular_receipts[3]],
    ):
        ingested_rows += batch
        input_dir = deliver("inbox", batch, SCHEMAS["receipts"], "parquet")
        actual_df = sequential_test.update_sequential_tests(
            spark, input_dir, f"{tmp_path}/groups", f"{tmp_path}/state", 1.0, 1.0
        )
        observations_df = sequential.get_member_observations(
            metrics.members(groups_df), table(ingested_rows, SCHEMAS["receipts"])
        )
        experiments_df = groups_df.select("experiment_id").distinct()
        expected_df = sequential.sprt(
            observations_df,
            "value",
            sequential.ARRIVAL_ORDER,
            sequential.WaldTest.normal(1.0, 1.0),
            experiments_df,
        )
        assert_same_rows(actual_df, expected_df.collect())
    assert ("a", 0.0, 1) in collect_sorted_rows(
        actual_df, "experiment_id", "decision", "n_pairs"
    )


def test_streaming_sprt_reads_only_required_batches(spark, table, deliver, tmp_path):
    group_rows = [
        (1, "old", 0, 9, 1),
        (2, "old", 0, 9, 0),
        (3, "new", 0, 9, 1),
        (4, "new", 0, 9, 0),
    ]
    write_table(table(group_rows, SCHEMAS["campaigns"]), f"{tmp_path}/groups")

    def process_batch(*receipts: tuple[int, int, float]):
        rows = [
            (hour, customer_id, 1, datetime(2019, 1, 1, hour), 1, amount, None, None)
            for hour, customer_id, amount in receipts
        ]
        input_dir = deliver("inbox", rows, SCHEMAS["receipts"], "parquet")
        return sequential_test.update_sequential_tests(
            spark, input_dir, f"{tmp_path}/groups", f"{tmp_path}/state", 1, 1
        )

    process_batch((1, 1, 2.0), (2, 2, 1.0))
    # The first batch is fully paired. Corrupt its files so that any further read fails the test.
    for file in (
        first_batch_files := list(tmp_path.glob("state/observations/*/*.parquet"))
    ):
        file.write_bytes(b"unreadable")
    assert first_batch_files
    process_batch((5, 1, 1.75), (6, 3, 2.0), (7, 4, 1.0))
    # "old" pairs a receipt pending since the second batch, and a late-arriving receipt forces a recompute of "new".
    decisions_df = process_batch((8, 2, 1.0), (4, 3, 1.25))
    assert_same_rows(
        decisions_df, [("old", 0.5, 2, 0.5 + 0.25), ("new", 0.5, 1, -0.25)]
    )


def test_pending_observations_of_single_experiment_span_multiple_partitions(
    spark, table
):
    observations_df = spark.range(1_200_000).selectExpr(
        *(
            "string(id div 2000000) AS experiment_id",
            "id % 2 = 0 AS pilot",
            "id % 600000 AS receipt_id",
            "1D AS value",
        ),
        *(
            "timestamp_ntz'2020-01-01' AS transaction_datetime",
            "id div 600000 AS batch",
        ),
    )
    progress_df = table(
        [("0", 0.5, 0, 0.0, None, None, 0, 0)], sequential_test._PROGRESS_SCHEMA
    ).hint("merge")
    pending_df = sequential_test._get_pending_observations(
        observations_df, progress_df
    ).withColumn("task", spark_partition_id())
    partition_sizes = collect_sorted_rows(
        pending_df.groupBy("task", "batch").count(), "batch", "count"
    )
    assert sum(size for _, size in partition_sizes) == 600_000 and all(
        batch == 1 and size < 250_000 for batch, size in partition_sizes
    )
