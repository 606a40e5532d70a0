import math
import struct
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.support import collect_sorted_rows
from tillwise.llm.sharding import assign_shards, permute_index, write_shards


def reference_feistel(index: int, size: int, seed: int) -> int:
    height = math.ceil(math.sqrt(size))
    width = math.ceil(size / height)
    for round_key in range(1, 9):
        (left, right), digest = divmod(index, width), 42
        for part in (
            struct.pack("<i", seed),
            struct.pack("<i", round_key),
            struct.pack("<q", right),
        ):
            digest = xxhash.xxh64_intdigest(part, digest)
        signed_digest = digest - 2**64 * (digest >= 2**63)
        index = right * height + (left + signed_digest) % height
    return index if index < size else reference_feistel(index, size, seed)


def test_shards_and_slots_match_reference_feistel(table):
    doc_ids = [i * i for i in range(503)]
    expected = [
        (doc_id, *divmod(reference_feistel(i, 503, 5), 8))
        for i, doc_id in enumerate(doc_ids)
    ]
    sharded_df = assign_shards(
        table([(doc_id,) for doc_id in reversed(doc_ids)], "doc_id long"), 8, seed=5
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "slot", "shard") == expected


@pytest.mark.parametrize("size", [1, 2, 3, 5, 13, 64, 1057])
def test_cycle_walking_yields_permutation_for_any_size(spark, size):
    permuted_df = spark.range(size).select(
        *[permute_index(col("id"), size, seed).alias(f"s{seed}") for seed in range(3)]
    )
    assert all(
        sorted(column.to_pylist()) == list(range(size))
        for column in permuted_df.toArrow().columns
    )


def test_permutation_is_uniform_and_uncorrelated_for_trillions_of_rows(spark):
    size = 3 * 10**12 + 7
    permuted = (
        spark.range(size - 5000, size)
        .select(permute_index(col("id"), size))
        .toArrow()[0]
        .to_numpy()
    )
    assert len(set(permuted)) == 5000 and 0 <= permuted.min() and permuted.max() < size
    assert abs(np.corrcoef(permuted[1:], permuted[:-1])[0, 1]) < 0.05
    assert np.bincount(permuted * 10 // size).min() > 400


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    spark, many_partitions
):
    docs_df = spark.range(1003).select((col("id") * 7).alias("doc_id"))
    assignments = collect_sorted_rows(assign_shards(docs_df, 8))
    assert sorted(slot * 8 + shard for _, shard, slot in assignments) == list(
        range(1003)
    )
    assert collect_sorted_rows(assign_shards(docs_df.repartition(5), 8)) == assignments
    assert collect_sorted_rows(assign_shards(docs_df, 8, seed=1)) != assignments


def test_null_duplicate_and_long_rows_are_written_in_slot_order(
    table, tmp_path, many_partitions
):
    rows = [
        (None, None, 1, 2),
        (None, "", 1, 2),
        (4, "long " * 200_000, 1, 2),
        *[(3, "same", 1, 2)] * 40,
    ]
    sharded_df = assign_shards(
        table(rows, "doc_id long, text string, shard int, _position int"),
        3,
        ["doc_id", "text"],
    )
    assert sharded_df.columns == ["doc_id", "text", "shard", "_position", "slot"]
    write_shards(sharded_df, str(tmp_path / "out"))
    for shard, row_count in enumerate([15, 14, 14]):
        parts = [
            pq.ParquetFile(path).read()
            for path in sorted(Path(tmp_path).glob(f"out/shard={shard}/*.parquet"))
        ]
        assert [slot for part in parts for slot in part["slot"].to_pylist()] == list(
            range(row_count)
        )
        assert {value for part in parts for value in part["_position"].to_pylist()} == {
            2
        }


def test_empty_input_returns_no_rows(table):
    assert assign_shards(table([], "doc_id long"), 8).collect() == []
