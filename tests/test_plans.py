"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from tests.support import data_dir
from tillwise.config import load_config
from tillwise.operators import ordered, relational
from tillwise.plans import experiments, uplift
from tillwise.sources.tables import load
from tillwise.uplift.features import compute_features


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan):
    plan_text = plan(uplift.purchase_window_features(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(day_num,2), LessThan(day_num,102)" in plan_text
    assert (
        "ReadSchema: struct<customer_id:bigint,day_num:int,purchase_sum:double,discount:double>"
        in plan_text
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1


def test_experiment_assignment_avoids_shuffle(spark, plan):
    assert "Exchange" not in plan(
        experiments.experiment_assignment(spark, data_dir("sf0.001"))
    )


def test_aggregating_builders_share_one_scan(spark, plan):
    builders = [
        entry
        for entry in load_config("campaign_features")["builders"]
        if "date_to" in entry["args"]
    ]
    plan_text = plan(
        compute_features(
            {"receipts": load(spark, data_dir("sf0.001"), "receipts")}, builders
        )
    )
    assert (
        len(builders) == 3 and len(re.findall(r"\(\d+\) Scan parquet", plan_text)) == 1
    )


def test_global_row_numbers_avoid_single_partition(spark, plan):
    assert "SinglePartition" not in plan(
        ordered.with_row_numbers(spark.range(100), [], ["id"])
    )


def test_top_k_applies_partial_limit_before_shuffle(spark, plan):
    plan_text = plan(
        ordered.top_k_per_group(
            spark.range(100).withColumn("g", col("id") % 3), ["g"], ["id"], 5
        )
    )
    assert "row_number(), 5, Partial" in plan_text


def test_global_aggregates_avoid_join(spark, plan):
    assert "Join" not in plan(
        relational.with_group_aggregates(spark.range(100), [], total=F.sum("id"))
    )


def test_group_aggregates_use_skew_join_when_too_large_to_broadcast(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).withColumn(
        "g", least("id", lit(100))
    )
    result_df = relational.with_group_aggregates(skewed_df, ["g"], size=count("*"))
    assert result_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan(result_df)


def test_build_side_is_broadcast_only_when_known_to_be_small(spark, plan):
    ids_df = spark.range(100)
    assert "BroadcastHashJoin" in plan(
        ids_df.join(relational.hint_build_side(ids_df, 100, 8), "id")
    )
    assert "Broadcast" not in plan(
        ids_df.join(relational.hint_build_side(ids_df, 10**9, 8), "id")
    )
