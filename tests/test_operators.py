import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.operators import (
    cleaning,
    ordered,
    quantiles,
    relational,
    sampling,
    summaries,
)
from tillwise.operators.ordered import RunningAggregate
from tillwise.operators.resampling import RANDOM_SPLIT, replicate_totals

SCHEMA = "g string, i int, x double"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return skewed rows: a hot key, a null key and a few small groups, with ties and long runs of nulls."""
    rng = np.random.default_rng(0)
    groups = ["hot"] * 300 + [None] * 80 + ["a", "b", "b"] * 10 + ["single"]
    return [
        (g, i, None if 20 < i < 150 or i % 7 == 0 else float(rng.integers(40)))
        for i, g in enumerate(groups)
    ]


def get_preceding_values(
    rows: list[tuple], group, before: float = float("inf")
) -> list[float]:
    return [x for g, i, x in rows if g == group and i < before and x is not None]


def test_running_aggregates_span_block_boundaries(
    table, skewed, many_partitions, monkeypatch
):
    monkeypatch.setattr(ordered, "BLOCK_BITS", 4)
    actual_df = ordered.scan(
        table(skewed, SCHEMA),
        ["g"],
        ["i"],
        place=ordered.running_row_number(),
        size=ordered.group_size(),
        earlier=RunningAggregate("sum", "x", "before"),
        last=RunningAggregate("last", "x"),
        low=RunningAggregate("min", "x"),
        high=RunningAggregate("max", "x", "all"),
    )
    expected = []
    for g, i, x in skewed:
        row_ids = [j for group, j, _ in skewed if group == g]
        prefix = get_preceding_values(skewed, g, i + 1)
        last_min_max = (
            prefix[-1] if prefix else None,
            min(prefix, default=None),
            max(get_preceding_values(skewed, g)),
        )
        expected.append(
            (
                g,
                i,
                x,
                row_ids.index(i) + 1,
                len(row_ids),
                float(sum(get_preceding_values(skewed, g, i))),
                *last_min_max,
            )
        )
    assert_same_rows(actual_df, expected)


def test_previous_value_does_not_skip_nulls(table, many_partitions):
    df = table([(None, 1, 5.0), (None, 2, None), (None, 3, 7.0), ("b", 4, 1.0)], SCHEMA)
    actual_df = ordered.with_previous_value(
        df, ["g"], ["i"], "x", "before", default=0.0
    )
    assert collect_sorted_rows(actual_df, "i", "before") == [
        (1, 0),
        (2, 5),
        (3, 0),
        (4, 0),
    ]


def test_sequences_round_trip(table, skewed, many_partitions):
    sequences_df = ordered.collect_sequences(
        table(skewed, SCHEMA), ["g"], "i", [desc("i")], "ids"
    )
    exploded_df = ordered.explode_sequences(sequences_df, "ids", "i").select(
        "g", "i", "rank"
    )
    assert_same_rows(
        exploded_df,
        [(g, i, sum(h == g and j >= i for h, j, _ in skewed)) for g, i, _ in skewed],
    )


def test_id_index_follows_code_point_order(table):
    ids_df = table([("b",), ("🙂",), ("B",), ("～",), ("b",), (None,)], "id string")
    assert collect_sorted_rows(ordered.build_id_index(ids_df, "id")) == [
        ("B", 0),
        ("b", 1),
        ("～", 2),
        ("🙂", 3),
    ]


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_per_group(spark, k):
    top_k_df = ordered.top_k_per_group(
        spark.range(3000).withColumn("g", col("id") % 2), ["g"], [desc("id")], k
    )
    assert collect_sorted_rows(
        top_k_df.groupBy("g").agg(F.min("id"), F.max("rank"))
    ) == [(0, 3000 - 2 * k, k), (1, 3001 - 2 * k, k)]


def test_percentiles_match_numpy(table, skewed, many_partitions):
    percents = [0, 3, 50, 99.5, 100]
    expected = [
        (g, np.percentile(get_preceding_values(skewed, g), percents).tolist())
        for g in {row[0] for row in skewed}
    ]
    assert_same_rows(
        quantiles.percentiles(table(skewed, SCHEMA), "x", percents, ["g"]), expected
    )


@pytest.mark.parametrize(
    "values, closed, counts",
    [
        ([0, 1, 2, 4, None], "left", [1, 1, 1, 1]),
        ([0, 1, 2, 4], "right", [2, 1, 0, 1]),
        ([5, 5], "left", [0, 0, 0, 2]),
        ([None], "left", []),
    ],
)
def test_histogram_edges(table, values, closed, counts):
    bins_df = quantiles.histogram(
        table([(x,) for x in values], "x int"), "x", 4, closed
    )
    assert [
        count for _, count in collect_sorted_rows(bins_df, "bin_no", "count")
    ] == counts


def test_constant_column_yields_single_quantile_bin(table):
    bins_df = quantiles.quantile_bin_summary(
        table([(2.0,)] * 5, "x double"), "x", n=F.count("*")
    )
    assert collect_sorted_rows(bins_df) == [(1, 2.0, 2.0, 5)]


def test_kendall_tau_counts_pairs_exactly(table, many_partitions):
    rng = np.random.default_rng(1)
    rows = [(int(x), float(x + rng.integers(30))) for x in rng.integers(0, 21, 150)]
    signs = [
        (np.sign(a - c), np.sign(b - d))
        for (a, b), (c, d) in itertools.combinations(rows, 2)
    ]
    concordant, discordant = (
        sum(int(x * y == sign) for x, y in signs) for sign in (1, -1)
    )
    tau = (concordant - discordant) / np.sqrt(np.abs(signs).sum(axis=0).prod())
    assert_same_rows(
        summaries.kendall_tau(table([*rows, (1, None)], "x int, y double"), "x", "y"),
        [(150, concordant, discordant, tau)],
    )


def test_group_summaries(table):
    df = table([("a", 1, 2.0), ("a", 1, None), (None, 3, None)], SCHEMA)
    assert collect_sorted_rows(
        summaries.group_summary(df, ["g"], {"x": ["sum", "std"]})
    ) == [
        ("a", 2, 2, None),
        (None, 1, 0, None),
    ]
    assert collect_sorted_rows(summaries.distinct_counts(df, [], ["i"])) == [(3, 2)]
    assert collect_sorted_rows(summaries.missing_report(df, ["x"], ["g"])) == [
        ("a", "x", 1, 1, 0.5),
        (None, "x", 0, 1, 1.0),
    ]
    with pytest.raises(ValueError, match="unknown aggregates"):
        summaries.group_summary(df, [], {"x": ["typo"]})


def test_joins_and_set_operations(table):
    facts_df = table([(1, 10), (1, 11), (2, 12), (None, 13)], "id int, v int")
    names_df = table([(1, "one"), (3, "three")], "id int, name string")
    assert (
        relational.lookup_join(facts_df, names_df, ["id"], validate="m:1").count() == 4
    )
    with pytest.raises(ValueError, match="more than one row for {'id': 1}"):
        relational.lookup_join(facts_df, names_df, ["id"], validate="1:1")
    with pytest.raises(ValueError, match="lacks the key"):
        relational.join_feature_tables([facts_df, names_df], ["v"])
    assert collect_sorted_rows(
        relational.filter_by_cohort(facts_df, names_df, "id", keep=False), "v"
    ) == [(12,), (13,)]
    assert collect_sorted_rows(relational.key_overlap(facts_df, names_df, ["id"])) == [
        (1,)
    ]
    assert collect_sorted_rows(
        relational.filter_min_group_size(facts_df, ["id"]), "v"
    ) == [(10,), (11,)]
    assert ("names", 3, None, "three") in collect_sorted_rows(
        relational.union_tagged({"facts": facts_df, "names": names_df}, "source")
    )
    derived_df = relational.derive_columns(
        names_df, {"twice": "id * 2", "more": "twice + 1"}, ["more"], {"more": "odd"}
    )
    assert derived_df.columns == ["odd"] and collect_sorted_rows(derived_df) == [
        (3,),
        (7,),
    ]


@pytest.mark.parametrize("how, rows", [("inner", 4000), ("left", 4001)])
def test_salted_join_distributes_hot_key_even_when_one_side_is_small(
    spark, table, many_partitions, how, rows
):
    skewed_df = spark.range(0, 4001, 1, 2).withColumn("key", least("id", lit(1)))
    joined_df = relational.salted_join(
        skewed_df, table([(1, "one")], "key long, name string"), ["key"], ["id"], how
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == rows and max(partition_sizes.values()) < 1000


def test_long_ranges_expand_completely(table):
    expanded_df = relational.expand_range(
        table([(5, 5), (1, 10_000)], "a int, b int"), "n", col("a"), col("b")
    )
    assert collect_sorted_rows(
        expanded_df.groupBy("b").agg(F.count("*"), F.sum("n"))
    ) == [(5, 1, 5), (10_000, 10_000, 50_005_000)]


def test_cleaning_rules_apply_in_order_and_preserve_nulls(table):
    rules = [
        cleaning.Drop("x < 0"),
        cleaning.Replace("x", "x = 0", "i"),
        cleaning.Cap("x", 50),
        cleaning.CapAtPercentile("x", 50),
    ]
    df = table([("a", 1, -1.0), ("a", 2, 0.0), ("a", 3, None), ("a", 4, 900.0)], SCHEMA)
    assert collect_sorted_rows(cleaning.clean_by_rules(df, rules), "i", "x") == [
        (2, 2.0),
        (4, 26.0),
        (3, None),
    ]


def test_stratified_split_depends_on_seed_not_row_order(table, skewed, many_partitions):
    def split(rows, seed):
        return collect_sorted_rows(
            sampling.split_stratified(
                table(rows, SCHEMA), ["i"], {"test": 0.3}, ["g"], folds=3, seed=seed
            )
        )

    assert split(skewed, 1) == split(skewed[::-1], 1) != split(skewed, 2)


def test_folds_holdouts_and_entity_samples(table, skewed):
    df = table(skewed, SCHEMA).dropna(subset="g")
    assert {
        n
        for _, n in collect_sorted_rows(
            sampling.assign_folds(df, ["i"], 5).groupBy("fold").count()
        )
    } == {66, 67}
    holdout_df = sampling.holdout_last_k(df, "g", "i", 2).filter("held_out")
    assert collect_sorted_rows(holdout_df, "i") == [
        (298,),
        (299,),
        (404,),
        (407,),
        (408,),
        (409,),
        (410,),
    ]
    sample_counts_df = sampling.sample_entities(df, ["g"], 0.5).groupBy("g").count()
    assert set(collect_sorted_rows(sample_counts_df)) <= set(
        Counter(g for g, *_ in skewed).items()
    )


@pytest.mark.parametrize(
    "rate, scheme, spread",
    [(1.0, {}, 1.0), (0.01, {}, 0.01), (0.3, {"scheme": RANDOM_SPLIT}, 0.21)],
)
def test_replicate_totals_match_moments_of_independent_weights(
    table, rate, scheme, spread
):
    values = np.array([0.0] * 500 + [2.0] * 10 + list(range(90)))
    rows = [(group, float(x)) for group in ("a", None) for x in values]

    def compute_totals(input_rows):
        totals_df = replicate_totals(
            table(input_rows, "g string, x double"),
            ["x"],
            4000,
            ["g"],
            rate=rate,
            **scheme,
        )
        return np.array(collect_sorted_rows(totals_df, "g", "replicate", "n", "x"))[
            :, 2:
        ].astype(float)

    totals = compute_totals(rows)
    assert totals.mean(axis=0) == pytest.approx(
        [600 * rate, values.sum() * rate], rel=0.05
    )
    assert totals.var(axis=0) == pytest.approx(
        [600 * spread, (values**2).sum() * spread], rel=0.1
    )
    assert abs(np.corrcoef(totals[:4000, 1], totals[4000:, 1])[0, 1]) < 0.06
    assert np.array_equal(totals, compute_totals(rows[::-1]))


def test_overlap_counts_ignore_nulls_and_duplicates(table):
    left_df = table([(1,), (1,), (2,), (None,)], "a int")
    right_df = table([(2,), (2,), (3,), (4,), (None,)], "b bigint")
    assert collect_sorted_rows(
        relational.overlap_counts(left_df, right_df, "a", "b")
    ) == [(2, 3, 1, 1, 2)]
    assert collect_sorted_rows(
        relational.overlap_counts(left_df.limit(0), right_df.limit(0), "a", "b")
    ) == [(0, 0, 0, 0, 0)]
