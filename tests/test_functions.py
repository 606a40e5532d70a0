import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import close
from tillwise.functions import columns, distributions, hashing, vectors


@settings(deadline=None, database=None)
@given(st.floats(-50, 50))
def test_student_t_p_values_match_closed_forms(t):
    actual = distributions.student_two_sided_p(np.full(3, t), np.array([1, 2, np.inf]))
    expected = [
        1 - 2 * math.atan(abs(t)) / math.pi,
        1 - abs(t) / math.sqrt(2 + t * t),
        math.erfc(abs(t) / math.sqrt(2)),
    ]
    assert actual == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize(
    "dof, critical",
    [(5, 2.570581836), (30, 2.042272456), (1000, 1.962339081), (1e9, 1.959963987)],
)
def test_student_t_p_values_match_tabulated_critical_values(dof, critical):
    assert distributions.student_two_sided_p(
        np.array([critical]), np.array([dof])
    ) == pytest.approx([0.05], rel=1e-8)


def test_p_values_preserve_nulls_and_are_clamped_to_minimum(table):
    df = table([(None,), (0.0,), (99.0,)], "t double")
    assert [
        row[0] for row in df.select(distributions.normal_two_sided_p("t")).collect()
    ] == [None, 1.0, 1e-12]


def test_hash_bucket_uses_full_md5_digest(table):
    ids, num_buckets = [0, -7, 2**62], 2**31 - 1
    result_df = table([(i,) for i in ids], "id bigint").select(
        hashing.hash_bucket("id", num_buckets, "salt"),
        hashing.hash_bucket("id", num_buckets, 12, "add"),
    )

    def md5_as_int(key: str) -> int:
        return int(hashlib.md5(key.encode()).hexdigest(), 16)

    assert list(map(tuple, result_df.collect())) == [
        (md5_as_int(f"{i}salt") % num_buckets, (md5_as_int(str(i)) + 12) % num_buckets)
        for i in ids
    ]


def test_seeded_samples_have_expected_mean_and_variance(spark):
    u = hashing.uniform(1, "id")
    samples = (
        spark.range(40_000)
        .select(u, hashing.standard_normal(1, "id"), hashing.poisson(0.5, u))
        .toPandas()
        .to_numpy()
    )
    assert samples.mean(axis=0) == pytest.approx([0.5, 0, 0.5], abs=0.02)
    assert samples.var(axis=0) == pytest.approx([1 / 12, 1, 0.5], rel=0.05)


def test_column_helpers_handle_nulls(table):
    result_df = table([(100, 3), (None, 3)], "a int, b int").select(
        columns.cap("a", 10),
        columns.row_max(["a", "b"]),
        columns.bucketize("a", [0, 100, 200]),
        columns.floor_fraction("a", 0.29),
        columns.lookup("a", {100: "full", None: "unknown"}),
        columns.label_by_range("a", {"low": (0, 100)}, "other"),
        *columns.one_hot("a", [100]).values(),
        columns.apply_function("a", math.sqrt, "double"),
    )
    assert list(map(tuple, result_df.collect())) == [
        (10, 100, 2, 29, "full", "low", 1, 10.0),
        (None, None, None, None, "unknown", "other", 0, None),
    ]


def test_vector_metrics_and_normalization(table):
    df = table(
        [([3.0, 4.0], [0.0, 8.0]), ([0.0, 0.0], [0.0, 1.0])],
        "a array<double>, b array<double>",
    )
    metric_cols = [
        metric_fn("a", "b")
        for metric_fn in (
            vectors.dot,
            vectors.cosine,
            vectors.l1_distance,
            vectors.l2_distance,
        )
    ]
    assert close(
        df.select(*metric_cols, vectors.l2_normalize("a")).collect(),
        [(32, 0.8, 7, 5, [0.6, 0.8]), (0, 0, 1, 1, [0, 0])],
    )
