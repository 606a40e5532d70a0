from functools import reduce

import numpy as np
import pytest

from tests.support import assert_same_rows
from tillwise.ranking import packs, pairwise
from tillwise.ranking.binned_trees import BinnedTree, grow_tree

DOC_SCHEMA = "query_id bigint, doc_id bigint, label int, score double"


@pytest.fixture(scope="module")
def lists() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return labels and scores by query: close scores with ties, large scores, all ties, one document, none relevant."""
    rng = np.random.default_rng(0)
    scores = [
        rng.normal(0, 3, 333).round(1),
        rng.normal(0, 30, 200) + 4000 * rng.integers(2, size=200),
        np.zeros(70),
        np.ones(1),
    ]
    queries = {
        query_id: (rng.integers(5, size=len(values)), values)
        for query_id, values in enumerate(scores)
    }
    return queries | {9: (np.zeros(40, int), rng.normal(size=40))}


@pytest.fixture(scope="module")
def docs(table, lists):
    rows = [
        (q, 1000 * q + i, int(label), float(s))
        for q, pair in lists.items()
        for i, (label, s) in enumerate(zip(*pair))
    ]
    return table(rows, DOC_SCHEMA)


@pytest.mark.parametrize(
    "block_docs, scheme", [(1024, "exp2"), (16, "exp2"), (1024, "linear")]
)
def test_lambda_gradients_match_brute_force(docs, lists, block_docs, scheme):
    expected = []
    for query_id, (label, score) in lists.items():
        rank = np.argsort(np.argsort(-score, kind="stable")) + 1
        gain = 2.0**label - 1 if scheme == "exp2" else label
        top_gains = np.sort(gain)[::-1][:10]
        ideal_dcg = (top_gains / np.log2(np.arange(len(top_gains)) + 2)).sum()
        discount = 1 / np.log2(rank + 1)
        lambdas = 0.5 * (1 - np.sign(label[:, None] - label)) - np.exp(
            -np.logaddexp(0, score[:, None] - score)
        )
        gradient = (
            lambdas
            * np.abs(gain[:, None] - gain)
            * np.abs(discount[:, None] - discount)
        ).sum(axis=1) / (ideal_dcg or 1)
        expected += zip(
            range(1000 * query_id, 1000 * query_id + len(rank)),
            rank.tolist(),
            gradient.tolist(),
        )
    assert_same_rows(
        pairwise.lambda_gradients(docs, 10, scheme, block_docs).select(
            "doc_id", "rank", "gradient"
        ),
        expected,
        1e-11,
    )


@pytest.mark.parametrize("block_docs", [1024, 16])
def test_pair_counts_and_losses_match_brute_force(docs, lists, block_docs):
    expected = []
    for query_id, (label, score) in lists.items():
        score_diffs = (score - score[:, None])[label[:, None] > label]
        expected.append(
            (
                query_id,
                len(score_diffs),
                int((score_diffs > 0).sum()),
                np.logaddexp(0, score_diffs).mean() if len(score_diffs) else None,
            )
        )
    assert_same_rows(pairwise.swapped_pairs(docs, block_docs), expected, 1e-11)


def test_pairwise_loss_is_numerically_stable(table):
    df = table(
        [(0.0, 0.0, 0.5), (5000.0, 0.0, 1.0), (0.0, 5000.0, 1.0)],
        "a double, b double, target double",
    )
    assert_same_rows(
        df.select(pairwise.pairwise_loss("a", "b", "target")),
        [(np.log(2),), (0.0,), (5000.0,)],
    )


@pytest.mark.parametrize("pack_docs", [1024, 40])
def test_packed_gradients_match_lambda_gradients_after_score_checkpoint(
    table, monkeypatch, pack_docs
):
    monkeypatch.setattr(packs, "_TREES_PER_SAVE", 2)
    rng = np.random.default_rng(5)
    bins = np.column_stack([rng.integers(4, size=250), np.arange(250)]).astype(np.uint8)
    trees = [
        BinnedTree(np.zeros(2, int), np.full(2, threshold), rng.normal(size=2))
        for threshold in range(3)
    ]
    scores = sum(tree.predict(bins) for tree in trees)
    rows = [
        (min(i // 7, 20), i, int(rng.integers(3)) * (i > 6), bytes(bins[i]), scores[i])
        for i in range(250)
    ]
    docs_df = table(
        rows, "query_id bigint, doc_id bigint, label int, bins binary, score double"
    )

    examples_df = reduce(
        packs.QueryPacks.with_tree, trees, packs.QueryPacks.of(docs_df, 2, pack_docs)
    ).examples(1.0, 1)
    packed_gradients = [
        pair
        for row in examples_df.collect()
        for pair in zip(row.bins[1::2], (-np.frombuffer(row.targets)).tolist())
    ]
    assert_same_rows(
        pairwise.lambda_gradients(docs_df).select("doc_id", "gradient"),
        packed_gradients,
    )
    assert (
        "Exchange" in examples_df._jdf.queryExecution().executedPlan().toString()
    ) == (pack_docs == 40)


def test_histogram_subtraction_tree_matches_naive_greedy_tree(table):
    rng = np.random.default_rng(6)
    bins = rng.integers(32, size=(300, 3), dtype=np.uint8)
    targets = rng.normal(size=300)

    def fit_predict_greedy(mask: np.ndarray, depth: int) -> np.ndarray:
        splits = [
            [mask & (bins[:, f] <= threshold), mask & (bins[:, f] > threshold)]
            for f in (0, 2)
            for threshold in range(31)
        ]
        valid_splits = [
            split for split in splits if depth and min(map(sum, split)) >= 20
        ]
        if not valid_splits:
            return mask * targets[mask].mean()
        best_split = max(
            valid_splits,
            key=lambda split: sum(
                targets[child].sum() ** 2 / child.sum() for child in split
            ),
        )
        return sum(fit_predict_greedy(child, depth - 1) for child in best_split)

    chunks = [(bins[i::4].tobytes(), targets[i::4].tobytes()) for i in range(4)]
    tree = grow_tree(
        table(chunks, "bins binary, targets binary"),
        4,
        np.array([True, False, True]),
        4,
        20,
        0.5,
    )
    assert tree.predict(bins) == pytest.approx(
        0.5 * fit_predict_greedy(np.ones(300, bool), 4)
    )


def test_scoring_reapplies_bounded_number_of_trees(table):
    docs_df = table(
        [(0, i, i % 2, bytes([i, 0])) for i in range(4)],
        "query_id long, doc_id long, label int, bins binary",
    )
    tree = BinnedTree(np.zeros(2, int), np.ones(2, int), np.array([1.0, 2.0]))
    query_packs = reduce(
        packs.QueryPacks.with_tree, [tree] * 20, packs.QueryPacks.of(docs_df, 2)
    )
    assert len(query_packs.unsaved) < 12 and query_packs.scored().first().scores == [
        20,
        20,
        40,
        40,
    ]
