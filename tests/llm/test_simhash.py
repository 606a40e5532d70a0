import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import EDGE_CASE_TEXTS, random_text, random_words
from tests.support import assert_same_rows, collect_sorted_rows
from tillwise.llm.components import connected_components
from tillwise.llm.pivots import (
    find_close_pairs,
    compute_pivot_distances,
    generate_candidate_pairs,
)
from tillwise.llm.simhash import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate fingerprints from random walks of single-bit flips, plus one dense cluster."""
    rng = random.Random(seed)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value := value ^ 1 << rng.randrange(64))
    fingerprints |= {
        value ^ rng.getrandbits(64) & 0x1111_1111_2200_0000 for _ in range(400)
    }
    return np.array(sorted(fingerprints), np.uint64)


def test_candidates_are_exactly_the_pairs_within_pivot_distance_bound():
    fingerprints = clustered_fingerprints(0)
    pivot_distances = compute_pivot_distances(fingerprints)
    single_group = np.zeros(1, int)
    batches = generate_candidate_pairs(
        pivot_distances, np.zeros(len(fingerprints), int), single_group, single_group, 2
    )
    candidates = sorted(sorted(pair) for batch in batches for pair in zip(*batch))
    assert (
        candidates
        == np.argwhere(
            np.triu(
                np.abs(pivot_distances[:, None] - pivot_distances).max(axis=2) <= 2, 1
            )
        ).tolist()
    )
    assert (
        len(candidates)
        < 1.2
        * np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, 1).sum()
    )


@pytest.mark.parametrize(
    "distance, tile_rows", [(0, 2048), (2, 2048), (2, 16), (5, 64)]
)
def test_finds_all_close_pairs_for_any_tile_size(table, distance, tile_rows):
    fingerprints = np.sort(clustered_fingerprints(distance).view(np.int64))
    is_close = np.triu(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance,
        1,
    )
    pairs_df = find_close_pairs(
        table([(value,) for value in fingerprints.tolist()], "fingerprint long"),
        distance,
        tile_rows,
    )
    assert (
        sorted(map(list, pairs_df.collect()))
        == fingerprints[np.argwhere(is_close)].tolist()
    )


def test_path_and_star_graphs_each_form_one_component(table):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(-1, node) for node in range(1000, 1500)]
        + [(700, 800)] * 2
    )
    nodes_by_component = {}
    for node, component in connected_components(
        table(edges, "a long, b long")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-1, *range(1000, 1500)],
        list(range(301)),
        [700, 800],
    ]


def test_groups_match_brute_force_comparison(table):
    words = random_words(600, 0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(20_000, 1),
        "Two WORDS",
        "two\nwords",
        "a b c d",
    ]
    for i in range(0, 600, 20):
        words[i] = "changed"
        texts.append(" ".join(words))
    fingerprints = list(map(plain_fingerprint, texts))
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            labels = [
                min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
                for label in labels
            ]
    assert len(set(labels)) < len(set(fingerprints))

    docs_df = table(
        [(*row, "clash", 5) for row in enumerate(texts)],
        f"{SCHEMA}, fingerprint string, id int",
    )
    actual = [
        (doc_id, value % 2**64, label)
        for doc_id, value, label in near_duplicate_groups(docs_df).collect()
    ]
    assert sorted(actual) == list(zip(range(len(texts)), fingerprints, labels))


def test_groups_rows_with_null_and_duplicate_ids(table):
    rows = [
        (None, "a b c"),
        (7, "a b c"),
        (7, "a b c"),
        (7, "x y z"),
        (9, "x y z"),
        (None, "alone"),
    ]
    groups_df = near_duplicate_groups(table(rows, SCHEMA)).drop("fingerprint")
    assert_same_rows(
        groups_df, [(None, 7), (7, 7), (7, 7), (7, 7), (9, 7), (None, None)]
    )


def test_deduplication_keeps_exactly_one_row_per_group(table):
    rows = [
        (None, "a b c"),
        (7, "A b  c"),
        (7, "A b  c"),
        (None, "alone"),
        (None, "alone"),
        (3, None),
        (2, " "),
    ]
    rows += [(doc_id, "a third of all rows") for doc_id in range(100, 600)]
    deduped_df = drop_near_duplicates(
        table([(*row, 1) for row in rows], f"{SCHEMA}, _member int")
    )
    assert deduped_df.columns == ["doc_id", "text", "_member"]
    assert collect_sorted_rows(deduped_df) == [
        (2, " ", 1),
        (7, "A b  c", 1),
        (100, "a third of all rows", 1),
        (None, "alone", 1),
    ]


def test_empty_input_returns_no_rows(table):
    assert near_duplicate_groups(table([], SCHEMA)).collect() == []
