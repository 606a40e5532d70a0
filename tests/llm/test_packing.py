import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    tokenizer_file,
    edge_case_text_lists,
)
from tests.support import collect_sorted_rows
from tillwise.llm import queries
from tillwise.llm.configurations import (
    best_configurations,
    fractional_cover,
    plan_packing,
)
from tillwise.llm.packing import assemble_sequences, pack
from tillwise.llm.pieces import TextEncoder, tokenize_into_pieces
from tillwise.sources.tables import load

histograms = strategies.dictionaries(
    strategies.integers(1, 20), strategies.integers(1, 3), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(path)


def histogram_to_counts(histogram: dict[int, int], capacity: int) -> np.ndarray:
    return np.array([histogram.get(length, 0) for length in range(capacity + 1)])


def covered(config_counts: Counter) -> Counter:
    return sum(
        (
            Counter({length: copies * n})
            for config, n in config_counts.items()
            for length, copies in config
        ),
        Counter(),
    )


def enumerate_configurations(
    lengths: tuple, counts: tuple, capacity: int
) -> list[tuple]:
    return [
        config
        for config in product(*(range(n + 1) for n in counts))
        if 0 < np.dot(config, lengths) <= capacity
    ]


@cache
def fewest_sequences(lengths: tuple, counts: tuple, capacity: int) -> int:
    remainders = (
        tuple(np.subtract(counts, config))
        for config in enumerate_configurations(lengths, counts, capacity)
    )
    return min(
        (
            1 + fewest_sequences(lengths, remainder, capacity)
            for remainder in remainders
        ),
        default=0,
    )


def reference_token_pieces(
    tokenizer: Tokenizer, text: str | None, capacity: int
) -> list[tuple]:
    """Return (piece, start, length, ids) tuples, splitting from the end so that only the first piece can be short."""
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    chunks = []
    while ids:
        ids, tail = ids[:-capacity], ids[-capacity:]
        chunks.insert(0, (len(ids), len(tail), np.array(tail, "<u4").tobytes()))
    return [(piece, *chunk) for piece, chunk in enumerate(chunks)]


def validate_sequence_sizes(packed_rows: list, capacity: int) -> list[int]:
    """Assert that sequence ids and offsets are contiguous and no sequence exceeds `capacity`, and return the sizes."""
    spans_by_sequence = defaultdict(list)
    for row in packed_rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


@settings(deadline=None)
@given(histograms, strategies.integers(0, 100))
def test_knapsack_finds_highest_value_configuration(histogram, seed):
    prices = np.random.default_rng(seed).random(21)
    lengths = tuple(histogram)
    best_configs = list(best_configurations(prices, histogram_to_counts(histogram, 20)))
    all_values = [
        np.dot(config, prices[list(lengths)])
        for config in enumerate_configurations(lengths, tuple(histogram.values()), 20)
    ]
    assert best_configs[0][0] == pytest.approx(max(all_values))
    for value, config in best_configs:
        assert value == pytest.approx(
            sum(prices[length] * copies for length, copies in config)
        )
        assert sum(map(math.prod, config)) <= 20 and all(
            copies <= histogram[length] for length, copies in config
        )


@settings(deadline=None, max_examples=60)
@given(histograms)
def test_plan_covers_every_piece_and_bounds_the_optimum(histogram):
    plan = plan_packing(histogram, 20)
    optimum = fewest_sequences(tuple(histogram), tuple(histogram.values()), 20)
    assert covered(plan.sequences) == histogram
    assert all(sum(map(math.prod, config)) <= 20 for config in plan.sequences)
    assert plan.lower_bound <= optimum <= plan.sequences.total() <= optimum + 1


def test_fractional_cover_matches_counts_exactly():
    histogram = {3: 1000, 5: 333, 8: 71, 11: 500}
    config_counts, _ = fractional_cover(
        histogram_to_counts(histogram, 20), np.linspace(0, 1, 21), 0.25
    )
    assert dict(covered(config_counts)) == pytest.approx(histogram)


def test_plan_is_optimal_for_greedy_worst_case_at_scale():
    # Best-fit decreasing needs 11 sequences for every 9 in the optimal packing (Johnson, 1973).
    n = 10**10
    histogram = {52: 6 * n, 27: 6 * n, 26: 6 * n, 22: 12 * n}
    plan = plan_packing(histogram, 100)
    assert covered(plan.sequences) == histogram and plan.sequences.total() == 9 * n


def test_later_passes_reduce_optimality_gap_without_short_pieces():
    histogram = Counter(np.random.default_rng(0).integers(50, 138, 50_000).tolist())
    plan = plan_packing(histogram, 256)
    first_pass_plan = plan_packing(histogram, 256, tolerance=1)
    assert plan.sequences.total() < min(
        1.003 * plan.lower_bound, first_pass_plan.sequences.total()
    )


@settings(deadline=None)
@given(edge_case_text_lists)
def test_encoder_matches_reference_tokenizer(encoder, library, texts):
    texts = [*texts, "x<|endoftext|> y"]
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packed_sequences_round_trip_every_document(
    table, path, library, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (14, 15, 16, 31)),
        random_text(3000, 0),
        *(random_text(n % 7, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no key")]
    docs = table(
        [(*row, "clash") for row in rows], "doc_id long, text string, pieces string"
    )
    packed_df = pack(tokenize_into_pieces(docs, path, 16, 0), 16)
    expected = [
        (doc_id, *piece)
        for doc_id, text in rows
        for piece in reference_token_pieces(library, text, 16)
    ]
    actual = packed_df.collect()
    assert sorted((row[:5] for row in actual), key=str) == sorted(expected, key=str)
    assert (
        len(validate_sequence_sizes(actual, 16))
        <= plan_packing(Counter(row.length for row in actual), 16).lower_bound + 1
    )

    unpacked = []
    for sequence in assemble_sequences(packed_df).collect():
        byte_offsets = accumulate(
            (4 * segment.length for segment in sequence.segments), initial=0
        )
        unpacked += [
            (*segment, sequence.ids[offset : offset + 4 * segment.length])
            for segment, offset in zip(sequence.segments, byte_offsets)
        ]
    assert sorted(unpacked, key=str) == sorted(
        ((doc_id, *rest) for doc_id, _, *rest in expected), key=str
    )


def test_packing_is_independent_of_partitioning_and_leaves_invalid_lengths_unassigned(
    table,
):
    rows = [(i, 0, [3, 3, 5, 7, 10, None, 0, 11][i % 8], "clash") for i in range(200)]
    pieces = table(rows, "doc_id long, piece int, length int, offset string")
    packed_rows = pack(pieces, 10).collect()
    assert (
        sorted(packed_rows) == sorted(pack(pieces.repartition(7), 10).collect())
        and len(packed_rows) == 200
    )
    assert {
        row.length
        for row in packed_rows
        if row.sequence_id is None and row.offset is None
    } == {None, 0, 11}
    assert (
        len(
            validate_sequence_sizes(
                [row for row in packed_rows if row.sequence_id is not None], 10
            )
        )
        == 71
    )


def test_report_packs_corpus_near_optimally(spark, untidy_dir, library):
    expected = [
        (doc_id, piece, start, length, zlib.crc32(ids))
        for doc_id, text in load(spark, untidy_dir, "documents")
        .select("doc_id", "text")
        .collect()
        for piece, start, length, ids in reference_token_pieces(library, text, 2048)
    ]
    actual = queries.packed_sequences(spark, untidy_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    sizes = validate_sequence_sizes(actual, 2048)
    assert len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


def test_empty_table_produces_no_sequences(table, path):
    assert (
        collect_sorted_rows(
            assemble_sequences(
                pack(
                    tokenize_into_pieces(
                        table([], "doc_id long, text string"), path, 8, 0
                    ),
                    8,
                )
            )
        )
        == []
    )
