"""Bin packing over a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fits in one sequence. The LP minimises the fractional number of
configurations needed to cover the count of every length. It is solved with multiplicative weights (Plotkin, Shmoys and
Tardos, 1995): each length has a dual price, a knapsack solver finds the highest-value configurations, and a price
decays exponentially as its length is covered. Runtime is bounded by the capacity, regardless of the number of items.

Histograms and prices are arrays indexed by length, from 0 to the capacity.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# (length, copies) pairs, in the order they appear in a sequence.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of a length's count that one pricing step covers before the weights are updated.
_STEP_SIZE = 0.25
# Configurations within this relative gap of the best value are always used in the same step.
_SLACK = 3e-4
# Learning rate for each pass. The first keeps prices nearly proportional to length, which is optimal when
# short items can fill every gap. Later passes search for better prices with decreasing rates.
_LEARNING_RATES = (1e-4, 0.5, 0.25, 0.25, 0.12, 0.12, 0.06, 0.03)


class Packing(NamedTuple):
    """The sequence count per configuration, and a lower bound on the number of sequences in any packing."""

    sequences: Counter[Configuration]
    lower_bound: int


def _binary_split_counts(counts: np.ndarray) -> tuple[list[int], list[int]]:
    """Split counts into bundles of 1, 2, 4 ... copies that can sum to any feasible count, in ascending length order."""
    capacity = len(counts) - 1
    lengths = []
    copies = []
    for length in np.flatnonzero(counts).tolist():
        remaining = min(int(counts[length]), capacity // length)
        bundle_size = 1
        while remaining:
            lengths.append(length)
            copies.append(min(bundle_size, remaining))
            remaining = remaining - copies[-1]
            bundle_size = 2 * bundle_size
    return lengths, copies


def best_configurations(
    prices: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[float, Configuration]]:
    """Yield the best (value, configuration) for each choice of longest bundle, in descending order of value.

    The first result is the knapsack optimum. One dynamic programming pass computes them all: when a bundle is
    processed, the table holds the best value for each remaining capacity using only the preceding, shorter bundles.
    """
    capacity = len(prices) - 1
    lengths, copies = _binary_split_counts(counts)
    sizes = np.multiply(lengths, copies).tolist()
    values = (prices[lengths] * copies).tolist()
    dp = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1, np.int32)
    totals, backpointers = [], []
    for bundle, (length, size, value) in enumerate(zip(lengths, sizes, values)):
        totals.append(value + dp[capacity - size])
        backpointers.append(last_added)
        # Later bundles are at least as long, so they never read the table beyond this limit.
        limit = capacity - length + 1
        if size < limit:
            candidates = dp[: limit - size] + value
            last_added = last_added[:limit].copy()
            np.putmask(last_added[size:], candidates > dp[size:limit], bundle)
            np.maximum(dp[size:limit], candidates, out=dp[size:limit])
    for bundle in np.argsort(totals, kind="stable")[::-1].tolist():
        total = totals[bundle]
        free_space = capacity
        selected = {}
        while bundle >= 0:
            selected[lengths[bundle]] = (
                selected.get(lengths[bundle], 0) + copies[bundle]
            )
            free_space -= sizes[bundle]
            bundle = backpointers[bundle].item(free_space)
        yield total, tuple(selected.items())


def fractional_cover(
    counts: np.ndarray, prices: np.ndarray, rate: float
) -> tuple[Counter[Configuration], np.ndarray]:
    """Run one multiplicative weights pass and return an exact fractional cover of the counts and updated prices.

    The updated prices are the mean weights over the pass, so lengths that stay uncovered longer get higher prices.
    """
    amounts = Counter()
    remaining = counts.astype(float)
    uncovered_sum = np.zeros(len(counts))
    while remaining.any():
        uncovered = remaining / np.maximum(counts, 1)
        step_budget = np.minimum(remaining, np.ceil(_STEP_SIZE * counts))
        unused, min_value, step_amount = step_budget.tolist(), None, 0.0
        for value, configuration in best_configurations(
            prices * np.exp(rate * uncovered), np.ceil(remaining)
        ):
            min_value = min_value or (1 - max(_SLACK, rate * _STEP_SIZE / 2)) * value
            if value < min_value:
                break
            if amount := min(
                [unused[length] / copies for length, copies in configuration]
            ):
                amounts[configuration] += amount
                step_amount += amount
                for length, copies in configuration:
                    unused[length] = max(unused[length] - amount * copies, 0)
        remaining -= step_budget - unused
        remaining[remaining < 1e-12 * counts] = 0
        uncovered_sum += step_amount * uncovered
    return amounts, prices * np.exp(rate * uncovered_sum / amounts.total())


def round_fractional_cover(
    counts: np.ndarray, amounts: Mapping[Configuration, float]
) -> Counter[Configuration]:
    """Round the amounts down, then pack the remaining items with best-fit decreasing."""
    capacity = len(counts) - 1
    remaining = counts.tolist()
    bins_by_space: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for configuration, amount in amounts.items():
        if rounded := min(
            int(amount + 1e-9),
            *(remaining[length] // copies for length, copies in configuration),
        ):
            bins_by_space[capacity - sum(map(math.prod, configuration))][
                configuration
            ] += rounded
            for length, copies in configuration:
                remaining[length] -= rounded * copies
    bins_by_space[capacity][()] = sum(remaining)

    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = next(
                space
                for space in range(length, capacity + 1)
                if bins_by_space.get(space)
            )
            configuration, available = bins_by_space[space].popitem()
            copies = min(space // length, remaining[length])
            filled = min(available, remaining[length] // copies)
            bins_by_space[space - copies * length][
                (*configuration, (length, copies))
            ] += filled
            if filled < available:
                bins_by_space[space][configuration] = available - filled
            remaining[length] -= filled * copies
    return Counter(
        {
            config: count
            for space in range(capacity)
            for config, count in bins_by_space[space].items()
        }
    )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, tolerance: float = 1e-3
) -> Packing:
    """Pack a histogram of item lengths, from 1 to `capacity`, into a near-minimal number of sequences.

    Stops early once the best rounded solution is within the relative `tolerance` of the lower bound. The bound is the
    total item length divided by the capacity or, by LP duality, the total price divided by the best configuration's.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    if not counts.any():
        return Packing(Counter(), 0)
    # Slightly convex prices break ties in favour of long items, saving the short ones to fill the final gaps.
    prices = np.linspace(0, 1, capacity + 1) ** (1 + _LEARNING_RATES[0])
    plans = []
    lower_bound = -(-sum(map(math.prod, histogram.items())) // capacity)
    for rate in _LEARNING_RATES:
        amounts, prices = fractional_cover(counts, prices, rate)
        plans.append(round_fractional_cover(counts, amounts))
        best_value, _ = next(best_configurations(prices, counts))
        lower_bound = max(
            lower_bound, math.ceil(prices @ counts / best_value * (1 - 1e-12))
        )
        if min(map(Counter.total, plans)) <= (1 + tolerance) * lower_bound:
            break
    return Packing(min(plans, key=Counter.total), lower_bound)
