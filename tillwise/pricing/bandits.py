"""Multi-armed bandit policies over logged rewards. Each key, such as a SKU, is an independent bandit."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    weekofyear,
    when,
    year,
)

from tillwise.functions.columns import or_zero, row_sum, total
from tillwise.functions.hashing import Seed, standard_normal, uniform, uniform_index
from tillwise.models.ridge import as_square, normal_equations, penalised_inverse
from tillwise.models.saving import Fitted
from tillwise.operators.ordered import (
    RunningAggregate,
    running_row_number,
    with_previous_value,
    scan,
)
from tillwise.operators.relational import Keys, alias_columns, union_tagged
from tillwise.pricing.features import HISTORY_SPAN

ACTIONS = (1, 2, 3)
CONTEXT_FEATURES = ["years", "season", "year_no", "price_k", "previous_price_k"]
_GAMMA_MAX_ATTEMPTS = 10


def is_valid_pull(actions: Sequence[int] = ACTIONS) -> Column:
    return col("action_id").isin(list(actions)) & col("bought").isin(0, 1)


def _arm_increments(actions: Sequence[int]) -> dict[str, Column]:
    """Return per-row increments for each action's pull count `n_<action>` and reward count `wins_<action>`."""
    increments = {}
    for action in actions:
        increments[f"n_{action}"] = when(is_valid_pull([action]), 1)
        increments[f"wins_{action}"] = when(is_valid_pull([action]), col("bought"))
    return increments


def _mean_reward(action: int) -> Column:
    return try_divide(f"wins_{action}", f"n_{action}")


def _argmax_action(scores: Mapping[int, Column]) -> Column:
    """Return the highest-scoring action, breaking ties by lowest ID. Null scores (unplayed actions) rank first."""
    candidates = [
        struct((-score).alias("loss"), lit(action).alias("action"))
        for action, score in scores.items()
    ]
    return array_min(array(*candidates))["action"]


def arm_totals(log: DataFrame, key: str, actions: Sequence[int] = ACTIONS) -> DataFrame:
    """Aggregate the policy state per key: total `pulls`, plus pulls and wins for each action."""
    sums = alias_columns(
        {name: total(increment) for name, increment in _arm_increments(actions).items()}
    )
    return log.groupBy(key).agg(count_if(is_valid_pull(actions)).alias("pulls"), *sums)


def greedy(actions: Sequence[int] = ACTIONS) -> Column:
    return _argmax_action({action: _mean_reward(action) for action in actions})


def ucb1(actions: Sequence[int] = ACTIONS) -> Column:
    return _argmax_action(
        {
            a: _mean_reward(a) + sqrt(try_divide(2 * F.log("pulls"), f"n_{a}"))
            for a in actions
        }
    )


def epsilon_greedy(
    key: str, actions: Sequence[int] = ACTIONS, epsilon: float = 0.1, seed: Seed = 0
) -> Column:
    """Choose a random action with probability `epsilon`, otherwise the greedy action.

    Draws are seeded by the key and its pull count, so they are resampled whenever the key has new feedback.
    """
    random_action = lit(list(actions))[
        uniform_index(len(actions), f"{seed}:pick", key, "pulls").cast("int")
    ]
    return when(
        uniform(f"{seed}:explore", key, "pulls") < epsilon, random_action
    ).otherwise(greedy(actions))


def _sample_gamma(shape: Column, seed: Seed, *keys: str) -> Column:
    """Draw from a Gamma with `shape` >= 1 by rejection sampling (Marsaglia and Tsang 2000); 95% acceptance rate."""
    d = shape - 1 / 3

    def try_sample(attempt: Column) -> Column:
        z = standard_normal(seed, *keys, attempt)
        v = (1 + z / sqrt(9 * d)) ** 3
        return when(
            F.log(uniform(seed, *keys, attempt)) < z * z / 2 + d * (1 - v + F.log(v)),
            d * v,
        )

    attempts = sequence(lit(1), lit(_GAMMA_MAX_ATTEMPTS))
    null_double = lit(None).cast("double")
    return coalesce(
        aggregate(
            attempts,
            null_double,
            lambda acc, attempt: coalesce(acc, try_sample(attempt)),
        ),
        d,
    )


def thompson_sampling(
    key: str, actions: Sequence[int] = ACTIONS, seed: Seed = 0
) -> Column:
    """Choose the action with the highest Beta(1 + wins, 1 + losses) draw, compared as a ratio of two Gamma draws."""

    def sample_odds(action: int) -> Column:
        wins = col(f"wins_{action}")
        pulls = col(f"n_{action}")
        success_draw = _sample_gamma(1 + wins, f"{seed}:wins:{action}", key, "pulls")
        return try_divide(
            success_draw,
            _sample_gamma(1 + pulls - wins, f"{seed}:losses:{action}", key, "pulls"),
        )

    return _argmax_action({action: sample_odds(action) for action in actions})


def next_actions(
    log: DataFrame, key: str, actions: Sequence[int] = ACTIONS, seed: Seed = 0
) -> DataFrame:
    """Return the next action for each key under each policy."""
    return arm_totals(log, key, actions).select(
        key,
        "pulls",
        greedy(actions).alias("greedy_action"),
        ucb1(actions).alias("ucb_action"),
        epsilon_greedy(key, actions, seed=seed).alias("epsilon_action"),
        thompson_sampling(key, actions, seed).alias("thompson_action"),
    )


def cumulative_regret(
    log: DataFrame, key: str, order: Keys, actions: Sequence[int] = ACTIONS
) -> DataFrame:
    """Add each pull's `step` and the cumulative `regret` before it, relative to the key's best action in hindsight.

    Regret is computed from integer pull counts times each action's reward gap, so rounding error does not accumulate.
    """
    increments = _arm_increments(actions)
    key_totals = {
        name: RunningAggregate("sum", increment, "all")
        for name, increment in increments.items()
    }
    previous_pulls = {
        f"earlier_{action}": RunningAggregate(
            "sum", increments[f"n_{action}"], "before"
        )
        for action in actions
    }
    counts_df = scan(
        log.filter(is_valid_pull(actions)),
        [key],
        order,
        step=running_row_number(),
        **key_totals,
        **previous_pulls,
    )
    best_reward = array_max(array(*map(_mean_reward, actions)))
    regret = row_sum(
        col(f"earlier_{action}") * or_zero(best_reward - _mean_reward(action))
        for action in actions
    )
    return counts_df.select(*log.columns, "step", regret.alias("regret"))


def get_latest_offers(transactions: DataFrame) -> DataFrame:
    """Return each user's latest offer, the only state needed to build contexts for later batches."""
    latest = transactions.groupBy("user_id").agg(
        F.max(struct("dates", "tr_id", "price")).alias("latest")
    )
    return latest.select("user_id", "latest.*")


def build_pricing_contexts(
    transactions: DataFrame,
    previous_offers: DataFrame | None = None,
    start: date = HISTORY_SPAN[0],
) -> DataFrame:
    """Deduplicate transactions and add the user's `previous_price` and the CONTEXT_FEATURES, scaled to order one.

    `previous_offers` is the output of `get_latest_offers` for earlier batches. Elapsed time is measured from `start`.
    """
    deduplicated = transactions.select(
        "tr_id", "dates", "user_id", "price", "action_id", "bought"
    ).distinct()
    features = (
        datediff("dates", lit(start)) / 365,
        weekofyear("dates") / 53,
        year("dates") - start.year,
        or_zero("price") / 1000,
        col("previous_price") / 1000,
    )
    batches = (
        {True: deduplicated}
        if previous_offers is None
        else {
            True: deduplicated,
            False: previous_offers.join(deduplicated, "tr_id", "left_anti"),
        }
    )
    combined = union_tagged(batches, "_is_new")
    lagged = with_previous_value(
        combined,
        ["user_id"],
        ["dates", "tr_id"],
        "price",
        "previous_price",
        default=0.0,
    )
    return (
        lagged.filter("_is_new")
        .drop("_is_new")
        .withColumns(dict(zip(CONTEXT_FEATURES, features)))
    )


@dataclass(frozen=True)
class LinearBandit(Fitted):
    """A Bayesian linear reward model per action. It stores additive sufficient statistics for incremental updates."""

    features: list[str]
    actions: list[int]
    grams: list[list[float]]
    penalty: float = 0.25
    last_offers: DataFrame | None = None

    @classmethod
    def untrained(
        cls,
        features: Sequence[str],
        actions: Sequence[int] = ACTIONS,
        penalty: float = 0.25,
    ) -> "LinearBandit":
        return cls(
            list(features),
            list(actions),
            [[0.0] * (len(features) + 2) ** 2 for _ in actions],
            penalty,
        )

    def updated(
        self, log: DataFrame, action: str = "action_id", reward: str = "bought"
    ) -> "LinearBandit":
        batch_grams = dict(
            normal_equations(
                log.filter(col(action).isin(self.actions)),
                self.features,
                reward,
                [action],
            ).collect()
        )
        return replace(
            self,
            grams=[
                np.add(gram, batch_grams.get(a, 0.0)).tolist()
                for a, gram in zip(self.actions, self.grams)
            ],
        )

    def _linear(self, weights: np.ndarray) -> Column:
        terms = ["1", *(f"coalesce(`{name}`, 0)" for name in self.features)]
        return expr(
            " + ".join(
                f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), terms)
            )
        )

    def transform(self, df: DataFrame, key: str = "tr_id", seed: Seed = 0) -> DataFrame:
        """Add each action's expected `reward_<action>`, the greedy `best_action` and a Thompson `sampled_action`.

        A row's reward is normally distributed under the coefficient posterior, so one scalar draw per action suffices.
        """
        expected_rewards, sampled_rewards = {}, {}
        for action, gram in zip(self.actions, map(as_square, self.grams)):
            inverse = penalised_inverse(gram, self.penalty, penalise_constant=True)
            coefficients = inverse @ gram[:-1, -1]
            # The noise variance has an inverse-gamma prior equivalent to one observation with variance 1.
            noise_variance = (1 + gram[-1, -1] - coefficients @ gram[:-1, -1]) / (
                1 + gram[0, 0]
            )
            posterior_std = sqrt(
                row_sum(
                    self._linear(factor_col) ** 2
                    for factor_col in np.linalg.cholesky(noise_variance * inverse).T
                )
            )
            expected_rewards[f"reward_{action}"] = self._linear(coefficients)
            sampled_rewards[action] = col(
                f"reward_{action}"
            ) + posterior_std * standard_normal(f"{seed}:posterior:{action}", key)
        best_action = _argmax_action(
            {action: col(f"reward_{action}") for action in self.actions}
        )
        return df.withColumns(expected_rewards).withColumns(
            {
                "best_action": best_action,
                "sampled_action": _argmax_action(sampled_rewards),
            }
        )
