"""Seeded sampling, splits, folds and holdout sets. Results are independent of row order and partitioning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tillwise.functions.columns import floor_fraction
from tillwise.functions.hashing import Seed, seeded_hash, uniform
from tillwise.operators.ordered import (
    group_size,
    running_row_number,
    with_row_numbers,
    scan,
    top_k_per_group,
)
from tillwise.operators.relational import Keys, join_group_values
from tillwise.session import training_shards


def shuffle_within(
    df: DataFrame, keys: Keys, strata: Keys = (), seed: Seed = 0
) -> DataFrame:
    """Add `draw`, the 1-based row number in a random ordering of each stratum, and `stratum_size`."""
    sort_key = seeded_hash(f"{seed}:shuffle", *strata, *keys)
    return scan(
        df,
        strata,
        [sort_key, *keys],
        draw=running_row_number(),
        stratum_size=group_size(),
    )


def sample_entities(
    df: DataFrame, keys: Keys, fraction: float, seed: Seed = 0
) -> DataFrame:
    """Sample keys with probability `fraction` and return all rows for the sampled keys."""
    return df.filter(uniform(f"{seed}:sample", *keys) < fraction)


def bounded_sample(df: DataFrame, keys: Keys, size: int, seed: Seed = 0) -> DataFrame:
    """Return a uniform sample of `size` rows in random order, or all rows if there are fewer.

    Rows are pre-filtered on their random value, so the final sort stays small regardless of the partition count.
    """
    random_value = uniform(f"{seed}:bounded", *keys)
    return (
        df.filter(random_value < (2 * size + 100) / max(df.count(), 1))
        .orderBy(random_value)
        .limit(size)
    )


def random_label(
    keys: Keys, shares: Mapping[str, float], rest: str = "train", seed: Seed = 0
) -> Column:
    """Label rows independently with the given probabilities, without a shuffle."""
    random_value = uniform(f"{seed}:label", *keys)
    cumulative_share = 0.0
    label_exprs = []
    for label, share in shares.items():
        cumulative_share += share
        label_exprs.append(when(random_value < cumulative_share, label))
    return coalesce(*label_exprs, lit(rest))


def split_stratified(
    df: DataFrame,
    keys: Keys,
    shares: Mapping[str, float],
    strata: Keys = (),
    rest: str = "train",
    folds: int | None = None,
    seed: Seed = 0,
) -> DataFrame:
    """Add `stratum_size` and a `sample` label, assigning exactly floor(share * size) rows per stratum to each label.

    Remaining rows are labelled `rest`. If `folds` is set, they also get a 1-based `fold`, balanced within each stratum.
    """
    cutoff, label_exprs = lit(0), []
    for label, share in shares.items():
        cutoff = cutoff + floor_fraction("stratum_size", share)
        label_exprs.append(when(col("draw") <= cutoff, label))
    columns = {"sample": coalesce(*label_exprs, lit(rest))}
    if folds:
        columns["fold"] = when(
            col("draw") > cutoff, (col("draw") - cutoff - 1) % folds + 1
        ).cast("int")
    return shuffle_within(df, keys, strata, seed).withColumns(columns).drop("draw")


def assign_folds(
    df: DataFrame, keys: Keys, folds: int, strata: Keys = (), seed: Seed = 0
) -> DataFrame:
    """Add a random 1-based `fold`. Fold sizes within a stratum differ by at most one."""
    shuffled = with_row_numbers(
        df, strata, [seeded_hash(f"{seed}:fold", *keys), *keys], "fold"
    )
    return shuffled.withColumn("fold", ((col("fold") - 1) % folds + 1).cast("int"))


def repartition_for_training(df: DataFrame, keys: Keys, row_count: int) -> DataFrame:
    """Repartition and sort by key hash. Estimators sample per partition, so this makes seeded fits reproducible."""
    key_hash = seeded_hash("layout", *keys)
    num_partitions = training_shards(row_count, fewest_rows=10_000, most_rows=1_000_000)
    return df.repartition(num_partitions, key_hash).sortWithinPartitions(key_hash)


def holdout_last_k(
    df: DataFrame, user_col: str, order_col: str, k: int = 3
) -> DataFrame:
    """Add a `held_out` flag marking each user's last k rows by `order_col`, which must be unique per user."""
    latest = top_k_per_group(
        df.select(user_col, order_col), [user_col], [desc(order_col)], k
    )
    cutoffs = latest.groupBy(user_col).agg(F.min(order_col).alias("_cut"))
    return (
        join_group_values(df, cutoffs, [user_col])
        .withColumn("held_out", col(order_col) >= col("_cut"))
        .drop("_cut")
    )
