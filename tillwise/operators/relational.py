"""Filters, projections, joins and set operations."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_set,
    count_if,
    date_add,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.columns import Col, all_of, within
from tillwise.session import parallelism

Keys = Sequence[str]
_RANGE_CHUNK_SIZE = 4096
_MAX_BROADCAST_BYTES = 64 << 20
_SALT_BUCKETS = 1024


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing = {name.lower() for name in df.columns}
    while candidate.lower() in existing:
        candidate += "_"
    return candidate


def join_group_values(
    df: DataFrame, group_values: DataFrame, by: Keys = (), how: str = "left"
) -> DataFrame:
    """Join `group_values`, which has one row per group, onto every row of that group.

    The join is null-safe. Without join keys, the single row is attached as a scalar subquery. Adaptive query execution
    (AQE) broadcasts `group_values` if it is small, and otherwise splits a skewed key across tasks. It can't do that
    for a plain join with an aggregate on the same key, so prefer this function wherever a group may be large.
    """
    if not by:
        return df.withColumn(
            "_facts", group_values.select(struct("*")).scalar()
        ).select(*df.columns, "_facts.*")
    aliases = {key: f"_fact_{key}" for key in by}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(group_values.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    by: Keys,
    salt_by: Sequence[Col],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join that spreads skewed keys of `df` across tasks without relying on AQE.

    Rows are salted by a hash of `salt_by`, and each `lookup` row is replicated only to the salts its key uses.
    """
    salt_col = unique_column_name(df, "_salt")
    salted = df.withColumn(salt_col, pmod(xxhash64(*salt_by), lit(_SALT_BUCKETS)))
    salts_per_key = salted.groupBy(*by).agg(collect_set(salt_col).alias(salt_col))
    replicated = salts_per_key.join(lookup, list(by)).withColumn(
        salt_col, explode(salt_col)
    )
    # Force a sort-merge join: a broadcast would leave the other side unshuffled, with all of a key's rows in one task.
    return salted.join(replicated.hint("merge"), [*by, salt_col], how).drop(salt_col)


def hint_build_side(df: DataFrame, n_rows: int, bytes_per_row: int) -> DataFrame:
    """Add a join hint based on the build side's estimated size: broadcast up to 64 MiB, otherwise sort-merge."""
    return (
        broadcast(df)
        if n_rows * bytes_per_row <= _MAX_BROADCAST_BYTES
        else df.hint("merge")
    )


def with_group_aggregates(df: DataFrame, by: Keys, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never shuffles a whole group to one task."""
    return join_group_values(df, df.groupBy(*by).agg(*alias_columns(aggregates)), by)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def cross_join_values(df: DataFrame, name: str, values: Sequence) -> DataFrame:
    """Repeat every row once per literal in `values`, storing the literal in column `name`."""
    return df.withColumn(name, explode(array(*[lit(value) for value in values])))


def replicate_rows(df: DataFrame, name: str, count: Column | int) -> DataFrame:
    """Repeat every row `count` times, numbering the copies from 1. Rows with a count below 1 are dropped."""
    return df.withColumn(
        name, explode(when(lit(count) >= 1, sequence(lit(1), lit(count).cast("int"))))
    )


def expand_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per integer in [first, last]. Long ranges are chunked and repartitioned."""
    chunks = df.withColumn(
        "_chunk", explode(sequence(first, last, lit(_RANGE_CHUNK_SIZE)))
    )
    repartitioned = chunks.repartition(parallelism(df.sparkSession))
    chunk_end = least(col("_chunk") + (_RANGE_CHUNK_SIZE - 1), last)
    return repartitioned.withColumn(name, explode(sequence("_chunk", chunk_end))).drop(
        "_chunk"
    )


def is_allowed(allowed: Mapping[str, Sequence] | None) -> Column:
    return all_of(
        col(column).isin(list(values)) for column, values in (allowed or {}).items()
    )


def filter_period(
    df: DataFrame, time: Col, begin, end, allowed: Mapping[str, Sequence] | None = None
) -> DataFrame:
    """Keep rows with `time` in [begin, end) that match the per-column allowlists in `allowed`."""
    return df.filter(within(time, begin, end) & is_allowed(allowed))


def derive_columns(
    df: DataFrame,
    expressions: Mapping[str, str],
    keep: Keys | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add columns from Spark SQL expressions, then select and rename. An expression may reference earlier ones."""
    for name, expression in expressions.items():
        df = df.withColumn(name, expr(expression))
    return (df.select(*keep) if keep else df).withColumnsRenamed(dict(rename or {}))


def filter_min_group_size(df: DataFrame, by: Keys, min_size: int = 2) -> DataFrame:
    return (
        with_group_aggregates(df, by, _size=F.count("*"))
        .filter(col("_size") >= min_size)
        .drop("_size")
    )


def require_unique(df: DataFrame, keys: Keys, table_name: str) -> None:
    """Raise ValueError if there are duplicate keys, reporting one of them."""
    duplicate = df.groupBy(*keys).count().filter(col("count") > 1).drop("count").first()
    if duplicate is not None:
        raise ValueError(f"{table_name} has more than one row for {duplicate.asDict()}")


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Keys,
    how: str = "left",
    validate: str | None = None,
) -> DataFrame:
    """Equi-join `fact` to `dim`, optionally validating the cardinality ("m:1" or "1:1") first."""
    if validate not in (None, "m:1", "1:1"):
        raise ValueError(f"unknown cardinality {validate!r}; use 'm:1' or '1:1'")
    if validate:
        require_unique(dim, on, "the lookup table")
    if validate == "1:1":
        require_unique(fact, on, "the fact table")
    return fact.join(dim, list(on), how)


def join_feature_tables(tables: Sequence[DataFrame], keys: Keys) -> DataFrame:
    """Full outer join feature tables on `keys`, which must be the only columns they share."""
    seen: set[str] = set()
    for table in tables:
        if missing := set(keys) - set(table.columns):
            raise ValueError(f"a feature table lacks the key columns {sorted(missing)}")
        if duplicates := seen & set(table.columns):
            raise ValueError(f"two feature tables define {sorted(duplicates)}")
        seen |= set(table.columns) - set(keys)
    return reduce(lambda left, right: left.join(right, list(keys), "full"), tables)


def filter_by_cohort(
    df: DataFrame, cohort: DataFrame, key: str, keep: bool = True
) -> DataFrame:
    """Keep rows whose key is in the cohort (semi join), or drop them if `keep` is false (anti join)."""
    return join_group_values(
        df,
        cohort.select(key).dropna().distinct(),
        [key],
        "left_semi" if keep else "left_anti",
    )


def flag_cohort(df: DataFrame, cohort: DataFrame, key: str, name: str) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's key is in the cohort."""
    flags = cohort.select(key, lit(True).alias(name)).dropna().distinct()
    return join_group_values(df, flags, [key]).fillna({name: False})


def date_spine(spark: SparkSession, name: str, begin: date, end: date) -> DataFrame:
    """Return one row per calendar day in [begin, end)."""
    days = spark.range((end - begin).days, numPartitions=1)
    return days.select(date_add(lit(begin), col("id").cast("int")).alias(name))


def fill_spine(
    spine: DataFrame, df: DataFrame, keys: Keys, fill_value: float = 0
) -> DataFrame:
    """Left join `df` onto the spine and replace null measures with `fill_value`."""
    return spine.join(df, list(keys), "left").fillna(
        fill_value, [name for name in df.columns if name not in keys]
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union by column name, keeping duplicates and recording each row's source in a leading `tag_col` column."""
    return union_all(
        [df.select(lit(label).alias(tag_col), "*") for label, df in dfs.items()]
    )


def key_overlap(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    return left.select(*keys).distinct().intersect(right.select(*keys).distinct())


def overlap_counts(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Return one row counting the distinct non-null keys on each side, on both sides, and on only one side.

    Keys are partially aggregated before the shuffle, so even a heavily skewed key shuffles only one row per task.
    """
    in_left, in_right, in_both = 1, 2, 3
    tagged = left.select(col(left_key).alias("key"), lit(in_left).alias("side"))
    tagged = tagged.union(right.select(right_key, lit(in_right))).filter(
        col("key").isNotNull()
    )
    side_mask = col("found")
    return (
        tagged.groupBy("key")
        .agg(bit_or("side").alias("found"))
        .agg(
            count_if(side_mask != in_right).alias("n_left"),
            count_if(side_mask != in_left).alias("n_right"),
            count_if(side_mask == in_both).alias("n_both"),
            count_if(side_mask == in_left).alias("n_left_only"),
            count_if(side_mask == in_right).alias("n_right_only"),
        )
    )


def new_entities(
    df: DataFrame, key: str, time: str, begin, end, **aggregates: Column
) -> DataFrame:
    """Return keys first seen in [begin, end), with `first_seen` and aggregates over that period, in a single scan."""
    per_key = (
        df.filter(col(time) < end)
        .groupBy(key)
        .agg(F.min(time).alias("first_seen"), *alias_columns(aggregates))
    )
    return per_key.filter(col("first_seen") >= begin)
