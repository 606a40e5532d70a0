"""Multiple hypothesis testing: corrections and empirical error rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    signum,
    try_divide,
    when,
)

from tillwise.functions.columns import or_zero
from tillwise.operators.ordered import group_size, running_row_number, scan
from tillwise.operators.relational import Keys, with_group_aggregates


def adjust_p_values(
    tests: DataFrame, family: Keys, key: Keys, alpha: float = 0.05
) -> DataFrame:
    """Add the family's `n_tests`, `p_bonferroni` and a `reject_` flag per method to rows with a `p_value`.

    `holm` and `bh_stepdown` stop at the first test that fails its threshold. `bh` is the step-up procedure of
    Benjamini and Hochberg (1995): it rejects up to and including the last test that meets its threshold.
    """
    p = col("p_value")
    rank = col("_place")
    n_tests = col("n_tests")
    ranked = scan(
        tests.filter(p.isNotNull()),
        family,
        ["p_value", *key],
        _place=running_row_number(),
        n_tests=group_size(),
    )
    meets_holm = p < alpha / (n_tests - rank + 1)
    meets_bh = p <= alpha * rank / n_tests
    with_cutoffs = with_group_aggregates(
        ranked,
        family,
        _holm=F.min(when(~meets_holm, rank).otherwise(n_tests + 1)),
        _stepdown=F.min(when(~meets_bh, rank).otherwise(n_tests + 1)),
        _stepup=F.max(when(meets_bh, rank).otherwise(0)),
    )
    return with_cutoffs.select(
        *tests.columns,
        "n_tests",
        least(n_tests * p, lit(1.0)).alias("p_bonferroni"),
        (p < alpha).alias("reject_plain"),
        (p <= alpha / n_tests).alias("reject_bonferroni"),
        (rank < col("_holm")).alias("reject_holm"),
        (rank < col("_stepdown")).alias("reject_bh_stepdown"),
        (rank <= col("_stepup")).alias("reject_bh"),
    )


def decision_error_rates(
    decisions: DataFrame,
    family: Keys,
    discovery: Column,
    has_true_effect: Column,
    by: Keys = (),
) -> DataFrame:
    """Compute error rates against ground truth, averaged over families. A ratio with a zero denominator counts as 0."""
    is_discovery = discovery.eqNullSafe(True)
    family_counts = decisions.groupBy(*by, *family).agg(
        count_if(is_discovery).alias("discoveries"),
        count_if(is_discovery & ~has_true_effect).alias("false_discoveries"),
        count_if(has_true_effect).alias("effects"),
        count_if(~has_true_effect).alias("no_effects"),
        count_if(has_true_effect & ~is_discovery).alias("misses"),
    )

    def mean_ratio(numerator: str, denominator: str) -> Column:
        return avg(or_zero(try_divide(numerator, denominator)))

    return family_counts.groupBy(*by).agg(
        count("*").alias("n_families"),
        avg(signum("false_discoveries")).alias("fwer"),
        avg(signum("misses")).alias("any_miss_rate"),
        mean_ratio("false_discoveries", "discoveries").alias("fdr"),
        mean_ratio("false_discoveries", "no_effects").alias("type_one_share"),
        mean_ratio("misses", "effects").alias("type_two_share"),
    )
