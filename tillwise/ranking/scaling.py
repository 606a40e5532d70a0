"""Per-group feature scaling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.operators.relational import Keys, with_group_aggregates


def scale_within_group(
    df: DataFrame, by: Keys, column: str, dimension: int, output_col: str | None = None
) -> DataFrame:
    """Z-score each element of an array column within its group. Elements constant in a group become exactly 0."""
    elements = [f"`{column}`[{i}]" for i in range(dimension)]
    means = ", ".join(f"avg({element})" for element in elements)
    stddevs = ", ".join(
        f"if(min({element}) < max({element}), stddev_pop({element}), 0)"
        for element in elements
    )
    with_stats = with_group_aggregates(
        df, by, _mean=expr(f"array({means})"), _std=expr(f"array({stddevs})")
    )
    scaled = expr(
        f"transform(`{column}`, (x, i) -> if(_std[i] > 0, (x - _mean[i]) / _std[i], 0D))"
    )
    return with_stats.withColumn(output_col or column, scaled).drop("_mean", "_std")
