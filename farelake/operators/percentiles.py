"""Exact percentiles for low-cardinality measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *other_aggregates: Column,
) -> DataFrame:
    """Compute the named percentiles of a non-null column per group, with linear interpolation.

    Rows are first counted per distinct value, so each group sorts a histogram instead of raw rows.
    `other_aggregates` are computed over that histogram of `value_col` and `count`.
    """
    group_window = Window.partitionBy(*keys)
    histogram_df = df.groupBy(*keys, value_col).count()
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy(value_col)),
            "_all": F.sum("count").over(group_window),
        }
    )

    def get_value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col(value_col)))

    def compute_percentile(fraction: float) -> Column:
        position = fraction * (col("_all") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    percentiles = (
        compute_percentile(fraction).alias(name) for name, fraction in fractions.items()
    )
    return cumulative_df.groupBy(*keys).agg(*other_aggregates, *percentiles)
