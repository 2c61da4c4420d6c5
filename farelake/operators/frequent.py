"""Heavy hitter detection without shuffling infrequent values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, spark_partition_id

# Task sketches are first merged in this many groups, so that no task has to merge them all.
_MERGE_GROUPS = 256


def find_frequent_items(df: DataFrame, item: Column, one_in: int) -> DataFrame:
    """Find the values of `item` with an estimated relative frequency of at least 1 / `one_in`.

    Returns item, estimate and total (the exact row count). Every value at or above the threshold is
    included. Estimates never undercount, and overcount by less than total / (2 * one_in).
    """
    max_items_tracked = 8 * one_in
    sketches_df = (
        df.select(
            item.alias("item"), (spark_partition_id() % _MERGE_GROUPS).alias("part")
        )
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Spark fails when combining zero sketches. Group by a constant so empty input yields no groups.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {2 * one_in})")
    items_df = merged_df.select(inline(top_k).alias("item", "estimate"), "total")
    return items_df.filter(col("estimate") * one_in >= col("total"))
