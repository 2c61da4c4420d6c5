"""DataFrame size estimates from query plan statistics, without running a job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# DataFrames up to this size can be broadcast or processed in a single task.
SMALL_BYTES = 10 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of the files or cached blocks backing the columns that `df` uses.

    The estimate assumes that filters and aggregates remove no rows. Do not use it on exploded rows.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= SMALL_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small; otherwise the join shuffles as usual."""
    return broadcast(df) if is_small(df) else df
