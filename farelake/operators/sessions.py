"""Gap-based sessionization of events per key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from farelake.functions.time import seconds_between, time_bucket


def with_session_start(
    df: DataFrame, key: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Add `session_start`. A gap of more than `gap_seconds` between two rows starts a new session.

    Rows in the same `gap_seconds`-wide time bucket always share a session, so only the first and
    last timestamp of each bucket are sorted per key. Even a never-ending session can therefore use
    one task per bucket, whereas `session_window` would send all its rows to a single task.
    """
    bucketed_df = df.withColumn("_slot", time_bucket(time_col, gap_seconds))
    bounds_df = bucketed_df.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = seconds_between(lag("last").over(window), "first") <= gap_seconds
    starts_df = bounds_df.withColumn(
        "opened", when(is_same_session, None).otherwise(col("first"))
    ).select(key, "_slot", F.max("opened").over(window).alias("session_start"))
    return bucketed_df.join(starts_df, [key, "_slot"]).drop("_slot")
