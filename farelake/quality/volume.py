"""Daily ride volume anomaly detection. Row-level rules cannot detect missing rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    datediff,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from farelake.functions.time import Period
from farelake.storage.scratch import materialize

LOOKBACK_WEEKS = 4
MIN_BASELINE_WEEKS = 2
RELATIVE_CHANGE_THRESHOLD = 0.5
STDDEV_THRESHOLD = 3


def detect_volume_anomalies(rides: DataFrame, period: Period) -> DataFrame:
    """Flag a `drop` or `spike` in ride volume per city and day, including days with no rides.

    The baseline is the median for the same weekday in preceding weeks. A change must be large both
    in relative terms and compared with Poisson noise, so that small cities do not alert every day.
    An outage masked by their noise still shows in the overall total, reported with a null city.
    """
    group_keys = ["pickup_city_id", "booking_date"]
    rollup_city_ids = array_distinct(array("pickup_city_id", lit(None)))
    daily_counts = materialize(rides.groupBy(*group_keys).count()).withColumn(
        "pickup_city_id", explode(rollup_city_ids)
    )
    date_spine = explode(sequence(lit(period.start), lit(period.end)))
    zero_counts = (
        daily_counts.select("pickup_city_id").distinct().select("*", date_spine, lit(0))
    )
    dense_counts = (
        daily_counts.filter(period.contains("booking_date"))
        .union(zero_counts)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("rides"))
    )
    baseline_window = (
        Window.partitionBy("pickup_city_id", weekday("booking_date"))
        .orderBy("booking_date")
        .rowsBetween(-LOOKBACK_WEEKS, -1)
    )
    has_history = datediff("booking_date", lit(period.start)) >= 7 * MIN_BASELINE_WEEKS
    deviation = col("rides") - col("usual_rides")
    return (
        dense_counts.withColumn(
            "usual_rides", percentile("rides", 0.5).over(baseline_window)
        )
        .filter(
            has_history
            & (F.abs(deviation) > RELATIVE_CHANGE_THRESHOLD * col("usual_rides"))
        )
        .filter(deviation**2 > STDDEV_THRESHOLD**2 * greatest("rides", "usual_rides"))
        .withColumn("alert", when(deviation > 0, "spike").otherwise("drop"))
    )
