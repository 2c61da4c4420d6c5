"""Daily booking forecasts per city."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode

from farelake.functions.time import Period
from farelake.storage.scratch import materialize

SHARE_HALF_LIFE_DAYS = 56

_IRLS_ITERATIONS = 20
_HUBER_THRESHOLD = 2.0
_MIN_TREND_DAYS = 28


def forecast_city_demand(
    rides: DataFrame, history: Period, days_ahead: int = 14
) -> DataFrame:
    """Forecast daily rides per city after `history`, alongside actuals and a naive baseline.

    Per-city counts are mostly noise, so weekly seasonality and trend are fitted to the daily totals
    of all cities, and the forecast is allocated by each city's recent share. The seasonal naive
    baseline repeats the last week of the history.
    """
    full_period = Period(history.start, history.end + timedelta(days=days_ahead))
    day = col("day")
    daily_df = materialize(
        rides.filter(
            full_period.contains("booking_date") & col("pickup_city_id").isNotNull()
        )
        .groupBy(
            "pickup_city_id", datediff("booking_date", lit(history.start)).alias("day")
        )
        .count()
    )
    history_df = daily_df.filter(day < history.length)
    totals = np.zeros(history.length)
    for day_index, total in history_df.groupBy("day").sum("count").collect():
        totals[day_index] = total

    decay_weights = 0.5 ** (
        (history.length - np.arange(history.length)) / SHARE_HALF_LIFE_DAYS
    )
    weighted_count = F.sum(
        col("count") * F.pow(0.5, (history.length - day) / SHARE_HALF_LIFE_DAYS)
    )
    shares_df = history_df.groupBy("pickup_city_id").agg(
        (weighted_count / float(decay_weights @ totals)).alias("share")
    )
    forecast_totals = lit(_extrapolate(totals, days_ahead).tolist())
    forecasts_df = shares_df.select(
        "*", posexplode(forecast_totals).alias("ahead", "total")
    ).select(
        "pickup_city_id",
        (history.length + col("ahead")).alias("day"),
        (history.length - 7 + col("ahead") % 7).alias("baseline_day"),
        (col("share") * col("total")).alias("forecast_rides"),
    )
    for day_column, count_column in (
        ("day", "actual_rides"),
        ("baseline_day", "baseline_rides"),
    ):
        counts_df = daily_df.toDF("pickup_city_id", day_column, count_column)
        forecasts_df = forecasts_df.join(
            counts_df, ["pickup_city_id", day_column], "left"
        ).fillna(0, count_column)
    return forecasts_df.select(
        "pickup_city_id",
        date_add(lit(history.start), day).alias("forecast_date"),
        *("actual_rides", "baseline_rides", "forecast_rides"),
    )


def _extrapolate(totals: np.ndarray, days_ahead: int) -> np.ndarray:
    """Forecast a daily series from weekday and trend, downweighting holiday and outage outliers."""
    days = np.arange(len(totals) + days_ahead)
    first_nonzero = int(np.argmax(totals > 0))
    has_trend = len(totals) - first_nonzero >= _MIN_TREND_DAYS
    design = np.column_stack(
        [np.eye(7)[days % 7], (days / len(totals) - 1) * has_trend]
    )
    x_train = design[first_nonzero : len(totals)]
    y_train = np.log(totals[first_nonzero:] + 0.5)
    level = np.median(y_train)
    weights = np.ones(len(y_train))
    for _ in range(_IRLS_ITERATIONS):
        coefficients = np.linalg.lstsq(
            x_train * weights[:, None], (y_train - level) * weights
        )[0]
        abs_residuals = np.abs(y_train - level - x_train @ coefficients) + 1e-9
        weights = np.sqrt(
            np.minimum(1, _HUBER_THRESHOLD * np.median(abs_residuals) / abs_residuals)
        )
    return np.maximum(np.exp(level + design[len(totals) :] @ coefficients) - 0.5, 0)
