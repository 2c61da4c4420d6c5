"""Queries that train and apply models on ride data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.functions.time import Period
from farelake.models.anomalies import compute_anomaly_scores
from farelake.models.booking import (
    CancellationRisk,
    RideDuration,
    split_by_booking_date,
)
from farelake.models.demand import forecast_city_demand
from farelake.models.staging_points import find_staging_points
from farelake.queries.inputs import START_DATE, load_rides, resolve_work_dir
from farelake.schema import STATUS

SCORE_FROM = date(2025, 4, 1)
HISTORY_END = date(2025, 4, 16)


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    score_from: date = SCORE_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a cancellation risk model on rides before `score_from`, and score the rest."""
    train_df, scoring_df = split_by_booking_date(
        load_rides(spark, data_dir, STATUS), score_from
    )
    model = CancellationRisk(
        spark, f"{resolve_work_dir(spark, folder)}/cancellation_risk"
    )
    model.train(train_df)
    return model.score(scoring_df)


def ride_duration_model(
    spark: SparkSession,
    data_dir: str,
    score_from: date = SCORE_FROM,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a trip duration model on rides before `score_from`, and score later rides."""
    train_df, scoring_df = split_by_booking_date(
        load_rides(spark, data_dir, STATUS), score_from
    )
    model = RideDuration(spark, f"{resolve_work_dir(spark, folder)}/ride_duration")
    model.train(train_df)
    return model.score(model.measurable(scoring_df))


def city_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = HISTORY_END,
) -> DataFrame:
    """Forecast daily bookings per city for two weeks after `end_date`, with baseline and actual."""
    return forecast_city_demand(
        load_rides(spark, data_dir), Period(start_date, end_date)
    )


def pickup_staging_points(
    spark: SparkSession, data_dir: str, per_city: int = 5
) -> DataFrame:
    """Find driver staging points close to each city's pickup locations."""
    return find_staging_points(load_rides(spark, data_dir), per_city)


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for completed rides to support fraud review."""
    return compute_anomaly_scores(load_rides(spark, data_dir, STATUS))
