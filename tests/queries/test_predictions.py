"""Evaluate models on rides held out from training."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date, lit

from farelake.functions.time import Period
from farelake.models.anomalies import compute_anomaly_scores
from farelake.models.booking import (
    CancellationRisk,
    RideDuration,
    booking_features,
    split_by_booking_date,
)
from farelake.models.demand import forecast_city_demand
from farelake.models.staging_points import find_staging_points
from farelake.queries import predictions
from farelake.queries.inputs import load_rides
from farelake.schema import STATUS
from tests.builders import make_dataframe
from tests.comparison import assert_same_table, count_row_occurrences, collect_records

pytestmark = pytest.mark.concurrent


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, large_dir):
    scored_pdf = (
        predictions.cancellation_risk_model(spark, large_dir).toArrow().to_pandas()
    )
    num_positives = scored_pdf.cancelled.sum()
    num_negatives = (~scored_pdf.cancelled).sum()
    mean_rank = scored_pdf.cancel_probability.rank()[scored_pdf.cancelled].mean()
    roc_auc = (mean_rank - (num_positives + 1) / 2) / num_negatives
    assert roc_auc >= 0.75
    assert scored_pdf.cancel_probability.mean() == pytest.approx(
        scored_pdf.cancelled.mean(), abs=0.05
    )


def test_duration_mae_is_at_most_half_of_median_baseline(spark, sample_dir):
    scored_pdf = (
        predictions.ride_duration_model(spark, sample_dir).toArrow().to_pandas()
    )
    rides_df = RideDuration.measurable(load_rides(spark, sample_dir, STATUS))
    train_df, test_df = split_by_booking_date(rides_df, predictions.SCORE_FROM)
    median = train_df.select(F.median("duration_minutes")).first()[0]
    assert len(scored_pdf) == test_df.count()
    mae = (scored_pdf.predicted_minutes - scored_pdf.duration_minutes).abs().mean()
    assert mae <= (median - scored_pdf.duration_minutes).abs().mean() / 2


@pytest.mark.parametrize(
    "model, prediction",
    [(CancellationRisk, "cancel_probability"), (RideDuration, "predicted_minutes")],
)
def test_saved_model_scores_edge_case_rides_without_target_leakage(
    spark, tmp_path, odd_dir, model, prediction
):
    train_df, test_df = split_by_booking_date(
        load_rides(spark, odd_dir, STATUS), date(2025, 3, 9)
    )
    model_path = f"{tmp_path}/model"
    model(spark, model_path).train(test_df)
    model(spark, model_path).train(train_df.where("pickup_city_id != 2"))
    outcome_overrides = {
        "is_cancelled": lit(True),
        "duration_minutes": lit(1),
        "driver_id": lit(""),
    }
    scores = [
        model(spark, model_path).score(rides_df).select("ride_id", prediction).toArrow()
        for rides_df in (test_df, test_df.withColumns(outcome_overrides))
    ]
    assert_same_table(*scores)
    assert len(scores[0]) == test_df.count()
    assert all(0 < row[prediction] < np.inf for row in collect_records(scores[0]))


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = (
        predictions.city_demand_forecast(spark, sample_dir).toArrow().to_pandas()
    )
    assert set(forecast_pdf.groupby("pickup_city_id").size()) == {14}
    forecast_sse, baseline_sse = (
        ((forecast_pdf[column] - forecast_pdf.actual_rides) ** 2).sum()
        for column in ("forecast_rides", "baseline_rides")
    )
    assert forecast_sse <= 0.8 * baseline_sse


def test_forecast_captures_weekly_seasonality_and_ignores_outage_and_future_data(spark):
    history = Period(date(2025, 1, 6), date(2025, 3, 2))
    days = [history.start + timedelta(days=n) for n in range(history.length) if n != 50]
    rides = [(1, day) for day in days for _ in range(60 if day.weekday() == 5 else 20)]
    rides += [(1, date(2025, 3, 4))] * 500 + [
        (2, date(2025, 3, 4)),
        (None, history.end),
        (1, None),
    ]
    bookings_df = make_dataframe(spark, "pickup_city_id int, booking_date date", rides)
    forecast_df = forecast_city_demand(bookings_df, history, days_ahead=7)
    forecast = forecast_df.sort("forecast_date").toArrow().to_pydict()
    assert forecast["forecast_rides"] == pytest.approx(
        [20, 20, 20, 20, 20, 60, 20], rel=0.02
    )
    assert forecast["baseline_rides"] == [20, 0, 20, 20, 20, 60, 20]
    assert forecast["actual_rides"] == [0, 500, 0, 0, 0, 0, 0]


def test_staging_points_recover_clusters_and_assign_pickups_to_nearest_centroid(spark):
    rng = random.Random(10)
    hubs = [(40, -38), (40.2, -38), (40, -38.3), (40.5, -37.5), (39.6, -38.4)]
    pickups_by_city = {
        1: [(rng.gauss(lat, 0.01), rng.gauss(lon, 0.01)) for lat, lon in hubs * 60],
        2: [(1.0, 1.0)] * 9 + [(2.0, 1.0)],
        3: [(5.0, 5.0)],
        4: [(1e-9 * n, 0.0) for n in range(6)] + [(80.0, 170.0)],
    }
    rows = [
        (city, *point) for city, points in pickups_by_city.items() for point in points
    ]
    rows += [(None, 1.0, 1.0), (1, None, 1.0)]
    schema = "pickup_city_id int, pickup_latitude double, pickup_longitude double"
    result_pdf = (
        find_staging_points(make_dataframe(spark, schema, rows))
        .sort("point_no")
        .toArrow()
        .to_pandas()
    )
    assert set(result_pdf.pickup_city_id) == set(pickups_by_city)
    for city, city_pdf in result_pdf.groupby("pickup_city_id"):
        centroids = list(zip(city_pdf.latitude, city_pdf.longitude))
        assert centroids == sorted(set(centroids)) and len(centroids) == min(
            5, len(set(pickups_by_city[city]))
        )
        squared_distances = (
            (np.array(pickups_by_city[city])[:, None] - np.array(centroids)) ** 2
        ).sum(axis=2)
        assert list(city_pdf.rides) == list(
            np.bincount(squared_distances.argmin(axis=1))
        )
        assert city_pdf.squared_error.sum() == pytest.approx(
            squared_distances.min(axis=1).sum()
        )
    assert list(result_pdf.rides[result_pdf.pickup_city_id == 1]) == [60] * 5


def test_remaining_staging_points_cover_distinct_hubs_despite_distant_outlier(spark):
    rng = random.Random(12)
    hubs = np.array([(40, -38), (40.2, -38), (40, -38.3), (40.5, -37.5), (39.6, -38.4)])
    rows = [
        (1, rng.gauss(lat, 0.01), rng.gauss(lon, 0.01)) for lat, lon in [*hubs] * 100
    ]
    schema = "pickup_city_id int, pickup_latitude double, pickup_longitude double"
    centroids = set(
        count_row_occurrences(
            find_staging_points(make_dataframe(spark, schema, [*rows, (1, 0, 0)])),
            "latitude",
            "longitude",
        )
    )
    covered_hubs = {
        np.square(hubs - centroid).sum(axis=1).argmin()
        for centroid in centroids - {(0, 0)}
    }
    assert len(centroids) == 5 and len(covered_hubs) == 4


def test_booking_features_avoid_id_collisions_and_value_clipping(spark):
    schema = "pickup_city_id int, distance_miles double, surge_multiplier double"
    rides_df = make_dataframe(
        spark,
        schema,
        [(1, 0.01, 0.5), (257, 0.1, 11), (513, 300, 12), (-1, 1e300, 1e300)],
    )
    constant_columns = dict.fromkeys(
        ["dropoff_city_id", "vehicle_type_id", "payment_method_id"], lit(1)
    )
    bookings_df = rides_df.withColumns(
        {**constant_columns, "booking_hour": lit(1), "booking_date": current_date()}
    )
    features = bookings_df.select(booking_features()).toArrow()
    assert [
        len(count_row_occurrences(features, name))
        for name in ("city", "log_miles", "surge")
    ] == [4, 4, 4]


def test_flags_injected_anomalies_but_not_normal_long_trip(spark):
    rng = random.Random(11)

    def make_normal_ride(ride_id: str, miles: float) -> tuple:
        fare, minutes = (rate * miles * rng.uniform(0.9, 1.1) for rate in (2.5, 3))
        return (
            ride_id,
            True,
            fare,
            miles,
            round(minutes),
            rng.uniform(2, 8),
            rng.uniform(0, 3),
        )

    rides = [make_normal_ride(f"r{n}", rng.uniform(2, 20)) for n in range(500)]
    rides += [
        make_normal_ride("long", 40),
        ("blank", True, *[None] * 5),
        ("open", False, *[1] * 5),
    ]
    rides += [
        ("overcharged", True, 45, 3, 9, 5, None),
        ("long wait", True, 25, 10, 30, 900, 1),
    ]
    rides += [("wrong clock", True, 25, 10, 30, -1e9, 1)]
    schema = (
        "ride_id string, is_completed boolean, total_fare double, distance_miles double, "
        "duration_minutes int, wait_minutes double, tip_amount double"
    )
    scored_df = compute_anomaly_scores(make_dataframe(spark, schema, rides))
    assert scored_df.where("anomaly_score >= 0").count() == len(rides) - 1
    assert count_row_occurrences(
        scored_df.where("is_suspicious"), "ride_id", "main_factor"
    ) == {
        ("overcharged", "total_fare"): 1,
        ("long wait", "wait_minutes"): 1,
        ("wrong clock", "wait_minutes"): 1,
    }
