"""Multivariate anomaly detection on ride fare, distance, duration, wait time and tip."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from farelake.functions.numbers import signed_log
from farelake.storage.scratch import materialize

MEASURES = (
    "total_fare",
    "distance_miles",
    "duration_minutes",
    "wait_minutes",
    "tip_amount",
)
ANOMALY_THRESHOLD = 2.5

_MIN_VARIANCE = 1e-4
_NUM_MEASURES = len(MEASURES)


def compute_anomaly_scores(rides: DataFrame) -> DataFrame:
    """Score each completed ride and identify the measure least consistent with the others.

    The score is the log-scale Mahalanobis distance, normalised for the number of non-null measures:
    about 1 for a typical ride. A high fare is thus anomalous for a short trip but not a long one.
    The distribution is refitted without the suspicious rides so that fraud cannot mask itself.
    """
    measures_df = materialize(rides.filter("is_completed").select("ride_id", *MEASURES))
    non_null_df = measures_df.dropna(subset=list(MEASURES))
    initial_scores_df = _scored(
        non_null_df, *_compute_mean_and_covariance(non_null_df, among="true")
    )
    return _scored(
        measures_df,
        *_compute_mean_and_covariance(initial_scores_df, among="NOT is_suspicious"),
    )


def _scored(rides: DataFrame, means: list[float], covariance: np.ndarray) -> DataFrame:
    non_null_mask = sum(
        2**i * col(name).isNotNull().cast("int") for i, name in enumerate(MEASURES)
    )
    deviations = [
        zeroifnull(signed_log(name) - mean) for name, mean in zip(MEASURES, means)
    ]
    precisions = np.array(
        [_precision_matrix(covariance, mask) for mask in range(2**_NUM_MEASURES)]
    )
    deviations_df = rides.withColumns(
        {"known": non_null_mask, "offset": array(*deviations)}
    ).withColumn("precision", expr(_sql_array(precisions))[col("known")])

    indices = range(_NUM_MEASURES)
    weighted_deviations = (
        " + ".join(f"precision[{i}][{j}] * offset[{j}]" for j in indices)
        for i in indices
    )
    squared_distance = expr(" + ".join(f"offset[{i}] * pull[{i}]" for i in indices))
    score = sqrt(
        greatest(squared_distance, lit(0)) / greatest(bit_count("known"), lit(1))
    )
    residuals = (
        struct(
            expr(f"try_divide(abs(pull[{i}]), sqrt(precision[{i}][{i}]))").alias(
                "misfit"
            ),
            when(col(name).isNotNull(), name).alias("name"),
        )
        for i, name in enumerate(MEASURES)
    )
    return deviations_df.withColumn(
        "pull", expr(f"array({', '.join(weighted_deviations)})")
    ).select(
        *rides.columns,
        score.alias("anomaly_score"),
        greatest(*residuals)["name"].alias("main_factor"),
        (score > ANOMALY_THRESHOLD).alias("is_suspicious"),
    )


def _compute_mean_and_covariance(
    rides: DataFrame, among: str
) -> tuple[list[float], np.ndarray]:
    """Return the log-scale means and covariance for rides matching the SQL predicate `among`."""
    scaled_df = rides.withColumns({name: signed_log(name) for name in MEASURES})
    terms = [*MEASURES, *(f"{a} * {b}" for a in MEASURES for b in MEASURES)]
    averages = (f"zeroifnull(avg({term}) FILTER (WHERE {among}))" for term in terms)
    moments = scaled_df.selectExpr(*averages).first()
    means = list(moments[:_NUM_MEASURES])
    second_moments = np.reshape(moments[_NUM_MEASURES:], (_NUM_MEASURES, _NUM_MEASURES))
    return means, second_moments - np.outer(means, means) + _MIN_VARIANCE * np.eye(
        _NUM_MEASURES
    )


def _precision_matrix(covariance: np.ndarray, mask: int) -> np.ndarray:
    """Return the inverse covariance of the measures in the bitmask, with zeros for missing ones."""
    indices = [i for i in range(_NUM_MEASURES) if mask >> i & 1]
    precision = np.zeros_like(covariance)
    precision[np.ix_(indices, indices)] = np.linalg.inv(
        covariance[np.ix_(indices, indices)]
    )
    return precision


def _sql_array(values: np.ndarray) -> str:
    if values.ndim == 0:
        return f"{float(values)!r}D"
    return f"array({', '.join(map(_sql_array, values))})"
