"""Staging points for idle drivers, found by distributed k-means over all of each city's pickups.

Each iteration is one pass over the distinct pickup locations, weighted by ride count. It joins them
to their city's current centroids and aggregates a few sums per centroid, so no task has to hold all
of a city's locations. Several trials with different seeds share each pass.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    log,
    max_by,
    min_by,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from farelake.operators.joins import lookup_join
from farelake.storage.scratch import materialize, passing_results

_CITY_COLUMN = "pickup_city_id"
_TRIAL_KEYS = [_CITY_COLUMN, "trial"]
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_NUM_TRIALS = 4
# A trial has converged when an iteration reduces its error by less than this fraction.
_TOLERANCE = 0.002


def find_staging_points(rides: DataFrame, points_per_city: int = 5) -> DataFrame:
    """Return up to `points_per_city` actual pickup locations per city, with assigned ride counts."""
    pickups_df = rides.select(_CITY_COLUMN, "pickup_latitude", "pickup_longitude").toDF(
        _CITY_COLUMN, *_COORDINATE_COLUMNS
    )
    points_df = materialize(
        pickups_df.dropna().groupBy(pickups_df.columns).agg(count("*").alias("weight"))
    )
    with passing_results(rides.sparkSession) as checkpoint:
        trials_df = _init_centroids(points_df, points_per_city, checkpoint)
        while not (active_df := trials_df.filter("moving")).isEmpty():
            trials_df = checkpoint(
                trials_df.filter("NOT moving").unionByName(
                    _update_centroids(points_df, active_df)
                )
            )
        best_points = sort_array(min_by("spots", struct("error", "trial"))).alias(
            "centres"
        )
        best_trials_df = materialize(trials_df.groupBy(_CITY_COLUMN).agg(best_points))
    return (
        _assign_clusters(points_df, best_trials_df)
        .groupBy(_CITY_COLUMN, "point_no", "centre.latitude", "centre.longitude")
        .agg(
            F.sum("weight").alias("rides"),
            _weighted_sum("distance").alias("squared_error"),
        )
    )


def _init_centroids(
    points_df: DataFrame, k: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Initialise centroids with k-means++, sampling in proportion to weight * squared distance."""
    point = struct(*_COORDINATE_COLUMNS)

    def sample_point(weight: Column, seed: int) -> Column:
        # Taking the maximum of weight divided by an exponential variate gives a weighted sample.
        hash_bits = shiftrightunsigned(
            xxhash64(lit(seed), "trial", *_COORDINATE_COLUMNS), 12
        )
        return max_by(point, weight / -log((hash_bits + 0.5) / 2**52))

    trial_points_df = points_df.withColumn(
        "trial", explode(lit(list(range(_NUM_TRIALS))))
    )
    first_centroid = array(sample_point(col("weight"), 0)).alias("centres")
    trials_df = checkpoint(trial_points_df.groupBy(_TRIAL_KEYS).agg(first_centroid))
    for i in range(1, k):
        sample_weight = when(point != col("centre"), col("weight") * col("distance"))
        centroids = array_compact(
            array_append(first("centres"), sample_point(sample_weight, i))
        )
        trials_df = checkpoint(
            _assign_clusters(points_df, trials_df)
            .groupBy(_TRIAL_KEYS)
            .agg(centroids.alias("centres"))
        )
    return trials_df.selectExpr(
        "*", "centres AS spots", "double('inf') AS error", "true AS moving"
    )


def _update_centroids(points_df: DataFrame, trials_df: DataFrame) -> DataFrame:
    """Run one Lloyd iteration: record each centroid's nearest point and recompute cluster means."""
    mean = struct(
        *(
            (_weighted_sum(axis) / F.sum("weight")).alias(axis)
            for axis in _COORDINATE_COLUMNS
        )
    )
    clusters_df = (
        _assign_clusters(points_df, trials_df.select(*_TRIAL_KEYS, "centres"))
        .groupBy(*_TRIAL_KEYS, "point_no")
        .agg(
            mean.alias("mean"),
            min_by(
                struct(*_COORDINATE_COLUMNS), struct("distance", *_COORDINATE_COLUMNS)
            ).alias("spot"),
            _weighted_sum("distance").alias("error"),
        )
    )
    updated_df = clusters_df.groupBy(_TRIAL_KEYS).agg(
        sort_array(collect_list("mean")).alias("means"),
        collect_list("spot").alias("new_spots"),
        F.sum("error").alias("new_error"),
    )
    # A trial with an empty cluster stops and keeps the previous iteration's result.
    has_all_clusters = size("means") == size("centres")
    return updated_df.join(trials_df, _TRIAL_KEYS).select(
        *_TRIAL_KEYS,
        col("means").alias("centres"),
        when(has_all_clusters, col("new_spots")).otherwise(col("spots")).alias("spots"),
        when(has_all_clusters, col("new_error")).otherwise(col("error")).alias("error"),
        (has_all_clusters & (col("new_error") < (1 - _TOLERANCE) * col("error"))).alias(
            "moving"
        ),
    )


def _assign_clusters(points_df: DataFrame, trials_df: DataFrame) -> DataFrame:
    """Add each point's nearest centroid, point_no and squared distance, per trial of its city."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        squared_distance = sum(
            F.pow(col(axis) - centroid[axis], 2) for axis in _COORDINATE_COLUMNS
        )
        point_no = (index + 1).alias("point_no")
        return struct(
            squared_distance.alias("distance"), point_no, centroid.alias("centre")
        )

    nearest = array_min(transform("centres", build_candidate))
    joined_df = lookup_join(points_df, trials_df, [_CITY_COLUMN], "latitude", "inner")
    return joined_df.select("*", inline(array(nearest)))


def _weighted_sum(column: str) -> Column:
    return F.sum(col("weight") * col(column))
