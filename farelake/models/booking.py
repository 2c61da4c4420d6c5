"""Booking-time predictions of cancellation risk and ride duration.

Both are regularised linear models over features known at booking time. They train on the full
input without shuffling the rides, and are persisted as Spark ML models.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    exp,
    lit,
    log,
    nvl,
    weekday,
    zeroifnull,
)

from farelake.functions.numbers import signed_log
from farelake.storage import files
from farelake.storage.scratch import materialize

_NUMERIC_FEATURES = ("surge", "log_miles", "log_miles_squared", "intercity")
_TYPICAL_MILES = 4.0


def split_by_booking_date(
    rides: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Split rides into those booked before `holdout_start` and those booked on or after it."""
    is_training = col("booking_date") < holdout_start
    return rides.filter(is_training), rides.filter(~is_training)


def _log_compress(value: Column) -> Column:
    """Apply an asinh transform: nearly linear up to about 4, then logarithmic, never saturating."""
    return 4 * asinh(value / 4)


def booking_features() -> list[Column]:
    """Build non-null features, compressing numeric ones monotonically to limit outlier influence."""
    miles = nvl("distance_miles", lit(_TYPICAL_MILES))
    surge = nvl("surge_multiplier", lit(1))
    log_miles = _log_compress(signed_log(miles) - math.log1p(_TYPICAL_MILES))
    is_weekend = (weekday("booking_date") >= 5).cast("int")
    is_intercity = col("pickup_city_id") != col("dropoff_city_id")
    categorical_features = {
        "city": col("pickup_city_id"),
        "vehicle": col("vehicle_type_id"),
        "payment": col("payment_method_id"),
        "hour": col("booking_hour"),
        "hour_and_day_type": col("booking_hour") + 24 * is_weekend,
    }
    numeric_features = {
        "surge": _log_compress(4 * signed_log((surge - 1) / 4)),
        "log_miles": log_miles,
        "log_miles_squared": _log_compress(log_miles * log_miles),
        "intercity": zeroifnull(is_intercity.cast("double")),
    }
    return [
        *(
            nvl(x.cast("string"), lit("none")).alias(name)
            for name, x in categorical_features.items()
        ),
        *(value.alias(name) for name, value in numeric_features.items()),
    ]


@dataclass(frozen=True)
class _BookingModel:
    """Base class for models that save a new version under `path` on each training run.

    Scoring uses the latest complete version, or a constant until trained on at least one ride.
    """

    spark: SparkSession
    path: str

    def _fit(
        self,
        rides: DataFrame,
        label: Column,
        categorical_columns: list[str],
        estimator: Estimator,
    ) -> None:
        training_df = materialize(
            rides.select(label.alias("label"), *booking_features())
        )
        if training_df.isEmpty():
            return
        index_columns = [f"{name}_index" for name in categorical_columns]
        vector_columns = [f"{name}_vector" for name in categorical_columns]
        stages = [
            # Categories unseen during training map to a separate index with zero weight.
            StringIndexer(
                inputCols=categorical_columns,
                outputCols=index_columns,
                handleInvalid="keep",
            ),
            OneHotEncoder(
                inputCols=index_columns, outputCols=vector_columns, dropLast=False
            ),
            VectorAssembler(
                inputCols=[*_NUMERIC_FEATURES, *vector_columns], outputCol="features"
            ),
            estimator,
        ]
        version = self._latest("versions") + 1
        Pipeline(stages=stages).fit(training_df).save(f"{self.path}/versions/{version}")
        files.create_text(self.spark, f"{self.path}/complete/{version}")

    def _predict(
        self, rides: DataFrame, output_column: str, prediction: Column, default: float
    ) -> DataFrame:
        version = self._latest("complete")
        if not version:
            return rides.withColumn(output_column, lit(default))
        model = PipelineModel.load(f"{self.path}/versions/{version}")
        return model.transform(rides.select("*", *booking_features())).withColumn(
            output_column, prediction
        )

    def _latest(self, folder: str) -> int:
        return max(
            map(int, files.list_names(self.spark, f"{self.path}/{folder}")), default=0
        )


def _was_cancelled() -> Column:
    return coalesce("is_cancelled", lit(False))


class CancellationRisk(_BookingModel):
    """Logistic regression that predicts whether a ride will be cancelled."""

    def train(self, rides: DataFrame) -> None:
        categorical_columns = ["city", "vehicle", "payment", "hour"]
        estimator = LogisticRegression(regParam=0.003, maxIter=50, tol=1e-5)
        self._fit(
            rides, _was_cancelled().cast("double"), categorical_columns, estimator
        )

    def score(self, rides: DataFrame) -> DataFrame:
        """Return ride_id, the actual `cancelled` label and `cancel_probability`."""
        scored_df = self._predict(
            rides, "cancel_probability", vector_to_array("probability")[1], 0.5
        )
        return scored_df.select(
            "ride_id", _was_cancelled().alias("cancelled"), "cancel_probability"
        )


class RideDuration(_BookingModel):
    """Linear regression on log duration, since city and rush hour effects are multiplicative."""

    @staticmethod
    def measurable(rides: DataFrame) -> DataFrame:
        return rides.filter(
            "is_completed AND distance_miles > 0 AND duration_minutes > 0"
        )

    def train(self, rides: DataFrame) -> None:
        categorical_columns = ["city", "vehicle", "hour_and_day_type"]
        estimator = LinearRegression(regParam=0.001, solver="normal")
        self._fit(
            self.measurable(rides),
            log("duration_minutes"),
            categorical_columns,
            estimator,
        )

    def score(self, rides: DataFrame) -> DataFrame:
        """Return ride_id, the actual `duration_minutes` if known, and `predicted_minutes`."""
        scored_df = self._predict(rides, "predicted_minutes", exp("prediction"), 15.0)
        return scored_df.select("ride_id", "duration_minutes", "predicted_minutes")
