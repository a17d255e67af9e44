"""Predict trip duration from features available at pickup."""

from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expr,
    floor,
    get,
    greatest,
    hour,
    isnotnull,
    lit,
    log,
    percentile_approx,
    when,
    zeroifnull,
)

from cabtally.functions.geo import grid_cell, distance_km, is_valid_route
from cabtally.functions.times import is_weekend
from cabtally.models.evaluation import Evaluation
from cabtally.operators.keys import prepare_lookup
from cabtally.workspace import materialize, materialized

# Added to every distance so that the logarithm is defined for zero-distance trips.
_MIN_DISTANCE_KM = 0.01

# Knots of the linear spline over ln(km).
_KNOTS = (-5.0, -3.0, -2.0, -1.0, 0.0, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0)

# Training trips are binned by ln(km), with every knot on a bin edge.
_STEPS_PER_LOG_KM = 4

# 24 weekday hours followed by 24 weekend hours.
_NUM_HOUR_CATEGORIES = 48

_AREAS_PER_DEGREE = 20

# Area and hour effects are shrunk toward zero with this many pseudo-observations.
_PRIOR_TRIPS = 3.0


def duration_features() -> dict[str, Column]:
    """Return the three feature columns, which are null unless both trip endpoints are valid."""
    x, y = grid_cell("pickup", _AREAS_PER_DEGREE)
    features = {
        "log_km": log(distance_km() + _MIN_DISTANCE_KM),
        "hour_kind": is_weekend("pickup_ts").cast("int") * 24 + hour("pickup_ts"),
        "area": x * 360 * _AREAS_PER_DEGREE + y,
    }
    return {name: when(is_valid_route(), feature) for name, feature in features.items()}


class DurationModel(NamedTuple):
    """Model of log duration as a spline over log distance plus hour and pickup area effects."""

    log_seconds: Column
    area_effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel | None":
        """Fit on ``duration_features`` and ``trip_duration``; return None if no trip has features.

        Trips are binned by distance and hour, and a weighted ridge regression is fitted to the
        bins, whose number does not grow with the trip count. Pickup area effects are estimated from
        the residuals. Both stages use medians, which limits the influence of outliers such as stuck
        meters without filtering out any durations.
        """
        valid_trips = trips.filter(isnotnull("log_km"))
        log_duration = log("trip_duration")
        distance_bin = floor(col("log_km") * _STEPS_PER_LOG_KM).alias("step")
        binned = valid_trips.groupBy(distance_bin, "hour_kind").agg(
            count("*").alias("trips"),
            _median(col("log_km")).alias("log_km"),
            _median(log_duration).alias("label"),
        )
        with materialized(binned, "pools") as bins:
            trip_count = bins.agg(F.sum("trips")).first()[0]
            if trip_count is None:
                return None
            regression = (
                _build_pipeline(trip_count).fit(_prepare_features(bins)).stages[-1]
            )
        weights = regression.coefficients.toArray().tolist()
        log_seconds = (
            regression.intercept
            + sum(
                slope * hinge
                for slope, hinge in zip(weights, _hinge_features().values())
            )
            + get(_double_array(weights[len(_KNOTS) :]), "hour_kind")
        )
        shrinkage_factor = count("*") / (count("*") + _PRIOR_TRIPS)
        area_effect = (_median(log_duration - log_seconds) * shrinkage_factor).alias(
            "area_effect"
        )
        return cls(
            log_seconds, prepare_lookup(valid_trips.groupBy("area").agg(area_effect))
        )

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add a finite, positive predicted duration, or null if ``duration_features`` are null."""
        seconds = exp(self.log_seconds + zeroifnull("area_effect"))
        joined = trips.join(self.area_effects, "area", "left")
        return joined.withColumn(output_col, seconds).drop("area_effect")


def evaluate_duration_model(trips: DataFrame, cutoff: date) -> Evaluation:
    """Train on the clean trips before ``cutoff`` and evaluate on the rest.

    The metric is the mean absolute log error; the constant baseline is the training median.
    """
    base_cols = ["id", "pickup_ts", "trip_duration"]
    features = duration_features()
    features_df = (
        trips.filter(is_valid_route())
        .withColumns(features)
        .select(*base_cols, *features)
    )
    features_df = materialize(features_df, "features")
    is_train = col("pickup_ts") < lit(cutoff).cast("timestamp")
    train_df = features_df.filter(is_train)
    test_df = features_df.filter(~is_train)

    model = DurationModel.fit(train_df)
    if model is None:
        null_prediction = lit(None).cast("double").alias("predicted_seconds")
        return Evaluation(
            test_df.select(*base_cols, null_prediction), None, None
        ).report("Trip duration")
    predictions = model.predict(test_df, "predicted_seconds").select(
        *base_cols, "predicted_seconds"
    )
    median = train_df.agg(percentile_approx("trip_duration", 0.5)).first()[0]
    errors = predictions.agg(
        _mean_abs_log_error(col("predicted_seconds")), _mean_abs_log_error(lit(median))
    )
    return Evaluation(predictions, *errors.first()).report("Trip duration")


def _median(value: Column) -> Column:
    """Average the two approximate middle values, since the lower alone would bias small groups."""
    middle = percentile_approx(value, [0.5, 0.5 + 1e-9])
    return (middle[0] + middle[1]) / 2


def _build_pipeline(trip_count: int) -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCol="hour_kind", outputCol="hours", dropLast=False),
            VectorAssembler(
                inputCols=[*_hinge_features(), "hours"], outputCol="features"
            ),
            LinearRegression(
                weightCol="trips",
                solver="normal",
                standardization=False,
                regParam=_PRIOR_TRIPS / trip_count,
            ),
        ]
    )


def _hinge_features() -> dict[str, Column]:
    return {
        f"bend_{i}": greatest(col("log_km") - knot, lit(0.0))
        for i, knot in enumerate(_KNOTS)
    }


def _prepare_features(bins: DataFrame) -> DataFrame:
    # Declare all categories so that those unseen in training still get a (zero) coefficient.
    hour_metadata = {"ml_attr": {"type": "nominal", "num_vals": _NUM_HOUR_CATEGORIES}}
    return bins.withMetadata("hour_kind", hour_metadata).withColumns(_hinge_features())


def _double_array(values: list[float]) -> Column:
    # ``lit`` would call the JVM once for each element.
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def _mean_abs_log_error(prediction: Column) -> Column:
    return avg(F.abs(log(prediction / col("trip_duration"))))
