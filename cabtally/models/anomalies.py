"""Anomaly scoring for clean trips, with per-feature explanations.

The score is a sum of surprisals, in nats. Most come from histograms and measure how much rarer a
trip's bin is than that of a typical trip. Duration surprisal comes from the duration model's
residual instead, so that a common fault, such as a stuck meter, is still detected.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    hour,
    lit,
    log,
    log10,
    log1p,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from cabtally.functions.geo import grid_cell, is_valid_point
from cabtally.functions.times import parse_timestamp, seconds_between
from cabtally.models.duration import DurationModel, duration_features
from cabtally.operators.keys import prepare_lookup
from cabtally.workspace import materialize

_CELLS_PER_DEGREE = 20

# Features whose bins subdivide those of a parent feature and are scored conditionally on it.
_CONDITIONING_FEATURES = {"hour_at_place": "pickup_place"}

# Log residuals of the duration model are assumed to follow a Student's t-distribution. Its scale
# is estimated from the geometric mean of their magnitudes, which is robust to outliers.
_DEGREES_OF_FREEDOM = 4
_ERROR_SCALE_FACTOR = math.exp(0.5)
_MIN_ERROR = 0.005

# Minimum surprisal (about a 1-in-20 event) for a feature to be reported as the main reason.
_SURPRISAL_THRESHOLD = 3.0


def anomaly_scores(trips: DataFrame) -> DataFrame:
    """Return one row per clean trip with its ``anomaly_score``, ``main_reason`` and surprisals."""
    base_cols = ["id", "vendor_id", "pickup_ts", "trip_duration"]
    features = duration_features()
    bin_keys = _feature_bin_keys()
    bins = [xxhash64(*keys).alias(f"{name}_bin") for name, keys in bin_keys.items()]
    features_df = trips.withColumns(features).select(*base_cols, *features, *bins)
    features_df = materialize(features_df, "described")
    scored_df = _with_duration_surprisal(
        _with_bin_surprisals(features_df, list(bin_keys)), features_df
    )

    surprisal_cols = ["duration", *bin_keys]
    max_surprisal = greatest(*surprisal_cols)
    reason = coalesce(
        *(when(col(name) == max_surprisal, name) for name in surprisal_cols)
    )
    return scored_df.select(
        *base_cols,
        "expected_seconds",
        sum(map(col, surprisal_cols)).alias("anomaly_score"),
        when(max_surprisal >= _SURPRISAL_THRESHOLD, reason).alias("main_reason"),
        *(col(name).alias(f"{name}_surprise") for name in surprisal_cols),
    )


def _feature_bin_keys() -> dict[str, list[Column]]:
    """Return the expressions that define each feature's histogram bin. Nulls get their own bin."""

    def cell_hash(endpoint: str) -> Column:
        return when(
            is_valid_point(endpoint), xxhash64(*grid_cell(endpoint, _CELLS_PER_DEGREE))
        )

    elapsed_seconds = seconds_between("pickup_ts", parse_timestamp("dropoff_datetime"))
    duration_mismatch = floor(F.abs(elapsed_seconds - col("trip_duration")) / 2)
    return {
        "clock": [ceil(log10(duration_mismatch + 1))],
        "distance": [floor(log1p(exp("log_km")) * 2)],
        "pickup_place": [cell_hash("pickup")],
        "dropoff_place": [cell_hash("dropoff")],
        "hour_at_place": [cell_hash("pickup"), floor(hour("pickup_ts") / 2)],
        "month": [trunc("pickup_ts", "month")],
        "passengers": [col("passenger_count")],
    }


def _with_bin_surprisals(features_df: DataFrame, feature_names: list[str]) -> DataFrame:
    """Build a histogram for each feature and add a surprisal column named after the feature."""
    bins = features_df.select(
        *(col(f"{name}_bin").alias(name) for name in feature_names)
    )
    bin_counts = materialize(
        bins.unpivot([], feature_names, "aspect", "bin")
        .groupBy("aspect", "bin")
        .count(),
        "bins",
    )
    log_count = log("count")
    weighted_mean = F.sum(col("count") * log_count) / F.sum("count")
    mean_log_counts = dict(bin_counts.groupBy("aspect").agg(weighted_mean).collect())

    surprisals = {}
    for name in feature_names:
        # Singleton bins have a log count of 0, so they can be left out of the lookup table.
        multi_trip_bins = bin_counts.filter(
            (col("aspect") == name) & (col("count") > 1)
        )
        lookup_df = multi_trip_bins.select(
            col("bin").alias(f"{name}_bin"), log_count.alias(name)
        )
        features_df = features_df.join(prepare_lookup(lookup_df), f"{name}_bin", "left")
        surprisals[name] = mean_log_counts.get(name, 0.0) - zeroifnull(name)
    surprisals |= {
        name: surprisals[name] - surprisals[parent]
        for name, parent in _CONDITIONING_FEATURES.items()
    }
    return features_df.withColumns(
        {name: greatest(surprisals[name], lit(0.0)) for name in feature_names}
    )


def _with_duration_surprisal(scored_df: DataFrame, features_df: DataFrame) -> DataFrame:
    """Fit the model and add ``expected_seconds`` and the ``duration`` surprisal (0 if no route)."""
    model = DurationModel.fit(features_df)
    if model is None:
        null_double = lit(None).cast("double")
        return scored_df.withColumns(
            {"expected_seconds": null_double, "duration": lit(0.0)}
        )
    error = F.abs(log(col("trip_duration") / col("expected_seconds")))
    geometric_mean = exp(avg(log(error + _MIN_ERROR)))
    (mean_error,) = (
        model.predict(features_df, "expected_seconds").agg(geometric_mean).first()
    )
    scale = (mean_error or _MIN_ERROR) * _ERROR_SCALE_FACTOR
    log_term = log1p(F.pow(error / scale, 2) / _DEGREES_OF_FREEDOM)
    surprisal = zeroifnull(log_term * (_DEGREES_OF_FREEDOM + 1) / 2)
    return model.predict(scored_df, "expected_seconds").withColumn(
        "duration", surprisal
    )
