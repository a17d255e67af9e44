"""Spatial analysis, models and forecasts built on clean trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.geo import TRIP_COORD_COLUMNS, PICKUP_COORD_COLUMNS
from cabtally.models import backtest, clusters, regression
from cabtally.models.anomalies import anomaly_scores
from cabtally.models.demand import evaluate_demand_forecast
from cabtally.models.duration import evaluate_duration_model
from cabtally.operators import places
from cabtally.plans.inputs import read_clean_trips
from cabtally.plans.shared_sql import (
    CLEAN_TRIPS,
    LOCATED_TRIPS,
    percentile_sql,
    valid_point_sql,
)


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of dense grid cells, with their trip count and mean duration.

    Cells are 1/200 of a degree per side and connect at edges and corners, so a hotspot can have any
    shape. Each is identified by its anchor, the cell with the lowest x and then the lowest y.
    """
    return places.pickup_hotspots(
        read_clean_trips(spark, data_dir, PICKUP_COORD_COLUMNS)
    )


PICKUP_HOTSPOTS_SQL = f"""
WITH RECURSIVE {CLEAN_TRIPS},
busy AS MATERIALIZED (
    SELECT floor(pickup_longitude * 200)::INT AS x, floor(pickup_latitude * 200)::INT AS y,
        count(*) AS n, sum(trip_duration) AS seconds
    FROM clean WHERE {valid_point_sql("pickup")} GROUP BY x, y
    QUALIFY n >= 2 AND n * 5000 >= sum(n) OVER ()),
reached AS (
    SELECT x, y, [x, y] AS origin FROM busy
    UNION
    SELECT b.x, b.y, r.origin
    FROM reached r JOIN busy b ON b.x BETWEEN r.x - 1 AND r.x + 1 AND abs(b.y - r.y) <= 1)
SELECT anchor[1] AS anchor_x, anchor[2] AS anchor_y, count(*) AS cells,
    sum(n)::BIGINT AS trip_count, sum(seconds) / sum(n) AS avg_duration_seconds
FROM busy JOIN (SELECT x, y, min(origin) AS anchor FROM reached GROUP BY ALL) USING (x, y)
GROUP BY anchor
"""


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickups into eight clusters with k-means.

    Centroids are initialised from the eight densest 0.1-degree cells and refined for ten
    iterations. Each row gives a cluster's centroid, trip count and mean duration.
    """
    return clusters.pickup_clusters(
        read_clean_trips(spark, data_dir, PICKUP_COORD_COLUMNS)
    )


def duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on distance, weekend and daytime features for each quarter.

    Fits ordinary least squares on log duration. Coefficients are null for a quarter with collinear
    predictors or fewer than ten trips with valid coordinates.
    """
    return regression.duration_regression(
        read_clean_trips(spark, data_dir, TRIP_COORD_COLUMNS)
    )


def route_median_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter's route medians as predictions of the next quarter's durations.

    Routes with fewer than three trips fall back to the quarter's overall median. Errors are in
    seconds, and ``route_predictions`` counts the trips that did not need the fallback.
    """
    return backtest.route_median_backtest(
        read_clean_trips(spark, data_dir, TRIP_COORD_COLUMNS)
    )


ROUTE_MEDIAN_BACKTEST_SQL = f"""
WITH {LOCATED_TRIPS},
routed AS (
    SELECT *, year * 4 + quarter AS number, [from_x, from_y, to_x, to_y] AS route FROM located),
by_route AS (
    SELECT number + 1 AS number, route, {percentile_sql("trip_duration", 50)} AS route_median
    FROM routed GROUP BY ALL HAVING count(*) >= 3),
by_quarter AS (
    SELECT number + 1 AS number, {percentile_sql("trip_duration", 50)} AS quarter_median
    FROM routed GROUP BY ALL)
SELECT year, quarter, count(*) AS trip_count, count(route_median) AS route_predictions,
    avg(miss) AS mean_abs_error, {percentile_sql("miss", 50)} AS median_abs_error
FROM (SELECT *, abs(coalesce(route_median, quarter_median) - trip_duration) AS miss
      FROM routed JOIN by_quarter USING (number) LEFT JOIN by_route USING (number, route))
GROUP BY year, quarter
"""


def predict_trip_duration(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict durations for trips on or after ``cutoff`` with a model trained on earlier trips.

    Features come only from a trip's coordinates and pickup time, so trips with invalid coordinates
    are excluded. Prints the error of the model and of a constant median baseline.
    """
    trips = read_clean_trips(spark, data_dir, TRIP_COORD_COLUMNS)
    return evaluate_duration_model(trips, cutoff).predictions


def forecast_daily_trips(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 10, 1),
    days: int = 92,
) -> DataFrame:
    """Return forecast and actual trip counts per vendor for each day of a quarter.

    Trains only on trips before ``first_day`` and forecasts only vendors with training data.
    Prints the error of the model and of a constant daily mean baseline.
    """
    trips = read_clean_trips(spark, data_dir, ["vendor_id"])
    return evaluate_demand_forecast(trips, first_day, days).predictions


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean trip for duration, location and time anomalies, with the main reason.

    ``anomaly_score`` is near 0 for a typical trip and grows with the logarithm of its rarity. It is
    the sum of the ``_surprise`` columns, and ``main_reason`` names the largest notable component.
    """
    columns = ["vendor_id", "dropoff_datetime", "passenger_count", *TRIP_COORD_COLUMNS]
    return anomaly_scores(read_clean_trips(spark, data_dir, columns))
