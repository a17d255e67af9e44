"""Approximate queries with documented error bounds, and stratified sampling."""

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.geo import TRIP_COORD_COLUMNS
from cabtally.jobs.sketches import sketch_table, store_daily_sketches
from cabtally.operators import sketches
from cabtally.operators.places import frequent_routes
from cabtally.operators.snapshot_audit import distinct_id_estimates
from cabtally.plans.inputs import read_clean_trips
from cabtally.plans.shared_sql import LOCATED_TRIPS
from cabtally.sources.raw_zone import TableZone
from cabtally.workspace import new_scratch_path


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail duration percentiles per vendor and year, within n/10000 ranks.

    Each estimate is an observed duration, and ``trip_count`` is the exact n.
    """
    trips = read_clean_trips(spark, data_dir, ["vendor_id"])
    return sketches.approx_percentiles(trips, ["vendor_id", "year"])


def approx_rolling_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 90-day median and 95th percentile from stored daily sketches.

    Returns one row per UTC day with a pickup. The count is exact, and both estimates have a rank
    error well under 2%.
    """
    table = sketch_table(spark, new_scratch_path(spark, "sketches"))
    store_daily_sketches(table, read_clean_trips(spark, data_dir))
    return sketches.rolling_percentiles(table.read())


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct trip ids per snapshot and cumulatively across snapshots.

    Ids are counted before cleaning, excluding nulls. The standard error is under 1%, and
    ``parsed_rows`` is exact.
    """
    zone = TableZone(spark, data_dir)
    return distinct_id_estimates(zone.listing, zone.read_all(["id"]))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least one in 2,000 trips.

    Routes are defined as in ``route_durations``, and ``total_trips`` counts trips with a valid
    route. ``estimated_trips`` is currently exact, but callers should allow an error of
    ``total_trips`` / 4,000.
    """
    return frequent_routes(read_clean_trips(spark, data_dir, TRIP_COORD_COLUMNS))


APPROX_FREQUENT_ROUTES_SQL = f"""
WITH {LOCATED_TRIPS}
SELECT from_x, from_y, to_x, to_y, count(*) AS estimated_trips,
    (SELECT count(*) FROM located) AS total_trips
FROM located GROUP BY from_x, from_y, to_x, to_y HAVING estimated_trips * 2000 >= total_trips
"""


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of trips, stratified by quarter.

    Every quarter contributes at least one trip, and its sample weights sum to its actual trip
    count. The same input always produces the same sample.
    """
    return sketches.stratified_sample(read_clean_trips(spark, data_dir))
