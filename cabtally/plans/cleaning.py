"""Cleaning queries and data quality reports for a trip export."""

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.geo import TRIP_COORD_COLUMNS
from cabtally.jobs.quarantine import quarantine_rejected_trips
from cabtally.operators import cleaning, quality
from cabtally.plans.inputs import read_clean_trips
from cabtally.plans.shared_sql import (
    CLEAN_TRIPS,
    LOCATED_TRIPS,
    TRIP_COLUMN_LIST,
    valid_point_sql,
    with_timestamp_sql,
)
from cabtally.schemas import PERIOD, TEXT, TRIP_SCHEMA
from cabtally.sources.tables import read_table
from cabtally.workspace import new_scratch_path


def parse_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's pickup string with its parsed UTC timestamp, year and quarter.

    Accepts ISO-like strings, from a bare year to a timestamp with fractional seconds and a time
    zone (UTC by default). Other strings parse to null. No rows are dropped, so this shows the
    input to cleaning.
    """
    parsed = cleaning.with_pickup_time(read_table(spark, data_dir, "trips"))
    return cleaning.with_period(parsed).select(
        "id", "pickup_datetime", "pickup_ts", *PERIOD
    )


PARSE_PICKUP_TIMES_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT id, pickup_datetime, pickup_ts,
    year(pickup_ts)::INT AS year, quarter(pickup_ts)::INT AS quarter
FROM timed
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips, deduplicated by id, that every summary is built on.

    A row is valid if it has a parseable pickup time and a positive duration. For each id, the valid
    row with the earliest pickup is kept whole, with ties broken by shortest duration. The raw
    columns are unchanged.
    """
    return cleaning.clean_trips(read_table(spark, data_dir, "trips"))


CLEAN_TRIPS_SQL = f"WITH {CLEAN_TRIPS} SELECT * FROM clean"


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows and their reasons to a quarantine directory and read them back.

    The ``reason`` is the first that applies of unreadable_pickup, missing_duration,
    nonpositive_duration and duplicate_id. Rejected and clean rows together make up the full export.
    """
    rows = read_table(spark, data_dir, "trips")
    return quarantine_rejected_trips(rows, new_scratch_path(spark, "quarantine"))


REJECTED_TRIPS_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT {TRIP_COLUMN_LIST}, CASE
    WHEN pickup_ts IS NULL THEN 'unreadable_pickup'
    WHEN trip_duration IS NULL THEN 'missing_duration'
    WHEN trip_duration <= 0 THEN 'nonpositive_duration'
    ELSE 'duplicate_id' END AS reason
FROM (FROM timed EXCEPT ALL SELECT {TRIP_COLUMN_LIST}, pickup_ts FROM clean)
"""


def vendor_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning step, per vendor and overall.

    Ids are deduplicated across vendors, so a row can be dropped as a duplicate of another vendor's.
    ``is_total`` distinguishes the grand total row from the row for the null vendor.
    """
    return cleaning.cleaning_funnel(read_table(spark, data_dir, "trips"))


VENDOR_CLEANING_FUNNEL_SQL = f"""
WITH {CLEAN_TRIPS},
steps AS (
    SELECT vendor_id, 1 AS step FROM timed
    UNION ALL SELECT vendor_id, 2 FROM timed WHERE pickup_ts IS NOT NULL
    UNION ALL SELECT vendor_id, 3 FROM timed
        WHERE pickup_ts IS NOT NULL AND trip_duration IS NOT NULL
    UNION ALL SELECT vendor_id, 4 FROM valid
    UNION ALL SELECT vendor_id, 5 FROM clean)
SELECT grouping(vendor_id) = 1 AS is_total, vendor_id,
    count(*) FILTER (step = 1) AS raw_rows, count(*) FILTER (step = 2) AS with_pickup,
    count(*) FILTER (step = 3) AS with_duration, count(*) FILTER (step = 4) AS positive_rows,
    count(*) FILTER (step = 5) AS clean_rows, clean_rows / nullif(raw_rows, 0) AS kept_share
FROM steps GROUP BY ROLLUP (vendor_id)
"""


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting duplicates that could change a quarterly metric.

    Only valid rows are compared, and only on pickup timestamp and duration. Each result row gives
    the row count, the number of distinct versions and quarters, and the range of both values.
    """
    return quality.id_conflicts(read_table(spark, data_dir, "trips"))


DUPLICATE_ID_CONFLICTS_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT id, count(*) AS copies, count(DISTINCT (pickup_ts, trip_duration)) AS versions,
    count(DISTINCT (year, quarter)) AS quarters,
    min(pickup_ts) AS first_pickup_ts, max(pickup_ts) AS last_pickup_ts,
    min(trip_duration) AS min_duration, max(trip_duration) AS max_duration
FROM valid GROUP BY id HAVING versions > 1
"""


def resubmitted_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that were resubmitted under new ids and so are counted more than once.

    Resubmissions match on vendor, coordinates and duration, with consecutive pickups at most a
    minute apart. Each trip is returned with the id of its group's first trip and the group size.
    """
    return quality.resubmitted_trips(
        read_clean_trips(spark, data_dir, ["vendor_id", *TRIP_COORD_COLUMNS])
    )


RESUBMITTED_TRIP_GROUPS_SQL = f"""
WITH {LOCATED_TRIPS},
gaps AS (
    SELECT id, pickup_ts, signature,
        pickup_ts - lag(pickup_ts) OVER (PARTITION BY signature ORDER BY pickup_ts, id) AS gap
    FROM (SELECT *, dense_rank() OVER (ORDER BY vendor_id, {", ".join(TRIP_COORD_COLUMNS)}, trip_duration)
              AS signature
          FROM located)),
chains AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND)
        OVER (PARTITION BY signature ORDER BY pickup_ts, id) AS chain
    FROM gaps)
SELECT id, pickup_ts,
    first_value(id) OVER (PARTITION BY signature, chain ORDER BY pickup_ts, id) AS first_id,
    count(*) OVER (PARTITION BY signature, chain) AS group_size
FROM chains QUALIFY group_size > 1
"""


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and range of each column in the raw export.

    Returns one row per column. Distinct counts are exact. Numeric columns report their finite
    minimum and maximum, and string columns their maximum length.
    """
    return quality.column_profile(read_table(spark, data_dir, "trips"))


_TEXT_EXTREMES = """NULL::DOUBLE AS min_number, NULL::DOUBLE AS max_number,
    max(length(value))::INT AS max_length"""
_NUMBER_EXTREMES = """min(value::DOUBLE) FILTER (isfinite(value::DOUBLE)) AS min_number,
    max(value::DOUBLE) FILTER (isfinite(value::DOUBLE)) AS max_number, NULL::INT AS max_length"""

TRIP_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{field.name}' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    {_TEXT_EXTREMES if field.dataType == TEXT else _NUMBER_EXTREMES}
FROM (SELECT {field.name} AS value FROM trips)""" for field in TRIP_SCHEMA)


def implausible_trips_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean trips per quarter that fail plausibility checks not enforced by cleaning.

    The checks flag an unparseable dropoff time, a duration inconsistent with the timestamps, no
    passengers, invalid coordinates, and a duration of over a day. A trip can fail several checks.
    """
    columns = ["dropoff_datetime", "passenger_count", *TRIP_COORD_COLUMNS]
    return quality.implausible_by_quarter(read_clean_trips(spark, data_dir, columns))


IMPLAUSIBLE_TRIPS_BY_QUARTER_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT year, quarter, count(*) AS trip_count,
    count(*) FILTER (dropoff_ts IS NULL) AS unreadable_dropoff,
    count(*) FILTER (
        abs(epoch_us(dropoff_ts) - epoch_us(pickup_ts) - trip_duration::BIGINT * 1000000) > 1000000
    ) AS duration_mismatch,
    count(*) FILTER (passenger_count IS NULL OR passenger_count < 1) AS no_passengers,
    count(*) FILTER (NOT {valid_point_sql("pickup")} OR NOT {valid_point_sql("dropoff")}) AS bad_position,
    count(*) FILTER (trip_duration > 86400) AS over_a_day
FROM ({with_timestamp_sql("clean", "dropoff_datetime", "dropoff_ts")})
GROUP BY year, quarter
"""
