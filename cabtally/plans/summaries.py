"""Exact summary statistics for the clean trips."""

from pyspark.sql import DataFrame, SparkSession

from cabtally.functions.geo import TRIP_COORD_COLUMNS
from cabtally.operators import distribution, summary, timeline
from cabtally.plans.inputs import read_clean_trips
from cabtally.plans.shared_sql import (
    CLEAN_TRIPS,
    LOCATED_TRIPS,
    MEASURES,
    percentile_sql,
)


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clean trip count and the mean and median duration per calendar quarter.

    Quarters are based on UTC pickup time and sorted chronologically; empty quarters are omitted.
    The median is the lower median, so it is always an observed duration.
    """
    return summary.quarterly_summary(read_clean_trips(spark, data_dir))


QUARTERLY_SUMMARY_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT year, quarter, {MEASURES} FROM clean GROUP BY ALL ORDER BY year, quarter
"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip count and mean and median duration by month, quarter, year and overall.

    ``level`` identifies the grain of a row, and finer-grained period columns are null. Every level
    is computed from trip-level data because medians are not additive.
    """
    return summary.period_rollup(read_clean_trips(spark, data_dir))


PERIOD_ROLLUP_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT ['month', 'quarter', 'year', 'all'][bit_count(grouping(year, quarter, month)) + 1] AS level,
    year, quarter, month, {MEASURES}
FROM (SELECT *, month(pickup_ts)::INT AS month FROM clean)
GROUP BY ROLLUP (year, quarter, month) HAVING count(*) > 0
"""


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trip count and mean duration quarter over quarter and year over year.

    Comparisons are ratios, null if the baseline quarter had no trips. Year-over-year ratios control
    for seasonality. ``year_to_date_trips`` is a running total within the calendar year.
    """
    return summary.quarterly_trend(read_clean_trips(spark, data_dir))


QUARTERLY_TREND_SQL = f"""
WITH {CLEAN_TRIPS},
quarters AS (
    SELECT year, quarter, count(*) AS n, avg(trip_duration) AS mean FROM clean GROUP BY ALL)
SELECT q.year, q.quarter, q.n AS trip_count, q.mean AS avg_trip_duration_seconds,
    sum(q.n) OVER (PARTITION BY q.year ORDER BY q.quarter)::BIGINT AS year_to_date_trips,
    q.n / p.n AS count_vs_previous, q.mean / p.mean AS avg_vs_previous,
    q.n / y.n AS count_vs_last_year, q.mean / y.mean AS avg_vs_last_year
FROM quarters q
LEFT JOIN quarters p ON p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
LEFT JOIN quarters y ON y.year = q.year - 1 AND y.quarter = q.quarter
"""


def vendor_quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly measures per vendor, including trip share and rank by volume.

    A trip is attributed to the vendor on its deduplicated record, and null vendor ids form one
    group. Vendors with equal trip counts share a rank.
    """
    return summary.vendor_quarterly_summary(
        read_clean_trips(spark, data_dir, ["vendor_id"])
    )


VENDOR_QUARTERLY_SUMMARY_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY year, quarter) AS trip_share,
    rank() OVER (PARTITION BY year, quarter ORDER BY trip_count DESC)::INT AS volume_rank
FROM (SELECT year, quarter, vendor_id, {MEASURES} FROM clean GROUP BY ALL)
"""


def quarterly_exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles and an outlier-resistant trimmed mean per quarter.

    Percentiles use the nearest-rank method, without interpolation. ``trimmed_mean`` excludes the
    shortest 1% and longest 1% of trips.
    """
    return distribution.exact_percentiles(read_clean_trips(spark, data_dir))


QUARTERLY_EXACT_PERCENTILES_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT year, quarter, count(*) AS trip_count, min(trip_duration) AS min_duration,
    {", ".join(f"{percentile_sql('trip_duration', p)} AS p{p}" for p in (25, 50, 75, 90, 99))},
    max(trip_duration) AS max_duration,
    list_avg(list_sort(list(trip_duration))[count(*) // 100 + 1 : count(*) - count(*) // 100])
        AS trimmed_mean
FROM clean GROUP BY year, quarter
"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a duration histogram per quarter with one-minute buckets and cumulative shares.

    Durations are floored to whole minutes with no upper bound. Empty buckets are omitted.
    """
    return distribution.duration_histogram(read_clean_trips(spark, data_dir))


DURATION_HISTOGRAM_SQL = f"""
WITH {CLEAN_TRIPS}
SELECT year, quarter, whole_minutes, count(*) AS trip_count, max(share) AS cumulative_share
FROM (SELECT year, quarter, trip_duration // 60 AS whole_minutes,
          cume_dist() OVER (PARTITION BY year, quarter ORDER BY trip_duration // 60) AS share
      FROM clean)
GROUP BY ALL
"""


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean trips with outlier durations that skew their quarter's mean.

    Cleaning sets no upper bound on duration. Trips more than three interquartile ranges below their
    quarter's Q1 or above its Q3 are returned with the lower and upper Tukey fences.
    """
    return distribution.duration_outliers(read_clean_trips(spark, data_dir))


DURATION_OUTLIERS_SQL = f"""
WITH {CLEAN_TRIPS},
quartiles AS (
    SELECT year, quarter, {percentile_sql("trip_duration", 25)}::BIGINT AS q1,
        {percentile_sql("trip_duration", 75)}::BIGINT AS q3
    FROM clean GROUP BY ALL)
SELECT id, year, quarter, trip_duration,
    q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM clean JOIN quartiles USING (year, quarter)
WHERE trip_duration < low_fence OR trip_duration > high_fence
"""


def duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the duration distribution between consecutive quarters.

    ``max_gap`` is the two-sample Kolmogorov-Smirnov statistic (0 to 1), and ``gap_at_seconds`` is
    the shortest duration at which it occurs. Both quarters must have trips.
    """
    return distribution.duration_drift(read_clean_trips(spark, data_dir))


DURATION_DRIFT_SQL = f"""
WITH {CLEAN_TRIPS},
pooled AS (
    SELECT q.year, q.quarter, c.trip_duration, c.quarter = q.quarter AS own
    FROM (SELECT DISTINCT year, quarter FROM clean) q
    JOIN clean c ON q.year * 4 + q.quarter - c.year * 4 - c.quarter IN (0, 1)),
gaps AS (
    SELECT year, quarter, trip_duration,
        count(*) FILTER (own) OVER whole AS n, count(*) FILTER (NOT own) OVER whole AS m,
        abs(count(*) FILTER (own) OVER up_to * m - count(*) FILTER (NOT own) OVER up_to * n) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY year, quarter),
        up_to AS (PARTITION BY year, quarter ORDER BY trip_duration))
SELECT year, quarter, n AS trip_count, m AS previous_count, gap / (n * m) AS max_gap,
    trip_duration AS gap_at_seconds
FROM gaps WHERE m > 0
QUALIFY row_number() OVER (PARTITION BY year, quarter ORDER BY gap DESC, trip_duration) = 1
"""


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip counts and seven-day rolling metrics, keeping empty days to expose gaps.

    The series spans the first to the last UTC pickup date. The rolling mean duration is weighted by
    each day's trip count.
    """
    return timeline.daily_volume(read_clean_trips(spark, data_dir))


DAILY_VOLUME_SQL = f"""
WITH {CLEAN_TRIPS},
calendar AS (
    SELECT unnest(generate_series(min(pickup_ts)::DATE, max(pickup_ts)::DATE, INTERVAL 1 DAY))::DATE
        AS pickup_date
    FROM clean),
days AS (
    SELECT pickup_date, count(trip_duration) AS n, sum(trip_duration) AS seconds
    FROM calendar LEFT JOIN clean ON pickup_date = pickup_ts::DATE GROUP BY ALL)
SELECT pickup_date, n AS trip_count, seconds / n AS avg_duration_seconds,
    sum(n) OVER week::BIGINT AS trips_7d,
    sum(seconds) OVER week / sum(n) OVER week AS avg_duration_7d_seconds
FROM days WINDOW week AS (ORDER BY pickup_date ROWS 6 PRECEDING)
"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing.

    A trip is active from pickup for its reported duration and may span midnight. There is one row
    per UTC day with a pickup, and ``peak_at`` is the earliest pickup time that reached the peak.
    """
    return timeline.peak_trips_in_progress(read_clean_trips(spark, data_dir))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH {CLEAN_TRIPS},
levels AS (
    SELECT instant, started, count(*) AS under_way
    FROM (SELECT pickup_ts AS instant, count(*) AS started FROM clean GROUP BY ALL)
    JOIN clean ON pickup_ts <= instant AND instant < pickup_ts + to_seconds(trip_duration)
    GROUP BY ALL)
SELECT instant::DATE AS pickup_date, sum(started)::BIGINT AS trips_started,
    max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels GROUP BY ALL
"""


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip count, duration and speed for each hour of the week.

    Weekdays use ISO numbering (Monday is 1), and hours are UTC. Speed uses great-circle distance
    and only includes trips with valid pickup and dropoff coordinates. Both medians are exact.
    """
    return summary.hour_of_week_profile(
        read_clean_trips(spark, data_dir, TRIP_COORD_COLUMNS)
    )


HOUR_OF_WEEK_PROFILE_SQL = f"""
WITH {LOCATED_TRIPS}
SELECT * FROM (
    SELECT isodow(pickup_ts)::INT AS weekday, hour(pickup_ts)::INT AS hour, {MEASURES}
    FROM clean GROUP BY ALL)
LEFT JOIN (
    SELECT isodow(pickup_ts)::INT AS weekday, hour(pickup_ts)::INT AS hour,
        {percentile_sql("km / (trip_duration / 3600)", 50)} AS median_speed_kmh
    FROM located GROUP BY ALL) USING (weekday, hour)
"""


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean and median duration per origin-destination grid cell pair.

    Cells are 0.01 degrees on each side, and routes are directional. Trips with invalid pickup or
    dropoff coordinates are excluded.
    """
    return summary.route_durations(
        read_clean_trips(spark, data_dir, TRIP_COORD_COLUMNS)
    )


ROUTE_DURATIONS_SQL = f"""
WITH {LOCATED_TRIPS}
SELECT from_x, from_y, to_x, to_y, {MEASURES} FROM located GROUP BY ALL
"""
