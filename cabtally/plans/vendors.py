"""Vendor data completeness and latency, and their impact on quarterly metrics."""

from pyspark.sql import DataFrame, SparkSession

from cabtally.operators import feed, vendors
from cabtally.plans.inputs import read_clean_trips
from cabtally.plans.shared_sql import (
    CLEAN_TRIPS,
    VALID_FEED,
    percentile_sql,
    to_utc_sql,
)
from cabtally.sources.tables import read_table


def vendor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a vendor's trips are likely missing from the export.

    Each row is a range of consecutive days with no trips from a vendor, where at least seven were
    expected based on its usual share of fleet volume.
    """
    return vendors.reporting_gaps(read_clean_trips(spark, data_dir, ["vendor_id"]))


VENDOR_REPORTING_GAPS_SQL = f"""
WITH {CLEAN_TRIPS},
own AS MATERIALIZED (
    SELECT vendor_id, pickup_ts::DATE AS day, count(*) AS n FROM clean GROUP BY ALL),
fleet AS (SELECT day, sum(n) AS n FROM own GROUP BY ALL),
shares AS (
    SELECT vendor_id, trips / (SELECT sum(n) FROM fleet WHERE day BETWEEN since AND till) AS share
    FROM (SELECT vendor_id, sum(n) AS trips, min(day) AS since, max(day) AS till
          FROM own GROUP BY ALL)),
gaps AS (
    SELECT vendor_id, lag(day) OVER (PARTITION BY vendor_id ORDER BY day) + 1 AS first_day,
        day - 1 AS last_day
    FROM own QUALIFY first_day <= last_day)
SELECT g.vendor_id, first_day, last_day, (last_day - first_day + 1)::INT AS days,
    sum(n)::BIGINT AS fleet_trips, share * fleet_trips AS expected_trips
FROM gaps g JOIN shares s ON g.vendor_id IS NOT DISTINCT FROM s.vendor_id
JOIN fleet ON day BETWEEN first_day AND last_day
GROUP BY g.vendor_id, first_day, last_day, share HAVING expected_trips >= 7
"""


def mean_duration_change_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the quarter-over-quarter change in mean duration to vendors, in seconds.

    Each vendor in either quarter gets a row. Its contribution is decomposed into a duration effect
    (change in its mean) and a mix effect (change in its share). All effects sum to the total change.
    """
    return vendors.mean_change_by_vendor(
        read_clean_trips(spark, data_dir, ["vendor_id"])
    )


MEAN_DURATION_CHANGE_BY_VENDOR_SQL = f"""
WITH {CLEAN_TRIPS},
quarters AS (
    SELECT year, quarter, year * 4 + quarter AS number, count(*) AS n, avg(trip_duration) AS mean
    FROM clean GROUP BY ALL)
SELECT q.year, q.quarter, vendor_id,
    count(*) FILTER (c.quarter = p.quarter) AS old_count,
    count(*) FILTER (c.quarter = q.quarter) AS new_count,
    avg(trip_duration) FILTER (c.quarter = p.quarter) AS old_avg_seconds,
    avg(trip_duration) FILTER (c.quarter = q.quarter) AS new_avg_seconds,
    coalesce(new_count / q.n * (new_avg_seconds - old_avg_seconds), 0) AS duration_effect,
    (new_count / q.n - old_count / p.n) * (coalesce(old_avg_seconds, new_avg_seconds) - p.mean)
        AS mix_effect
FROM quarters q JOIN quarters p ON p.number = q.number - 1
JOIN clean c ON c.year * 4 + c.quarter IN (p.number, q.number)
GROUP BY q.year, q.quarter, vendor_id, q.n, p.n, p.mean
"""


def vendor_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vendor's delay from pickup to receipt and count records over a day late.

    All valid records are included, even duplicates and corrections. Delays are in whole minutes and
    can be negative if a vendor's clock is ahead.
    """
    return vendors.feed_delays(read_table(spark, data_dir, "trip_feed"))


VENDOR_FEED_DELAYS_SQL = f"""
WITH {VALID_FEED}
SELECT vendor_id, count(*) AS records,
    count(*) FILTER (received_at > pickup_ts + INTERVAL 24 HOUR) AS late_records,
    late_records / records AS late_share, {percentile_sql("delay", 50)} AS median_delay_minutes,
    {percentile_sql("delay", 95)} AS p95_delay_minutes, max(delay) AS max_delay_minutes
FROM (SELECT *, floor((epoch_us(received_at) - epoch_us(pickup_ts)) / 60000000)::BIGINT AS delay
      FROM valid)
GROUP BY vendor_id
"""


def quarter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data completeness after each quarter ends, to show when its metrics are final.

    Each row has the number of trips the feed added to or corrected in the export, the share of all
    trips known at quarter end and 1, 7 and 30 days later, and the days until the last addition and
    correction. A share is null if its cutoff falls outside the feed's time range.
    """
    feed_records = read_table(spark, data_dir, "trip_feed")
    return feed.quarter_completeness(read_clean_trips(spark, data_dir), feed_records)


_KNOWN_SHARES = ", ".join(
    f"""avg(coalesce(added_at < closes + INTERVAL {days} DAY, true)::INT)
        FILTER (began < closes + INTERVAL {days} DAY AND closes + INTERVAL {days} DAY <= reached)
        AS known_after_{days}d""" for days in (0, 1, 7, 30)
)

QUARTER_COMPLETENESS_SQL = f"""
WITH exported AS (WITH {CLEAN_TRIPS} FROM clean),
fed AS (
    WITH {VALID_FEED}
    SELECT *, min(received_at) OVER (PARTITION BY id) AS first_at FROM valid
    QUALIFY 1 = row_number()
        OVER (PARTITION BY id ORDER BY received_at DESC, pickup_ts, trip_duration)),
span AS (
    SELECT min({to_utc_sql("received_at")}) AS began, max({to_utc_sql("received_at")}) AS reached FROM trip_feed),
merged AS (
    SELECT coalesce(f.year, e.year) AS year, coalesce(f.quarter, e.quarter) AS quarter,
        date_trunc('quarter', coalesce(f.pickup_ts, e.pickup_ts)) + INTERVAL 3 MONTH AS closes,
        CASE WHEN e.pickup_ts IS NULL THEN first_at END AS added_at,
        CASE WHEN f.pickup_ts <> e.pickup_ts OR f.trip_duration <> e.trip_duration
            THEN received_at END AS corrected_at
    FROM fed f FULL JOIN exported e ON f.id IS NOT DISTINCT FROM e.id)
SELECT year, quarter, count(*) AS trip_count, count(added_at) AS new_trips,
    count(corrected_at) AS corrected_trips, {_KNOWN_SHARES},
    max(greatest(added_at::DATE - closes::DATE + 1, 0)::INT)
        FILTER (added_at IS NOT NULL) AS days_until_last_new,
    max(greatest(corrected_at::DATE - closes::DATE + 1, 0)::INT)
        FILTER (corrected_at IS NOT NULL) AS days_until_last_correction
FROM merged, span GROUP BY year, quarter
"""
