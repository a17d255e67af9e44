"""Queries that run a streaming job over all available input and read back its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cabtally.jobs.aggregate import Publisher
from cabtally.jobs.ledger import ledger_table
from cabtally.operators.listing import filter_snapshots
from cabtally.plans.runs import RUN_LEDGER_SQL
from cabtally.plans.shared_sql import CLEAN_SNAPSHOTS, RUNS, VALID_FEED
from cabtally.plans.summaries import QUARTERLY_SUMMARY_SQL
from cabtally.schemas import SUMMARY_SCHEMA
from cabtally.sources.files import join
from cabtally.sources.raw_zone import TableZone
from cabtally.sources.results import current_result
from cabtally.sources.tables import stream_table
from cabtally.streaming import feed, quarters, runs
from cabtally.workspace import new_scratch_path


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid trips, deduplicated by id on arrival.

    Which duplicate is kept depends on arrival order, but each row comes from a single input record
    and is never updated once written.
    """
    output = _run_to_completion(
        feed.append_clean_trips, stream_table(spark, data_dir, "trip_feed")
    )
    return _read_sink(spark, output, feed.CLEAN_TRIP_SCHEMA)


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of feed records received more than a day after pickup.

    Duplicates are kept because each is a separate delivery. ``quarter_closed`` flags records
    received after their quarter ended, which may change previously reported metrics.
    """
    output = _run_to_completion(
        feed.divert_late_records, stream_table(spark, data_dir, "trip_feed")
    )
    return _read_sink(spark, output, feed.LATE_RECORD_SCHEMA)


STREAM_LATE_RECORDS_SQL = f"""
WITH {VALID_FEED}
SELECT id, vendor_id, pickup_ts, trip_duration, received_at,
    (epoch_us(received_at) - epoch_us(pickup_ts)) // 1000000 AS delay_seconds,
    date_trunc('quarter', received_at) > date_trunc('quarter', pickup_ts) AS quarter_closed
FROM valid WHERE received_at > pickup_ts + INTERVAL 24 HOUR
"""


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed records and return the latest version of each trip.

    The valid record with the latest ``received_at`` is kept regardless of processing order.
    ``first_received_at`` is when the trip's first valid record was received.
    """
    output = _run_to_completion(
        feed.upsert_versions, stream_table(spark, data_dir, "trip_feed")
    )
    return feed.version_table(spark, output).read()


STREAM_TRIP_UPSERT_SQL = f"""
WITH {VALID_FEED}
SELECT id, pickup_ts, trip_duration, received_at,
    min(received_at) OVER (PARTITION BY id) AS first_received_at
FROM valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, pickup_ts, trip_duration) = 1
"""


def stream_sliding_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time trip counts and durations over one-hour windows sliding every 15 minutes.

    Records are deduplicated, and each trip counts in the four windows containing its pickup time.
    Records more than a day late go to ``stream_late_records`` instead.
    """
    output = _run_to_completion(
        feed.monitor_durations, stream_table(spark, data_dir, "trip_feed")
    )
    return feed.window_table(spark, output).read()


STREAM_SLIDING_DURATIONS_SQL = f"""
WITH {VALID_FEED},
punctual AS (
    SELECT DISTINCT id, pickup_ts, trip_duration
    FROM valid WHERE received_at <= pickup_ts + INTERVAL 24 HOUR)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS trip_count,
    avg(trip_duration) AS avg_duration_seconds, max(trip_duration) AS max_duration
FROM (SELECT trip_duration,
          time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
      FROM punctual)
GROUP BY window_start
"""


def stream_quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly summary, updated incrementally as the export arrives.

    A higher-ranked duplicate replaces the record already counted for its id, even across quarters,
    so the result always matches ``quarterly_summary`` over the rows processed so far.
    """
    output = _run_to_completion(
        quarters.summarize_arrivals, stream_table(spark, data_dir, "trips")
    )
    return current_result(spark, output).read()


STREAM_QUARTERLY_SUMMARY_SQL = QUARTERLY_SUMMARY_SQL


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw zone's file arrival notifications and return the current result.

    A snapshot is aggregated and published only if it is the latest seen so far, so notifications
    may arrive out of order. ``source_key`` identifies the result's source snapshot.
    """
    zone = TableZone(spark, data_dir)
    notifications = filter_snapshots(
        stream_table(spark, data_dir, "raw_objects"), zone.folder
    )
    root = new_scratch_path(spark, "stream")
    current_dir, processed_dir, checkpoint_dir = (
        join(root, name) for name in ("current", "processed", "checkpoint")
    )
    publisher = Publisher(spark, zone, current_dir, processed_dir)
    quarters.follow_snapshots(
        notifications, publisher, checkpoint_dir
    ).awaitTermination()
    result = current_result(spark, current_dir)
    source_key = lit(result.note.get("key")).cast("string")
    return result.read().select(source_key.alias("source_key"), "*")


STREAM_SNAPSHOT_REFRESH_SQL = f"""
WITH {CLEAN_SNAPSHOTS}
SELECT object_key AS source_key, {", ".join(SUMMARY_SCHEMA.names)} FROM results WHERE age = 0
"""


def stream_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ledger, updated incrementally from the stream of start and end events.

    Runs appear as soon as they start, and an out-of-order end event is buffered until its start
    event arrives. The table always matches ``run_ledger`` over the events processed so far.
    """
    output = _run_to_completion(
        runs.maintain_ledger, stream_table(spark, data_dir, "run_events")
    )
    return ledger_table(spark, output).read()


STREAM_RUN_LEDGER_SQL = RUN_LEDGER_SQL


def stream_overdue_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for runs that did not finish within an hour.

    Deadlines use event time rather than processing time, so a replay produces the same alerts.
    ``ended_at`` is null until the overdue run finishes.
    """
    output = _run_to_completion(
        runs.watch_deadlines, stream_table(spark, data_dir, "run_events")
    )
    return runs.DeadlineTable(spark, output).alerts()


STREAM_OVERDUE_RUNS_SQL = f"""
WITH {RUNS}
SELECT * FROM (
    SELECT id, job_name, event_time AS start_time, event_time + INTERVAL 1 HOUR AS deadline,
        (SELECT min(event_time) FROM logged
         WHERE id = starts.id AND status IN ('SUCCESS', 'FAILED')) AS ended_at
    FROM starts)
WHERE deadline < (SELECT max(event_time) FROM logged) AND (ended_at IS NULL OR ended_at > deadline)
"""


def _run_to_completion(
    job: Callable[[DataFrame, str, str], StreamingQuery], stream: DataFrame
) -> str:
    """Run a job over all available input in a new scratch directory and return the output path."""
    root = new_scratch_path(stream.sparkSession, "stream")
    output = join(root, "output")
    job(stream, output, join(root, "checkpoint")).awaitTermination()
    return output


def _read_sink(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(output).select(*schema.names)
