"""Queries for the run ledger and its operational reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtally.jobs.ledger import import_history, ledger_table, merge_events
from cabtally.operators import ledger, lineage, run_reports
from cabtally.plans.inputs import read_runs
from cabtally.plans.shared_sql import RUNS, percentile_sql, to_utc_sql
from cabtally.sources.tables import read_table
from cabtally.workspace import new_scratch_path


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate start and end events into one row per job run.

    Each run uses its earliest start event and latest end event. The end event overwrites status,
    counts and message together. A killed run has no end event and stays STARTED.
    """
    return ledger.run_ledger(read_table(spark, data_dir, "run_events"))


RUN_LEDGER_SQL = f"WITH {RUNS} SELECT * FROM runs"


def ledger_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraint violations in an imported ledger.

    A run requires a unique id, a job name, a start time and a valid status. The result has one row
    per ledger row and violated rule.
    """
    return ledger.ledger_violations(read_table(spark, data_dir, "run_history"))


LEDGER_VIOLATIONS_SQL = """
SELECT id, 'missing_id' AS rule FROM run_history WHERE id IS NULL
UNION ALL SELECT id, 'missing_job_name' FROM run_history WHERE job_name IS NULL
UNION ALL SELECT id, 'missing_status' FROM run_history WHERE status IS NULL
UNION ALL SELECT id, 'missing_start_time' FROM run_history WHERE start_time IS NULL
UNION ALL SELECT id, 'unknown_status' FROM run_history
    WHERE status NOT IN ('STARTED', 'SUCCESS', 'FAILED')
UNION ALL SELECT id, 'repeated_id' FROM run_history QUALIFY count(id) OVER (PARTITION BY id) > 1
"""


def merge_ledger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid run history, upsert new events and return the stored ledger.

    Imported rows that violate a constraint are excluded. A start event inserts a run if it does not
    exist, and an end event updates a stored run unless it already has a later end time.
    """
    table = ledger_table(spark, new_scratch_path(spark, "ledger"))
    import_history(table, read_table(spark, data_dir, "run_history"))
    merge_events(table, read_table(spark, data_dir, "run_events"))
    return table.read()


MERGE_LEDGER_EVENTS_SQL = f"""
WITH {RUNS},
sound AS (
    SELECT * REPLACE ({to_utc_sql("start_time")} AS start_time, {to_utc_sql("end_time")} AS end_time)
    FROM (FROM run_history QUALIFY count(id) OVER (PARTITION BY id) = 1)
    WHERE job_name IS NOT NULL AND start_time IS NOT NULL
        AND status IN ('STARTED', 'SUCCESS', 'FAILED')),
opened AS (
    FROM sound
    UNION ALL BY NAME
    SELECT id, job_name, status, event_time AS start_time, input_path, output_path, message
    FROM starts ANTI JOIN sound USING (id)),
closed AS (
    SELECT id, o.job_name, e.status, start_time, e.event_time AS end_time, o.input_path,
        o.output_path, e.records_in, e.records_out, e.message
    FROM opened o JOIN ends e USING (id) WHERE o.end_time IS NULL OR o.end_time <= e.event_time)
SELECT * FROM closed UNION ALL BY NAME SELECT * FROM opened ANTI JOIN closed USING (id)
"""


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes, durations and record volume by job and month.

    Runs are grouped by UTC start month. The success rate excludes unfinished runs. Duration
    percentiles are exact and cover successful runs with a non-negative duration.
    """
    return run_reports.job_reliability(read_runs(spark, data_dir))


JOB_RELIABILITY_SQL = f"""
WITH {RUNS}
SELECT job_name, date_trunc('month', start_time)::DATE AS month_start, count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'STARTED') AS still_open,
    succeeded / nullif(succeeded + failed, 0) AS success_rate,
    {percentile_sql("seconds", 50)} AS median_seconds, {percentile_sql("seconds", 95)} AS p95_seconds,
    coalesce(sum(records_in) FILTER (status = 'SUCCESS'), 0)::BIGINT AS total_records_in
FROM (SELECT *, CASE WHEN status = 'SUCCESS' AND end_time >= start_time
          THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS seconds
      FROM runs)
GROUP BY job_name, month_start
"""


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs with no end event, along with their successful rerun, if any.

    ``redone_by`` is the next successful run with the same job and output; null means a rerun is
    still needed. ``open_seconds`` is measured up to the latest event in the log.
    """
    return run_reports.unfinished_runs(
        read_runs(spark, data_dir), _latest_event_time(spark, data_dir)
    )


UNFINISHED_RUNS_SQL = f"""
WITH {RUNS}
SELECT id, job_name, output_path, start_time,
    ((SELECT epoch_us(max(event_time)) FROM logged) - epoch_us(start_time)) // 1000000
        AS open_seconds,
    (SELECT first(s.id ORDER BY s.start_time, s.id) FROM runs s
     WHERE s.status = 'SUCCESS' AND s.job_name = r.job_name AND s.output_path = r.output_path
         AND s.start_time > r.start_time) AS redone_by
FROM runs r WHERE status = 'STARTED'
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that wrote to the same output concurrently and may have overwritten each other.

    Only finished runs are compared, and intervals that only share an endpoint do not overlap. Each
    row has the run's overlap count, computed without materializing the overlapping pairs.
    """
    return run_reports.overlapping_runs(read_runs(spark, data_dir))


OVERLAPPING_RUNS_SQL = f"""
WITH {RUNS}, spans AS (FROM runs WHERE end_time > start_time)
SELECT a.id, a.output_path, a.start_time, a.end_time, count(*) AS overlap_count
FROM spans a JOIN spans b ON a.output_path = b.output_path AND a.id <> b.id
    AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and their time to recovery.

    Runs are partitioned by job and output and ordered by start time, excluding unfinished runs.
    Recovery time is measured from the start of the first failure to the end of the next successful
    run, and is null if there is none yet.
    """
    return run_reports.failure_streaks(read_runs(spark, data_dir))


FAILURE_STREAKS_SQL = f"""
WITH {RUNS},
ended AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER (
        PARTITION BY job_name, output_path ORDER BY start_time, id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS successes_before
    FROM runs WHERE status <> 'STARTED')
SELECT first(id ORDER BY start_time, id) AS first_run_id, job_name, output_path,
    count(*) FILTER (status = 'FAILED') AS failures, min(start_time) AS began_at,
    max(id) FILTER (status = 'SUCCESS') AS recovered_by,
    (epoch_us(max(end_time) FILTER (status = 'SUCCESS')) - epoch_us(began_at)) / 1e6
        AS recovery_seconds
FROM ended GROUP BY job_name, output_path, successes_before HAVING failures > 0
"""


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's failures by normalized error message and sum the time lost.

    Normalization strips stack traces and replaces paths and numbers with placeholders, so failures
    that differ only in those details are grouped together.
    """
    return run_reports.failure_causes(run_ledger(spark, data_dir))


FAILURE_CAUSES_SQL = rf"""
WITH {RUNS}
SELECT job_name,
    trim(coalesce(message, '')
        .regexp_replace('\r?\n[ \t][^\r\n]*', '', 'g')
        .regexp_replace('([a-z][a-z0-9]{{1,15}}:)?/[^[:space:]"'',]+', '<path>', 'g')
        .regexp_replace('[0-9]+', '<n>', 'g'), ' ') AS cause,
    count(*) AS failures, count(DISTINCT output_path) AS outputs_hit,
    min(end_time) AS first_seen, max(end_time) AS last_seen,
    sum(greatest(epoch_us(end_time) - epoch_us(start_time), 0)) / 1e6 AS seconds_lost
FROM runs WHERE status = 'FAILED' GROUP BY ALL
"""


def output_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each job's output and whether it is stale.

    An output is stale if it has no successful run or its age exceeds three times its average
    refresh interval. Age is measured up to the latest event in the log.
    """
    return run_reports.output_freshness(
        read_runs(spark, data_dir), _latest_event_time(spark, data_dir)
    )


OUTPUT_FRESHNESS_SQL = f"""
WITH {RUNS},
spaced AS (
    SELECT *, epoch_us(end_time) - lag(epoch_us(end_time))
        OVER (PARTITION BY job_name, output_path, status ORDER BY end_time) AS gap
    FROM runs),
outputs AS (
    SELECT job_name, output_path, count(*) AS runs,
        count(*) FILTER (status = 'SUCCESS') AS successes,
        last(status ORDER BY start_time, id) AS last_status,
        max(end_time) FILTER (status = 'SUCCESS') AS last_success_at,
        avg(gap) FILTER (status = 'SUCCESS') / 1e6 AS usual_interval_seconds
    FROM spaced GROUP BY ALL),
aged AS (
    SELECT *, ((SELECT epoch_us(max(event_time)) FROM logged) - epoch_us(last_success_at))
        // 1000000 AS age_seconds
    FROM outputs)
SELECT *, successes = 0 OR (successes > 1 AND age_seconds > 3 * usual_interval_seconds) AS is_stale
FROM aged
"""


def ingest_volume_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ingest volume anomalies, such as those caused by a truncated export.

    Each successful ingest is compared with the previous one for the same output. It is returned if
    its record count is less than half or more than double the previous count.
    """
    return run_reports.ingest_volume_changes(read_runs(spark, data_dir))


INGEST_VOLUME_CHANGES_SQL = f"""
WITH {RUNS}
SELECT id, output_path, records_in, lag(id) OVER path AS previous_id,
    lag(records_in) OVER path AS previous_records_in,
    CASE WHEN records_in::HUGEINT * 2 < previous_records_in THEN 'shrank'
        WHEN records_in > previous_records_in::HUGEINT * 2 THEN 'grew' END AS change
FROM runs
WHERE status = 'SUCCESS' AND job_name = 'ingest_raw' AND output_path IS NOT NULL
    AND records_in IS NOT NULL
WINDOW path AS (PARTITION BY output_path ORDER BY start_time, id)
QUALIFY change IS NOT NULL
"""


def reconcile_uploads(
    spark: SparkSession, data_dir: str, zone_uri: str = "store://raw/"
) -> DataFrame:
    """Reconcile the raw zone's object listing against the logged uploads.

    The ``verdict`` is ``missing`` if an object is only in the log, ``unlogged`` if it is only in
    the raw zone, ``overwritten`` if multiple runs logged it, and ``ok`` otherwise.
    """
    events, history = (
        read_table(spark, data_dir, table_name).select("id", "status", "message")
        for table_name in ("run_events", "run_history")
    )
    objects = read_table(spark, data_dir, "raw_objects")
    return run_reports.reconcile_uploads(objects, events.unionByName(history), zone_uri)


RECONCILE_UPLOADS_SQL = f"""
WITH claims AS (
    SELECT DISTINCT id, message[length('Stored as store://raw/') + 1 :] AS object_key
    FROM (SELECT id, status, message FROM run_events
          UNION ALL SELECT id, status, message FROM run_history)
    WHERE status = 'SUCCESS' AND starts_with(message, 'Stored as store://raw/'))
SELECT object_key, {to_utc_sql("last_modified")} AS last_modified, coalesce(n, 0) AS claiming_runs,
    CASE WHEN last_modified IS NULL THEN 'missing' WHEN n IS NULL THEN 'unlogged'
        WHEN n > 1 THEN 'overwritten' ELSE 'ok' END AS verdict
FROM raw_objects
FULL JOIN (SELECT object_key, count(*) AS n FROM claims GROUP BY ALL) USING (object_key)
WHERE NOT ends_with(object_key, '/')
"""


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run back to its source ingest and report the age of that data.

    A run's parent is the last successful run to finish writing its input before it started.
    ``root_id`` is the root ancestor, and ``depth`` is the number of hops to it.
    """
    return lineage.run_lineage(read_runs(spark, data_dir))


RUN_LINEAGE_SQL = f"""
WITH RECURSIVE {RUNS},
linked AS MATERIALIZED (
    SELECT id, job_name, start_time,
        (SELECT first(p.id ORDER BY p.end_time DESC, p.id DESC) FROM runs p
         WHERE p.status = 'SUCCESS' AND p.output_path = r.input_path
             AND p.start_time < r.start_time AND p.end_time <= r.start_time) AS parent_id
    FROM runs r),
traced AS (
    SELECT *, id AS root_id, start_time AS root_start, 0 AS depth
    FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT l.*, root_id, root_start, depth + 1 FROM linked l JOIN traced t ON l.parent_id = t.id)
SELECT id, job_name, parent_id, root_id, depth,
    (epoch_us(start_time) - epoch_us(root_start)) // 1000000 AS data_age_seconds
FROM traced
"""


def _latest_event_time(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest event time, used as the as-of time to keep reports deterministic."""
    return read_table(spark, data_dir, "run_events").agg(F.max("event_time")).scalar()
