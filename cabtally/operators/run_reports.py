"""Operational reports over the run ledger.

A single fleet can account for a large share of all runs. To avoid skew, previous and next runs
are found with ``with_running_aggregates`` rather than a window over a whole path or a self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    substr,
    trim,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from cabtally.functions.times import seconds_between, whole_seconds_between
from cabtally.operators.keys import join_null_safe
from cabtally.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from cabtally.operators.ranks import continuous_percentiles
from cabtally.schemas import FAILED, INGEST_JOB, STARTED, STORED_AS_PREFIX, SUCCESS
from cabtally.workspace import materialize

_JOB_OUTPUT_KEYS = ("job_name", "output_path")

# Patterns and replacements for the parts of an error message that vary between failures with the
# same cause: indented stack trace lines, paths and URIs, and numbers.
_ERROR_NORMALIZATION_RULES = {
    r"\r?\n[ \t][^\r\n]*": "",
    r"([a-z][a-z0-9]{1,15}:)?/[^\s\x22',]+": "<path>",
    r"[0-9]+": "<n>",
}


def job_reliability(runs: DataFrame) -> DataFrame:
    """Summarize outcomes per job and month, with durations and input counts of successful runs."""
    keys = ["job_name", "month_start"]
    duration = seconds_between("start_time", "end_time")
    run_metrics = materialize(
        runs.select(
            "job_name",
            trunc("start_time", "month").alias("month_start"),
            "status",
            when(_has_status(SUCCESS), col("records_in")).alias("records_in"),
            when(_has_status(SUCCESS) & (duration >= 0), duration).alias("seconds"),
        ),
        "runs",
    )
    success_count = count_if(_has_status(SUCCESS))
    failure_count = count_if(_has_status(FAILED))
    outcomes = run_metrics.groupBy(*keys).agg(
        count("*").alias("runs"),
        success_count.alias("succeeded"),
        failure_count.alias("failed"),
        count_if(_has_status(STARTED)).alias("still_open"),
        try_divide(success_count, success_count + failure_count).alias("success_rate"),
        F.sum("records_in").alias("records_in"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    duration_percentiles = continuous_percentiles(
        run_metrics, keys, "seconds", percentiles
    )
    return (
        join_null_safe(outcomes, duration_percentiles, keys, "left")
        .withColumn("total_records_in", zeroifnull("records_in"))
        .drop("records_in")
    )


def unfinished_runs(runs: DataFrame, now: Column) -> DataFrame:
    """Return runs still open at ``now``, each with the next success of the same job and output."""
    is_rerun_candidate = (
        _has_status(SUCCESS) & isnotnull("job_name") & isnotnull("output_path")
    )
    relevant_runs = runs.filter(_has_status(STARTED) | is_rerun_candidate).select(
        "id", *_JOB_OUTPUT_KEYS, "start_time", "status"
    )
    # Sort open runs before successes with the same start time, so those do not count as reruns.
    newest_first = [desc("start_time"), _has_status(SUCCESS), desc("id")]
    next_success = running_min(when(_has_status(SUCCESS), struct("start_time", "id")))
    return (
        with_running_aggregates(
            relevant_runs, _JOB_OUTPUT_KEYS, newest_first, redo=next_success
        )
        .filter(_has_status(STARTED))
        .select(
            "id",
            *_JOB_OUTPUT_KEYS,
            "start_time",
            whole_seconds_between("start_time", now).alias("open_seconds"),
            col("redo.id").alias("redone_by"),
        )
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Find streaks of consecutive failures per job and output, and the success that ended each."""
    ended_runs = runs.filter(~_has_status(STARTED)).select(
        "id", *_JOB_OUTPUT_KEYS, "start_time", "end_time", "status"
    )
    recovery = running_min(
        when(_has_status(SUCCESS), struct("start_time", "id", "end_time"))
    )
    # Failures belong to the same streak if and only if they share the same next successful run.
    return (
        with_running_aggregates(
            ended_runs,
            _JOB_OUTPUT_KEYS,
            [desc("start_time"), desc("id")],
            recovery=recovery,
        )
        .filter(_has_status(FAILED))
        .groupBy(*_JOB_OUTPUT_KEYS, "recovery")
        .agg(
            F.min(struct("start_time", "id")).alias("first"),
            count("*").alias("failures"),
        )
        .select(
            col("first.id").alias("first_run_id"),
            *_JOB_OUTPUT_KEYS,
            "failures",
            col("first.start_time").alias("began_at"),
            col("recovery.id").alias("recovered_by"),
            seconds_between("first.start_time", "recovery.end_time").alias(
                "recovery_seconds"
            ),
        )
    )


def failure_causes(runs: DataFrame) -> DataFrame:
    """Group each job's failures by error message, normalized to remove run-specific details."""
    cause = col("message")
    for pattern, placeholder in _ERROR_NORMALIZATION_RULES.items():
        cause = regexp_replace(cause, pattern, placeholder)
    seconds_lost = greatest(seconds_between("start_time", "end_time"), lit(0.0))
    return (
        runs.filter(_has_status(FAILED))
        .groupBy("job_name", trim(coalesce(cause, lit(""))).alias("cause"))
        .agg(
            count("*").alias("failures"),
            count_distinct("output_path").alias("outputs_hit"),
            F.min("end_time").alias("first_seen"),
            F.max("end_time").alias("last_seen"),
            F.sum(seconds_lost).alias("seconds_lost"),
        )
    )


def output_freshness(
    runs: DataFrame, now: Column, staleness_factor: int = 3
) -> DataFrame:
    """Report the latest status and the age of the last success at ``now``, per job and output.

    An output ``is_stale`` if it has no successful run, or if the last one is older than
    ``staleness_factor`` times the mean interval between successes. An output with a single
    success has no interval to compare against and is never stale.
    """
    succeeded_at = when(_has_status(SUCCESS), col("end_time"))
    success_count = count(succeeded_at)
    last_success_at = F.max(succeeded_at)
    mean_interval = try_divide(
        seconds_between(F.min(succeeded_at), last_success_at), success_count - 1
    )
    is_overdue = col("age_seconds") > col("usual_interval_seconds") * staleness_factor
    return (
        runs.groupBy(*_JOB_OUTPUT_KEYS)
        .agg(
            count("*").alias("runs"),
            success_count.alias("successes"),
            F.max(struct("start_time", "id", "status"))["status"].alias("last_status"),
            last_success_at.alias("last_success_at"),
            mean_interval.alias("usual_interval_seconds"),
        )
        .withColumn("age_seconds", whole_seconds_between("last_success_at", now))
        .withColumn("is_stale", coalesce(is_overdue, col("successes") == 0))
    )


def overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return ended runs that wrote to the same output concurrently, with their overlap counts.

    A run's overlap count is the number of runs that started before it ended, minus those that had
    ended by its start, minus itself. Both are running counts of its output's start and end events.
    """
    interval_columns = ["id", "output_path", "start_time", "end_time"]
    is_start = col("is_start")
    events = (
        runs.filter(isnotnull("output_path") & (col("end_time") > col("start_time")))
        .select(
            *interval_columns, explode(array(lit(True), lit(False))).alias("is_start")
        )
        .withColumn("at", when(is_start, col("start_time")).otherwise(col("end_time")))
    )
    running_counts = with_running_aggregates(
        events,
        ["output_path"],
        ["at", "is_start", "id"],
        starts=running_sum(is_start.cast("long")),
        ends=running_sum((~is_start).cast("long")),
    )
    overlap_term = when(is_start, -zeroifnull("ends")).otherwise(col("starts") - 1)
    overlaps = running_counts.groupBy(*interval_columns).agg(
        F.sum(overlap_term).alias("overlap_count")
    )
    return overlaps.filter(col("overlap_count") > 0)


def ingest_volume_changes(runs: DataFrame, factor: int = 2) -> DataFrame:
    """Return successful ingests whose record count grew or shrank by more than ``factor`` times.

    Each ingest is compared with the previous successful ingest to the same output.
    """
    ingests = runs.filter(
        _has_status(SUCCESS)
        & (col("job_name") == INGEST_JOB)
        & isnotnull("output_path")
        & isnotnull("records_in")
    ).select("id", "output_path", "records_in", "start_time")
    previous = running_max(struct("start_time", "id", "records_in"))
    current_count = col("records_in").cast("decimal(19, 0)")
    previous_count = col("previous.records_in").cast("decimal(19, 0)")
    change = when(current_count * factor < previous_count, "shrank").when(
        current_count > previous_count * factor, "grew"
    )
    return (
        with_running_aggregates(
            ingests, ["output_path"], ["start_time", "id"], previous=previous
        )
        .select(
            "id",
            "output_path",
            "records_in",
            col("previous.id").alias("previous_id"),
            col("previous.records_in").alias("previous_records_in"),
            change.alias("change"),
        )
        .filter(isnotnull("change"))
    )


def reconcile_uploads(
    objects: DataFrame, upload_log: DataFrame, zone_uri: str
) -> DataFrame:
    """Reconcile a zone's object listing with an upload log of ``id, status, message``.

    Storing a file and logging it are not atomic, so either can exist without the other.
    """
    prefix = STORED_AS_PREFIX + zone_uri
    logged_uploads = (
        upload_log.filter(
            _has_status(SUCCESS) & col("message").startswith(prefix)
        ).groupBy(substr("message", lit(len(prefix) + 1)).alias("object_key"))
        # Wrap the id in a struct so that count_distinct includes null ids.
        .agg(count_distinct(struct("id")).alias("claims"))
    )
    reconciliation_status = (
        when(isnull("last_modified"), "missing")
        .when(isnull("claims"), "unlogged")
        .when(col("claims") > 1, "overwritten")
        .otherwise("ok")
    )
    return (
        objects.join(logged_uploads, "object_key", "full")
        .filter(~col("object_key").endswith("/"))
        .select(
            "object_key",
            "last_modified",
            zeroifnull("claims").alias("claiming_runs"),
            reconciliation_status.alias("verdict"),
        )
    )


def _has_status(status: str) -> Column:
    return col("status") == status
