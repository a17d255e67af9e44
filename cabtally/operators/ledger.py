"""Aggregate start and end events into a run ledger with one row per run, and validate it.

A run is opened by its earliest STARTED event and closed by its latest SUCCESS or FAILED event,
with FAILED taking precedence at equal times. Other ties are broken by the remaining columns,
ascending with nulls last. Events are selected by aggregation, so the result does not depend on
event order, duplicates or batching.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cabtally.functions.ordering import latest_first_sort_keys, nulls_last_sort_keys
from cabtally.operators.keys import repeat_rows
from cabtally.schemas import FAILED, LEDGER_SCHEMA, STARTED, SUCCESS

_START_EVENT_COLUMNS = ("job_name", "input_path", "output_path")
_END_EVENT_COLUMNS = ("records_in", "records_out", "message")


def is_end_event() -> Column:
    """Return whether an event has a terminal status (SUCCESS or FAILED)."""
    return col("status").isin(SUCCESS, FAILED)


def aggregate_run_events(events: DataFrame) -> DataFrame:
    """Return each id's earliest ``start`` and latest ``end`` as structs; either may be null."""
    tiebreakers = nulls_last_sort_keys(*_START_EVENT_COLUMNS, *_END_EVENT_COLUMNS)
    start = when(col("status") == STARTED, struct("event_time", *tiebreakers))
    # "FAILED" sorts before "SUCCESS".
    end = when(
        is_end_event(),
        struct(*latest_first_sort_keys("event_time"), "status", *tiebreakers),
    )
    return (
        events.filter(col("status").isin(STARTED, SUCCESS, FAILED))
        .groupBy("id")
        .agg(F.min(start).alias("start"), F.min(end).alias("end"))
    )


def run_ledger(events: DataFrame) -> DataFrame:
    """Build one ledger row per id that has a start event. Supports streaming in update mode."""
    started = aggregate_run_events(events).filter(isnotnull("start"))
    return started.select(
        "id", _apply_end_event(_run_from_start_event(), isnotnull("end")).alias("run")
    ).select("id", "run.*")


def runs_without_messages(events: DataFrame) -> DataFrame:
    """Build the ledger without ``message``, which can be long and affects no other column."""
    return run_ledger(events.withColumn("message", lit(None).cast("string"))).drop(
        "message"
    )


def ledger_changes(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Return the new and changed rows to upsert into ``ledger`` after applying ``events``.

    A start event never updates a stored run, and an end event never overwrites a later one.
    """
    stored_runs = ledger.select("id", struct(*LEDGER_SCHEMA.names[1:]).alias("stored"))
    is_stale_end = col("stored.end_time") > col("end.event_time")
    should_apply_end = isnotnull("end") & ~coalesce(is_stale_end, lit(False))
    return (
        aggregate_run_events(events)
        .join(stored_runs, "id", "left")
        .filter(isnotnull("stored") | isnotnull("start"))
        .withColumn("run", coalesce("stored", _run_from_start_event()))
        .withColumn("run", _apply_end_event(col("run"), should_apply_end))
        .filter(~col("run").eqNullSafe(col("stored")))
        .select("id", "run.*")
    )


def ledger_violations(runs: DataFrame) -> DataFrame:
    """Return an ``id`` and ``rule`` for every constraint violation in every ledger row."""
    violated_rules = array(
        *(when(check, rule) for rule, check in _row_violation_checks().items())
    )
    row_violations = runs.select(
        "id", explode(array_compact(violated_rules)).alias("rule")
    )
    duplicate_ids = (
        runs.filter(isnotnull("id")).groupBy("id").count().filter(col("count") > 1)
    )
    return row_violations.unionByName(
        repeat_rows(duplicate_ids, "count").withColumn("rule", lit("repeated_id"))
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Keep ledger rows that satisfy every constraint. All rows with a duplicate id are dropped."""
    unique_runs = (
        runs.groupBy("id")
        .agg(count("*").alias("rows"), first(struct(*LEDGER_SCHEMA.names)).alias("run"))
        .filter(col("rows") == 1)
        .select("run.*")
    )
    return unique_runs.filter(~greatest(*_row_violation_checks().values()))


def _row_violation_checks() -> dict[str, Column]:
    required_columns = ("id", "job_name", "status", "start_time")
    return {
        **{f"missing_{name}": isnull(name) for name in required_columns},
        "unknown_status": ~col("status").isin(STARTED, SUCCESS, FAILED),
    }


def _run_from_start_event() -> Column:
    """Build a ledger row struct, excluding the id, from the ``start`` event."""
    values = {name: col("start")[name] for name in (*_START_EVENT_COLUMNS, "message")}
    values |= {"status": lit(STARTED), "start_time": col("start.event_time")}
    return struct(
        *(
            values.get(field.name, lit(None).cast(field.dataType)).alias(field.name)
            for field in LEDGER_SCHEMA[1:]
        )
    )


def _apply_end_event(run: Column, condition: Column) -> Column:
    """Copy all outcome fields, even nulls, from ``end`` to ``run`` where ``condition`` is true."""
    values = {name: col("end")[name] for name in ("status", *_END_EVENT_COLUMNS)}
    values["end_time"] = col("end.event_time")
    ended_run = struct(
        *(values.get(name, run[name]).alias(name) for name in LEDGER_SCHEMA.names[1:])
    )
    return when(condition, ended_run).otherwise(run)
