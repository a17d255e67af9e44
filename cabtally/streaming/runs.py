"""Streaming queries over the start and end events of job runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    timestamp_add,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cabtally.functions.ordering import nulls_last_sort_keys
from cabtally.jobs.ledger import ledger_table
from cabtally.operators.ledger import is_end_event, run_ledger
from cabtally.schemas import TIMESTAMP, LONG, STARTED, TEXT, build_schema
from cabtally.sources.stored import KeyedTable
from cabtally.streaming.runner import foreach_update
from cabtally.workspace import materialized

_DEADLINE_SCHEMA = build_schema(
    id=LONG,
    job_name=TEXT,
    start_time=TIMESTAMP,
    deadline=TIMESTAMP,
    ended_at=TIMESTAMP,
    verdict=TEXT,
)


def maintain_ledger(
    events: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert runs into the ledger. An end event arriving before its start is buffered in state."""
    table = ledger_table(events.sparkSession, output)
    # Spark does not rebalance a stateful stream. Unless the buckets align with the state
    # partitions, every task writes a file into every bucket.
    return foreach_update(
        run_ledger(events), partial(table.upsert, grouped=True), checkpoint, every
    )


class DeadlineTable:
    """A persisted table of each run's deadline and ``verdict``: in_time, waiting or overdue.

    Deadlines are compared with the maximum event time seen, never wall-clock time, so a replay
    raises the same alerts. An alert is retracted if a late event shows that the run ended on time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, _DEADLINE_SCHEMA, key=["id"])

    def alerts(self) -> DataFrame:
        """Return the runs that had not ended by their deadline."""
        return self.table.read().filter(col("verdict") == "overdue").drop("verdict")

    def update(self, batch_df: DataFrame) -> None:
        """Upsert verdicts for runs with new events and stored runs whose deadline just passed."""
        with materialized(batch_df, "runs") as runs:
            previous_max_event_time = self.table.note.get("clock")
            max_event_time = runs.agg(
                greatest(F.max("last_event"), lit(previous_max_event_time))
            ).first()[0]
            is_past_deadline = unix_micros("deadline") < max_event_time
            verdict = (
                when(col("ended_at") <= col("deadline"), "in_time")
                .when(is_past_deadline, "overdue")
                .otherwise("waiting")
            )
            newly_overdue = self.table.read().filter(
                (col("verdict") == "waiting") & is_past_deadline
            )
            updates = runs.filter(isnotnull("deadline")).unionByName(
                newly_overdue.join(runs, "id", "left_anti"), allowMissingColumns=True
            )
            self.table.upsert(
                updates.withColumn("verdict", verdict), note={"clock": max_event_time}
            )


def watch_deadlines(
    events: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    allowed_seconds: int = 3600,
) -> StreamingQuery:
    """Record an alert in ``DeadlineTable`` for each run not ended within ``allowed_seconds``."""
    start_event = when(
        col("status") == STARTED,
        struct("event_time", *nulls_last_sort_keys("job_name")),
    )
    runs = (
        events.groupBy("id")
        .agg(
            F.min(start_event).alias("start"),
            F.min(when(is_end_event(), col("event_time"))).alias("ended_at"),
            F.max(unix_micros("event_time")).alias("last_event"),
        )
        .select(
            "id",
            "start.job_name",
            col("start.event_time").alias("start_time"),
            timestamp_add("SECOND", lit(allowed_seconds), "start.event_time").alias(
                "deadline"
            ),
            "ended_at",
            "last_event",
        )
    )
    return foreach_update(
        runs, DeadlineTable(events.sparkSession, output).update, checkpoint, every
    )
