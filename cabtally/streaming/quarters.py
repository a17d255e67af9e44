"""Streaming jobs that keep the current quarterly result up to date."""

from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, timestamp_micros, unix_micros, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from cabtally.jobs.aggregate import IncompleteSnapshotError, Publisher
from cabtally.jobs.corrections import is_in_quarters
from cabtally.operators.cleaning import (
    CLEANING_INPUT_COLUMNS,
    filter_valid_trips,
    with_period,
)
from cabtally.operators.summary import summarize_counts
from cabtally.schemas import INT, LONG, PERIOD, build_schema
from cabtally.sources.files import FileSystem, join
from cabtally.sources.raw_zone import collect_latest_snapshots
from cabtally.sources.results import current_result, source_of
from cabtally.sources.stored import PartitionedTable
from cabtally.streaming.runner import (
    foreach_batch,
    foreach_update,
    deduplicate_map_side,
)
from cabtally.workspace import materialized

_COUNT_KEY = (*PERIOD, "trip_duration")
_COUNT_SCHEMA = build_schema(year=INT, quarter=INT, trip_duration=INT, copies=LONG)

_DEDUP_STATE_SCHEMA = pa.schema(
    {"id": pa.binary(), "micros": pa.int64(), "seconds": pa.int32()}
)
_GROUPS_PER_PARTITION = 64


def trip_count_deltas(rows: DataFrame, num_groups: int) -> DataFrame:
    """Convert a stream of raw rows into deltas of the clean trip count by quarter and duration.

    A new id emits one row with ``copies`` 1. A duplicate that sorts ahead of the retained record
    also emits a retraction (-1) for the record it replaces.

    The retained record for each id is kept in Spark's state store. A call into Python costs as
    much as processing hundreds of rows, so ids are hashed into ``num_groups`` groups, each sharing
    one call and one state row. A micro-batch looks up only the groups that contain its ids.
    ``num_groups`` must never change for a stream.
    """
    valid_df = filter_valid_trips(rows.select(*CLEANING_INPUT_COLUMNS)).select(
        col("id").cast("binary"),
        unix_micros("pickup_ts").alias("micros"),
        col("trip_duration").alias("seconds"),
    )
    delta_schema = "micros long, seconds int, copies long"
    deltas_df = (
        deduplicate_map_side(valid_df, ["id"], least_of=["micros", "seconds"])
        .withColumn("group", pmod(xxhash64("id"), num_groups))
        .groupBy("group")
        .applyInPandasWithState(
            _update_dedup_state, delta_schema, "survivors binary", "update", "NoTimeout"
        )
        .withColumn("pickup_ts", timestamp_micros("micros"))
        .withColumnRenamed("seconds", "trip_duration")
    )
    return with_period(deltas_df).select(*_COUNT_SCHEMA.names)


class RunningSummary:
    """The quarterly result, maintained incrementally from ``trip_count_deltas``.

    Trip counts by quarter and duration are stored under ``state`` and are enough to compute exact
    metrics. Each micro-batch reads and rewrites only the affected quarters.
    """

    def __init__(self, spark: SparkSession, current: str, state: str):
        self.result = current_result(spark, current)
        self.counts = PartitionedTable(
            spark, join(state, "counts"), _COUNT_SCHEMA, PERIOD
        )

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of deltas. An interrupted batch must be retried before the next."""
        with materialized(_sum_counts(deltas_df), "changes") as net_deltas_df:
            quarters = net_deltas_df.select(*PERIOD).distinct().collect()
            if self.counts.note != {"batch": batch_id}:
                counts_df = _sum_counts(
                    self.counts.read()
                    .where(is_in_quarters(quarters))
                    .unionByName(net_deltas_df)
                )
                self.counts.replace_partitions(counts_df, quarters, {"batch": batch_id})
        summary_df = summarize_counts(
            self.counts.read().where(is_in_quarters(quarters)), PERIOD
        )
        if batch_id == 0:
            self.result.replace(summary_df, note={})
        else:
            self.result.replace_partitions(summary_df, quarters)


def summarize_arrivals(
    rows: DataFrame, current: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the ``current`` result as an export's rows arrive."""
    spark = rows.sparkSession
    state_dir = join(checkpoint, "tables")
    deltas_df = trip_count_deltas(rows, _get_id_group_count(spark, state_dir))
    return foreach_batch(
        deltas_df, RunningSummary(spark, current, state_dir).add, checkpoint, every
    )


def follow_snapshots(
    notifications_df: DataFrame,
    publisher: Publisher,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the latest snapshot in each notification batch if it is newer than the current one.

    ``notifications_df`` has ``object_key`` and ``last_modified`` columns. The current snapshot is
    recorded with its result, so it persists across restarts and stale notifications are ignored.
    A snapshot that ``publisher`` rejects is logged as a failed run, and the stream continues.
    """

    def publish_if_newer(batch_df: DataFrame) -> None:
        for notification in collect_latest_snapshots(batch_df, 1):
            snapshot = publisher.zone.identify(notification)
            current_snapshot = source_of(
                current_result(publisher.spark, publisher.current)
            )
            if current_snapshot is None or snapshot.age < current_snapshot.age:
                with suppress(IncompleteSnapshotError):
                    publisher.publish(snapshot, reuse_run=True)

    return foreach_update(notifications_df, publish_if_newer, checkpoint, every)


def _get_id_group_count(spark: SparkSession, state: str) -> int:
    """Return the number of id groups, sized to the cluster on first start and then persisted."""
    fs = FileSystem(spark, state)
    path = join(state, "id_groups")
    if not fs.exists(path):
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        fs.write_text(path, str(num_partitions * _GROUPS_PER_PARTITION))
    return int(fs.read_text(path))


def _update_dedup_state(
    _, copies: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Deduplicate a group's new records against its state; yield insertions and retractions."""
    state_batches = (
        [pa.ipc.read_record_batch(state.get[0], _DEDUP_STATE_SCHEMA)]
        if state.exists
        else []
    )
    new_batches = [
        pa.record_batch(
            [pdf[n] for n in _DEDUP_STATE_SCHEMA.names], _DEDUP_STATE_SCHEMA
        )
        for pdf in copies
    ]
    rows = pa.concat_batches(state_batches + new_batches)
    num_state_rows = sum(map(len, state_batches))
    ids = rows["id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    micros = rows["micros"].to_numpy()
    seconds = rows["seconds"].to_numpy()

    # The sort is stable, so ties keep the record already in state.
    order = np.lexsort((seconds, micros, ids))
    keep_mask = np.zeros(len(rows), dtype=bool)
    keep_mask[order] = np.diff(ids[order], prepend=-1) > 0
    deltas = keep_mask.astype(np.int64) - (np.arange(len(rows)) < num_state_rows)
    if (changed_idx := np.flatnonzero(deltas)).size:
        state.update((rows.filter(keep_mask).serialize().to_pybytes(),))
        yield pd.DataFrame(
            {
                "micros": micros[changed_idx],
                "seconds": seconds[changed_idx],
                "copies": deltas[changed_idx],
            }
        )


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy(*_COUNT_KEY).agg(F.sum("copies").alias("copies"))
    return totals_df.where(col("copies") != 0)
