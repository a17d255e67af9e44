"""Shared helpers for starting streaming queries and for map-side deduplication.

Every job takes a ``checkpoint`` folder and resumes from it on restart. With a trigger interval in
``every``, such as ``"1 minute"``, a job keeps running; without one, it processes the available data
and stops. No job sets a watermark: records can arrive months late and must still be counted.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabtally.session import use_utc

# State grows with the number of distinct ids, so keep it on disk and use changelog checkpointing.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This metric costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_WRITER_TASK_FRACTION = 1 / 8


def deduplicate_map_side(
    stream_df: DataFrame, keys: Sequence[str], least_of: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, in ascending ``least_of`` order.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one
    task. This adds that step without a shuffle or any state. It runs in Arrow because streaming
    DataFrames do not support sorting or ranking.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_rows = pa.table(batch).sort_by(
                [(name, "ascending") for name in least_of]
            )
            indexed_rows = sorted_rows.append_column(
                "_row", pa.array(np.arange(len(sorted_rows)))
            )
            first_indices = indexed_rows.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield from sorted_rows.take(first_indices["_row_min"]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def append_to_files(
    stream_df: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append rows to Parquet exactly once, using Spark's file sink.

    Rows are salted so that each ``partition_by`` folder is written by an eighth of the tasks. This
    avoids a small file from every task in every folder, while the number of writers for a hot
    partition still scales with the cluster.
    """
    if partition_by:
        num_tasks = int(stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salt = pmod(
            xxhash64(*stream_df.columns), math.ceil(num_tasks * _WRITER_TASK_FRACTION)
        )
        stream_df = stream_df.repartition(*partition_by, salt)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", output)
        .partitionBy(*partition_by)
    )
    return _start_query(stream_df.sparkSession, writer, checkpoint, every)


def foreach_update(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each batch of new or updated rows to ``process_batch``, which must be idempotent."""
    return foreach_batch(
        stream_df, lambda batch_df, _: process_batch(batch_df), checkpoint, every
    )


def foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Like ``foreach_update``, but also pass the batch id, which is stable across retries."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream_df.sparkSession, writer, checkpoint, every)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    conf = use_utc(spark).conf
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_DEFAULTS[key])
    try:
        return configured_writer.option("checkpointLocation", checkpoint).start()
    finally:
        # The query has copied the session config; restore it so other streams are unaffected.
        for key in unset_keys:
            conf.unset(key)
