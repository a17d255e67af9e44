"""Streaming jobs over the feed of individual trip records sent by vendors.

The two jobs that deduplicate keep every key in state indefinitely, so they are correct for any
arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, window, year
from pyspark.sql.streaming import StreamingQuery

from cabtally.functions.times import quarter_index, whole_seconds_between
from cabtally.operators.cleaning import (
    CLEANING_INPUT_COLUMNS,
    filter_valid_trips,
    with_period,
)
from cabtally.operators.feed import is_late, latest_versions, version_order
from cabtally.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    PERIOD,
    TEXT,
    build_schema,
)
from cabtally.sources.stored import KeyedTable
from cabtally.streaming.runner import (
    append_to_files,
    foreach_update,
    deduplicate_map_side,
)

CLEAN_TRIP_SCHEMA = build_schema(
    id=TEXT,
    vendor_id=INT,
    pickup_ts=TIMESTAMP,
    year=INT,
    quarter=INT,
    trip_duration=INT,
)
LATE_RECORD_SCHEMA = build_schema(
    id=TEXT,
    vendor_id=INT,
    pickup_ts=TIMESTAMP,
    trip_duration=INT,
    received_at=TIMESTAMP,
    delay_seconds=LONG,
    quarter_closed=BOOLEAN,
)
VERSION_SCHEMA = build_schema(
    id=TEXT,
    pickup_ts=TIMESTAMP,
    trip_duration=INT,
    received_at=TIMESTAMP,
    first_received_at=TIMESTAMP,
)
WINDOW_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    trip_count=LONG,
    avg_duration_seconds=DOUBLE,
    max_duration=INT,
)


def append_clean_trips(
    feed: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append valid trips, deduplicated by id, to Parquet partitioned by year and quarter."""
    columns = ["id", "vendor_id", "pickup_ts", "trip_duration", "received_at"]
    trips_df = with_period(
        _deduplicate_records(filter_valid_trips(feed).select(*columns), ["id"])
    )
    return append_to_files(trips_df, output, checkpoint, every, partition_by=PERIOD)


def divert_late_records(
    feed: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append valid records that arrived more than a day after pickup to a side table.

    ``quarter_closed`` flags records whose quarter had ended, which may revise a reported figure.
    """
    late_df = filter_valid_trips(feed).filter(is_late())
    enriched_df = late_df.withColumns(
        {
            "delay_seconds": whole_seconds_between("pickup_ts", "received_at"),
            "quarter_closed": quarter_index("received_at") > quarter_index("pickup_ts"),
        }
    )
    return append_to_files(
        enriched_df.select(*LATE_RECORD_SCHEMA.names), output, checkpoint, every
    )


def version_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table maintained by ``upsert_versions``."""
    return KeyedTable(
        spark,
        root,
        VERSION_SCHEMA,
        key=["id"],
        order=version_order(),
        least=["first_received_at"],
    )


def upsert_versions(
    feed: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each trip's latest version; an older version arriving late does not replace it.

    Each micro-batch is compared with the stored versions during the merge, so the stream is
    stateless.
    """
    table = version_table(feed.sparkSession, output)

    def upsert_batch(batch_df: DataFrame) -> None:
        table.upsert(latest_versions(batch_df), grouped=True)

    # Select columns up front: Spark does not push column pruning from foreachBatch to the scan.
    return foreach_update(
        feed.select(*CLEANING_INPUT_COLUMNS, "received_at"),
        upsert_batch,
        checkpoint,
        every,
    )


def window_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the table maintained by ``monitor_durations``."""
    year_month = year("window_start") * 100 + month("window_start")
    return KeyedTable(
        spark, root, WINDOW_SCHEMA, key=["window_start"], bucket=year_month
    )


def monitor_durations(
    feed: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain trip counts and duration metrics over one-hour windows sliding every 15 minutes.

    Duplicate records count once, and late records handled by ``divert_late_records`` are excluded.
    """
    dedup_keys = ["id", "pickup_ts", "trip_duration"]
    on_time_df = (
        filter_valid_trips(feed).filter(~is_late()).select(*dedup_keys, "received_at")
    )
    windowed_df = (
        _deduplicate_records(on_time_df, dedup_keys)
        .groupBy(window("pickup_ts", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("trip_count"),
            avg("trip_duration").alias("avg_duration_seconds"),
            F.max("trip_duration").alias("max_duration"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    return foreach_update(
        windowed_df, window_table(feed.sparkSession, output).upsert, checkpoint, every
    )


def _deduplicate_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    partially_deduped_df = deduplicate_map_side(df, keys, least_of=["received_at"])
    return partially_deduped_df.drop("received_at").dropDuplicates(keys)
