"""Process late-arriving and corrected trips that vendors send incrementally between full exports.

A trip's current version is its most recently received valid record, with ties broken by the
deduplication order used in cleaning. Invalid records are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    asc,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    desc_nulls_first,
    explode,
    isnull,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from cabtally.functions.ordering import latest_first_sort_keys
from cabtally.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    period_columns,
)
from cabtally.operators.cleaning import (
    resolve_trip_columns,
    dedup_order,
    filter_valid_trips,
)
from cabtally.operators.keys import keep_first_per_key, join_null_safe
from cabtally.schemas import PERIOD, TRIP_COLUMNS

# Columns that ``feed_changes`` requires from stored trips.
STORED_TRIP_COLUMNS = ("id", "origin", "received_at", "pickup_ts", "trip_duration")


def is_late() -> Column:
    """Return whether a valid record was received more than a day after its pickup."""
    return (
        micros_between("pickup_ts", "received_at") > SECONDS_PER_DAY * MICROS_PER_SECOND
    )


def latest_records(feed: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Return the latest valid record per id: raw ``columns``, ``pickup_ts`` and ``received_at``."""
    order_by = [desc("received_at"), *dedup_order(columns)]
    latest = keep_first_per_key(filter_valid_trips(feed), ["id"], order_by)
    return latest.select(*resolve_trip_columns(columns), "pickup_ts", "received_at")


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return each id's current pickup and duration, and when it was first and last received.

    This is an aggregation, so it also supports streaming input in update mode.
    """
    return (
        filter_valid_trips(feed)
        .groupBy("id")
        .agg(
            F.min(_version_sort_key()).alias("latest"),
            F.min("received_at").alias("first_received_at"),
        )
        .select("id", "latest.*", "first_received_at")
        .select("id", "pickup_ts", "trip_duration", "received_at", "first_received_at")
    )


def version_order() -> list[Column]:
    """Return the sort order in which ``latest_versions`` ranks the versions of an id."""
    return [desc_nulls_first("received_at"), asc("pickup_ts"), asc("trip_duration")]


def feed_changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the ``latest_records`` to upsert into the stored trips, each with its ``origin``.

    A record only replaces an exported row or an older version, so feeds may overlap or be replayed.
    ``old_pickup_ts`` and ``old_duration`` come from the replaced row, if there is one.
    """
    existing = stored.select("id", "origin", _version_sort_key().alias("replaced"))
    was_exported = col("origin") != "feed"
    return (
        join_null_safe(records, existing, ["id"], "left")
        .filter(
            isnull("replaced.received_at") | (_version_sort_key() < col("replaced"))
        )
        .withColumn("origin", when(was_exported, "corrected").otherwise("feed"))
        .withColumn("old_pickup_ts", col("replaced.pickup_ts"))
        .withColumn("old_duration", col("replaced.trip_duration"))
        .drop("replaced")
    )


def affected_quarters(changes: DataFrame) -> DataFrame:
    """Return the old and new quarters of ``feed_changes`` rows with a new pickup or duration."""
    is_unchanged = col("pickup_ts").eqNullSafe(col("old_pickup_ts")) & (
        col("trip_duration").eqNullSafe(col("old_duration"))
    )
    pickups = explode(array_compact(array("pickup_ts", "old_pickup_ts")))
    affected_pickups = changes.filter(~is_unchanged).select(pickups.alias("pickup_ts"))
    return (
        affected_pickups.withColumns(period_columns("pickup_ts"))
        .select(*PERIOD)
        .distinct()
    )


def quarter_completeness(
    exported: DataFrame, feed: DataFrame, lag_days: Sequence[int] = (0, 1, 7, 30)
) -> DataFrame:
    """Measure data completeness after each quarter's end, from clean exported trips and the feed.

    A trip counts toward the quarter of its current version. It is new if its id is missing from the
    export, and is then known from the arrival of its first valid record; exported trips count as
    known before the feed began. It is corrected if the feed changed its exported pickup or duration.

    For each of ``lag_days``, the share known that many days after the quarter's end is null unless
    the cutoff is within the feed's time range: earlier cutoffs were not observed, and later ones
    have not been reached yet.
    """
    received_micros = unix_micros("received_at")
    feed_start, feed_end = feed.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    existing = exported.select(
        "id", struct("pickup_ts", "trip_duration").alias("exported")
    )
    is_new = isnull("exported")
    feed_values = struct("pickup_ts", "trip_duration")
    merged = join_null_safe(latest_versions(feed), existing, ["id"], "full").select(
        coalesce("pickup_ts", "exported.pickup_ts").alias("pickup_ts"),
        when(is_new, col("first_received_at")).alias("added_at"),
        when(feed_values != col("exported"), col("received_at")).alias("corrected_at"),
    )

    next_quarter_start = add_months(trunc("pickup_ts", "quarter"), 3)

    def completeness_after(days: int) -> Column:
        cutoff = unix_micros(date_add(next_quarter_start, days).cast("timestamp"))
        is_known = coalesce(unix_micros("added_at") < cutoff, lit(True))
        return avg(
            when((cutoff > feed_start) & (cutoff <= feed_end), is_known.cast("int"))
        )

    def days_until_last(arrival_col: str) -> Column:
        days = F.max(datediff(arrival_col, next_quarter_start) + 1)
        return when(days < 0, 0).otherwise(days)

    return (
        merged.withColumns(period_columns("pickup_ts"))
        .groupBy(*PERIOD)
        .agg(
            count("*").alias("trip_count"),
            count("added_at").alias("new_trips"),
            count("corrected_at").alias("corrected_trips"),
            *(
                completeness_after(days).alias(f"known_after_{days}d")
                for days in lag_days
            ),
            days_until_last("added_at").alias("days_until_last_new"),
            days_until_last("corrected_at").alias("days_until_last_correction"),
        )
    )


def _version_sort_key() -> Column:
    """Return a struct sort key whose minimum is an id's current version."""
    return struct(*latest_first_sort_keys("received_at"), "pickup_ts", "trip_duration")
