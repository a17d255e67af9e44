"""Time series over clean trips: daily volume and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    stack,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    zeroifnull,
)

from cabtally.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from cabtally.operators.ordered import running_sum, with_running_aggregates
from cabtally.workspace import materialize

_DAYS_PER_CHUNK = 1000
_QUARTER_HOUR = 900


def daily_volume(trips: DataFrame) -> DataFrame:
    """Compute daily trip count and mean duration from first to last pickup, including empty days.

    The ``7d`` metrics cover the day and the six before it. Each day is exploded into the seven
    trailing windows that contain it, which avoids a global sort.
    """
    daily_totals = trips.groupBy(to_date("pickup_ts").alias("day")).agg(
        count("*").alias("trips"),
        F.sum(col("trip_duration").cast("double")).alias("seconds"),
    )
    daily_totals = materialize(daily_totals, "days")
    lag = col("age")
    daily_mean = col("seconds") / col("trips")
    return (
        daily_totals.unionByName(_date_spine(daily_totals), allowMissingColumns=True)
        .withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", lag).alias("pickup_date"))
        .agg(
            F.min(lag).alias("age"),
            zeroifnull(F.max(when(lag == 0, col("trips")))).alias("trip_count"),
            F.max(when(lag == 0, daily_mean)).alias("avg_duration_seconds"),
            zeroifnull(F.sum("trips")).alias("trips_7d"),
            (F.sum("seconds") / F.sum("trips")).alias("avg_duration_7d_seconds"),
        )
        .filter(lag == 0)
        .drop("age")
    )


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return each day's peak concurrent trips, measured at pickups, and when it was first reached.

    Uses a sweep line: each trip emits +1 at pickup and -1 ``trip_duration`` seconds later, so it
    costs two events regardless of its length. Events are aggregated into 15-minute intervals and
    then into days, so the only global running total is over days.
    """
    start = unix_micros("pickup_ts")
    end = start + col("trip_duration").cast("long") * MICROS_PER_SECOND
    events = trips.select(
        stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "step")
    )
    deltas = (
        events.groupBy("at")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("started"))
        .withColumns(
            {"rise": when(col("started") > 0, col("net")), "peak_at": col("at")}
        )
    )
    daily_spans = _merge_spans(_merge_spans(deltas, _QUARTER_HOUR), SECONDS_PER_DAY)
    return (
        with_running_aggregates(daily_spans, [], ["at"], before=running_sum(col("net")))
        .filter(col("started") > 0)
        .select(
            to_date(timestamp_micros("at")).alias("pickup_date"),
            col("started").alias("trips_started"),
            (zeroifnull("before") + col("rise")).alias("peak_trips"),
            timestamp_micros("peak_at").alias("peak_at"),
        )
    )


def _merge_spans(spans: DataFrame, bucket_seconds: int) -> DataFrame:
    """Aggregate time spans into coarser buckets of ``bucket_seconds``.

    For each span, ``at`` is its start in epoch microseconds and ``net`` is its net change in
    concurrent trips. ``rise`` is the peak concurrency relative to the level before the span, and
    ``peak_at`` is the pickup time of that peak.
    """
    bucket_start = col("at") - pmod("at", lit(bucket_seconds * MICROS_PER_SECOND))
    preceding = (
        Window.partitionBy("begin")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak_delta = col("rise")
    peak_sort_key = when(isnotnull(peak_delta), struct(-peak_delta, "at"))
    return (
        spans.withColumn("begin", bucket_start)
        .withColumn("rise", peak_delta + coalesce(F.sum("net").over(preceding), lit(0)))
        .groupBy("begin")
        .agg(
            F.sum("net").alias("net"),
            F.sum("started").alias("started"),
            F.max(peak_delta).alias("rise"),
            min_by("peak_at", peak_sort_key).alias("peak_at"),
        )
        .withColumnRenamed("begin", "at")
    )


def _date_spine(days: DataFrame) -> DataFrame:
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    offsets = sequence(lit(0), datediff("last", "first"), lit(_DAYS_PER_CHUNK))
    chunk_start = date_add("first", col("offset"))
    chunk_end = least(date_add(chunk_start, _DAYS_PER_CHUNK - 1), "last")
    chunks = bounds.withColumn("offset", explode(offsets)).repartition("offset")
    return chunks.select(explode(sequence(chunk_start, chunk_end)).alias("day"))
