"""Data quality reports for an export, including issues that cleaning does not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnull,
    length,
    lit,
    stack,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from cabtally.functions.geo import TRIP_COORD_COLUMNS, is_valid_route
from cabtally.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    parse_timestamp,
    quarter_index,
)
from cabtally.operators.cleaning import filter_valid_trips
from cabtally.operators.keys import filter_duplicate_candidates
from cabtally.operators.ordered import with_sessions
from cabtally.schemas import PERIOD


def column_profile(df: DataFrame) -> DataFrame:
    """Profile all columns in one scan: nulls, exact distinct count, finite range and max length."""
    null_text = lit(None).cast("string")
    null_number = lit(None).cast("double")
    stack_args: list[Column] = []
    for position, field in enumerate(df.schema):
        if isinstance(field.dataType, NumericType):
            stack_args += [lit(position), null_text, col(field.name).cast("double")]
        else:
            stack_args += [lit(position), col(field.name).cast("string"), null_number]
    column_count = len(df.columns)
    value_counts = (
        df.select(
            stack(lit(column_count), *stack_args).alias("position", "text", "number")
        )
        .groupBy("position", "text", "number")
        .count()
    )
    # Keep a row for every column even when the input is empty.
    placeholders = df.sparkSession.range(column_count, numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).alias("count")
    )
    is_null = isnull("text") & isnull("number")
    finite_number = when(F.abs("number") < float("inf"), col("number"))
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            get(lit(df.columns), "position").alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(finite_number).alias("min_number"),
            F.max(finite_number).alias("max_number"),
            F.max(length("text")).alias("max_length"),
        )
        .drop("position")
    )


def id_conflicts(raw_trips: DataFrame) -> DataFrame:
    """Return ids whose valid duplicates differ in pickup timestamp or duration.

    For these ids, the row kept by deduplication can affect quarterly metrics. Pre-aggregating by
    version avoids skew, even when a third of all rows share one id.
    """
    versions = (
        filter_valid_trips(raw_trips)
        .groupBy("id", "pickup_ts", "trip_duration")
        .count()
    )
    min_max_aggs = {
        "first_pickup_ts": (F.min, "pickup_ts"),
        "last_pickup_ts": (F.max, "pickup_ts"),
        "min_duration": (F.min, "trip_duration"),
        "max_duration": (F.max, "trip_duration"),
    }
    return (
        versions.groupBy("id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            count_distinct(quarter_index("pickup_ts")).alias("quarters"),
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in min_max_aggs.items()
            ),
        )
        .filter(col("versions") > 1)
    )


def resubmitted_trips(trips: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Return clean trips that are likely duplicates submitted under different ids.

    Trips are grouped if vendor, coordinates and duration match and consecutive pickups are at
    most ``gap_seconds`` apart. Sessionization finds the groups without pairwise comparison.
    """
    match_keys = ["vendor_id", *TRIP_COORD_COLUMNS, "trip_duration"]
    geolocated_trips = trips.filter(is_valid_route()).select(
        "id", "pickup_ts", *match_keys
    )
    candidates = filter_duplicate_candidates(
        geolocated_trips, match_keys, spread_by="id"
    )
    return (
        with_sessions(candidates, match_keys, "pickup_ts", "id", gap_seconds)
        .filter(col("session_size") > 1)
        .select(
            "id",
            "pickup_ts",
            col("session_first").alias("first_id"),
            col("session_size").alias("group_size"),
        )
    )


def implausible_by_quarter(trips: DataFrame) -> DataFrame:
    """Count the clean trips per quarter that fail each quality check not covered by cleaning."""
    reported_micros = col("trip_duration").cast("long") * MICROS_PER_SECOND
    elapsed_micros = micros_between("pickup_ts", "dropoff_ts")
    violation_checks = {
        "unreadable_dropoff": isnull("dropoff_ts"),
        "duration_mismatch": F.abs(elapsed_micros - reported_micros)
        > MICROS_PER_SECOND,
        "no_passengers": zeroifnull("passenger_count") < 1,
        "bad_position": ~is_valid_route(),
        "over_a_day": col("trip_duration") > SECONDS_PER_DAY,
    }
    return (
        trips.withColumn("dropoff_ts", parse_timestamp("dropoff_datetime"))
        .groupBy(*PERIOD)
        .agg(
            count("*").alias("trip_count"),
            *(count_if(check).alias(name) for name, check in violation_checks.items()),
        )
    )
