"""Validation and deduplication of raw trip records.

A row is valid if its pickup time parses and its duration is positive; nothing else is checked.
Validation runs before deduplication so that an invalid duplicate never displaces a valid row. For
each id, the row with the earliest pickup is kept, with ties broken by shortest duration and then by
the remaining columns, ascending, in schema order. All null ids are treated as the same id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from cabtally.functions.packing import PackedField, min_packed_fields
from cabtally.functions.times import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    MICROS_PER_SECOND,
    cast_timestamp,
    period_columns,
    null_if_year_out_of_range,
)
from cabtally.operators.keys import drop_first_per_key, keep_first_per_key
from cabtally.schemas import PERIOD, TRIP_COLUMNS

# The only raw columns that affect quarterly metrics.
CLEANING_INPUT_COLUMNS = ("id", "pickup_datetime", "trip_duration")

_VALID_TRIP_CONDITION = (
    "pickup_ts IS NOT NULL AND trip_duration IS NOT NULL AND trip_duration > 0"
)
_TIE_BREAKERS = tuple(
    name for name in TRIP_COLUMNS if name not in ("id", "trip_duration")
)

# The first three deduplication sort keys, as integers. The ``usual`` ranges cover whole seconds
# from 1970 to 2106, durations of up to 36 hours, and vendor ids of up to 8,191.
_NULL_VENDOR_SENTINEL = 1 << 31
_PICKUP_FIELD = PackedField(
    "unix_micros(pickup_ts)",
    usual=range(0, MICROS_PER_SECOND << 32, MICROS_PER_SECOND),
    possible=range(
        MIN_EPOCH_SECONDS * MICROS_PER_SECOND,
        (MAX_EPOCH_SECONDS + 1) * MICROS_PER_SECOND,
    ),
)
_DURATION_FIELD = PackedField(
    "trip_duration", usual=range(1 << 17), possible=range(1 << 31)
)
_VENDOR_FIELD = PackedField(
    f"coalesce(vendor_id, {_NULL_VENDOR_SENTINEL})",
    usual=range(1 << 13),
    possible=range(-_NULL_VENDOR_SENTINEL, _NULL_VENDOR_SENTINEL + 1),
)


def with_pickup_time(df: DataFrame) -> DataFrame:
    """Add ``pickup_ts``, the parsed pickup timestamp, or null if unparseable or out of range."""
    # Filters are not pushed down through a generator, so each string is parsed once instead of
    # again for every predicate that references it.
    parsed = df.withColumn(
        "pickup_ts", explode(array(cast_timestamp("pickup_datetime")))
    )
    return parsed.withColumn("pickup_ts", null_if_year_out_of_range(col("pickup_ts")))


def with_period(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``quarter`` of ``pickup_ts``."""
    return df.withColumns(period_columns("pickup_ts"))


def is_valid() -> Column:
    """Return the validity predicate for the output of ``with_pickup_time``. Never null."""
    return expr(_VALID_TRIP_CONDITION)


def filter_valid_trips(df: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` and keep valid rows, without deduplicating. Supports streaming input."""
    return with_pickup_time(df).filter(is_valid())


def resolve_trip_columns(columns: Sequence[str]) -> list[str]:
    """Return the requested raw columns plus ``id`` and ``trip_duration``, in schema order."""
    return [name for name in TRIP_COLUMNS if name in {"id", "trip_duration", *columns}]


def dedup_order(columns: Sequence[str] = TRIP_COLUMNS) -> list[Column]:
    """Return the deduplication sort order, truncated to the keys needed to determine ``columns``.

    Duplicates that still tie differ only in columns the caller did not request, so those columns
    do not need to be read or shuffled.
    """
    num_tie_breakers = max(
        (_TIE_BREAKERS.index(c) + 1 for c in columns if c in _TIE_BREAKERS), default=0
    )
    return [
        asc_nulls_last(c)
        for c in ("pickup_ts", "trip_duration", *_TIE_BREAKERS[:num_tie_breakers])
    ]


def dedup_aggregate(among: str = "true", with_vendor: bool = False) -> Column:
    """Return an aggregate that selects the row to keep from those matching ``among``.

    ``among`` is a SQL predicate that must match only valid rows. The result is a struct to read
    with ``unpack_dedup_columns``, or null if no row matches.
    """
    fields = {"pickup": _PICKUP_FIELD, "duration": _DURATION_FIELD}
    return min_packed_fields(
        {**fields, "vendor": _VENDOR_FIELD} if with_vendor else fields, among
    )


def unpack_dedup_columns(
    struct_col: str, with_vendor: bool = False
) -> dict[str, Column]:
    """Extract pickup time, duration and optionally vendor id from a ``dedup_aggregate`` struct."""
    columns = {
        "pickup_ts": timestamp_micros(f"{struct_col}.pickup"),
        "trip_duration": col(f"{struct_col}.duration").cast("int"),
    }
    if with_vendor:
        columns["vendor_id"] = nullif(
            f"{struct_col}.vendor", lit(_NULL_VENDOR_SENTINEL)
        ).cast("int")
    return columns


def requires_window_dedup(columns: Sequence[str]) -> bool:
    """Return whether ``clean_trips`` needs ``keep_first_per_key`` to retain ``columns``."""
    return not set(columns).intersection(_TIE_BREAKERS) <= {"vendor_id"}


def clean_trips(
    df: DataFrame, columns: Sequence[str] = TRIP_COLUMNS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one valid row per id, with ``pickup_ts``, ``year`` and ``quarter`` added.

    ``id`` and ``trip_duration`` are always kept, other raw columns only if named in ``columns``.
    Rows are deduplicated separately within each group defined by ``group_cols``.
    """
    valid_trips = filter_valid_trips(df)
    keys = [*group_cols, "id"]
    if requires_window_dedup(columns):
        deduplicated = keep_first_per_key(valid_trips, keys, dedup_order(columns))
    else:
        # With only integer fields to keep, a hash aggregate avoids the window's two sorts.
        with_vendor = "vendor_id" in columns
        aggregated = valid_trips.groupBy(*keys).agg(
            dedup_aggregate(with_vendor=with_vendor).alias("trip")
        )
        deduplicated = aggregated.withColumns(
            unpack_dedup_columns("trip", with_vendor=with_vendor)
        )
    return with_period(deduplicated).select(
        *group_cols, *resolve_trip_columns(columns), "pickup_ts", *PERIOD
    )


def rejected_trips(df: DataFrame) -> DataFrame:
    """Return the rows ``clean_trips`` drops, unchanged, with the first ``reason`` that applies."""
    parsed = with_pickup_time(df)
    rejected = drop_first_per_key(parsed, ["id"], dedup_order(), among=is_valid())
    reason = (
        when(isnull("pickup_ts"), "unreadable_pickup")
        .when(isnull("trip_duration"), "missing_duration")
        .when(col("trip_duration") <= 0, "nonpositive_duration")
        .otherwise("duplicate_id")
    )
    return rejected.select(*TRIP_COLUMNS, reason.alias("reason"))


def cleaning_funnel(df: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning step, per vendor and in one ``is_total`` row."""
    filter_steps = ["raw_rows", "with_pickup", "with_duration", "positive_rows"]
    steps = [*filter_steps, "clean_rows"]
    checks_passed = (
        when(isnull("pickup_ts"), 0)
        .when(isnull("trip_duration"), 1)
        .when(~is_valid(), 2)
        .otherwise(3)
    )
    # A single scan both deduplicates by id and counts rows by vendor and number of checks passed.
    grouped = (
        with_pickup_time(df)
        .withColumn("passed", checks_passed)
        .groupingSets([["id"], ["vendor_id", "passed"]], "id", "vendor_id", "passed")
        .agg(
            count("*").alias("rows"),
            dedup_aggregate(_VALID_TRIP_CONDITION, with_vendor=True).alias("trip"),
        )
    )
    is_id_group = isnull("passed")
    dedup_cols = unpack_dedup_columns("trip", with_vendor=True)
    remaining_counts = (
        F.sum(when(col("passed") >= i, col("rows")).otherwise(0)).alias(name)
        for i, name in enumerate(filter_steps)
    )
    vendor_counts = (
        grouped.filter(~is_id_group | isnotnull("trip"))
        .groupBy(
            when(is_id_group, dedup_cols["vendor_id"])
            .otherwise(col("vendor_id"))
            .alias("vendor_id")
        )
        .agg(*remaining_counts, count_if(is_id_group).alias("clean_rows"))
    )
    # A rollup would not emit a total row for empty input.
    total_placeholder = df.sparkSession.sql("SELECT true AS is_total")
    return (
        vendor_counts.withColumn("is_total", explode(lit([False, True])))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(
            "is_total", when(~col("is_total"), col("vendor_id")).alias("vendor_id")
        )
        .agg(*(zeroifnull(F.sum(step)).alias(step) for step in steps))
        .withColumn("kept_share", try_divide("clean_rows", "raw_rows"))
    )
