"""Timestamp parsing and arithmetic. Calendar fields require a UTC session (``use_utc``)."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    octet_length,
    pmod,
    quarter,
    substring,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# UTC timestamp format used in snapshot and published run paths.
PATH_TIMESTAMP_FORMAT = "%Y-%m-%dT%H-%M-%SZ"

# Epoch-second bounds for years 0000 to 9999, with a one-day margin for time zone offsets.
MIN_EPOCH_SECONDS = -62_167_219_200 - SECONDS_PER_DAY
MAX_EPOCH_SECONDS = 253_402_300_799 + SECONDS_PER_DAY

# Non-whitespace control characters, which Spark's cast would trim as if they were spaces.
_CONTROL_CHAR_PATTERN = r"[\x00-\x08\x0e-\x1f\x7f]"
_PLAIN_TIMESTAMP_LENGTH = len("2024-01-31 23:59:59")


def parse_timestamp(col_name: str) -> Column:
    """Parse ISO-like strings as timestamps, returning null for invalid values."""
    return null_if_year_out_of_range(cast_timestamp(col_name))


def cast_timestamp(col_name: str) -> Column:
    """Parse timestamps like ``parse_timestamp``, but without the year range check."""
    text = col(col_name)
    # Fast path: short strings with a digit at both ends have nothing to trim and skip the regex.
    is_plain = (
        (octet_length(text) <= _PLAIN_TIMESTAMP_LENGTH)
        & text.between("0", ":")
        & substring(text, -1, 1).between("0", "9")
    )
    return when(is_plain | ~text.rlike(_CONTROL_CHAR_PATTERN), try_to_timestamp(text))


def null_if_year_out_of_range(ts: Column) -> Column:
    """Null out timestamps outside the four-digit year range, such as ``202401`` parsed as a year.

    This limits every per-period table to about 40,000 quarters or 3.7 million days.
    """
    return when(unix_seconds(ts).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), ts)


def period_columns(ts: Column | str) -> dict[str, Column]:
    """Derive the ``year`` and ``quarter`` columns from a timestamp."""
    return {"year": year(ts), "quarter": quarter(ts)}


def quarter_index(ts: Column | str) -> Column:
    """Return a sequential index in which consecutive calendar quarters differ by one."""
    return year(ts) * 4 + quarter(ts) - 1


def period_from_quarter_index(index_col: str) -> list[Column]:
    """Convert a ``quarter_index`` column back to ``year`` and ``quarter``."""
    return [
        floor(col(index_col) / 4).cast("int").alias("year"),
        (pmod(index_col, lit(4)) + 1).alias("quarter"),
    ]


def is_weekend(ts: Column | str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return weekday(ts) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` floored to whole seconds, using integer arithmetic."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def format_utc_timestamp(dt: datetime) -> str:
    """Format a timezone-aware datetime in UTC for use in a directory name."""
    return dt.astimezone(timezone.utc).strftime(PATH_TIMESTAMP_FORMAT)
