"""Column expressions for permissive parsing of trip export CSV lines.

A record ends at a line feed or carriage return, even inside quotes. Fields map to columns by
position: missing fields are null, extra fields are dropped, and an invalid number nulls only its
own field.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    contains,
    from_csv,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from cabtally.schemas import DOUBLE, INT, TRIP_COLUMNS, TRIP_SCHEMA

BYTE_ORDER_MARK = "\ufeff"

# Spark fails the whole job on a record with more than ``maxColumns`` fields, 20,480 by default.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "maxColumns": str(1 << 20)}

_QUOTED_FIELD_PATTERN = r'(?<=^|,)"[^"]*(?:"|$)'

# Validate before casting: Spark also accepts Java literals (1.5d, 0x1p3) and padded integers.
_NUMERIC_PATTERNS = {
    INT: r"\A[+-]?\d+\z",
    DOUBLE: r"\A(?:\s*[+-]?(?:(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|Infinity)\s*|-?Inf)\z",
}


def has_content(col_name: str) -> Column:
    """Check whether the column contains anything other than ASCII whitespace."""
    # Fast path: nearly all values start with a printable character and skip the regex.
    return (col(col_name) >= "!") | col(col_name).rlike(r"\S")


def split_records(line: Column) -> Column:
    """Split a physical line into an array of records, including blank ones."""
    return when(line.contains("\r"), split(line, "\r")).otherwise(array(line))


def first_record(line: Column | str) -> Column:
    """Extract the first non-blank record from a line, assuming it has one."""
    return regexp_extract(line, r"(?:^|\r)([^\r\S]*\S[^\r]*)", 1)


def drop_first_record(line: Column | str) -> Column:
    """Return the remainder of a line after its ``first_record``."""
    return regexp_replace(line, r"^\s*[^\r]*", "")


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields for ``field_text`` and ``field_value``."""
    # The parser strips a byte-order mark from whichever record a task happens to parse first.
    # Prepending an empty field makes the result independent of partitioning.
    schema = ", ".join(f"{name} STRING" for name in ("padding", *TRIP_COLUMNS))
    parsed = from_csv(concat(lit(","), record), schema, _CSV_OPTIONS)
    unquoted = transform(
        array(parsed), lambda row: array(*(row[n] for n in TRIP_COLUMNS))
    )
    comma_split = split(record, ",", len(TRIP_COLUMNS) + 1)
    return when(record.contains('"'), unquoted[0]).otherwise(comma_split)


def field_text(fields_col: str, name: str) -> Column:
    """Return a trip field as a string, or null if it is empty or missing."""
    return nullif(get(fields_col, TRIP_COLUMNS.index(name)), lit(""))


def field_value(fields_col: str, name: str) -> Column:
    """Cast a trip field to its schema type; null if empty, missing or an invalid number."""
    text = field_text(fields_col, name)
    dtype = TRIP_SCHEMA[name].dataType
    return (
        when(text.rlike(_NUMERIC_PATTERNS[dtype]), text.try_cast(dtype))
        if dtype in _NUMERIC_PATTERNS
        else text
    )


def field_count(record: Column | str) -> Column:
    """Count the fields in a record, ignoring commas inside quoted fields."""
    stripped = regexp_replace(record, _QUOTED_FIELD_PATTERN, "")
    unquoted = coalesce(when(contains(record, lit('"')), stripped), record)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
