"""Parse CSV files stored as a table of ``object_key, line_no, line``.

Files are never reassembled. Parsing a line requires only the position of its file's header, so
a large file is parsed in parallel by all the tasks that hold its lines. If a ``part`` column is
present, a file's lines are ordered by ``part`` and then ``line_no``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from cabtally.functions.csv import (
    field_count,
    field_text,
    field_value,
    first_record,
    has_content,
    split_fields,
    split_records,
    drop_first_record,
)
from cabtally.operators.keys import prepare_lookup
from cabtally.schemas import TRIP_COLUMNS, TRIP_SCHEMA


def compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute each file's number of ``lines`` and first non-blank line position in one pass.

    The result is computed eagerly and prepared as the lookup side of a join.
    """
    *group_keys, line_no_col = _line_key_columns(lines)
    stats = lines.groupBy(*group_keys).agg(
        F.min(when(has_content("line"), col(line_no_col))).alias(line_no_col),
        count("*").alias("lines"),
    )
    if "part" in group_keys:
        header_position = F.min(
            when(isnotnull(line_no_col), struct("part", line_no_col))
        )
        stats = stats.groupBy("object_key").agg(
            *(header_position[name].alias(name) for name in ("part", line_no_col)),
            F.sum("lines").alias("lines")
        )
    return prepare_lookup(stats)


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank record as ``header``, omitting files without one."""
    first_lines = lines.join(compute_file_stats(lines), _line_key_columns(lines))
    return first_lines.select("object_key", first_record("line").alias("header"))


def extract_records(lines: DataFrame) -> DataFrame:
    """Return every non-blank ``record`` in the lines, with its ``object_key``."""
    record = explode(split_records(col("line"))).alias("record")
    return lines.select("object_key", record).filter(has_content("record"))


def extract_data_records(
    lines: DataFrame, file_stats: DataFrame | None = None
) -> DataFrame:
    """Return each file's non-blank records except the first, which is always treated as a header.

    Pass ``file_stats`` to reuse an existing ``compute_file_stats`` result for these lines.
    """
    lines_with_stats = lines.join(
        compute_file_stats(lines) if file_stats is None else file_stats,
        _line_key_columns(lines),
        "left",
    )
    data_line = when(isnotnull("lines"), drop_first_record("line")).otherwise(
        col("line")
    )
    return extract_records(lines_with_stats.withColumn("line", data_line))


def parse_trip_records(
    records: DataFrame, columns: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Parse each record into a raw trip row with ``object_key`` and the typed ``columns``."""
    values = (field_value("fields", name).alias(name) for name in columns)
    return _with_fields(records).select("object_key", *values)


def parse_trips(lines: DataFrame, columns: Sequence[str] = TRIP_COLUMNS) -> DataFrame:
    """Parse each file into raw trip rows with ``object_key`` and the typed ``columns``."""
    return parse_trip_records(extract_data_records(lines), columns)


def malformed_records(lines: DataFrame) -> DataFrame:
    """Report the records that ``parse_trips`` silently pads, truncates or null-fills, and why."""
    numeric_columns = [
        field.name for field in TRIP_SCHEMA if isinstance(field.dataType, NumericType)
    ]
    cast_failures = [
        when(
            field_text("fields", name).isNotNull()
            & field_value("fields", name).isNull(),
            name,
        )
        for name in numeric_columns
    ]
    reason = (
        when(col("field_count") < len(TRIP_COLUMNS), "too_few_fields")
        .when(col("field_count") > len(TRIP_COLUMNS), "too_many_fields")
        .when(col("bad_columns") != "", "bad_number")
    )
    return (
        _with_fields(extract_data_records(lines))
        .withColumn("field_count", field_count("record"))
        .withColumn("bad_columns", concat_ws(",", *cast_failures))
        .select(
            "object_key", "record", "field_count", reason.alias("reason"), "bad_columns"
        )
        .filter(isnotnull("reason"))
    )


def _with_fields(records: DataFrame) -> DataFrame:
    # Wrap the split in a generator so it runs once per record, however many filters follow.
    return records.withColumn("fields", explode(array(split_fields(col("record")))))


def _line_key_columns(lines: DataFrame) -> list[str]:
    return [name for name in ("object_key", "part", "line_no") if name in lines.columns]
