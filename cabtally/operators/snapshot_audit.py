"""Checks on raw snapshots: headers, record counts, distinct ids and duplicate uploads.

``snapshots`` is an object listing, ``lines`` holds the text of the listed objects, and ``rows``
holds the raw trip rows parsed from that text.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    coalesce,
    col,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cabtally.functions.csv import (
    BYTE_ORDER_MARK,
    field_count,
    field_text,
    split_fields,
)
from cabtally.functions.times import quarter_index
from cabtally.operators.cleaning import (
    CLEANING_INPUT_COLUMNS,
    is_valid,
    with_pickup_time,
)
from cabtally.operators.keys import prepare_lookup
from cabtally.operators.listing import oldest_first_order
from cabtally.operators.ordered import running_union, with_running_aggregates
from cabtally.operators.records import (
    extract_data_records,
    extract_headers,
    compute_file_stats,
    parse_trip_records,
)
from cabtally.schemas import TRIP_COLUMNS
from cabtally.workspace import materialize

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_SIZE = 14


def check_headers(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each header with the trip schema, ignoring ASCII case and surrounding spaces.

    Columns are mapped by position, so a file with a different header is silently misread.
    """
    header = regexp_replace("header", f"^{BYTE_ORDER_MARK}", "")
    names = array(
        *(_ascii_lower(trim(field_text("fields", name))) for name in TRIP_COLUMNS)
    )
    parsed_headers = (
        extract_headers(lines)
        .withColumns(
            {"fields": split_fields(header), "field_count": field_count(header)}
        )
        .withColumn("names", names)
    )
    expected_count = len(TRIP_COLUMNS)
    count = col("field_count")
    name_matches = zip_with(
        "names", lit(list(TRIP_COLUMNS)), lambda a, b: a.eqNullSafe(b)
    )
    mismatch_pos = nullif(array_position(name_matches, False), lit(0))
    first_mismatch = coalesce(
        mismatch_pos, when(count > expected_count, expected_count + 1)
    ).cast("int")
    same_names = (count == expected_count) & (
        array_sort("names") == lit(sorted(TRIP_COLUMNS))
    )
    status = (
        when(isnull(count), "missing")
        .when(isnull(first_mismatch), "ok")
        .when(same_names, "reordered")
        .otherwise("different")
    )
    return snapshots.join(parsed_headers, "object_key", "left").select(
        "object_key",
        status.alias("verdict"),
        zeroifnull(count).alias("field_count"),
        first_mismatch.alias("first_mismatch"),
    )


def record_counts(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Count parsed, valid and clean rows and quarters per snapshot, with a line-based estimate."""
    file_stats = compute_file_stats(lines)
    estimates = file_stats.select(
        "object_key", (col("lines") - 1).alias("estimated_records")
    )
    id_counts = (
        with_pickup_time(
            parse_trip_records(
                extract_data_records(lines, file_stats), CLEANING_INPUT_COLUMNS
            )
        )
        .groupBy("object_key", "id")
        .agg(
            F.count("*").alias("parsed_rows"),
            count_if(is_valid()).alias("valid_rows"),
            quarter_index(F.min(when(is_valid(), col("pickup_ts")))).alias("quarter"),
        )
    )
    snapshot_counts = id_counts.groupBy("object_key").agg(
        F.sum("parsed_rows").alias("parsed_rows"),
        F.sum("valid_rows").alias("valid_rows"),
        F.count("quarter").alias("clean_rows"),
        count_distinct("quarter").alias("quarters"),
    )
    return (
        snapshots.select("object_key")
        .join(estimates, "object_key", "left")
        .join(snapshot_counts, "object_key", "left")
        .fillna(0)
    )


def distinct_id_estimates(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Estimate distinct ids per snapshot, and cumulatively from the oldest snapshot.

    Only one fixed-size HyperLogLog sketch per task and snapshot is shuffled, never the ids.
    """
    sketches = rows.groupBy("object_key").agg(
        F.count("*").alias("rows"), hll_sketch_agg("id", _HLL_LOG_SIZE).alias("own")
    )
    union = running_union(col("own"))
    snapshot_sketches = snapshots.join(sketches, "object_key", "left")
    cumulative_sketch = union.merge(col("older"), col("own"))
    return with_running_aggregates(
        snapshot_sketches, [], oldest_first_order(), older=union
    ).select(
        "object_key",
        zeroifnull("rows").alias("parsed_rows"),
        zeroifnull(hll_sketch_estimate("own")).alias("distinct_ids"),
        zeroifnull(hll_sketch_estimate(cumulative_sketch)).alias("ids_so_far"),
    )


def identical_objects(lines: DataFrame) -> DataFrame:
    """Group objects that contain the same multiset of lines, ignoring line order.

    Content is fingerprinted by line count, byte count and the sums of two 64-bit line hashes. Sums
    combine on the map side, so no text is shuffled. The collision probability is about 2^-128.
    """
    fingerprint = struct(
        F.count("*").alias("lines"),
        F.sum(octet_length("line")),
        *(F.sum(xxhash64(lit(seed), "line").cast("decimal(19, 0)")) for seed in (1, 2)),
    )
    objects = materialize(
        lines.groupBy("object_key").agg(fingerprint.alias("content")), "objects"
    )
    groups = objects.groupBy("content").agg(
        F.min("object_key").alias("same_as"), F.count("*").alias("copies")
    )
    return objects.join(prepare_lookup(groups), "content").select(
        "object_key", col("content.lines").alias("line_count"), "same_as", "copies"
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
