"""Tests for row-level cleaning rules against hand-computed expected results."""

from collections import Counter
from datetime import datetime, timezone
from itertools import combinations, product
from statistics import fmean, median_low

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnotnull

from cabtally.operators.cleaning import clean_trips, rejected_trips, with_pickup_time
from cabtally.operators.summary import (
    quarterly_summary,
    summarize_counts,
    summarize_export,
)
from cabtally.schemas import SUMMARY_SCHEMA, TRIP_COLUMNS
from cabtally.sources.tables import read_table
from tests.builders import make_df, collect_rows, trip, utc
from tests.comparing import assert_same_rows

PARSEABLE_TIMES = {
    "2024": "2024-01-01",
    "2024-3": "2024-03-01",
    "2024-02-29": "2024-02-29",
    "2024-2-3 4": "2024-02-03T04:00",
    "2024-02-03T4:5": "2024-02-03T04:05",
    "\t2024-02-03 04:05:06 ": "2024-02-03T04:05:06",
    "2024-02-03 04:05:06.1234569": "2024-02-03T04:05:06.123456",
    "2024-02-03T04:05:06Z": "2024-02-03T04:05:06",
    "2024-03-31T23:30:00-05:00": "2024-04-01T04:30",
    "2024-07-01 01:00:00 Europe/Paris": "2024-06-30T23:00",
    "0001-01-01": "0001-01-01",
    "9999-12-31 23:59:59": "9999-12-31T23:59:59",
}
UNPARSEABLE_TIMES = [
    None,
    "",
    " ",
    "now",
    "\x012024-02-03",
    "2024-02-03\x00",
    "2024-02-03 04:05:06\x7f",
    "03/14/2024 17:24",
    "1710436800",
    "202401",
    "2023-02-29",
    "2024-01-01 25:00:00",
    "2024-01-01 10:00:00 Nowhere/Town",
]


def pickup_times(spark, timestamp_strings):
    trips_df = make_df(spark, "trips", [trip("a", text) for text in timestamp_strings])
    return dict(
        collect_rows(with_pickup_time(trips_df), "pickup_datetime", "pickup_ts")
    )


def test_pickup_datetime_is_parsed_as_utc(spark):
    assert pickup_times(spark, PARSEABLE_TIMES) == {
        text: utc(expected) for text, expected in PARSEABLE_TIMES.items()
    }


def test_unparseable_pickup_datetime_returns_null(spark):
    assert pickup_times(spark, UNPARSEABLE_TIMES) == dict.fromkeys(UNPARSEABLE_TIMES)


def test_time_only_string_defaults_to_current_date(spark):
    before = datetime.now(timezone.utc).date()
    parsed = pickup_times(spark, ["17:24"])["17:24"]
    assert (parsed.hour, parsed.minute) == (17, 24)
    assert before <= parsed.date() <= datetime.now(timezone.utc).date()


def test_dedup_orders_by_pickup_then_duration_then_remaining_columns(spark):
    rejected_retained_pairs = [
        (trip("invalid", "2020-01-01", 0), trip("invalid")),
        (trip("early", duration=1), trip("early", "2024-01-01T09:00:00+02:00")),
        (trip("short", vendor_id=0), trip("short", duration=599)),
        (trip("null last", vendor_id=None), trip("null last", vendor_id=99)),
        (
            trip("nan high", pickup_latitude=float("nan")),
            trip("nan high", pickup_latitude=1e300),
        ),
        (trip(None, store_and_fwd_flag="a"), trip(None, store_and_fwd_flag="Y")),
    ]
    trips_df = make_df(
        spark, "trips", [row for pair in rejected_retained_pairs for row in pair]
    )
    expected = [tuple(retained.values()) for _, retained in rejected_retained_pairs]
    assert_same_rows(collect_rows(clean_trips(trips_df), *TRIP_COLUMNS), expected)


def test_dedup_compares_ids_exactly(spark):
    trip_ids = ["a", "A", "a ", "\xe9", "e\u0301", "", None]
    cleaned_df = clean_trips(
        make_df(spark, "trips", [trip(trip_id) for trip_id in trip_ids * 2])
    )
    assert Counter(trip_id for (trip_id,) in collect_rows(cleaned_df, "id")) == Counter(
        trip_ids
    )


def test_cleaning_column_subset_matches_cleaning_full_rows(spark, awkward_dir):
    trips_df = read_table(spark, awkward_dir, "trips")
    for columns in ([], ["vendor_id"], ["pickup_latitude"]):
        projected_df = clean_trips(trips_df, columns)
        assert_same_rows(
            collect_rows(projected_df),
            collect_rows(clean_trips(trips_df), *projected_df.columns),
        )


@pytest.mark.parametrize("columns", [[], ["vendor_id"]])
def test_dedup_keeps_correct_row_at_boundary_values(spark, columns):
    times = [
        "0001-01-01",
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
        "1970-01-01 00:00:00.000001",
        "2106-02-07 06:28:15",
        "2106-02-07 06:28:16",
        "9999-12-31 23:59:59.999999",
    ]
    durations = [1, 2**17 - 1, 2**17, 2**31 - 1]
    vendors = [-(2**31), 0, 8191, 8192, 2**31 - 1, None]
    rows, expected = [], []
    for trip_id, (retained, rejected) in enumerate(
        combinations(product(times, durations, vendors), 2)
    ):
        rows += [
            trip(str(trip_id), *values[:2], vendor_id=values[2])
            for values in (rejected, retained)
        ]
        expected.append(
            (str(trip_id), utc(retained[0]), *retained[1 : 2 + len(columns)])
        )
    cleaned_df = clean_trips(make_df(spark, "trips", rows), columns)
    assert_same_rows(
        collect_rows(cleaned_df, "id", "pickup_ts", "trip_duration", *columns), expected
    )


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_trips(read_table(spark, awkward_dir, "trips"))
    assert_same_rows(collect_rows(clean_trips(cleaned_df)), collect_rows(cleaned_df))


def test_union_of_clean_and_rejected_rows_equals_input(spark, awkward_dir):
    trips_df = read_table(spark, awkward_dir, "trips")
    combined_rows = collect_rows(clean_trips(trips_df), *TRIP_COLUMNS) + collect_rows(
        rejected_trips(trips_df), *TRIP_COLUMNS
    )
    assert_same_rows(combined_rows, collect_rows(trips_df))


def test_median_uses_lower_middle_value(spark):
    trips_df = make_df(
        spark, "trips", [trip(str(d), duration=d) for d in (40, 10, 30, 20)]
    )
    assert collect_rows(quarterly_summary(clean_trips(trips_df))) == [
        (2024, 1, 4, 25.0, 20)
    ]


def test_aggregates_do_not_overflow_for_a_trillion_trips(spark):
    max_duration, trip_count = 2**31 - 1, 10**12
    counts = spark.sql(
        f"VALUES (1, {max_duration}, {trip_count}L), (1, 1, {trip_count}L) AS t(key, trip_duration, copies)"
    )
    assert collect_rows(summarize_counts(counts, ["key"])) == [
        (1, 2 * trip_count, 2.0**30, 1)
    ]


raw_rows = st.builds(
    trip,
    st.sampled_from([None, "a", "b", "c", "d", "e", "f"]),
    st.sampled_from(
        [None, "2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-04-01 00:00:00"]
    ),
    st.none() | st.integers(-1, 3) | st.integers(1, 2**31 - 1),
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(raw_rows, max_size=25),
    partitions=st.integers(1, 5),
    copies=st.integers(1, 3),
)
def test_summary_is_independent_of_order_partitioning_and_duplicates(
    spark, rows, partitions, copies
):
    valid_rows = [
        r for r in rows if r["pickup_datetime"] and (r["trip_duration"] or 0) > 0
    ]
    valid_rows.sort(
        key=lambda r: (r["pickup_datetime"], r["trip_duration"]), reverse=True
    )
    durations = {}
    for row in {row["id"]: row for row in valid_rows}.values():
        pickup_ts = utc(row["pickup_datetime"])
        durations.setdefault((pickup_ts.year, (pickup_ts.month + 2) // 3), []).append(
            row["trip_duration"]
        )
    expected = sorted(
        (*period, len(d), fmean(d), median_low(d)) for period, d in durations.items()
    )

    raw_df = make_df(spark, "trips", rows * copies).repartition(partitions)
    assert collect_rows(quarterly_summary(clean_trips(raw_df, columns=()))) == expected
    summary_df = summarize_export(raw_df)
    assert (
        sorted(
            collect_rows(summary_df.filter(isnotnull("year")), *SUMMARY_SCHEMA.names)
        )
        == expected
    )
    assert (
        sum(rows_read for (rows_read,) in collect_rows(summary_df, "rows_read"))
        == len(rows) * copies
    )
