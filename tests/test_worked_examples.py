"""Tests for the reports on small synthetic tables against hand-computed results."""

import math
from datetime import date

import pytest

from cabtally.plans.catalog import named_queries
from cabtally.schemas import TRIP_COLUMNS
from tests.builders import (
    HEADER,
    csv_line,
    make_event,
    make_lines,
    minute,
    collect_rows,
    run,
    trip,
    utc,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query yields exactly the expected rows on the given tables."""

    def assert_query_result(query_name: str, expected, **tables):
        result = named_queries()[query_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(collect_rows(result), expected)

    return assert_query_result


def zone(**snapshots) -> dict:
    """Build raw zone tables from snapshots (lists of lines or trips) spaced one minute apart."""
    objects, lines = [], []
    for index, (name, content) in enumerate(snapshots.items()):
        if content and isinstance(content[0], dict):
            content = [HEADER, *map(csv_line, content)]
        objects.append({"object_key": f"trips/{name}", "last_modified": minute(index)})
        lines += make_lines(f"trips/{name}", content)
    return {"raw_objects": objects, "raw_lines": lines}


def trips_with_durations(pickup: str, *durations: int, **others) -> list[dict]:
    return [
        trip(f"{pickup} {others} {n}", pickup, d, **others)
        for n, d in enumerate(durations)
    ]


QUARTERLY_TRIPS = [
    *trips_with_durations("2023-02-01", 100),
    *trips_with_durations("2024-01-10", 10, 20),
    *trips_with_durations("2024-03-10", 30, 140, vendor_id=None),
    trip("kept", "2024-04-01", 25),
    trip("kept", "2024-07-01", 5),
    trip("invalid", "2024-04-01", 0),
]


def test_period_rollup(expect):
    rows = [
        ("month", 2023, 1, 2, 1, 100.0, 100),
        ("month", 2024, 1, 1, 2, 15.0, 10),
        ("month", 2024, 1, 3, 2, 85.0, 30),
        ("month", 2024, 2, 4, 1, 25.0, 25),
        ("quarter", 2023, 1, None, 1, 100.0, 100),
        ("quarter", 2024, 1, None, 4, 50.0, 20),
        ("quarter", 2024, 2, None, 1, 25.0, 25),
        ("year", 2023, None, None, 1, 100.0, 100),
        ("year", 2024, None, None, 5, 45.0, 25),
        ("all", None, None, None, 6, 325 / 6, 25),
    ]
    expect("period_rollup", rows, trips=QUARTERLY_TRIPS)


def test_quarterly_trend(expect):
    rows = [
        (2023, 1, 1, 100.0, 1, None, None, None, None),
        (2024, 1, 4, 50.0, 4, None, None, 4.0, 0.5),
        (2024, 2, 1, 25.0, 5, 0.25, 0.5, None, None),
    ]
    expect("quarterly_trend", rows, trips=QUARTERLY_TRIPS)


def test_vendor_quarterly_summary(expect):
    rows = [
        (2024, 1, 1, 2, 15.0, 10, 0.4, 1),
        (2024, 1, None, 2, 85.0, 30, 0.4, 1),
        (2024, 1, 7, 1, 9.0, 9, 0.2, 3),
    ]
    trips = [*QUARTERLY_TRIPS[1:5], *trips_with_durations("2024-02-01", 9, vendor_id=7)]
    expect("vendor_quarterly_summary", rows, trips=trips)


def test_quarterly_exact_percentiles(expect):
    rows = [(2024, 1, 101, 1, 26, 51, 76, 91, 100, 10**9, 51.0)]
    expect(
        "quarterly_exact_percentiles",
        rows,
        trips=trips_with_durations("2024-01-01", *range(1, 101), 10**9),
    )


def test_duration_histogram(expect):
    rows = [(2024, 1, 0, 1, 0.25), (2024, 1, 1, 2, 0.75), (2024, 1, 35_791_394, 1, 1.0)]
    expect(
        "duration_histogram",
        rows,
        trips=trips_with_durations("2024-01-01", 59, 60, 119, 2**31 - 1),
    )


def test_duration_outliers(expect):
    trips = [
        trip(str(d), duration=d) for d in (69, 70, 100, 101, 102, 103, 110, 140, 141)
    ]
    rows = [("69", 2024, 1, 69, 70, 140), ("141", 2024, 1, 141, 70, 140)]
    expect("duration_outliers", rows, trips=trips)


def test_duration_drift(expect):
    trips = [
        *trips_with_durations("2023-12-31", 10, 9000),
        *trips_with_durations("2024-01-01", 10, 20_000, 30_000, 40_000),
        *trips_with_durations("2024-07-01", 10),
    ]
    expect("duration_drift", [(2024, 1, 4, 2, 0.75, 9000)], trips=trips)


def test_daily_volume(expect):
    trips = [
        *trips_with_durations("2024-01-01", 10, 20),
        *trips_with_durations("2024-01-07", 60),
        *trips_with_durations("2024-01-08", 40),
    ]
    rows = [
        (date(2024, 1, 1), 2, 15.0, 2, 15.0),
        *((date(2024, 1, day), 0, None, 2, 15.0) for day in range(2, 7)),
        (date(2024, 1, 7), 1, 60.0, 3, 30.0),
        (date(2024, 1, 8), 1, 40.0, 2, 50.0),
    ]
    expect("daily_volume", rows, trips=trips)


def test_peak_trips_in_progress(expect):
    trips = [
        *trips_with_durations("2024-01-01 08:00", 3600, 200_000),
        *trips_with_durations("2024-01-01 09:00", 60),
        *trips_with_durations("2024-01-03 08:00", 60, 60),
    ]
    rows = [
        (date(2024, 1, 1), 3, 2, utc("2024-01-01T08:00")),
        (date(2024, 1, 3), 2, 3, utc("2024-01-03T08:00")),
    ]
    expect("peak_trips_in_progress", rows, trips=trips)


def test_hour_of_week_profile(expect):
    one_degree_north = {"dropoff_longitude": 10.005, "dropoff_latitude": 51.005}
    trips = [
        *trips_with_durations("2024-01-01 08:59", 3600, 7200, **one_degree_north),
        *trips_with_durations("2024-01-08 08:00", 300, pickup_latitude=None),
        *trips_with_durations("2024-01-07 23:00", 60, pickup_latitude=91.0),
    ]
    rows = [
        (1, 8, 3, 3700.0, 3600, 6371 * math.pi / 180 / 2),
        (7, 23, 1, 60.0, 60, None),
    ]
    expect("hour_of_week_profile", rows, trips=trips)


ROUTE_TRIPS = [
    *trips_with_durations("2024-01-01", 10, 20, 60),
    *trips_with_durations("2024-01-01", 100, 200, pickup_longitude=-0.001),
    *trips_with_durations("2024-01-01", 999, pickup_longitude=0.0, pickup_latitude=0.0),
]


def test_route_durations(expect):
    rows = [
        (1000, 5000, 1002, 5001, 3, 30.0, 20),
        (-1, 5000, 1002, 5001, 2, 150.0, 100),
    ]
    expect("route_durations", rows, trips=ROUTE_TRIPS)


def test_approx_frequent_routes(expect):
    trips = [*ROUTE_TRIPS[3:4], *trips_with_durations("2024-01-01", *[60] * 4100)]
    expect(
        "approx_frequent_routes", [(1000, 5000, 1002, 5001, 4100, 4101)], trips=trips
    )


def test_route_median_backtest(expect):
    q2_trips = [
        *trips_with_durations("2024-04-01", 25, 5),
        *trips_with_durations("2024-04-01", 160, pickup_longitude=-0.001),
    ]
    expect(
        "route_median_backtest",
        [(2024, 2, 3, 2, 40.0, 15)],
        trips=ROUTE_TRIPS + q2_trips,
    )


def test_duplicate_id_conflicts(expect):
    trips = [
        *[trip(None, "2024-01-01", 60)] * 2,
        trip(None, "2024-01-01", 30),
        trip(None, "2025-01-01", 90),
        trip("agrees", "2024-01-01 01:00:00+01:00", vendor_id=2),
        trip("agrees", "2024-01-01"),
        trip("agrees", "2024-05-01", 0),
    ]
    rows = [(None, 4, 3, 2, utc("2024-01-01"), utc("2025-01-01"), 30, 90)]
    expect("duplicate_id_conflicts", rows, trips=trips)


def test_trip_column_profile(expect):
    values = [("é😀", 0.0), ("", -0.0), (None, math.nan), ("", math.inf), (" ", 2.5)]
    trips = [{"id": id, "pickup_latitude": latitude} for id, latitude in values]
    rows = {name: (name, 5, 5, 0, None, None, None) for name in TRIP_COLUMNS}
    rows["id"] = ("id", 5, 1, 3, None, None, 2)
    rows["pickup_latitude"] = ("pickup_latitude", 5, 0, 4, 0.0, 2.5, None)
    expect("trip_column_profile", rows.values(), trips=trips)


def test_implausible_trips_by_quarter(expect):
    trips = [
        trip("a second off", dropoff_datetime="2024-01-01 08:10:01"),
        trip("more", dropoff_datetime="2024-01-01 08:10:01.5", passenger_count=None),
        trip("a day", duration=86_400, dropoff_latitude=math.nan),
        trip("longer", duration=86_401, dropoff_datetime="soon", passenger_count=0),
    ]
    expect("implausible_trips_by_quarter", [(2024, 1, 4, 2, 1, 2, 1, 1)], trips=trips)


SNAPSHOT_HISTORY = zone(
    first=[trip("back"), trip(None)],
    second=[trip(None), trip("gone"), trip("same")],
    third=[
        trip("back"),
        trip(None, duration=60),
        trip("same", "2024-1-1T8:0:0Z", vendor_id=9),
    ],
)
PICKUP_TS = utc("2024-01-01T08:00")


def test_ledger_violations(expect):
    valid = {"job_name": "", "status": "SUCCESS", "start_time": minute(0)}
    history = [
        {"id": 1, **valid},
        *[{"id": 2, **valid}] * 2,
        {**valid, "status": "success"},
        {},
    ]
    rules = ["missing_id"] * 2 + [
        "missing_job_name",
        "missing_status",
        "missing_start_time",
    ]
    rows = [(2, "repeated_id")] * 2 + [
        (None, rule) for rule in (*rules, "unknown_status")
    ]
    expect("ledger_violations", rows, run_history=history)


def test_job_reliability(expect):
    events = [
        *run(1, 0),
        make_event(1, "SUCCESS", 1.5, records_in=7),
        *run(2, 0, 3),
        *run(3, 5),
        make_event(3, "SUCCESS", 4, records_in=5),
        *run(4, 0, 99, "FAILED"),
        *run(5, -1, job_name=None),
    ]
    rows = [
        ("job", date(2024, 1, 1), 4, 3, 1, 0, 0.75, 90.0, 180.0, 12),
        (None, date(2023, 12, 1), 1, 0, 0, 1, None, None, None, 0),
    ]
    expect("job_reliability", rows, run_events=events)


def test_unfinished_runs(expect):
    events = [
        *run(1, 0),
        *run(2, 0, 1),
        *run(3, 1, 2, "FAILED"),
        *run(5, 2, 3),
        *run(4, 2, 10.01),
        *run(6, 0, output_path=None),
        *run(7, 1, 2, output_path=None),
    ]
    rows = [
        (1, "job", "out", minute(0), 600, 4),
        (6, "job", None, minute(0), 600, None),
    ]
    expect("unfinished_runs", rows, run_events=events)


def test_overlapping_runs(expect):
    spans = {1: (0, 10), 2: (1, 2), 3: (2, 3), 4: (10, 11), 5: (5, 5), 6: (5, None)}
    events = [e for id, span in spans.items() for e in run(id, *span, status="FAILED")]
    rows = [
        (id, "out", *map(minute, spans[id]), count)
        for id, count in {1: 2, 2: 1, 3: 1}.items()
    ]
    expect(
        "overlapping_runs", rows, run_events=events + run(7, 0, 10, output_path="other")
    )


def test_failure_streaks(expect):
    failed_run_events = [e for id in (1, 3, 5) for e in run(id, id, id + 0.5, "FAILED")]
    rows = [
        (1, "job", "out", 2, minute(1), 4, 210.0),
        (5, "job", "out", 1, minute(5), None, None),
    ]
    expect(
        "failure_streaks",
        rows,
        run_events=[*failed_run_events, *run(2, 2), *run(4, 4, 4.5)],
    )


def test_ingest_volume_changes(expect):
    events = [
        e
        for id, record_count in enumerate([100, 50, 24, None, 49, 98])
        for e in (
            *run(id, id, job_name="ingest_raw"),
            make_event(id, "SUCCESS", 9, records_in=record_count),
        )
    ]
    rows = [(2, "out", 24, 1, 50, "shrank"), (4, "out", 49, 2, 24, "grew")]
    expect("ingest_volume_changes", rows, run_events=events)


def test_reconcile_uploads(expect):
    def make_upload(id, key, status="SUCCESS"):
        return make_event(id, status, 0, message=f"Stored as store://raw/{key}")

    objects = [
        {"object_key": key, "last_modified": minute(0)} for key in ("a", "b", "c", "d/")
    ]
    events = [
        make_upload(1, "a"),
        make_upload(1, "a"),
        make_upload(2, "b"),
        make_upload(3, "c", "FAILED"),
        make_upload(4, "c "),
    ]
    rows = [
        ("a", minute(0), 1, "ok"),
        ("b", minute(0), 2, "overwritten"),
        ("c", minute(0), 0, "unlogged"),
        ("c ", None, 1, "missing"),
    ]
    tables = {
        "raw_objects": objects,
        "run_events": events,
        "run_history": [make_upload(None, "b")],
    }
    expect("reconcile_uploads", rows, **tables)
