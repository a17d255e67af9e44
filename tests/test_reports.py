"""Tests for the vendor, run and snapshot reports against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabtally.operators import feed, run_reports, vendors
from cabtally.operators.cleaning import clean_trips
from cabtally.operators.ledger import run_ledger
from cabtally.operators.listing import expired_snapshots
from cabtally.operators.summary import quarterly_summary
from cabtally.plans.inputs import read_clean_trips
from tests.builders import (
    make_event,
    make_df,
    minute,
    collect_rows,
    run,
    trip,
    utc,
)
from tests.comparing import assert_same_rows


def make_clean_trips(spark, rows):
    return clean_trips(make_df(spark, "trips", rows))


def make_ledger(spark, *runs):
    return run_ledger(
        make_df(spark, "run_events", [e for events in runs for e in events])
    )


def test_reporting_gap_requires_vendor_to_resume_and_others_to_be_active(spark):
    # No vendor reports trips on January 6.
    active_days_by_vendor = {1: [1, 2, 3, 4, 5, 7], None: [1, 4, 5, 7], 3: [1, 2]}
    rows = [
        trip(f"{vendor} {day} {n}", f"2024-01-{day}", vendor_id=vendor)
        for vendor, days in active_days_by_vendor.items()
        for day in days
        for n in range(6)
    ]
    # The null vendor has 24 of the 72 trips, and the other vendors report 18 during its gap.
    gaps = collect_rows(
        vendors.reporting_gaps(make_clean_trips(spark, rows), min_expected=1)
    )
    assert_same_rows(gaps, [(None, date(2024, 1, 2), date(2024, 1, 3), 2, 18, 6.0)])
    assert collect_rows(vendors.reporting_gaps(make_clean_trips(spark, rows))) == []


def test_new_vendor_counts_as_mix_effect_and_slowdown_as_duration_effect(spark):
    rows = [
        trip("a", "2023-12-31", 100, vendor_id=1),
        trip("b", "2024-01-01", 140, vendor_id=1),
        trip("c", "2024-01-01", 500, vendor_id=None),
        trip("after a quarter without trips", "2024-07-01", 9),
    ]
    assert_same_rows(
        collect_rows(vendors.mean_change_by_vendor(make_clean_trips(spark, rows))),
        [
            (2024, 1, 1, 1, 1, 100.0, 140.0, 20.0, 0.0),
            (2024, 1, None, 0, 1, None, 500.0, 0.0, 200.0),
        ],
    )


def test_vendor_effects_sum_to_change_in_mean(spark, sample_dir):
    trips = read_clean_trips(spark, sample_dir, ["vendor_id"])
    quarter_index = (col("year") * 4 + col("quarter")).alias("number")
    means = dict(
        collect_rows(
            quarterly_summary(trips), quarter_index, "avg_trip_duration_seconds"
        )
    )
    effect = F.sum(col("duration_effect") + col("mix_effect"))
    actual = dict(
        collect_rows(
            vendors.mean_change_by_vendor(trips).groupBy(quarter_index).agg(effect)
        )
    )
    assert actual == pytest.approx(
        {n: means[n] - means[n - 1] for n in means if n - 1 in means}
    )


def test_record_is_late_only_when_delay_exceeds_one_day(spark):
    delays = [-0.5, 30, 1440, 1440.5]
    rows = [
        trip(str(delay), "2024-01-01", received_at=minute(delay)) for delay in delays
    ]
    rows.append(trip("invalid", "2020-01-01", 0, received_at=minute(0)))
    actual = collect_rows(vendors.feed_delays(make_df(spark, "trip_feed", rows)))
    assert actual == [(1, 4, 1, 0.25, 30, 1440, 1440)]


def test_completeness_includes_exported_trips_and_only_cutoffs_within_feed_range(spark):
    exported = [
        trip("old", "2023-05-01"),
        *(trip(id, "2024-03-01") for id in ("fixed", "resent")),
    ]
    feed_rows = [
        trip("in time", "2024-03-30", received_at=utc("2024-03-31T23:59:59")),
        trip("next day", "2024-03-30", received_at=utc("2024-04-01")),
        trip("next day", "2024-03-31", received_at=utc("2024-04-19")),
        trip("late", "2024-03-30", received_at=utc("2024-04-08")),
        trip("fixed", "2024-03-01", 60, received_at=utc("2024-04-10")),
        trip("resent", "2024-03-01", received_at=utc("2024-04-15")),
        trip("old", "2023-05-01", 60, received_at=utc("2024-04-20")),
        trip("wrong clock", "2031-08-01", received_at=utc("2024-04-20")),
    ]
    result = feed.quarter_completeness(
        clean_trips(make_df(spark, "trips", exported)),
        make_df(spark, "trip_feed", feed_rows),
    )
    assert sorted(collect_rows(result)) == [
        (2023, 2, 1, 0, 1, None, None, None, None, None, 295),
        (2024, 1, 5, 3, 1, 0.6, 0.8, 0.8, None, 8, 10),
        (2031, 3, 1, 1, 0, None, None, None, None, 0, None),
    ]


def test_failures_are_grouped_by_normalized_error_message(spark):
    # Synthetic error messages.
    messages = [
        "No export at /inbox/a.csv, gave up after 3 tries",
        "No export at store://raw/b1.csv, gave up after 12 tries\r\n\tat read, line 7\n  at main",
        None,
        " ",
    ]
    failed_runs = [
        [
            *run(n, 0, output_path=f"out {n % 2}"),
            make_event(n, "FAILED", n, message=message),
        ]
        for n, message in enumerate(messages)
    ]
    causes = run_reports.failure_causes(make_ledger(spark, *failed_runs, run(9, 0, 1)))
    assert sorted(
        collect_rows(causes, "cause", "failures", "outputs_hit", "seconds_lost")
    ) == [
        ("", 2, 2, 300.0),
        ("No export at <path>, gave up after <n> tries", 2, 2, 60.0),
    ]


def test_staleness_is_relative_to_output_refresh_interval(spark):
    runs = make_ledger(
        spark,
        *(run(n, 10 * n, 10 * n + 1, output_path="frequent") for n in (1, 2)),
        *(run(n, n, n + 1, output_path="rare") for n in (0, 20)),
        run(3, 30, output_path="rare"),
        run(4, 0, 1, output_path="once"),
        run(5, 0, 1, "FAILED", output_path=None),
    )
    report = run_reports.output_freshness(runs, lit(minute(81)))
    assert_same_rows(
        collect_rows(report, "output_path", "last_status", "age_seconds", "is_stale"),
        [
            ("frequent", "SUCCESS", 3600, True),
            ("rare", "STARTED", 3600, False),
            ("once", "SUCCESS", 4800, False),
            (None, "FAILED", None, True),
        ],
    )


def test_retention_keeps_recent_snapshots_and_latest_per_month(spark):
    modified_dates = {
        "a/1": "2024-01-05",
        "a/2": "2024-01-31",
        "a/3": "2024-01-31",
        "a/marker/": "2024-01-01",
        "a/4": "2024-06-01",
        "a/5": "2024-06-02",
        "b/1": "2020-01-01",
    }
    listing = [
        {"object_key": key, "last_modified": utc(dt)}
        for key, dt in modified_dates.items()
    ]
    result = expired_snapshots(
        make_df(spark, "raw_objects", listing), lit(utc("2024-07-01")), keep_days=30
    )
    assert sorted(collect_rows(result, "object_key", "age_days")) == [
        ("a/1", 178),
        ("a/3", 152),
    ]
