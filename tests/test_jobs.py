"""Tests for the batch jobs, using real files and an in-process database."""

import re
from unittest import mock

import pytest
from cabtally.jobs.corrections import merge_feed, store_export, trip_table
from cabtally.jobs.ledger import import_history, ledger_table, merge_events
from cabtally.operators.cleaning import cleaning_funnel
from cabtally.operators.lineage import run_lineage
from cabtally.sources.stored import PartitionedTable
from cabtally.sources.tables import read_table
from tests.builders import make_df, minute, collect_rows, trip
from tests.comparing import assert_same_rows

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d-\d\d-\d\dZ"


def test_out_of_order_and_replayed_feeds_match_single_merge(
    spark, tmp_path, awkward_dir
):
    export_df, feed_df = (
        read_table(spark, awkward_dir, name) for name in ("trips", "trip_feed")
    )
    bulk_table, incremental_table = (
        trip_table(spark, str(tmp_path / name)) for name in "ab"
    )
    store_export(bulk_table, export_df)
    merge_feed(bulk_table, feed_df)
    store_export(incremental_table, export_df)
    is_recent = feed_df.received_at > minute(0)
    for batch_df in (feed_df.filter(is_recent), feed_df.filter(~is_recent), feed_df):
        merge_feed(incremental_table, batch_df)
    assert_same_rows(
        collect_rows(incremental_table.read()), collect_rows(bulk_table.read())
    )


@pytest.mark.parametrize("exported", [False, True])
def test_merging_empty_invalid_or_replayed_feed_is_noop(spark, tmp_path, exported):
    def merge(*rows):
        feed_rows = [{**row, "received_at": minute(0)} for row in rows]
        merge_feed(trips, make_df(spark, "trip_feed", feed_rows))
        return set(trips.read().inputFiles()), trips.note

    trips = trip_table(spark, str(tmp_path / "trips"))
    if exported:
        store_export(trips, make_df(spark, "trips", [trip(None)] * 2))
    feed = [trip(None, duration=7, vendor_id=None), trip("", "2024-04-01")] * 2
    baseline = merge(*feed)
    assert trips.note["changed"] == [[2024, 1, trips.version], [2024, 2, trips.version]]
    assert (
        merge()
        == merge(trip(None, None), trip("", duration=0))
        == merge(*feed)
        == baseline
    )
    assert_same_rows(
        collect_rows(trips.read(), "id", "vendor_id", "trip_duration", "origin"),
        [(None, None, 7, "corrected" if exported else "feed"), ("", 1, 600, "feed")],
    )


def test_store_and_merge_each_shuffle_trips_once(
    spark, tmp_path, like_a_cluster, configured, capsys
):
    def explain_and_write(table, df):
        df.explain()
        return original_write(table, df)

    trips = trip_table(spark, str(tmp_path / "trips"))
    original_write = PartitionedTable._write
    ids = [None, *map(str, range(299))]
    feed = [trip(id, duration=7, received_at=minute(0)) for id in [*ids[:100], "new"]]
    with mock.patch.object(PartitionedTable, "_write", explain_and_write):
        store_export(trips, make_df(spark, "trips", [trip(id) for id in ids * 2]))
        assert capsys.readouterr().out.count("Exchange") == 1
        assert len(trips.read().inputFiles()) == 8
        with configured({"spark.sql.shuffle.partitions": "3"}):
            merge_feed(trips, make_df(spark, "trip_feed", feed))
        assert capsys.readouterr().out.count("Exchange") == 1
        assert len(trips.read().inputFiles()) == 8
    assert sorted(
        collect_rows(trips.read().groupBy("origin", "trip_duration").count())
    ) == [
        ("corrected", 7, 100),
        ("export", 600, 200),
        ("feed", 7, 1),
    ]


def test_merge_events_is_idempotent(spark, tmp_path, awkward_dir):
    ledger = ledger_table(spark, str(tmp_path))
    import_history(ledger, read_table(spark, awkward_dir, "run_history"))
    merge_events(ledger, read_table(spark, awkward_dir, "run_events"))
    baseline = collect_rows(ledger.read())
    merge_events(ledger, read_table(spark, awkward_dir, "run_events"))
    assert_same_rows(collect_rows(ledger.read()), baseline)
