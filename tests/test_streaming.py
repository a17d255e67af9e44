"""Tests that streaming matches batch results regardless of batching, restarts and crashes."""

from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from cabtally.operators.cleaning import filter_valid_trips, with_period
from cabtally.sources.stored import PartitionedTable
from cabtally.sources.tables import read_table, stream_table
from cabtally.streaming import feed, quarters, runs
from cabtally.streaming.runner import deduplicate_map_side
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    add_part_file,
    make_event,
    read_all_files,
    minute,
    collect_summary,
    collect_rows,
    run,
    trip,
    utc,
)
from tests.comparing import assert_same_rows
from tests.faults import inject_fault


class StreamHarness:
    """Feed a streaming job one input file at a time, restarting from its checkpoint for each."""

    def __init__(self, spark, folder: Path, table: str, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.data, self.output, self.checkpoint = (
            str(folder / n) for n in ("in", "out", "state")
        )

    def deliver(self, rows) -> StreamingQuery:
        add_part_file(Path(self.data), self.table, rows)
        return self.resume()

    def resume(self) -> StreamingQuery:
        stream = stream_table(self.spark, self.data, self.table)
        query = self.job(stream, self.output, self.checkpoint)
        query.awaitTermination()
        return query

    def deliver_with_replay(self) -> None:
        """Deliver the edge-case rows in three micro-batches, replaying the second."""
        rows = generate_edge_case_tables(seed=3)[self.table]
        for batch_id, batch in enumerate(batched(rows, len(rows) // 3 + 1)):
            self.deliver(batch)
            if batch_id == 1:
                # Simulate a crash after writing the output but before the checkpoint commit.
                for commit_file in ("1", ".1.crc"):
                    Path(self.checkpoint, "commits", commit_file).unlink()


def test_appends_exactly_one_valid_record_per_trip(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "trip_feed", feed.append_clean_trips)
    harness.deliver_with_replay()
    columns = feed.CLEAN_TRIP_SCHEMA.names
    valid_rows = collect_rows(
        with_period(filter_valid_trips(read_table(spark, harness.data, "trip_feed"))),
        *columns,
    )
    actual = collect_rows(spark.read.parquet(harness.output), *columns)

    assert set(actual) <= set(valid_rows)
    assert (
        len(actual)
        == len({row[0] for row in actual})
        == len({row[0] for row in valid_rows})
    )
    assert Path(harness.output, "year=2024", "quarter=1").is_dir()


def test_upsert_versions_is_stateless_and_writes_one_file_per_bucket(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "trip_feed", feed.upsert_versions)
    for arrival_minute in (0, 1):
        records = [trip(str(n), received_at=minute(arrival_minute)) for n in range(300)]
        (progress,) = harness.deliver(records).recentProgress
        assert (progress.numInputRows, progress.stateOperators) == (300, [])
        assert len(spark.read.parquet(harness.output).inputFiles()) == 8


@pytest.mark.parametrize("step", [1, -1], ids=["winners first", "winners last"])
def test_version_precedence_is_independent_of_batch_order(
    spark, tmp_path, configured, step
):
    preferred = [
        trip(None, "2024-02-01", 90, received_at=minute(9)),
        trip("", "2024-01-01", 90, received_at=minute(5)),
        trip("shorter", "2024-01-01", 30, received_at=minute(5)),
        trip("undated", "2024-02-01", 90, received_at=None),
    ]
    superseded = [
        trip(None, "2024-01-01", 30, received_at=minute(5)),
        trip("", "2024-02-01", 30, received_at=minute(5)),
        trip("shorter", "2024-01-01", 90, received_at=minute(5)),
        trip("undated", "2024-01-01", 30, received_at=minute(5)),
    ]
    invalid = [
        trip(None, None, received_at=minute(0)),
        trip("", duration=0, received_at=minute(9)),
    ]
    harness = StreamHarness(spark, tmp_path, "trip_feed", feed.upsert_versions)
    harness.deliver([])
    with configured({"spark.sql.shuffle.partitions": "3"}):
        for batch in [preferred * 2, invalid, superseded][::step]:
            harness.deliver(batch)
    assert_same_rows(
        collect_rows(feed.version_table(spark, harness.output).read()),
        [
            (None, utc("2024-02-01"), 90, minute(9), minute(5)),
            ("", utc("2024-01-01"), 90, minute(5), minute(5)),
            ("shorter", utc("2024-01-01"), 30, minute(5), minute(5)),
            ("undated", utc("2024-02-01"), 90, None, minute(5)),
        ],
    )


def test_hot_key_is_deduplicated_to_one_full_row_per_task(spark):
    skewed_df = spark.range(0, 9000, numPartitions=3).selectExpr(
        "CASE WHEN id % 3 > 0 THEN id END AS key", "id AS time", "-id AS payload"
    )
    actual = collect_rows(
        deduplicate_map_side(skewed_df, ["key"], least_of=["payload"])
    )
    assert {row for row in actual if row[0] is None} == {
        (None, n, -n) for n in (2997, 5997, 8997)
    }
    assert len(actual) == 6000 + 3


def test_late_duplicates_are_dropped_and_late_new_trips_are_appended(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "trip_feed", feed.append_clean_trips)
    for batch in ({"old": 0, "recent": 10**7}, {"old": 10**7, "straggler": 1}):
        harness.deliver(
            [trip(id, received_at=minute(arrival)) for id, arrival in batch.items()]
        )
    written_ids = sorted(
        id for (id,) in collect_rows(spark.read.parquet(harness.output), "id")
    )
    assert written_ids == ["old", "recent", "straggler"]


@pytest.mark.parametrize("writes_done", [0, 1])
def test_preferred_duplicate_moves_trip_between_quarters_after_crash(
    spark, tmp_path, writes_done
):
    harness = StreamHarness(spark, tmp_path, "trips", quarters.summarize_arrivals)
    harness.deliver([trip(None, "2024-05-01"), trip("b", "2024-01-01", 30)])
    write_fault = inject_fault(
        PartitionedTable, "replace_partitions", OSError(), after=writes_done
    )
    with write_fault, pytest.raises(StreamingQueryException):
        harness.deliver([trip(None, "2024-02-01", 10), trip("b", "2024-01-02", 1)])
    harness.resume()
    assert collect_summary(spark.read.parquet(harness.output)) == [
        (2024, 1, 2, 20.0, 10)
    ]


def test_small_batch_updates_only_affected_state_and_quarter(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "trips", quarters.summarize_arrivals)
    harness.deliver([trip(str(n)) for n in range(500)])
    q1_files = read_all_files(Path(harness.output, "year=2024", "quarter=1"))
    (progress,) = harness.deliver([trip("new", "2024-04-01")]).recentProgress

    assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (1, 1)
    assert read_all_files(Path(harness.output, "year=2024", "quarter=1")) == q1_files
    assert spark.read.parquet(f"{harness.checkpoint}/tables/counts").count() == 2


def test_state_is_bucketed_and_survives_shuffle_partition_change(
    spark, tmp_path, configured
):
    harness = StreamHarness(spark, tmp_path, "trips", quarters.summarize_arrivals)
    ids = [None, "", "\0", "é", *map(str, range(5_996))]
    (progress,) = harness.deliver(
        [trip(id, "2024-05-01", 60) for id in ids]
    ).recentProgress
    assert progress.stateOperators[0].numRowsUpdated < len(ids) / 10

    variants = [
        ("2024-02-01", 90),
        ("2024-05-01", 30),
        ("2024-05-01", 60),
        ("2024-08-01", 1),
    ]
    with configured({"spark.sql.shuffle.partitions": "3"}):
        harness.deliver(
            [trip(id, *variants[n % 4]) for n, id in enumerate([*ids, "new"])]
        )
    assert collect_summary(spark.read.parquet(harness.output)) == [
        (2024, 1, 1_501, 90.0, 90),
        (2024, 2, 4_500, 50.0, 60),
    ]


def test_alerts_are_raised_and_cleared_as_events_arrive(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "run_events", runs.watch_deadlines)

    def get_alerts_after(events):
        harness.deliver(events)
        return dict(
            collect_rows(
                runs.DeadlineTable(spark, harness.output).alerts(), "id", "ended_at"
            )
        )

    assert get_alerts_after([*run(1, 0), *run(2, 0), *run(3, 0, 60)]) == {}
    assert get_alerts_after([make_event(9, "RUNNING", 61)]) == {1: None, 2: None}
    assert get_alerts_after(
        [make_event(1, "FAILED", 60), make_event(2, "SUCCESS", 61)]
    ) == {2: minute(61)}


def test_ledger_stream_writes_one_file_per_bucket(spark, tmp_path, configured):
    harness = StreamHarness(spark, tmp_path, "run_events", runs.maintain_ledger)
    ids = [None, *range(299)]
    start_events = [make_event(id, "STARTED", 0) for id in ids * 2]
    harness.deliver(
        [
            *start_events,
            make_event(-1, "FAILED", 9),
            make_event(-2, "SUCCESS", 9),
            make_event(-3, None, 9),
        ]
    )
    assert len(spark.read.parquet(harness.output).inputFiles()) == 8

    with configured({"spark.sql.shuffle.partitions": "3"}):
        harness.deliver([])
        harness.deliver(
            [
                *(make_event(id, "SUCCESS", 5) for id in ids),
                make_event(-1, "STARTED", 0),
            ]
        )
    actual = collect_rows(spark.read.parquet(harness.output), "id", "status")
    assert_same_rows(actual, [*((id, "SUCCESS") for id in ids), (-1, "FAILED")])


def test_quarter_is_appended_with_bounded_parallelism(spark, tmp_path, configured):
    harness = StreamHarness(spark, tmp_path, "trip_feed", feed.append_clean_trips)
    with configured({"spark.sql.shuffle.partitions": "24"}):
        harness.deliver(
            [{**trip(f"t{n}"), "received_at": minute(n)} for n in range(300)]
        )
    output_df = spark.read.parquet(harness.output)
    assert output_df.count() == 300 and 1 < len(output_df.inputFiles()) <= 3
