"""Tests for physical plan properties that determine query performance on a large cluster."""

import re
from unittest import mock

import pytest

from cabtally import workspace
from cabtally.jobs.corrections import merge_feed, store_export, trip_table
from cabtally.operators.feed import affected_quarters
from cabtally.operators.ledger import run_ledger
from cabtally.operators.lineage import run_lineage
from cabtally.plans.catalog import named_queries
from cabtally.sources.raw_zone import TableZone
from cabtally.sources.tables import read_table
from tests.builders import make_df, collect_rows, run


@pytest.fixture
def plan_of(capsys, configured):
    def explain(df) -> str:
        capsys.readouterr()
        with configured({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_summary_prunes_columns_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(named_queries()["quarterly_summary"](spark, sample_dir))
    assert (
        "ReadSchema: struct<id:string,pickup_datetime:string,trip_duration:int>" in plan
    )
    assert "GreaterThan(trip_duration,0)" in plan
    assert len(re.findall(r"cast\(pickup_datetime#\d+ as timestamp\)", plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning\(id#.*\n.* HashAggregate\(keys=\[id#", plan
    )
    assert "SortAggregate" not in plan


def test_clean_trips_deduplicates_full_rows_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(named_queries()["clean_trips"](spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(.*id#.*\n.*WindowGroupLimit .*Partial", plan
    )


@pytest.mark.parametrize("name", ["duplicate_id_conflicts", "period_rollup"])
def test_plan_has_single_scan_and_no_join(spark, sample_dir, plan_of, name):
    plan = plan_of(named_queries()[name](spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_feed_is_scanned_and_joined_once(
    spark, tmp_path, sample_dir, like_a_cluster, plan_of
):
    def capture_plan_and_write(df, folder):
        df.collect()
        plans.append(plan_of(df).partition("== Initial Plan ==")[0])
        return write(df, folder)

    trips = trip_table(spark, str(tmp_path / "trips"))
    write = workspace._written
    plans = []
    store_export(trips, read_table(spark, sample_dir, "trips"))
    with (
        mock.patch.object(workspace, "_written", capture_plan_and_write),
        mock.patch(
            "cabtally.jobs.corrections.affected_quarters", wraps=affected_quarters
        ) as spy,
    ):
        merge_feed(trips, read_table(spark, sample_dir, "trip_feed"))
    # The only intermediate table comes from one scan of the feed and one of the stored trips.
    assert [plan.count("FileScan") for plan in plans] == [2]
    assert "Join" not in plan_of(spy.call_args.args[0])


def test_small_feed_uses_broadcast_semi_join(spark, tmp_path, sample_dir, plan_of):
    trips = trip_table(spark, str(tmp_path / "trips"))
    store_export(trips, read_table(spark, sample_dir, "trips"))
    with mock.patch.object(
        workspace, "_written", wraps=workspace._written
    ) as write_spy:
        merge_feed(trips, read_table(spark, sample_dir, "trip_feed"))
    plans = "".join(plan_of(call.args[0]) for call in write_spy.call_args_list)
    assert re.search("BroadcastHashJoin .*LeftSemi", plans)


def test_lines_are_parsed_once_and_never_shuffled(
    spark, sample_dir, like_a_cluster, plan_of
):
    zone = TableZone(spark, sample_dir)
    plan = plan_of(
        zone.read(zone.latest()).filter("trip_duration > 0 AND id IS NOT NULL")
    )
    assert plan.count("from_csv(") == 1 and "Exchange hashpartitioning" not in plan
    assert f"EqualTo(object_key,{zone.latest().key})" in plan


@pytest.mark.parametrize(
    "name", ["duration_outliers", "stratified_trip_sample", "vendor_cleaning_funnel"]
)
def test_deduplication_shuffle_is_reused(spark, sample_dir, plan_of, name):
    result = named_queries()[name](spark, sample_dir)
    result.collect()
    final_plan = plan_of(result).partition("== Initial Plan ==")[0]
    partial_dedup_pattern = (
        r"WindowGroupLimit .*Partial|HashAggregate\(keys=\[id#.*partial_min"
    )
    assert len(re.findall(partial_dedup_pattern, final_plan)) == 1


def test_cleaning_funnel_scans_trips_once(spark, sample_dir, plan_of):
    result = named_queries()["vendor_cleaning_funnel"](spark, sample_dir)
    result.collect()
    assert plan_of(result).partition("== Initial Plan ==")[0].count("FileScan") == 1


def test_deep_lineage_resolves_in_few_iterations(spark):
    events = [e for n in range(130) for e in run(n, 2 * n, 2 * n + 1, input_path="out")]
    lineage_df = run_lineage(run_ledger(make_df(spark, "run_events", events)))
    actual = collect_rows(lineage_df, "id", "root_id", "depth", "data_age_seconds")
    assert sorted(actual) == [(n, 0, n, 120 * n) for n in range(130)]
    assert len({path.rpartition("/")[0] for path in lineage_df.inputFiles()}) <= 9
