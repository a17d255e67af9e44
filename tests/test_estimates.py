"""Estimates must stay within their stated error bounds of the exact brute-force result."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from cabtally.jobs.sketches import sketch_table, store_daily_sketches
from cabtally.operators.cleaning import clean_trips
from cabtally.operators.sketches import rolling_percentiles, stratified_sample
from cabtally.plans import estimates
from cabtally.plans.inputs import read_clean_trips
from cabtally.plans.shared_sql import CLEAN_TRIPS, PARSED_LINES, SNAPSHOTS
from tests.builders import make_df, collect_rows, trip
from tests.comparing import connect_duckdb


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request, like_a_cluster):
    return request.getfixturevalue(request.param)


def sorted_values(data_dir, group_keys, value_expr="trip_duration"):
    sql = f"WITH {CLEAN_TRIPS} SELECT {group_keys}, list_sort(list({value_expr})) FROM clean GROUP BY ALL"
    return {
        row[:-1]: np.array(row[-1])
        for row in connect_duckdb(data_dir).sql(sql).fetchall()
    }


def exact_percentile(values, percent):
    return values[(len(values) * percent + 99) // 100 - 1]


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = sorted_values(data_dir, "vendor_id, year")
    actual = collect_rows(estimates.approx_duration_percentiles(spark, data_dir))
    assert len(actual) == len(groups)
    for vendor, year, count, *approx_percentiles in actual:
        values = groups[vendor, year]
        assert count == len(values) and approx_percentiles == sorted(approx_percentiles)
        for percent, estimate in zip((50, 90, 95, 99), approx_percentiles):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - math.ceil(count * percent / 100)).min()
                <= 2 + count / 10_000
            )


def test_rolling_percentiles_are_within_two_percent_rank_error(spark, data_dir):
    durations_by_day = sorted_values(data_dir, "pickup_ts::DATE")
    actual = collect_rows(estimates.approx_rolling_medians(spark, data_dir))
    assert sorted(row[:1] for row in actual) == sorted(durations_by_day)
    for day, count, median, p95 in actual:
        window = np.sort(
            np.concatenate(
                [durations_by_day.get((day - timedelta(n),), []) for n in range(90)]
            )
        )
        assert count == len(window)
        assert exact_percentile(window, 48) <= median <= exact_percentile(window, 52)
        assert exact_percentile(window, 93) <= p95 <= exact_percentile(window, 97)


def test_stored_sketches_are_upserted_by_day(spark, tmp_path):
    first_batch = [trip("a", "2024-01-01", 10), trip("b", "2024-03-30", 99)]
    second_batch = [trip("b", "2024-03-30", 20), trip("c", "2024-03-31", 30)]
    for rows in (first_batch, second_batch):
        target_table = sketch_table(spark, str(tmp_path))
        store_daily_sketches(target_table, clean_trips(make_df(spark, "trips", rows)))
    assert sorted(collect_rows(rolling_percentiles(target_table.read()))) == [
        (date(2024, 1, 1), 1, 10, 10),
        (date(2024, 3, 30), 2, 10, 20),
        (date(2024, 3, 31), 2, 20, 30),
    ]


def test_approx_distinct_id_counts_are_within_five_percent(spark, data_dir):
    snapshots = connect_duckdb(data_dir).sql(f"""WITH {SNAPSHOTS}, {PARSED_LINES}
        SELECT object_key, count(record), list(id)
        FROM snapshots LEFT JOIN parsed USING (object_key)
        GROUP BY object_key, number ORDER BY number""")
    actual_by_key = {
        key: rest
        for key, *rest in collect_rows(estimates.approx_distinct_ids(spark, data_dir))
    }
    cumulative_ids = set()
    for key, row_count, ids in snapshots.fetchall():
        snapshot_ids = set(ids) - {None}
        cumulative_ids |= snapshot_ids
        parsed_rows, *approx_counts = actual_by_key.pop(key)
        assert parsed_rows == row_count
        for estimate, exact in zip(
            approx_counts, (len(snapshot_ids), len(cumulative_ids))
        ):
            assert abs(estimate - exact) <= (max(2, exact * 0.05) if exact else 0)
    assert not actual_by_key


def test_stratified_sample_has_exact_size_and_matches_quarterly_distributions(
    spark, data_dir
):
    sample_df = estimates.stratified_trip_sample(spark, data_dir)
    sample_pdf = (
        sample_df.selectExpr("*", "unix_micros(pickup_ts) AS micros")
        .toArrow()
        .to_pandas()
    )
    assert sample_pdf["id"].is_unique
    for column, value_expr in (
        ("trip_duration", "trip_duration"),
        ("micros", "epoch_us(pickup_ts)"),
    ):
        for (year, quarter), population in sorted_values(
            data_dir, "year, quarter", value_expr
        ).items():
            stratum_sample = sample_pdf[
                (sample_pdf.year == year) & (sample_pdf.quarter == quarter)
            ]
            sample_size = math.ceil(len(population) / 100)
            assert (
                list(stratum_sample.weight)
                == [len(population) / sample_size] * sample_size
            )
            sample_cdf = (
                np.searchsorted(np.sort(stratum_sample[column]), population, "right")
                / sample_size
            )
            population_cdf = np.searchsorted(population, population, "right") / len(
                population
            )
            assert np.abs(sample_cdf - population_cdf).max() <= 2.5 / math.sqrt(
                sample_size
            )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    trips = read_clean_trips(spark, awkward_dir)
    columns = ["id", "year", "quarter", "pickup_ts", "trip_duration"]

    def collect_sample(df, percent, seed=0):
        return set(collect_rows(stratified_sample(df, percent, seed), *columns))

    assert (
        collect_sample(trips, 30)
        == collect_sample(trips.repartition(5), 30)
        != collect_sample(trips, 30, seed=1)
    )
    assert collect_sample(trips, 100) == set(collect_rows(trips, *columns))
