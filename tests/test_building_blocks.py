"""Skew-resistant operators must match their naive equivalents, which bottleneck on hot keys."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from cabtally.functions.packing import PackedField, min_packed_fields
from cabtally.operators.keys import (
    drop_first_per_key,
    keep_first_per_key,
    join_null_safe,
    join_salted,
    prepare_lookup,
    filter_duplicate_candidates,
    repeat_rows,
)
from cabtally.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
    with_sessions,
)
from cabtally.operators.ranks import continuous_percentiles, with_ranks
from cabtally.schemas import DOUBLE, TIMESTAMP, INT, TEXT, build_schema
from cabtally.workspace import create_local_dataframe, materialize
from tests.builders import minute, collect_rows
from tests.comparing import assert_same_rows

KEYS = ["hot"] * 6 + [None, None, "a", "b", "z"]


def max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(spark, like_a_cluster, keys):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), n, rng.choice([None] * 30 + [n, -n])) for n in range(400)
    ]
    df = create_local_dataframe(
        spark, rows, build_schema(key=TEXT, position=INT, value=INT)
    )
    order_by = [desc("position")]
    value = col("value")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    actual = with_running_aggregates(
        df,
        keys,
        order_by,
        total=running_sum(value),
        low=running_min(value),
        high=running_max(value),
    )
    expected = df.select(
        "*", *(agg_fn(value).over(preceding_window) for agg_fn in (F.sum, F.min, F.max))
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def test_running_aggregate_distributes_hot_key_across_partitions(spark, like_a_cluster):
    df = spark.range(8000).withColumn("key", lit("hot"))
    assert (
        max_partition_size(
            with_running_aggregates(df, ["key"], ["id"], n=running_sum(lit(1)))
        )
        < 2000
    )


@pytest.mark.parametrize("minutes", [1, 60, 400])
def test_sessions_merge_across_block_boundaries(spark, like_a_cluster, minutes):
    rng = random.Random(minutes)
    labels = [None, *(f"t{n}" for n in range(300))]
    rows = [
        (rng.choice(KEYS), minute(rng.randrange(2 * minutes) / 2), label)
        for label in labels
    ]
    sessions_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1], row[2] is None, row[2])):
        sessions = sessions_by_key[row[0]]
        if not sessions or (row[1] - sessions[-1][-1][1]).total_seconds() > 60:
            sessions.append([])
        sessions[-1].append(row)
    all_sessions = [
        session for sessions in sessions_by_key.values() for session in sessions
    ]
    expected = [
        (*row, session[0][2], len(session))
        for session in all_sessions
        for row in session
    ]

    df = create_local_dataframe(
        spark, rows, build_schema(key=TEXT, at=TIMESTAMP, label=TEXT)
    )
    assert_same_rows(
        collect_rows(with_sessions(df, ["key"], "at", "label", 60)), expected
    )


def test_drop_first_is_complement_of_keep_first_with_hot_keys(spark, like_a_cluster):
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id div 7 END AS key",
        "id % 5 AS value",
    )
    order_by = [desc("value")]
    deduplicated_df = keep_first_per_key(df, ["key"], order_by)
    duplicates_df = drop_first_per_key(df, ["key"], order_by)
    assert Counter(collect_rows(deduplicated_df)) + Counter(
        collect_rows(duplicates_df)
    ) == Counter(collect_rows(df))
    assert max_partition_size(duplicates_df) < 9000


def test_hot_key_from_single_input_partition_is_redistributed(spark, like_a_cluster):
    df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "nullif(id % 3, 0) * id AS key", "id"
    )
    single_file_df = materialize(df, "test")
    hot_key_df = drop_first_per_key(single_file_df, ["key"], [col("id")]).filter(
        isnull("key")
    )
    assert hot_key_df.count() == 9999 and max_partition_size(hot_key_df) < 3000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    spark, like_a_cluster, how
):
    skewed_df = spark.range(0, 30_000, numPartitions=1).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 2 ELSE id END AS key", "id"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    salted_df = join_salted(skewed_df, lookup_df, ["key"], how)
    assert Counter(collect_rows(salted_df)) == Counter(
        collect_rows(join_null_safe(skewed_df, lookup_df, ["key"], how))
    )
    assert max_partition_size(salted_df) < 7000


def test_min_packed_fields_matches_struct_min(spark, like_a_cluster):
    df = spark.range(5000).selectExpr(
        "id div 4 AS key",
        "hash(id, 1) % 7 AS a",
        "hash(id, 2) % 5 AS b",
        "hash(id, 3) > 0 AS ran",
    )
    fields = {
        "a": PackedField("a", usual=range(-3, 6, 2), possible=range(-(2**61), 2**61)),
        "b": PackedField("b", usual=range(4), possible=range(-(2**61), 2**61)),
    }
    struct_min = F.min(when(col("ran"), struct("a", "b")))
    results = collect_rows(
        df.groupBy("key").agg(min_packed_fields(fields, among="ran"), struct_min)
    )
    assert all(packed == expected for _, packed, expected in results)
    assert any(packed is None for _, packed, _ in results)


def test_filter_duplicate_candidates_keeps_all_rows_with_duplicate_keys(
    spark, like_a_cluster
):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id >= 1000 THEN least(id, 2998) END AS key"
    )
    candidate_ids = sorted(
        row_id
        for (row_id,) in collect_rows(
            filter_duplicate_candidates(df, ["key"], "id"), "id"
        )
    )
    assert candidate_ids == [*range(1000), 2998, 2999]


def test_repeat_rows_distributes_large_count_across_partitions(spark, like_a_cluster):
    counts = {"a": 1, "b": 65_536, "c": 65_537, "d": 1_500_000}
    df = create_local_dataframe(
        spark, counts.items(), build_schema(key=TEXT, times=INT)
    )
    repeated = repeat_rows(df, "times")
    assert dict(collect_rows(repeated.groupBy("key").count())) == counts
    assert max_partition_size(repeated) < 750_000


@pytest.mark.parametrize("max_sorted_rows", [1_000_000, 20], ids=["roomy", "crowded"])
def test_continuous_percentiles_are_exact(
    spark, like_a_cluster, monkeypatch, max_sorted_rows
):
    monkeypatch.setattr("cabtally.operators.ranks._MAX_SORTED_ROWS", max_sorted_rows)
    rng = random.Random(2)
    rows = [
        (rng.choice(KEYS), rng.choice([None, 0.0, 1e12, *[5 + rng.random() / 100] * 4]))
        for _ in range(1500)
    ] + [("alone", 3.0), ("nothing", None)]
    percentiles = {"p1": 1, "p50": 50, "p67": 67, "p100": 100}
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    df = create_local_dataframe(spark, rows, build_schema(key=TEXT, value=DOUBLE))
    actual = collect_rows(continuous_percentiles(df, ["key"], "value", percentiles))
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    "limit, value, broadcast",
    [("ROWS", 100, True), ("ROWS", 99, False), ("BYTES", 100, False)],
)
def test_lookup_is_broadcast_only_within_limits(
    spark, like_a_cluster, monkeypatch, capsys, limit, value, broadcast
):
    monkeypatch.setattr(f"cabtally.operators.keys.BROADCAST_MAX_{limit}", value)
    joined = spark.range(500).join(prepare_lookup(spark.range(100)), "id")
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert joined.count() == 100


def test_large_group_is_ranked_across_multiple_partitions(spark, like_a_cluster):
    values = spark.range(-50_000, 50_000)
    counts = values.selectExpr("NULL::INT AS key", "id * 3 AS v", "2 AS copies")
    ranked = with_ranks(counts, ["key"], "v")
    is_correct = expr("last_rank = 2 * (v / 3 + 50001) AND group_size = 200000")
    partition_counts = collect_rows(
        ranked.groupBy(spark_partition_id()).agg(count_if(is_correct))
    )
    assert (
        sum(count for _, count in partition_counts) == 100_000
        and max(count for _, count in partition_counts) < 30_000
    )
