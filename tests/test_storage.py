"""Tests for stored tables, archives, the raw zone, shared scratch storage and the database."""

import os
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import length, lit, raise_error

from cabtally.schemas import INT, TEXT, build_schema
from cabtally.sources.database import get_serving_database
from cabtally.sources.files import FileSystem
from cabtally.sources.raw_zone import FolderZone
from cabtally.sources.stored import KeyedTable, PartitionedTable, IncompleteCommitError
from cabtally.workspace import create_local_dataframe, materialized, new_scratch_path
from tests.builders import read_all_files, collect_rows
from tests.faults import SimulatedKill, inject_fault

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def with_task_failure(df):
    return df.repartition(2).withColumn(
        "key", raise_error(lit("lost disk")).cast("string")
    )


def test_replace_drops_partitions_missing_from_new_data(spark, tmp_path, pairs):
    def open_table():
        return PartitionedTable(
            spark, str(tmp_path / "t [1]"), KEY_VALUE_SCHEMA, ["value"]
        )

    open_table().replace(pairs(("a", 1), ("b", 2)))
    open_table().replace(pairs(("c", 2)), note={"from": "test"})
    assert (collect_rows(open_table().read()), open_table().note) == (
        [("c", 2)],
        {"from": "test"},
    )
    assert len(open_table().superseded()) == 1
    open_table().replace(pairs())
    assert collect_rows(open_table().read()) == []


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path, pairs):
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["value"])
    table.replace(pairs(("kept", 1), ("old", 2), ("emptied", 3)))
    untouched_files = [
        path for path in table.read().inputFiles() if "/value=1/" in path
    ]
    table.replace_partitions(pairs(("new", 2), ("added", 4)), [(2,), (3,), (4,)])
    assert sorted(collect_rows(table.read())) == [("added", 4), ("kept", 1), ("new", 2)]
    assert untouched_files and set(untouched_files) < set(table.read().inputFiles())


def test_plain_parquet_readers_see_only_current_rows(spark, tmp_path, pairs):
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["value"])
    table.replace(pairs(("gone", 1), ("old", 2)))
    table.replace(pairs(("kept", 2), ("emptied", 3)))
    table.replace_partitions(pairs(("added", 4)), [(3,)])
    expected = [("added", 4), ("kept", 2)]
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path)))) == expected
    assert sorted(duckdb.sql(f"FROM '{tmp_path}/**/*.parquet'").fetchall()) == expected


def test_directory_with_unmanaged_files_is_rejected(spark, tmp_path, pairs):
    pairs(("theirs", 1)).write.partitionBy("value").parquet(str(tmp_path / "t"))
    files_before = read_all_files(tmp_path)
    with pytest.raises(FileExistsError, match="did not write"):
        PartitionedTable(
            spark, str(tmp_path / "t"), KEY_VALUE_SCHEMA, ["value"]
        ).replace(pairs(("ours", 1)))
    assert read_all_files(tmp_path) == files_before


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["value"])
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="lost disk"):
        table.replace(with_task_failure(pairs(("b", 1))))
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [("a", 1)]
    table.replace(pairs(("c", 1)))
    assert collect_rows(table.read()) == [("c", 1)]


@pytest.mark.parametrize("renames_done", range(1, 6))
def test_next_writer_completes_interrupted_commit(spark, tmp_path, pairs, renames_done):
    def open_table(**options):
        return PartitionedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["value"], **options
        )

    open_table().replace(pairs(("a", 1), ("b", 2)))
    with inject_fault(
        FileSystem, "rename", SimulatedKill(), after=renames_done
    ), pytest.raises(SimulatedKill):
        open_table().replace(pairs(("c", 2), ("d", 3)), note={"second": True})
    with pytest.raises(IncompleteCommitError):
        open_table(read_only=True)
    assert open_table().note == {"second": True}
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path)))) == [
        ("c", 2),
        ("d", 3),
    ]


def test_concurrent_writer_is_rejected(spark, tmp_path, pairs):
    first, second = (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]) for _ in range(2)
    )
    first.upsert(pairs(("a", 1)))
    with pytest.raises(FileExistsError):
        second.upsert(pairs(("b", 2)))


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, pairs, configured):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {str(n): n for n in range(2_000)}
    table.replace(pairs(*expected.items()))
    initial_files = set(table.read().inputFiles())
    with configured({"spark.sql.shuffle.partitions": "3"}):
        for changes in ({None: 1, "7": None, "new": 2}, {}, {None: 3, "new": 4}):
            table.upsert(pairs(*changes.items()))
            expected |= changes
    assert len(initial_files - set(table.read().inputFiles())) <= 3 < len(initial_files)
    actual = collect_rows(spark.read.parquet(str(tmp_path)), "key", "value")
    assert sorted(actual, key=repr) == sorted(expected.items(), key=repr)


@pytest.mark.parametrize(
    "hours, newest",
    [
        ({"z.csv": 10, "a.csv": 11}, "a.csv"),
        ({"b.csv": 11, "a.csv": 11}, "a.csv"),
        ({"a.csv": 10, "old/": 12}, "a.csv"),
        ({"a.csv": 10, "sub/n.txt": 12}, "sub/n.txt"),
        ({"a.csv": 10, "_hidden": 12, "snapshot=unfinished/part-0.csv": 12}, "a.csv"),
        ({"old/": 12}, None),
    ],
)
def test_raw_zone_selects_latest_file(spark, tmp_path, hours, newest):
    for name, hour in hours.items():
        path = tmp_path / name
        (path if name.endswith("/") else path.parent).mkdir(exist_ok=True)
        path.touch()
        os.utime(path, (hour * 3600, hour * 3600))
    actual = FolderZone(spark, str(tmp_path)).latest()
    assert (actual and actual.key.removeprefix(f"file:{tmp_path}/")) == newest


def test_name_collision_does_not_overwrite_existing_snapshot(spark, tmp_path):
    (tmp_path / "a.csv").write_text("h\na\n")
    zone = FolderZone(spark, str(tmp_path / "raw"))
    first_path, _ = zone.land(str(tmp_path / "a.csv"), "same")
    files_before = read_all_files(first_path)
    assert zone.land(str(tmp_path / "a.csv"), "same") == (f"{first_path}.2", 2)
    assert read_all_files(first_path) == files_before


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_cluster_scratch_path_is_under_checkpoint_dir():
    assert new_scratch_path(
        make_fake_session("yarn", "hdfs://shared/"), "x"
    ).startswith("hdfs://shared/")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", None), "x")


def test_cluster_requires_serving_database_url():
    with pytest.raises(RuntimeError, match="spark.cabtally.serving.url"):
        get_serving_database(make_fake_session("yarn", "hdfs://shared/"))


def test_materialized_table_is_deleted_on_context_exit(pairs):
    with materialized(pairs(("a", 1)), "test") as materialized_df:
        assert collect_rows(materialized_df) == [("a", 1)]
        table_dir = Path(materialized_df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.exists()
    assert not table_dir.exists() and table_dir.parent.exists()


def test_database_replace_overwrites_entire_table(spark, pairs, table):
    database = get_serving_database(spark)
    database.replace(spark.range(3).toDF("other_column"), table, ["other_column"])
    assert (
        database.replace(pairs(("a", 1), ("b", 2)).drop("key"), table, ["value"]) == 2
    )
    assert database.replace(pairs(("c", 3)).drop("key"), table, ["value"]) == 1
    assert collect_rows(database.read(spark, table), "value") == [(3,)]


def test_failed_load_leaves_database_unchanged(spark, pairs, table):
    database = get_serving_database(spark)
    database.replace(pairs(("a", 1)).select("value"), table, ["value"])
    failing_df = with_task_failure(pairs(("b", 2))).select(length("key").alias("value"))
    with pytest.raises(Exception, match="lost disk"):
        database.replace(failing_df, table, ["value"])
    with pytest.raises(ValueError, match="share their shared"):
        database.replace(spark.range(2).withColumn("shared", lit(1)), table, ["shared"])
    assert collect_rows(database.read(spark, table)) == [(1,)]
    names = [
        name
        for (name,) in collect_rows(database.read(spark, "sys.systables"), "tablename")
    ]
    assert [name for name in names if name.startswith(table.upper())] == [table.upper()]


def test_load_deduplicates_rows_from_retried_tasks(spark, table):
    database = get_serving_database(spark)
    initial_df = spark.range(3)
    assert database.replace(initial_df.union(initial_df), table, key=["id"]) == 3
    incoming_df = spark.range(5)
    assert database.append_missing(incoming_df.union(incoming_df), table, "id") == 2
    assert sorted(collect_rows(database.read(spark, table))) == [(n,) for n in range(5)]
