"""Select and order snapshots in an object listing of ``object_key, last_modified``.

Recency is determined by modification time, never by a timestamp in the object name. On a tie,
the smaller key is treated as newer. Keys that end in a slash are folder markers, not objects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    instr,
    left,
    lit,
    struct,
    trunc,
    zeroifnull,
)

from cabtally.functions.ordering import latest_first_sort_keys
from cabtally.functions.times import SECONDS_PER_DAY, whole_seconds_between
from cabtally.operators.keys import drop_first_per_key, prepare_lookup
from cabtally.operators.ordered import running_sum, with_running_aggregates


def filter_snapshots(objects: DataFrame, folder: str) -> DataFrame:
    """Return the objects under ``folder``, at any depth and with any extension."""
    key = col("object_key")
    return objects.filter(key.startswith(folder) & ~key.endswith("/"))


def select_latest_snapshots(snapshots: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` latest snapshots, newest first."""
    return snapshots.orderBy(*_newest_first_order()).limit(count)


def oldest_first_order() -> list[Column]:
    """Return the sort keys that order snapshots from oldest to newest."""
    return [asc("last_modified"), desc("object_key")]


def with_snapshot_number(snapshots: DataFrame) -> DataFrame:
    """Add ``snapshot_no``, counting from 1 for the oldest. A small listing will be broadcast."""
    counted = with_running_aggregates(
        snapshots, [], oldest_first_order(), snapshot_no=running_sum(lit(1))
    )
    snapshot_no = (zeroifnull("snapshot_no") + 1).cast("int")
    return prepare_lookup(counted.withColumn("snapshot_no", snapshot_no))


def latest_per_folder(objects: DataFrame) -> DataFrame:
    """Return the latest object and the object count for each top-level folder."""
    return (
        filter_snapshots(objects, "")
        .groupBy(_top_level_folder().alias("folder"))
        .agg(
            F.min(struct(*latest_first_sort_keys("last_modified"), "object_key")).alias(
                "latest"
            ),
            F.count("*").alias("object_count"),
        )
        .select("folder", "latest.object_key", "latest.last_modified", "object_count")
    )


def expired_snapshots(
    objects: DataFrame, now: Column, keep_days: int = 90
) -> DataFrame:
    """List the snapshots that have expired under the retention policy, without deleting them.

    Snapshots at most ``keep_days`` old at ``now`` are retained, as is each folder's latest in
    every calendar month, so the snapshot that the aggregation would read is never listed.
    """
    snapshots = filter_snapshots(objects, "").withColumns(
        {"folder": _top_level_folder(), "month": trunc("last_modified", "month")}
    )
    age_days = floor(whole_seconds_between("last_modified", now) / SECONDS_PER_DAY)
    return (
        drop_first_per_key(snapshots, ["folder", "month"], _newest_first_order())
        .select("folder", "object_key", "last_modified", age_days.alias("age_days"))
        .filter(col("age_days") > keep_days)
    )


def _newest_first_order() -> list[Column]:
    return [desc("last_modified"), asc("object_key")]


def _top_level_folder() -> Column:
    """Return the key up to and including its first slash, or an empty string if it has none."""
    return left("object_key", instr("object_key", "/"))
