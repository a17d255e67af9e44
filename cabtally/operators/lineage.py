"""Trace each run's lineage through the upstream runs whose output it read."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    stack,
    struct,
    unix_micros,
    when,
)

from cabtally.functions.times import whole_seconds_between
from cabtally.operators.keys import join_salted
from cabtally.operators.ordered import running_max, with_running_aggregates
from cabtally.schemas import SUCCESS
from cabtally.workspace import materialize


def run_lineage(runs: DataFrame) -> DataFrame:
    """Return each run's parent, lineage root, depth, and the age of the root's data.

    Uses pointer jumping: each pass replaces a run's furthest known ancestor with that ancestor's
    own, so a chain of depth d takes log2(d) passes. Only unresolved runs are updated in each pass.
    A parent always starts before its child, which rules out cycles.
    """
    has_parent = isnotnull("parent")
    frontier = materialize(
        _with_parent(runs).select(
            "id",
            "job_name",
            "start_time",
            col("parent.id").alias("parent_id"),
            coalesce("parent.id", "id").alias("root_id"),
            coalesce("parent.start_time", "start_time").alias("root_start"),
            has_parent.cast("int").alias("depth"),
            has_parent.alias("climbing"),
        ),
        "lineage",
    )
    resolved: list[DataFrame] = []
    while not frontier.filter("climbing").isEmpty():
        all_runs = reduce(DataFrame.unionByName, resolved, frontier)
        resolved.append(frontier.filter("not climbing"))
        frontier = materialize(
            _advance_ancestors(frontier.filter("climbing"), all_runs), "lineage"
        )
    return reduce(DataFrame.unionByName, resolved, frontier).select(
        "id",
        "job_name",
        "parent_id",
        "root_id",
        "depth",
        whole_seconds_between("root_start", "start_time").alias("data_age_seconds"),
    )


def _with_parent(runs: DataFrame) -> DataFrame:
    """Add ``parent``: the last successful run to finish writing a run's input before it started."""
    start = unix_micros("start_time")
    # An output is available once its writer ends, and only to runs that started after the writer.
    available_from = greatest(unix_micros("end_time"), start + 1)
    read_event = (col("input_path"), start, lit(True))
    write_event = (col("output_path"), available_from, lit(False))
    is_read = col("reads")
    accesses = (
        runs.select(
            "*", stack(lit(2), *read_event, *write_event).alias("path", "at", "reads")
        )
        .filter(is_read | ((col("status") == SUCCESS) & isnotnull("path")))
        .select("id", "job_name", "start_time", "end_time", "path", "at", "reads")
    )
    parent = running_max(when(~is_read, struct("end_time", "id", "start_time")))
    return with_running_aggregates(
        accesses, ["path"], ["at", "reads", "id"], parent=parent
    ).filter(is_read)


def _advance_ancestors(unresolved_runs: DataFrame, all_runs: DataFrame) -> DataFrame:
    ancestors = all_runs.select(
        col("id").alias("root_id"),
        struct("root_id", "root_start", "depth", "climbing").alias("ancestor"),
    )
    return (
        join_salted(unresolved_runs, ancestors, ["root_id"], "inner")
        .withColumns(
            {
                "root_id": col("ancestor.root_id"),
                "root_start": col("ancestor.root_start"),
                "depth": col("depth") + col("ancestor.depth"),
                "climbing": col("ancestor.climbing"),
            }
        )
        .drop("ancestor")
    )
