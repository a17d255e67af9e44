"""Skew-resistant running aggregates and sessionization.

A window partitioned by a key sorts all of that key's rows on one core. These operators instead
range-partition the rows into blocks of equal size, scan each block independently, and then pass
a single summary row across each block boundary. The broadcast size is therefore bounded by the
number of shuffle partitions, regardless of the data.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    hll_union,
    hll_union_agg,
    lag,
    least,
    spark_partition_id,
    struct,
    when,
)

from cabtally.functions.ordering import nulls_last_sort_keys
from cabtally.functions.times import MICROS_PER_SECOND, micros_between
from cabtally.operators.keys import join_null_safe
from cabtally.workspace import materialize

_BLOCK_COLUMN = "_block"


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` that supports partial aggregation.

    ``fold`` must accept its own results as input; ``merge`` combines two results, ignoring nulls.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def of(self, name: str, window: WindowSpec | None = None) -> Column:
        """Aggregate a column over a group or window; return null if it has no non-null values."""
        count = F.count(name)
        result = self.fold(col(name))
        if window is not None:
            count = count.over(window)
            result = result.over(window)
        return when(count > 0, result)


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of the preceding values."""
    return RunningAggregate(value, F.sum, lambda a, b: coalesce(a + b, a, b))


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of the preceding values."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of the preceding values."""
    return RunningAggregate(value, F.min, least)


def running_union(sketch: Column) -> RunningAggregate:
    """Define a running union of the preceding HyperLogLog sketches."""
    return RunningAggregate(
        sketch, hll_union_agg, lambda a, b: coalesce(hll_union(a, b), a, b)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the strictly preceding rows of the same key; null where there are none.

    ``order`` should be unique within a key, because tied rows stay in the same block.
    """
    values = {name: aggregate.value for name, aggregate in aggregates.items()}
    blocks, block_count = _materialize_sorted_blocks(
        df.withColumns(values), keys, order
    )
    block_window = _preceding_rows_frame(
        Window.partitionBy(_BLOCK_COLUMN, *keys).orderBy(*order)
    )
    partial_results = _repartition_by_block(blocks, block_count).withColumns(
        {
            name: aggregate.of(name, block_window)
            for name, aggregate in aggregates.items()
        }
    )
    if block_count == 1:
        return partial_results.drop(_BLOCK_COLUMN)

    carry_columns = {name: f"_carried_{name}" for name in aggregates}
    cross_block_window = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    )
    carry_values = (
        blocks.groupBy(_BLOCK_COLUMN, *keys)
        .agg(
            *(aggregate.of(name).alias(name) for name, aggregate in aggregates.items())
        )
        .select(
            _BLOCK_COLUMN,
            *keys,
            F.count("*").over(cross_block_window).alias("_earlier_blocks"),
            *(
                aggregate.of(name, cross_block_window).alias(carry_columns[name])
                for name, aggregate in aggregates.items()
            ),
        )
        # Only a block's first key can continue from the previous block: at most one row per block.
        .filter(col("_earlier_blocks") > 0)
    )
    return (
        join_null_safe(
            partial_results, broadcast(carry_values), [_BLOCK_COLUMN, *keys], "left"
        )
        .withColumns(
            {
                name: aggregate.merge(col(carry_columns[name]), col(name))
                for name, aggregate in aggregates.items()
            }
        )
        .drop(_BLOCK_COLUMN, "_earlier_blocks", *carry_columns.values())
    )


def with_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, label_col: str, gap_seconds: int
) -> DataFrame:
    """Sessionize each key's rows, allowing at most ``gap_seconds`` between consecutive rows.

    Adds ``session_size`` and ``session_first``, the ``label_col`` of the session's earliest row.
    Ties are broken by the smallest label, nulls last.
    """

    def assign_session_ids(
        intervals: DataFrame, window: WindowSpec, start_col: str, end_col: str
    ) -> DataFrame:
        gap = micros_between(lag(end_col).over(window), start_col)
        flagged = intervals.withColumn("_opens", gap > gap_seconds * MICROS_PER_SECOND)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return flagged.withColumn(
            "_session", count_if("_opens").over(running_frame)
        ).drop("_opens")

    order = [time_col, asc_nulls_last(label_col)]
    blocks, block_count = _materialize_sorted_blocks(df, keys, order)
    block_window = Window.partitionBy(_BLOCK_COLUMN, *keys)
    local_session_window = Window.partitionBy(_BLOCK_COLUMN, *keys, "_piece")
    sessionized = (
        assign_session_ids(
            _repartition_by_block(blocks, block_count),
            block_window.orderBy(*order),
            time_col,
            time_col,
        )
        .withColumnRenamed("_session", "_piece")
        .withColumns(
            {
                "_first": F.min(
                    struct(time_col, *nulls_last_sort_keys(label_col))
                ).over(local_session_window),
                "_size": F.count("*").over(local_session_window),
            }
        )
    )
    if block_count > 1:
        session_window = Window.partitionBy(*keys, "_session")
        boundary_sessions = (
            sessionized.groupBy(_BLOCK_COLUMN, *keys, "_piece")
            .agg(
                F.min(struct(time_col, *nulls_last_sort_keys(label_col))).alias(
                    "_first"
                ),
                F.max(time_col).alias("_last"),
                F.count("*").alias("_size"),
            )
            .withColumn("_last_piece", F.max("_piece").over(block_window))
            .filter((col("_piece") == 0) | (col("_piece") == col("_last_piece")))
        )
        cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN, "_piece")
        merged_sessions = (
            assign_session_ids(
                boundary_sessions, cross_block_window, f"_first.{time_col}", "_last"
            )
            .withColumns(
                {
                    "_whole_first": F.min("_first").over(session_window),
                    "_whole_size": F.sum("_size").over(session_window),
                }
            )
            # Only sessions at a block boundary can be merged: at most two rows per block.
            .filter(col("_whole_size") > col("_size"))
            .select(_BLOCK_COLUMN, *keys, "_piece", "_whole_first", "_whole_size")
        )
        sessionized = join_null_safe(
            sessionized,
            broadcast(merged_sessions),
            [_BLOCK_COLUMN, *keys, "_piece"],
            "left",
        ).withColumns(
            {
                "_first": coalesce("_whole_first", "_first"),
                "_size": coalesce("_whole_size", "_size"),
            }
        )
    return sessionized.select(
        *df.columns,
        col("_first")[label_col].alias("session_first"),
        col("_size").alias("session_size"),
    )


def _materialize_sorted_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    # Range boundaries come from a random sample. Materialize the blocks so that every later read,
    # and any retry after a lost executor, sees the same boundaries.
    blocks = df.repartitionByRange(*keys, *order).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )
    materialized = materialize(blocks, "blocks")
    return materialized, max(len(materialized.inputFiles()), 1)


def _repartition_by_block(df: DataFrame, block_count: int) -> DataFrame:
    return df.repartitionById(block_count, col(_BLOCK_COLUMN))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
