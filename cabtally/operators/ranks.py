"""Exact order statistics without sorting a group's rows.

Rows are first reduced to a count per distinct value, which is combined on the map side and
distributes even a single group across all tasks. Ranks are the running total of those counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    first,
    floor,
    isnotnull,
    lit,
    log1p,
    row_number,
    signum,
    when,
    width_bucket,
)

from cabtally.operators.keys import join_null_safe, prepare_lookup

# Running totals are computed within bands of this many consecutive integers.
_BAND_WIDTH = 4096

# ``continuous_percentiles`` first locates a rank in a log-scale band spanning 1/64 of its values'
# magnitude, then splits it into ``_PARTS_PER_PASS`` buckets per pass until one task can sort it.
_BANDS_PER_LOG_UNIT = 64
_PARTS_PER_PASS = 1024
_MAX_SORTED_ROWS = 1_000_000


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows for each group and distinct value as ``copies``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("copies"))


def with_ranks(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``last_rank`` and ``group_size`` to the value counts of an integer column."""
    totals = with_running_totals(counts, keys, value_col, ["copies"])
    return totals.withColumnsRenamed(
        {"copies_so_far": "last_rank", "copies_in_all": "group_size"}
    )


def with_running_totals(
    counts: DataFrame, keys: Sequence[str], value_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add running totals (``<measure>_so_far``) and group totals (``<measure>_in_all``).

    Expects one row per group and integer value. Each group is split into bands of values that are
    summed in parallel. Only the first row of each band enters the group-wide window, and its
    results are then propagated to the rest of the band.
    """
    band = col("_band")
    is_first_in_band = col("_leads")
    band_window = Window.partitionBy(*keys, band).orderBy(value_col)
    cross_band_window = Window.partitionBy(
        *keys, when(~is_first_in_band, band)
    ).orderBy(value_col)
    band_exprs = {"_leads": row_number().over(band_window) == 1}
    cross_band_exprs = {}
    total_exprs = {}
    for measure in measures:
        running_col = f"{measure}_so_far"
        total_col = f"{measure}_in_all"
        offset_col = f"_{measure}_before"
        band_exprs[running_col], band_exprs[total_col] = _sums(measure, band_window)
        running_band_total, cross_band_exprs[total_col] = _sums(
            total_col, cross_band_window
        )
        cross_band_exprs[offset_col] = running_band_total - col(total_col)
        total_exprs[running_col] = col(running_col) + first(offset_col).over(
            band_window
        )
        total_exprs[total_col] = first(total_col).over(band_window)
    banded = counts.withColumn("_band", floor(col(value_col) / _BAND_WIDTH))
    summed = (
        banded.withColumns(band_exprs)
        .withColumns(cross_band_exprs)
        .withColumns(total_exprs)
    )
    return summed.select(*counts.columns, *total_exprs)


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_ranks`` output to the value at rank ceil(n * percent / 100)."""
    return F.min(when(_reaches_percentile(col("last_rank"), percent), col(value_col)))


def contains_percentile(percent: int) -> Column:
    """Return whether a ``with_ranks`` row contains rank ceil(n * percent / 100)."""
    last_rank = col("last_rank")
    return _reaches_percentile(last_rank, percent) & ~_reaches_percentile(
        last_rank - col("copies"), percent
    )


def weighted_mean(value_col: str, weight_col: str = "copies") -> Column:
    """Aggregate integers to their count-weighted mean, summing exactly and without overflow."""
    total = F.sum(col(value_col).cast("decimal(10, 0)") * col(weight_col))
    return total.cast("double") / F.sum(weight_col)


def continuous_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact percentiles of a high-cardinality column, named by the ``percentiles`` keys.

    Each pass counts rows per bucket of values and keeps only buckets that contain a target rank.
    Two passes usually suffice; oversized buckets take more, so no task sorts over a million rows.
    Null values are skipped. ``df`` is read once per pass and should be cheap to read.
    """
    band = floor(signum(value_col) * log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT)
    values = df.filter(isnotnull(value_col)).select(
        *keys, value_col, band.alias("band")
    )
    search_keys = [*keys, "band", "percent", "rank"]

    def build_histogram(
        rows: DataFrame, group_keys: Sequence[str], bucket: Column
    ) -> DataFrame:
        counts = rows.groupBy(*group_keys, bucket).agg(
            count("*").alias("copies"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        last_rank, group_size = _sums(
            "copies", Window.partitionBy(*group_keys).orderBy("low")
        )
        return counts.withColumns({"last_rank": last_rank, "group_size": group_size})

    def select_target_buckets(histogram: DataFrame) -> DataFrame:
        rank_in_bucket = col("rank") - col("last_rank") + col("copies")
        return (
            histogram.withColumn("rank", rank_in_bucket)
            .filter(col("rank").between(1, col("copies")))
            .select(*search_keys, "low", "high", "copies")
        )

    def refine_buckets(target_buckets: DataFrame, bucket: Column) -> DataFrame:
        band_values = join_null_safe(values, target_buckets, [*keys, "band"], "inner")
        bucket_values = band_values.filter(
            col(value_col).between(col("low"), col("high"))
        )
        return select_target_buckets(
            build_histogram(bucket_values, search_keys, bucket)
        )

    bands = (
        build_histogram(values, keys, col("band"))
        .withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn("rank", expr("(group_size * percent + 99) div 100"))
    )
    target_buckets = prepare_lookup(select_target_buckets(bands))
    needs_split = (col("copies") > _MAX_SORTED_ROWS) & (col("low") < col("high"))
    sub_bucket = width_bucket(value_col, "low", "high", _PARTS_PER_PASS)
    while not target_buckets.filter(needs_split).isEmpty():
        target_buckets = prepare_lookup(refine_buckets(target_buckets, sub_bucket))
    percentile_exprs = [
        F.max(when(col("percent") == percent, col("low"))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        refine_buckets(target_buckets, col(value_col))
        .groupBy(*keys)
        .agg(*percentile_exprs)
    )


def _sums(measure: str, window: WindowSpec) -> tuple[Column, Column]:
    """Return the running total and the partition total over an ordered window."""
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(measure).over(running_frame), F.sum(measure).over(full_frame)


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("group_size") * percent
