"""Approximate percentiles from mergeable sketches, and stratified sampling for exploration."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    kll_sketch_merge_bigint,
    lit,
    log2,
    percentile_approx,
    pmod,
    row_number,
    signum,
    to_date,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from cabtally.operators.ranks import contains_percentile, value_counts, with_ranks
from cabtally.schemas import PERIOD

# Bounds the rank error at n/20000, half of the documented n/10000.
_PERCENTILE_ACCURACY = 20_000

# A KLL sketch of this size takes a few kilobytes and has a rank error below 0.4%.
_KLL_SIZE = 800

_SAMPLE_HASH_RANGE = 1 << 52


def approx_percentiles(
    trips: DataFrame, keys: Sequence[str], percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate duration percentiles per group, as observed values within n/10000 ranks."""
    fractions = [percent / 100 for percent in percents]
    estimates = percentile_approx("trip_duration", fractions, _PERCENTILE_ACCURACY)
    return (
        trips.groupBy(*keys)
        .agg(count("*").alias("trip_count"), estimates.alias("estimates"))
        .withColumns(
            {f"p{percent}": col("estimates")[i] for i, percent in enumerate(percents)}
        )
        .drop("estimates")
    )


def daily_sketches(trips: DataFrame) -> DataFrame:
    """Return the ``trip_count`` and a KLL quantile ``sketch`` of durations per pickup date."""
    return trips.groupBy(to_date("pickup_ts").alias("pickup_date")).agg(
        count("*").alias("trip_count"),
        kll_sketch_agg_bigint("trip_duration", _KLL_SIZE).alias("sketch"),
    )


def rolling_percentiles(sketches: DataFrame, days: int = 90) -> DataFrame:
    """Estimate the median and p95 over a trailing window of ``days``, using only daily sketches.

    Dates are split into blocks of ``days``, so each window is a suffix of one block plus a prefix
    of the next. Two cumulative merges compute those parts, so each sketch is merged twice rather
    than once per window that contains it. A window partition holds at most two blocks.
    """
    epoch_day = unix_date("pickup_date")
    is_prev_block = col("is_lent")
    block_window = Window.partitionBy("stretch")
    prefix_window = block_window.orderBy("place").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(desc("place")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_parts(
        agg_func: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        current = when(~is_prev_block, col(name))
        previous = when(is_prev_block, col(name))
        return agg_func(current).over(prefix_window), agg_func(previous).over(
            suffix_window
        )

    prefix_count, suffix_count = aggregate_parts(F.sum, "trip_count")
    partials = aggregate_parts(
        lambda sketch: kll_merge_agg_bigint(sketch, _KLL_SIZE), "sketch"
    )
    merged = (
        sketches.withColumn("is_lent", explode(lit([False, True])))
        .withColumn("stretch", floor(epoch_day / days) + is_prev_block.cast("int"))
        .withColumn("place", pmod(epoch_day, lit(days)))
        .withColumns(
            {
                "trip_count": prefix_count + coalesce(suffix_count, lit(0)),
                "sketch": kll_sketch_merge_bigint(*partials),
            }
        )
    )
    median, p95 = (
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("int")
        for rank in (0.5, 0.95)
    )
    return merged.filter(~is_prev_block).select(
        "pickup_date",
        col("trip_count").alias(f"trips_{days}d"),
        median.alias(f"median_{days}d"),
        p95.alias(f"p95_{days}d"),
    )


def stratified_sample(trips: DataFrame, percent: int = 1, seed: int = 0) -> DataFrame:
    """Sample exactly ceil(n * percent / 100) of each quarter's n clean trips and add a ``weight``.

    Selects the trips with the lowest id hashes, so the result is independent of row order. The
    cutoff is expected near ``percent`` of the hash range, and hashes are counted in buckets that
    narrow towards that point. Only the bucket containing the cutoff, about sqrt(n) trips, is sorted.
    """
    offset = col("draw") - _SAMPLE_HASH_RANGE * percent // 100
    # Keep the bucket non-nullable, or Spark filters one of its two branches and loses shuffle reuse.
    bucket = zeroifnull((signum(offset) * ceil(log2(F.abs(offset) + 1))).cast("int"))
    hashed = trips.withColumn(
        "draw", pmod(xxhash64("id", lit(seed)), lit(_SAMPLE_HASH_RANGE))
    )
    bucketed = hashed.withColumn("band", bucket)
    sample_size = expr(f"(group_size * {percent:d} + 99) div 100")
    cutoffs = (
        with_ranks(value_counts(bucketed, PERIOD, "band"), PERIOD, "band")
        .filter(contains_percentile(percent))
        .select(
            *PERIOD,
            col("band").alias("cut"),
            (sample_size - col("last_rank") + col("copies")).alias("places_left"),
            (col("group_size") / sample_size).alias("weight"),
        )
    )
    # Trips below the cutoff bucket are always sampled, so each gets its own window partition.
    preselected_id = when(col("band") < col("cut"), col("id"))
    rank_window = Window.partitionBy(*PERIOD, "band", preselected_id).orderBy(
        "draw", "id"
    )
    return (
        bucketed.join(broadcast(cutoffs), list(PERIOD))
        .filter(col("band") <= col("cut"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= col("places_left"))
        .select("id", *PERIOD, "pickup_ts", "trip_duration", "weight")
    )
