"""Quarterly trip duration distributions: percentiles, histogram, outliers and drift.

Tables with one row per quarter are broadcast; ``null_if_year_out_of_range`` bounds their size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from cabtally.functions.times import period_from_quarter_index, quarter_index
from cabtally.operators.ranks import (
    percentile,
    value_counts,
    weighted_mean,
    with_ranks,
    with_running_totals,
)
from cabtally.schemas import PERIOD


def exact_percentiles(
    trips: DataFrame,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
    trim_percent: int = 1,
) -> DataFrame:
    """Return the min, max, exact percentiles and trimmed mean of each quarter's durations."""
    trim_count = expr(f"group_size * {trim_percent:d} div 100")
    upper_rank = least("last_rank", col("group_size") - trim_count)
    lower_rank_exclusive = greatest(col("last_rank") - col("copies"), trim_count)
    return (
        _ranked_value_counts(trips, "trip_duration")
        .withColumn("untrimmed", greatest(upper_rank - lower_rank_exclusive, lit(0)))
        .groupBy(*PERIOD)
        .agg(
            F.sum("copies").alias("trip_count"),
            F.min("trip_duration").alias("min_duration"),
            *(
                percentile("trip_duration", percent).alias(f"p{percent}")
                for percent in percents
            ),
            F.max("trip_duration").alias("max_duration"),
            weighted_mean("trip_duration", "untrimmed").alias("trimmed_mean"),
        )
    )


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Return trip counts and cumulative shares per quarter in one-minute duration bins."""
    binned = trips.withColumn(
        "whole_minutes", floor(col("trip_duration") / 60).cast("int")
    )
    return _ranked_value_counts(binned, "whole_minutes").select(
        *PERIOD,
        "whole_minutes",
        col("copies").alias("trip_count"),
        (col("last_rank") / col("group_size")).alias("cumulative_share"),
    )


def duration_outliers(trips: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return trips with durations over ``iqr_multiplier`` IQRs outside the quarter's quartiles."""
    q1, q3 = (percentile("trip_duration", percent).cast("long") for percent in (25, 75))
    margin = (q3 - q1) * iqr_multiplier
    fences = (
        _ranked_value_counts(trips, "trip_duration")
        .groupBy(*PERIOD)
        .agg((q1 - margin).alias("low_fence"), (q3 + margin).alias("high_fence"))
    )
    return (
        trips.join(broadcast(fences), list(PERIOD))
        .filter(~col("trip_duration").between(col("low_fence"), col("high_fence")))
        .select("id", *PERIOD, "trip_duration", "low_fence", "high_fence")
    )


def duration_drift(trips: DataFrame) -> DataFrame:
    """Return the Kolmogorov-Smirnov statistic between consecutive quarters, and its location."""
    indexed_trips = trips.withColumn("source", quarter_index("pickup_ts"))
    quarter_lag = col("age")
    paired_counts = (
        value_counts(indexed_trips, ["source"], "trip_duration")
        .withColumn("age", explode(array(lit(0), lit(1))))
        .groupBy((col("source") + quarter_lag).alias("number"), "trip_duration")
        .agg(
            F.sum(col("copies") * (1 - quarter_lag)).alias("own"),
            F.sum(col("copies") * quarter_lag).alias("previous"),
        )
    )
    cumulative_counts = (
        with_running_totals(
            paired_counts, ["number"], "trip_duration", ["own", "previous"]
        )
        .withColumnsRenamed(
            {"own_in_all": "trip_count", "previous_in_all": "previous_count"}
        )
        .filter(least("trip_count", "previous_count") > 0)
    )

    # Compare CDF gaps as integers over a common denominator so that equal fractions tie exactly.
    gap = _decimal_product("own_so_far", "previous_count") - _decimal_product(
        "previous_so_far", "trip_count"
    )
    max_gap = F.min(struct((-F.abs(gap)).alias("minus_gap"), "trip_duration"))
    denominator = _decimal_product("trip_count", "previous_count")
    return (
        cumulative_counts.groupBy("number", "trip_count", "previous_count")
        .agg(max_gap.alias("widest"))
        .select(
            *period_from_quarter_index("number"),
            "trip_count",
            "previous_count",
            (F.abs("widest.minus_gap").cast("double") / denominator).alias("max_gap"),
            col("widest.trip_duration").alias("gap_at_seconds"),
        )
    )


def _ranked_value_counts(trips: DataFrame, value_col: str) -> DataFrame:
    return with_ranks(value_counts(trips, PERIOD, value_col), PERIOD, value_col)


def _decimal_product(left_col: str, right_col: str) -> Column:
    return col(left_col).cast("decimal(18, 0)") * col(right_col).cast("decimal(18, 0)")
