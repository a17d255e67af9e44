"""Backtest the previous quarter's median duration per route as a predictor of trip duration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, nvl2

from cabtally.functions.geo import ROUTE_COLUMNS
from cabtally.functions.times import period_from_quarter_index, quarter_index
from cabtally.operators.ranks import (
    contains_percentile,
    percentile,
    value_counts,
    weighted_mean,
    with_ranks,
)
from cabtally.operators.summary import with_route_cells
from cabtally.workspace import materialize


def route_median_backtest(trips: DataFrame, min_route_trips: int = 3) -> DataFrame:
    """Return per-quarter error metrics for durations predicted from the previous calendar quarter.

    The prediction is the route's median if it had at least ``min_route_trips`` trips in that
    quarter, otherwise the quarter's overall median. Trips are pre-aggregated by route and duration,
    so even the busiest route contributes only one row per distinct duration to the join.
    """
    routed_trips = with_route_cells(trips).withColumn(
        "number", quarter_index("pickup_ts")
    )
    route_counts = materialize(
        value_counts(routed_trips, ["number", *ROUTE_COLUMNS], "trip_duration"),
        "routes",
    )
    quarter_counts = route_counts.groupBy("number", "trip_duration").agg(
        F.sum("copies").alias("copies")
    )
    route_medians = _medians_for_next_quarter(
        route_counts, ROUTE_COLUMNS, "route_median", min_route_trips
    )
    quarter_medians = _medians_for_next_quarter(quarter_counts, (), "quarter_median", 1)

    abs_error = F.abs(coalesce("route_median", "quarter_median") - col("trip_duration"))
    error_counts = (
        route_counts.join(broadcast(quarter_medians), "number")
        .join(route_medians, ["number", *ROUTE_COLUMNS], "left")
        .groupBy("number", abs_error.alias("error"))
        .agg(
            F.sum("copies").alias("copies"),
            F.sum(nvl2("route_median", "copies", lit(0))).alias("by_route"),
        )
    )
    metrics = {
        "trip_count": F.sum("copies"),
        "route_predictions": F.sum("by_route"),
        "mean_abs_error": weighted_mean("error"),
        "median_abs_error": percentile("error", 50),
    }
    return (
        with_ranks(error_counts, ["number"], "error")
        .groupBy("number")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*period_from_quarter_index("number"), *metrics)
    )


def _medians_for_next_quarter(
    counts: DataFrame, keys: Sequence[str], output_col: str, min_trips: int
) -> DataFrame:
    return (
        with_ranks(counts, ["number", *keys], "trip_duration")
        .filter(contains_percentile(50) & (col("group_size") >= min_trips))
        .select(
            (col("number") + 1).alias("number"),
            *keys,
            col("trip_duration").alias(output_col)
        )
    )
