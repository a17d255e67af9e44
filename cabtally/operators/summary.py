"""Summary metrics (trip count, mean and median duration) by quarter and other groupings.

The median is the lower median. It is exact at any data size, so reruns give identical values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    hour,
    isnotnull,
    lit,
    month,
    pmod,
    rank,
    sequence,
    weekday,
    when,
)

from cabtally.functions.geo import (
    ROUTE_COLUMNS,
    distance_km,
    route_cells,
    is_valid_route,
)
from cabtally.functions.times import period_from_quarter_index, quarter_index
from cabtally.operators.cleaning import (
    is_valid,
    dedup_aggregate,
    unpack_dedup_columns,
    with_period,
    with_pickup_time,
)
from cabtally.operators.ranks import (
    continuous_percentiles,
    percentile,
    value_counts,
    weighted_mean,
    with_ranks,
)
from cabtally.schemas import PERIOD
from cabtally.workspace import materialize


def summarize_counts(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute summary metrics and any ``extra_aggs`` from ``copies`` per group and duration."""
    return (
        with_ranks(counts, keys, "trip_duration")
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("trip_count"),
            weighted_mean("trip_duration").alias("avg_trip_duration_seconds"),
            percentile("trip_duration", 50).alias("median_trip_duration_seconds"),
            *extra_aggs,
        )
    )


def summarize(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary metrics for each group of clean trips."""
    return summarize_counts(value_counts(trips, keys, "trip_duration"), keys)


def sort_by_period(df: DataFrame) -> DataFrame:
    """Order rows by year, then quarter."""
    return df.orderBy(*PERIOD)


def quarterly_summary(trips: DataFrame) -> DataFrame:
    """Compute summary metrics for each quarter that has clean trips, in chronological order."""
    return sort_by_period(summarize(trips, PERIOD))


def summarize_export(rows: DataFrame) -> DataFrame:
    """Clean, count and summarise raw rows by quarter in a single scan.

    The extra column ``rows_read`` sums to the raw row count. Rows that contribute to no quarter
    may be counted in one additional row whose ``year`` is null.
    """
    deduplicated = (
        with_pickup_time(rows)
        .withColumn("valid", is_valid())
        .groupBy(when(col("valid"), col("id")))
        .agg(
            dedup_aggregate(among="valid").alias("trip"), count("*").alias("rows_read")
        )
        .withColumns(unpack_dedup_columns("trip"))
    )
    rows_read = F.sum("rows_read").alias("rows_read")
    counts = (
        with_period(deduplicated)
        .groupBy(*PERIOD, "trip_duration")
        .agg(count("*").alias("copies"), rows_read)
    )
    return summarize_counts(counts, PERIOD, rows_read)


def period_rollup(trips: DataFrame) -> DataFrame:
    """Compute summary metrics by month, quarter, year and overall, each from trip-level data."""
    periods = [*PERIOD, "month"]
    trips_with_month = trips.withColumn("month", month("pickup_ts"))
    monthly_counts = value_counts(trips_with_month, periods, "trip_duration")
    level = (
        when(isnotnull("month"), "month")
        .when(isnotnull("quarter"), "quarter")
        .when(isnotnull("year"), "year")
        .otherwise("all")
    )
    grouping_sets = [
        [*periods[:depth], "trip_duration"] for depth in range(len(periods) + 1)
    ]
    counts = monthly_counts.groupingSets(grouping_sets, *periods, "trip_duration").agg(
        F.sum("copies").alias("copies")
    )
    return summarize_counts(counts, periods).select(level.alias("level"), "*")


def vendor_quarterly_summary(trips: DataFrame) -> DataFrame:
    """Compute summary metrics, trip share and volume rank per quarter and vendor."""
    quarter_window = Window.partitionBy(*PERIOD)
    return summarize(trips, [*PERIOD, "vendor_id"]).withColumns(
        {
            "trip_share": col("trip_count") / F.sum("trip_count").over(quarter_window),
            "volume_rank": rank().over(quarter_window.orderBy(desc("trip_count"))),
        }
    )


def quarterly_trend(trips: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year ratios of trip count and mean duration.

    A ratio is null when the comparison quarter has no trips.
    """
    quarters = trips.groupBy(quarter_index("pickup_ts").alias("source")).agg(
        count("*").alias("trips"), avg("trip_duration").alias("mean")
    )
    lag = col("age")
    exploded = quarters.withColumn("age", explode(sequence(lit(0), lit(4)))).withColumn(
        "number", col("source") + lag
    )

    def get_lagged(metric: str, quarters_back: int) -> Column:
        return F.max(when(lag == quarters_back, col(metric)))

    def compute_ratio(metric: str, quarters_back: int) -> Column:
        return get_lagged(metric, 0) / get_lagged(metric, quarters_back)

    same_year = lag <= pmod("number", lit(4))
    return (
        exploded.groupBy(*period_from_quarter_index("number"))
        .agg(
            get_lagged("trips", 0).alias("trip_count"),
            get_lagged("mean", 0).alias("avg_trip_duration_seconds"),
            F.sum(when(same_year, col("trips"))).alias("year_to_date_trips"),
            compute_ratio("trips", 1).alias("count_vs_previous"),
            compute_ratio("mean", 1).alias("avg_vs_previous"),
            compute_ratio("trips", 4).alias("count_vs_last_year"),
            compute_ratio("mean", 4).alias("avg_vs_last_year"),
        )
        .filter(isnotnull("trip_count"))
    )


def with_route_cells(trips: DataFrame) -> DataFrame:
    """Keep trips with valid pickup and dropoff points and add the ``ROUTE_COLUMNS`` grid cells."""
    return trips.filter(is_valid_route()).withColumns(route_cells())


def route_durations(trips: DataFrame) -> DataFrame:
    """Build the origin-destination matrix: summary metrics per directed pair of grid cells."""
    return summarize(with_route_cells(trips), ROUTE_COLUMNS)


def hour_of_week_profile(trips: DataFrame) -> DataFrame:
    """Compute summary metrics and median straight-line speed by weekday (Monday is 1) and hour."""
    keys = ["weekday", "hour"]
    speed = when(is_valid_route(), distance_km() / (col("trip_duration") / 3600))
    trip_speeds = materialize(
        trips.select(
            (weekday("pickup_ts") + 1).alias("weekday"),
            hour("pickup_ts").alias("hour"),
            "trip_duration",
            speed.alias("speed"),
        ),
        "speeds",
    )
    median_speeds = continuous_percentiles(
        trip_speeds, keys, "speed", {"median_speed_kmh": 50}
    )
    # Safe to broadcast: at most 168 rows, one per hour of the week.
    return summarize(trip_speeds, keys).join(broadcast(median_speeds), keys, "left")
