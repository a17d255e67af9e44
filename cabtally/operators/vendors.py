"""Attribute reporting gaps, feed delays and changes in quarterly metrics to vendors.

Every report pre-aggregates trips by vendor and day, minute or quarter, so even a vendor with a
third of all trips causes no data skew. A null vendor id is treated as a single vendor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    least,
    lit,
    to_date,
    when,
    zeroifnull,
)

from cabtally.functions.times import (
    period_from_quarter_index,
    quarter_index,
    whole_seconds_between,
)
from cabtally.operators.cleaning import filter_valid_trips
from cabtally.operators.feed import is_late
from cabtally.operators.ordered import running_sum, with_running_aggregates
from cabtally.operators.ranks import percentile, with_ranks
from cabtally.workspace import materialize


def reporting_gaps(trips: DataFrame, min_expected: int = 7) -> DataFrame:
    """Find date ranges in which a vendor reported no trips while other vendors were active.

    ``expected_trips`` is the fleet's trip count during the gap times the vendor's share of all
    trips from its first day to its last. With seven expected trips, the probability of seeing none
    by chance is about 0.1%. Fleet-wide gaps are not attributed to any vendor, and a vendor that
    never reports again is treated as retired.
    """
    by_vendor_day = trips.groupBy("vendor_id", to_date("pickup_ts").alias("day"))
    daily_counts = materialize(by_vendor_day.agg(count("*").alias("own")), "days")
    totals = daily_counts.groupBy("day").agg(F.sum("own").alias("all"))
    running_totals = with_running_aggregates(
        totals, [], ["day"], before=running_sum(col("all"))
    ).select(
        "day",
        zeroifnull("before").alias("before"),
        (zeroifnull("before") + col("all")).alias("through"),
    )

    vendor_window = Window.partitionBy("vendor_id").orderBy("day")
    full_window = vendor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    active_period_total = F.max("through").over(full_window) - F.min("before").over(
        full_window
    )
    last_seen = F.lag("day").over(vendor_window)
    gap_total = col("before") - F.lag("through").over(vendor_window)
    return (
        daily_counts.join(running_totals, "day")
        .select(
            "vendor_id",
            date_add(last_seen, 1).alias("first_day"),
            date_sub("day", 1).alias("last_day"),
            (datediff("day", last_seen) - 1).alias("days"),
            gap_total.alias("fleet_trips"),
            (F.sum("own").over(full_window) / active_period_total * gap_total).alias(
                "expected_trips"
            ),
        )
        .filter(col("expected_trips") >= min_expected)
    )


def feed_delays(feed: DataFrame) -> DataFrame:
    """Count late-arriving valid records per vendor, with exact delay statistics in whole minutes."""
    delay_minutes = floor(whole_seconds_between("pickup_ts", "received_at") / 60)
    counts = (
        filter_valid_trips(feed)
        .groupBy("vendor_id", delay_minutes.alias("minutes"))
        .agg(count("*").alias("copies"), count_if(is_late()).alias("late"))
    )
    return (
        with_ranks(counts, ["vendor_id"], "minutes")
        .groupBy("vendor_id")
        .agg(
            F.sum("copies").alias("records"),
            F.sum("late").alias("late_records"),
            (F.sum("late") / F.sum("copies")).alias("late_share"),
            percentile("minutes", 50).alias("median_delay_minutes"),
            percentile("minutes", 95).alias("p95_delay_minutes"),
            F.max("minutes").alias("max_delay_minutes"),
        )
    )


def mean_change_by_vendor(trips: DataFrame) -> DataFrame:
    """Decompose the quarter-over-quarter change in mean duration by vendor.

    ``duration_effect`` comes from the change in the vendor's own mean duration. ``mix_effect``
    comes from the change in its trip share, weighted by its deviation from the previous overall
    mean. Both are in seconds, and across a quarter's vendors they sum to the total change.
    """
    lag = col("age")
    quarter_window = Window.partitionBy("number")
    lags = {"old": 1, "new": 0}

    def get_metric(period: str, metric: str) -> Column:
        return F.max(when(lag == lags[period], col(metric)))

    paired = (
        trips.groupBy(quarter_index("pickup_ts").alias("source"), "vendor_id")
        .agg(count("*").alias("trips"), avg("trip_duration").alias("mean"))
        .withColumn("age", explode(lit(list(lags.values()))))
        .groupBy((col("source") + lag).alias("number"), "vendor_id")
        .agg(
            *(
                zeroifnull(get_metric(period, "trips")).alias(f"{period}_count")
                for period in lags
            ),
            *(
                get_metric(period, "mean").alias(f"{period}_avg_seconds")
                for period in lags
            ),
        )
    )

    old_mean, new_mean = (col(f"{period}_avg_seconds") for period in lags)
    old_share, new_share = (
        col(f"{period}_count") / col(f"{period}_total") for period in lags
    )
    deviation = coalesce(old_mean, new_mean) - col("old_seconds") / col("old_total")
    totals = {f"{period}_total": F.sum(f"{period}_count") for period in lags}
    totals["old_seconds"] = F.sum(old_mean * col("old_count"))
    return (
        paired.withColumns(
            {name: total.over(quarter_window) for name, total in totals.items()}
        )
        .filter(least("old_total", "new_total") > 0)
        .select(
            *period_from_quarter_index("number"),
            *paired.columns[1:],
            zeroifnull(new_share * (new_mean - old_mean)).alias("duration_effect"),
            ((new_share - old_share) * deviation).alias("mix_effect"),
        )
    )
