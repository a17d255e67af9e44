"""Forecast daily trip counts per vendor.

Most vendors have too few daily trips to model individually, so demand is forecast for the whole
fleet (recent level * weekday factor * seasonal factor) and allocated by each vendor's recent share.
Both factors are aggregated over all historical weeks, weighted by trip count, so an occasional
timestamp that is years off does not distort them.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    lit,
    median,
    percentile,
    pmod,
    posexplode,
    when,
    zeroifnull,
)

from cabtally.models.evaluation import Evaluation
from cabtally.operators.keys import join_null_safe
from cabtally.workspace import materialize

# Use whole weeks so that every window contains each weekday equally often.
_RECENT_WEEKS = 13
_YEAR_WEEKS = 52
_RECENT_DAYS = 7 * _RECENT_WEEKS
_YEAR_DAYS = 7 * _YEAR_WEEKS

_SEASON_RADIUS_WEEKS = 3


def evaluate_demand_forecast(
    trips: DataFrame, start_date: date, horizon_days: int
) -> Evaluation:
    """Forecast ``horizon_days`` days (at most a year) from all clean trips before ``start_date``.

    Each vendor with an earlier trip gets one row per day with forecast and actual counts. The
    metric is the mean absolute error of daily fleet totals; the constant baseline is the mean of
    the preceding ``horizon_days`` days.
    """
    if not 0 < horizon_days <= _YEAR_DAYS:
        raise ValueError(f"Can forecast 1 to {_YEAR_DAYS} days, not {horizon_days}")
    day = col("day")
    counts = materialize(
        trips.groupBy(
            "vendor_id", datediff("pickup_ts", lit(start_date)).alias("day")
        ).count(),
        "demand",
    )
    history = counts.filter(day < 0)
    daily_totals = _daily_trip_counts(counts, range(-_YEAR_DAYS, horizon_days))
    last_year = daily_totals[:_YEAR_DAYS]
    actual = daily_totals[_YEAR_DAYS:]
    recent_totals = last_year[-_RECENT_DAYS:]
    weekday_shares = _weekday_shares(history)
    forecast = (
        _estimate_level(recent_totals, weekday_shares)
        * np.outer(_estimate_seasonality(history), weekday_shares).ravel()[
            :horizon_days
        ]
    )

    recent_trips = F.sum(when(day >= -_RECENT_DAYS, col("count")).otherwise(0))
    vendor_days = (
        history.groupBy("vendor_id")
        .agg((recent_trips / max(float(recent_totals.sum()), 1.0)).alias("share"))
        .select("*", posexplode(lit(forecast)).alias("day", "fleet_trips"))
    )
    predictions = join_null_safe(
        vendor_days,
        counts.filter(day.between(0, horizon_days - 1)),
        ["vendor_id", "day"],
        "left",
    ).select(
        "vendor_id",
        date_add(lit(start_date), day).alias("pickup_date"),
        zeroifnull("count").alias("actual_trips"),
        (col("share") * col("fleet_trips")).alias("forecast_trips"),
    )
    estimates = (forecast, last_year[-horizon_days:].mean())
    errors = (float(np.abs(estimate - actual).mean()) for estimate in estimates)
    return Evaluation(predictions, *errors).report("Daily trips")


def _daily_trip_counts(counts: DataFrame, days: range) -> np.ndarray:
    """Return the fleet-wide trip count for each of ``days``, filling missing days with 0."""
    counts_in_range = counts.filter(col("day").between(days[0], days[-1]))
    totals = dict(counts_in_range.groupBy("day").sum("count").collect())
    return np.array([totals.get(day, 0) for day in days], float)


def _weekday_shares(history: DataFrame) -> np.ndarray:
    """Return each weekday's weighted median share of weekly trips, from the first forecast day."""
    weekday_counts = [when(pmod("day", lit(7)) == n, col("count")) for n in range(7)]
    weeks = history.groupBy(floor(col("day") / 7)).agg(
        F.sum("count").alias("trips"),
        array(
            *(zeroifnull(F.sum(count)) / F.sum("count") for count in weekday_counts)
        ).alias("shares"),
    )
    medians = weeks.agg(
        *(percentile(col("shares")[n], 0.5, col("trips")) for n in range(7))
    )
    return np.array([share or 0.0 for share in medians.first()])


def _estimate_level(recent_totals: np.ndarray, weekday_shares: np.ndarray) -> float:
    """Return the trimmed mean of daily totals divided by weekday share, or 0 without any trips."""
    weeks = recent_totals.reshape(-1, 7)
    # Treat weeks with no trips as missing data rather than zero demand.
    ratios = np.sort(
        (
            weeks[weeks.any(axis=1)][:, weekday_shares > 0]
            / weekday_shares[weekday_shares > 0]
        ).ravel()
    )
    # Trim 10% from each tail to exclude outages and special events.
    trim_count = len(ratios) // 10
    return (
        float(ratios[trim_count : len(ratios) - trim_count].mean())
        if len(ratios)
        else 0.0
    )


def _estimate_seasonality(history: DataFrame) -> np.ndarray:
    """Return a smoothed seasonal factor for each forecast week.

    The factor compares that week's trips in prior years with the level just before each year began.
    """
    week = floor(col("day") / 7)
    weeks = history.groupBy(
        floor(week / _YEAR_WEEKS).alias("year"), pmod(week, _YEAR_WEEKS).alias("ahead")
    ).agg(F.sum("count").alias("trips"))
    levels = (
        weeks.filter(col("ahead") >= _YEAR_WEEKS - _RECENT_WEEKS)
        .groupBy((col("year") + 1).alias("year"))
        .agg(median("trips").alias("level"), F.count("*").alias("weeks"))
        .filter(col("weeks") == _RECENT_WEEKS)
    )
    ratios_df = (
        weeks.join(levels, "year").groupBy("ahead").agg(F.sum("trips") / F.sum("level"))
    )
    ratios = dict(ratios_df.collect())
    smoothing_windows = (
        [
            ratio
            for week_index, ratio in ratios.items()
            if abs(week_index - target_week) <= _SEASON_RADIUS_WEEKS
        ]
        for target_week in range(_YEAR_WEEKS)
    )
    return np.array([np.median(window or [1.0]) for window in smoothing_windows])
