"""Per-quarter least-squares regression that distinguishes slower traffic from longer trips."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    hour,
    least,
    log,
    log1p,
    sqrt,
    when,
)

from cabtally.functions.geo import distance_km, is_valid_route
from cabtally.functions.times import is_weekend
from cabtally.schemas import PERIOD

_MIN_TRIPS = 10

# Below these, a predictor's variance or the correlation matrix determinant is floating-point noise.
_MIN_VARIANCE = 1e-20
_MIN_INDEPENDENCE = 1e-10

# Cofactors of the predictors' covariance matrix, where x is distance, w is weekend, d is daytime,
# and a pair of letters denotes a covariance.
_COFACTORS = {
    "c_xx": "ww * dd - wd * wd",
    "c_xw": "xd * wd - xw * dd",
    "c_xd": "xw * wd - xd * ww",
    "c_ww": "xx * dd - xd * xd",
    "c_wd": "xw * xd - xx * wd",
    "c_dd": "xx * ww - xw * xw",
}


def duration_regression(trips: DataFrame) -> DataFrame:
    """Regress ln(duration) on ln(1 + km), weekend and daytime (hours 7 to 19), per quarter.

    A single aggregation computes each quarter's means and covariances, and Cramer's rule solves the
    three normal equations as column expressions. Estimates are null for quarters with too few trips
    or no unique solution.
    """
    variables = {
        "x": log1p(distance_km()),
        "w": is_weekend("pickup_ts").cast("double"),
        "d": hour("pickup_ts").between(7, 19).cast("double"),
        "y": log("trip_duration"),
    }
    pairs = combinations_with_replacement(variables, 2)
    moments = (
        trips.filter(is_valid_route())
        .withColumns(variables)
        .groupBy(*PERIOD)
        .agg(
            count("*").alias("trip_count"),
            *(avg(name).alias(name) for name in variables),
            *(covar_pop(a, b).alias(a + b) for a, b in pairs),
        )
    )
    determinant = expr("xx * c_xx + xw * c_xw + xd * c_xd")
    is_solvable = (
        (col("trip_count") >= _MIN_TRIPS)
        & (least("xx", "ww", "dd") > _MIN_VARIANCE)
        & (determinant > expr("xx * ww * dd") * _MIN_INDEPENDENCE)
    )
    coefficients = {
        "distance_coef": expr("(c_xx * xy + c_xw * wy + c_xd * dy) / determinant"),
        "weekend_coef": expr("(c_xw * xy + c_ww * wy + c_wd * dy) / determinant"),
        "daytime_coef": expr("(c_xd * xy + c_wd * wy + c_dd * dy) / determinant"),
    }
    intercept = expr("y - distance_coef * x - weekend_coef * w - daytime_coef * d")
    residual_variance = expr(
        "yy - distance_coef * xy - weekend_coef * wy - daytime_coef * dy"
    )
    return (
        moments.withColumns(
            {name: expr(formula) for name, formula in _COFACTORS.items()}
        )
        .withColumn("determinant", when(is_solvable, determinant))
        .withColumns(coefficients)
        .select(
            *PERIOD,
            "trip_count",
            intercept.alias("intercept"),
            *coefficients,
            sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
                "rmse"
            ),
        )
    )
