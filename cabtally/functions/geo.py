"""Geospatial expressions for trip coordinates. ``endpoint`` is ``"pickup"`` or ``"dropoff"``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0

PICKUP_COORD_COLUMNS = ("pickup_longitude", "pickup_latitude")
TRIP_COORD_COLUMNS = (*PICKUP_COORD_COLUMNS, "dropoff_longitude", "dropoff_latitude")

ROUTE_COLUMNS = ("from_x", "from_y", "to_x", "to_y")
ROUTE_CELLS_PER_DEGREE = 100


def is_valid_point(endpoint: str) -> Column:
    """Check that the coordinates are in range and not (0, 0), which indicates no GPS fix.

    Never returns null. NaN fails the range check because Spark orders it above every number.
    """
    longitude, latitude = _point_columns(endpoint)
    in_range = (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
    return coalesce(in_range & ((longitude != 0) | (latitude != 0)), lit(False))


def is_valid_route() -> Column:
    """Check that both the pickup and dropoff points are valid."""
    return is_valid_point("pickup") & is_valid_point("dropoff")


def grid_cell(endpoint: str, cells_per_degree: int) -> tuple[Column, Column]:
    """Return the x and y indexes of the grid cell containing a valid point."""
    x, y = (
        floor(degrees * cells_per_degree).cast("int")
        for degrees in _point_columns(endpoint)
    )
    return x, y


def route_cells() -> dict[str, Column]:
    """Return the pickup and dropoff grid cell indexes, keyed by ``ROUTE_COLUMNS``."""
    indexes = (
        *grid_cell("pickup", ROUTE_CELLS_PER_DEGREE),
        *grid_cell("dropoff", ROUTE_CELLS_PER_DEGREE),
    )
    return dict(zip(ROUTE_COLUMNS, indexes))


def distance_km() -> Column:
    """Compute the great-circle (haversine) distance between valid pickup and dropoff points."""
    from_lon, from_lat = _point_columns("pickup")
    to_lon, to_lat = _point_columns("dropoff")
    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = _haversine(to_lat - from_lat) + cos_lat_product * _haversine(
        to_lon - from_lon
    )
    return asin(sqrt(least(hav_angle, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _point_columns(endpoint: str) -> tuple[Column, Column]:
    return col(f"{endpoint}_longitude"), col(f"{endpoint}_latitude")


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
