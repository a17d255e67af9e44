"""Geospatial trip aggregations: frequent routes and connected pickup hotspots."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from cabtally.functions.geo import ROUTE_COLUMNS, grid_cell, is_valid_point
from cabtally.operators.keys import BROADCAST_MAX_ROWS
from cabtally.operators.summary import with_route_cells
from cabtally.schemas import INT, build_schema
from cabtally.workspace import create_local_dataframe, materialize

Cell = tuple[int, int]

_ANCHOR_SCHEMA = build_schema(x=INT, y=INT, anchor_x=INT, anchor_y=INT)


def frequent_routes(trips: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of trips with valid coordinates.

    Route counts are combined on the map side, so exact counting costs no more than a sketch.
    """
    routes = (
        with_route_cells(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("estimated_trips"))
    )
    total_trips = routes.agg(F.sum("estimated_trips")).scalar()
    return routes.withColumn("total_trips", total_trips).filter(
        col("estimated_trips") * one_in >= col("total_trips")
    )


def pickup_hotspots(
    trips: DataFrame, cells_per_degree: int = 200, one_in: int = 5000
) -> DataFrame:
    """Return the trip count and mean duration for each connected component of dense grid cells.

    Cells are connected if they share a side or corner. A cell is dense if it has at least two
    pickups and at least ``1 / one_in`` of all pickups. There are at most ``one_in`` dense cells
    regardless of input size, so the components are computed in memory on the driver.
    """
    if one_in > BROADCAST_MAX_ROWS:
        raise ValueError(
            f"one_in bounds the busy cells and may not exceed {BROADCAST_MAX_ROWS}"
        )
    x, y = grid_cell("pickup", cells_per_degree)
    cells = (
        trips.filter(is_valid_point("pickup"))
        .groupBy(x.alias("x"), y.alias("y"))
        .agg(
            count("*").alias("trips"),
            F.sum(col("trip_duration").cast("double")).alias("seconds"),
        )
    )
    cells = materialize(cells, "cells")
    total_trips = cells.agg(F.sum("trips")).scalar()
    dense_cells = cells.filter(
        (col("trips") >= 2) & (col("trips") * one_in >= total_trips)
    )
    labeled_cells = _label_connected_cells(
        (row.x, row.y) for row in dense_cells.select("x", "y").collect()
    )
    anchors = create_local_dataframe(trips.sparkSession, labeled_cells, _ANCHOR_SCHEMA)
    return (
        cells.join(broadcast(anchors), ["x", "y"])
        .groupBy("anchor_x", "anchor_y")
        .agg(
            count("*").alias("cells"),
            F.sum("trips").alias("trip_count"),
            (F.sum("seconds") / F.sum("trips")).alias("avg_duration_seconds"),
        )
    )


def _label_connected_cells(
    cells: Iterable[Cell],
) -> Iterator[tuple[int, int, int, int]]:
    """Label each cell with the minimum cell of its connected component, using flood fill."""
    unvisited = set(cells)
    for anchor in sorted(unvisited):
        frontier = [anchor]
        while frontier:
            x, y = frontier.pop()
            if (x, y) in unvisited:
                unvisited.remove((x, y))
                yield x, y, *anchor
                frontier += [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
