"""K-means clustering of pickup locations, since trips have coordinates but no zones.

MLlib's k-means uses random initialization. Seeding from the densest grid cells gives the same
clusters and numbering on every run, so other reports can use them as zones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, desc, expr, struct
from pyspark.sql.types import ArrayType

from cabtally.functions.geo import PICKUP_COORD_COLUMNS, grid_cell, is_valid_point
from cabtally.schemas import DOUBLE, INT, LONG, build_schema
from cabtally.workspace import create_local_dataframe, materialized

_SEED_CELLS_PER_DEGREE = 10

_CLUSTER_SCHEMA = build_schema(
    cluster_no=INT,
    centre_longitude=DOUBLE,
    centre_latitude=DOUBLE,
    trip_count=LONG,
    avg_duration_seconds=DOUBLE,
)

Point = tuple[float, float]


def pickup_clusters(
    trips: DataFrame, num_clusters: int = 8, max_iterations: int = 10
) -> DataFrame:
    """Run Lloyd's algorithm over all valid pickup points and summarize each cluster.

    Each iteration scans three columns once and collects one row per cluster. An empty cluster
    keeps its previous centroid. Iteration stops early once no centroid changes.
    """
    valid_pickups = trips.filter(is_valid_point("pickup")).select(
        *PICKUP_COORD_COLUMNS, "trip_duration"
    )
    with materialized(valid_pickups, "pickups") as points:
        centroids, summaries = (
            dict(enumerate(_initial_centroids(points, num_clusters), start=1)),
            [],
        )
        for _ in range(max_iterations if centroids else 0):
            summaries = _summarize_clusters(
                _assign_clusters(points, list(centroids.values())), "number"
            ).collect()
            prev_centroids, centroids = centroids, centroids | {
                row.number: tuple(row.centre) for row in summaries
            }
            if centroids == prev_centroids:
                break

    stats = {row.number: (row.size, row.duration) for row in summaries}
    rows = [
        (cluster_id, *centroid, *stats.get(cluster_id, (0, None)))
        for cluster_id, centroid in centroids.items()
    ]
    return create_local_dataframe(trips.sparkSession, rows, _CLUSTER_SCHEMA)


def _summarize_clusters(points: DataFrame, *group_cols: Column | str) -> DataFrame:
    return points.groupBy(*group_cols).agg(
        struct(*map(avg, PICKUP_COORD_COLUMNS)).alias("centre"),
        count("*").alias("size"),
        avg("trip_duration").alias("duration"),
    )


def _initial_centroids(points: DataFrame, num_clusters: int) -> list[Point]:
    """Return the centroids of the densest grid cells, in descending order of point count."""
    x, y = grid_cell("pickup", _SEED_CELLS_PER_DEGREE)
    cells = _summarize_clusters(points, x.alias("x"), y.alias("y"))
    return [
        tuple(cell.centre)
        for cell in cells.orderBy(desc("size"), "x", "y").take(num_clusters)
    ]


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add ``number``, the 1-based index of the nearest centroid; ties go to the lowest index."""
    # Pass centroids as a scalar subquery; literals would make Spark recompile on every iteration.
    flat_coords = [coord for centroid in centroids for coord in centroid]
    coords_subquery = create_local_dataframe(
        points.sparkSession, [(flat_coords,)], build_schema(flat=ArrayType(DOUBLE))
    ).scalar()
    squared_distances = [
        f"pow(pickup_longitude - at[{i}], 2) + pow(pickup_latitude - at[{i + 1}], 2)"
        for i in range(0, len(flat_coords), 2)
    ]
    return (
        points.withColumn("at", coords_subquery)
        .withColumn("squares", expr(f"array({', '.join(squared_distances)})"))
        .withColumn("number", expr("array_position(squares, array_min(squares))"))
    )
