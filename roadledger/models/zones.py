"""K-means clustering of accident locations. The centroids suggest where to station rescue crews."""

from math import dist
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    lit,
    transform,
)

from roadledger.functions.geo import grid_cell
from roadledger.operators.constants import create_literal_df
from roadledger.operators.incidents import filter_valid_points
from roadledger.schemas import KEY
from roadledger.storage import materialise

Position = tuple[float, float]

# Bounding box of the state and its surroundings, in degrees. Points outside are data entry errors.
LATITUDES, LONGITUDES = (-26, -19), (-54, -43)
_GRID_CELLS_PER_DEGREE = 20
_COORDINATE_COLUMNS = ["latitude", "longitude"]


class _Zone(NamedTuple):
    centre: Position
    mean: Position
    points: int
    squared_error: float


def _initial_centroids(points_df: DataFrame, k: int) -> list[Position]:
    """Initialise centroids by k-means on a grid, which the bounding box limits to 31,000 cells."""
    by_cell = points_df.groupBy(
        *(grid_cell(col(axis), _GRID_CELLS_PER_DEGREE) for axis in _COORDINATE_COLUMNS)
    )
    cells_df = by_cell.agg(
        *(avg(axis).alias(axis) for axis in _COORDINATE_COLUMNS),
        count("*").alias("points"),
    )
    # A fixed row order makes the random initialisation reproducible.
    sorted_df = (
        cells_df.select(*_COORDINATE_COLUMNS, "points")
        .repartition(1)
        .sortWithinPartitions(_COORDINATE_COLUMNS)
    )
    grid_df = materialise(sorted_df, "grid")
    first_cells = grid_df.select(_COORDINATE_COLUMNS).take(k + 1)
    if len(first_cells) <= k or k == 1:
        return [tuple(row) for row in first_cells[:k]]
    features_df = VectorAssembler(
        inputCols=_COORDINATE_COLUMNS, outputCol="features"
    ).transform(grid_df)
    model = KMeans(k=k, weightCol="points", seed=0, maxIter=50, tol=0.005).fit(
        features_df
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _assign_nearest_centroid(
    points_df: DataFrame, centroids: list[Position]
) -> DataFrame:
    """Add the 1-based index of the ``nearest`` centroid and its squared distance as ``error``.

    The centroids are passed as one array literal, so every iteration reuses the generated code.
    """
    squared_distances = transform(
        lit([list(centroid) for centroid in centroids]),
        lambda centroid: (col("latitude") - centroid[0]) ** 2
        + (col("longitude") - centroid[1]) ** 2,
    )
    return (
        points_df.withColumn("errors", squared_distances)
        .withColumn("error", array_min("errors"))
        .withColumn("nearest", array_position("errors", col("error")))
    )


def _compute_non_empty_zones(
    points_df: DataFrame, centroids: list[Position]
) -> list[_Zone]:
    """Return the non-empty zones from south to north. Distance ties go to the earlier centroid."""
    centroids = sorted(centroids)
    by_centroid = _assign_nearest_centroid(points_df, centroids).groupBy("nearest")
    rows = by_centroid.agg(
        *map(avg, _COORDINATE_COLUMNS), count("*"), F.sum("error")
    ).collect()
    return sorted(_Zone(centroids[row[0] - 1], row[1:3], *row[3:]) for row in rows)


def _find_farthest_points(
    points_df: DataFrame, centroids: list[Position], limit: int
) -> list[Position]:
    """Return up to ``limit`` distinct positions that are farthest from their nearest centroid."""
    candidates_df = (
        _assign_nearest_centroid(points_df, centroids)
        .filter(col("error") > 0)
        .select(*_COORDINATE_COLUMNS, "error")
    )
    return [
        row[:2]
        for row in candidates_df.distinct()
        .orderBy(desc("error"), *_COORDINATE_COLUMNS)
        .take(limit)
    ]


def _run_kmeans(points_df: DataFrame, k: int, tolerance: float) -> list[_Zone]:
    """Run Lloyd's algorithm until convergence. Every iteration lowers the total squared error."""
    centroids = _initial_centroids(points_df, k)
    while centroids:
        zones = _compute_non_empty_zones(points_df, centroids)
        centroids = [zone.centre for zone in zones]
        if len(zones) < k and (
            new_centroids := _find_farthest_points(points_df, centroids, k - len(zones))
        ):
            centroids += new_centroids
        elif any(dist(zone.centre, zone.mean) > tolerance for zone in zones):
            centroids = [zone.mean for zone in zones]
        else:
            return zones
    return []


def cluster_accident_zones(
    df: DataFrame, k: int = 25, tolerance: float = 0.015
) -> DataFrame:
    """Cluster accident locations into ``k`` zones, one row each, numbered from south to north.

    Each centroid lies within ``tolerance`` degrees of the mean of its points. There are fewer zones
    only if there are fewer than ``k`` distinct positions. Distances are Euclidean, in degrees.
    """
    in_bounds = col("latitude").between(*LATITUDES) & col("longitude").between(
        *LONGITUDES
    )
    valid_df = (
        filter_valid_points(df)
        .filter(in_bounds)
        .select(*KEY, *_COORDINATE_COLUMNS)
        .distinct()
    )
    points_df = materialise(valid_df.select(_COORDINATE_COLUMNS), "points")
    zones = enumerate(_run_kmeans(points_df, k, tolerance), start=1)
    return create_literal_df(
        df.sparkSession,
        [
            (zone_no, *zone.centre, zone.points, zone.squared_error)
            for zone_no, zone in zones
        ],
        "zone_no int, latitude double, longitude double, points bigint, squared_error double",
    )
