"""Geospatial accident analytics: density grids and hotspot clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, explode, lit, min_by

from roadledger.functions.geo import grid_cell
from roadledger.functions.measures import report_metrics
from roadledger.operators.components import connected_components
from roadledger.operators.incidents import (
    count_distinct_accidents,
    has_valid_coordinates,
    filter_valid_points,
)
from roadledger.operators.joins import skew_join
from roadledger.storage import materialise

# Packs a cell's row and column into a single id that sorts by row and then by column.
_CELL_ID_ROW_STRIDE = 2**32


def _with_grid_cell(points_df: DataFrame, cells_per_degree: Column | int) -> DataFrame:
    return points_df.withColumns(
        {
            "cell_y": grid_cell(col("latitude"), cells_per_degree),
            "cell_x": grid_cell(col("longitude"), cells_per_degree),
        }
    )


def build_density_grid(
    curated_df: DataFrame, resolutions: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute report metrics and mean coordinates per non-empty grid cell at each resolution."""
    points_df = curated_df.filter(has_valid_coordinates()).withColumn(
        "cells_per_degree", explode(lit(list(resolutions)))
    )
    return (
        _with_grid_cell(points_df, col("cells_per_degree"))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            *report_metrics(),
            avg("latitude").alias("mean_latitude"),
            avg("longitude").alias("mean_longitude"),
        )
    )


def find_hotspot_clusters(
    accidents_df: DataFrame, cells_per_degree: int = 100, min_ratio: float = 1.5
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_ratio`` times the mean accident count.

    The mean is taken over non-empty cells. Clusters are connected components of any shape, each
    identified by the coordinates of its cell with the lowest id.
    """
    binned_df = _with_grid_cell(filter_valid_points(accidents_df), cells_per_degree)
    counts_df = count_distinct_accidents(binned_df, ["cell_y", "cell_x"])
    cells_df = materialise(counts_df, "cells")
    cell_count, total_accidents = cells_df.agg(count("*"), F.sum("accidents")).first()
    dense_df = cells_df.filter(
        col("accidents") * cell_count >= min_ratio * (total_accidents or 0)
    ).withColumn(
        "node", col("cell_y").cast("long") * _CELL_ID_ROW_STRIDE + col("cell_x")
    )

    forward_neighbours = array(
        *(
            col("node") + offset
            for offset in (
                1,
                _CELL_ID_ROW_STRIDE - 1,
                _CELL_ID_ROW_STRIDE,
                _CELL_ID_ROW_STRIDE + 1,
            )
        )
    )
    candidate_edges_df = dense_df.select(
        col("node").alias("origin"), explode(forward_neighbours).alias("node")
    )
    components_df = connected_components(
        skew_join(candidate_edges_df, dense_df, ["node"], "left_semi")
    )
    members_df = skew_join(dense_df, components_df, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters_df = members_df.groupBy("component").agg(
        min_by("cell_y", "node").alias("cluster_y"),
        min_by("cell_x", "node").alias("cluster_x"),
        count("*").alias("cluster_cells"),
        F.sum("accidents").alias("cluster_accidents"),
    )
    return skew_join(members_df, clusters_df, ["component"]).drop("component", "node")
