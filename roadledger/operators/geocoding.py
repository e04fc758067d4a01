"""Geocoding and reverse geocoding of highway positions using km posts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from roadledger.functions.geo import Point, to_cartesian_km, haversine_distance_km
from roadledger.functions.scope import PLACEHOLDER_HIGHWAYS, is_final
from roadledger.operators.incidents import (
    ROAD_LOCATION_COLUMNS,
    add_derived_columns,
    has_valid_coordinates,
    reported_point,
    filter_valid_points,
)
from roadledger.operators.joins import join_intervals, skew_join
from roadledger.operators.sizing import broadcast_if_small
from roadledger.schemas import KEY

_UNBOUNDED_KM = 2**31


def post_point() -> Point:
    """Return the coordinate columns of a km post."""
    return col("lat"), col("lon")


def join_posts(incidents: DataFrame, posts: DataFrame, how: str = "inner") -> DataFrame:
    """Join incidents to km posts on highway and km, adding the post's ``lat`` and ``lon``."""
    post_lookup = posts.withColumnsRenamed({"rodovia": "highway", "km": "num_km"})
    return skew_join(
        incidents, broadcast_if_small(post_lookup), ROAD_LOCATION_COLUMNS, how
    )


def with_distance_to_post(incidents: DataFrame, posts: DataFrame) -> DataFrame:
    """Add ``distance_km`` from the reported point to the post, dropping rows that lack either."""
    joined = join_posts(filter_valid_points(incidents), posts)
    return joined.withColumn(
        "distance_km", haversine_distance_km(reported_point(), post_point())
    )


def _build_post_intervals(posts: DataFrame) -> DataFrame:
    """Split each highway into intervals bounded by the posts ``behind`` and ``ahead``.

    Every whole km falls in exactly one interval.
    """
    highway_window = Window.partitionBy("rodovia").orderBy("km")
    post = struct(col("km").cast("long").alias("km"), "lat", "lon")
    neighbours = posts.select(
        col("rodovia").alias("highway"),
        lag(post).over(highway_window).alias("before"),
        post.alias("post"),
        lead(post).over(highway_window).alias("after"),
    )
    post_intervals = neighbours.select("highway", "post", "after")
    leading_intervals = neighbours.filter(col("before").isNull()).select(
        "highway", "before", "post"
    )
    return (
        post_intervals.union(leading_intervals)
        .toDF("highway", "behind", "ahead")
        .withColumn("first_km", coalesce("behind.km", lit(-_UNBOUNDED_KM)))
        .withColumn("last_km", coalesce(col("ahead.km") - 1, lit(_UNBOUNDED_KM)))
    )


def interpolate_coordinates(
    incidents: DataFrame, posts: DataFrame, max_gap_km: int = 10
) -> DataFrame:
    """Interpolate between adjacent posts for incidents that have a km but no valid coordinates.

    The coordinates stay null beyond a highway's outermost posts, and where the two posts are more
    than ``max_gap_km`` apart, because the road may bend anywhere in between.
    """
    metres = col("qtd_complemento")
    position = col("num_km") + when(metres.between(0, 999), metres).otherwise(0) / 1000
    missing_coordinates = incidents.filter(
        col("num_km").isNotNull() & ~has_valid_coordinates()
    )
    joined = join_intervals(
        missing_coordinates.select(
            *KEY, *ROAD_LOCATION_COLUMNS, position.alias("position_km")
        ),
        _build_post_intervals(posts),
        highway="highway",
        km="num_km",
        bounds=("first_km", "last_km"),
        how="left",
    )
    prev_post = col("behind")
    next_post = col("ahead")
    is_at_post = col("position_km") == prev_post["km"]
    gap_km = next_post["km"] - prev_post["km"]

    def interpolate_axis(axis: str) -> Column:
        fraction = (col("position_km") - prev_post["km"]) / gap_km
        interpolated = prev_post[axis] + (next_post[axis] - prev_post[axis]) * fraction
        return when(is_at_post, prev_post[axis]).when(
            gap_km <= max_gap_km, interpolated
        )

    return joined.select(
        *KEY,
        "highway",
        "position_km",
        prev_post["km"].cast("int").alias("from_km"),
        when(is_at_post, prev_post["km"])
        .otherwise(next_post["km"])
        .cast("int")
        .alias("to_km"),
        interpolate_axis("lat").alias("latitude"),
        interpolate_axis("lon").alias("longitude"),
    )


def filter_missing_road_location(occurrences: DataFrame) -> DataFrame:
    """Return finalised occurrences that have valid coordinates but lack a usable highway or km."""
    highway = col("highway")
    is_unlocated = (
        col("num_km").isNull()
        | highway.isNull()
        | highway.isin("", *PLACEHOLDER_HIGHWAYS)
    )
    unlocated = filter_valid_points(
        add_derived_columns(occurrences).filter(is_final() & is_unlocated)
    )
    return unlocated.select(*KEY, "latitude", "longitude")


def snap_to_nearest_post(
    points: DataFrame, posts: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Add the ``rodovia``, ``km`` and ``distance_km`` of the nearest post within ``radius_km``.

    Posts are indexed in a 3D Cartesian grid with cells slightly wider than the search diameter.
    Each post is replicated to the cells its radius can overlap (at most eight), so a point only
    searches its own cell. Unlike a lat/lon grid, this needs no special handling at the poles or
    the antimeridian.
    """
    buffer_km = radius_km * 1.01
    cell_km = radius_km * 2.1
    cell_cols = ["_x", "_y", "_z"]
    # Deduplicate posts with identical coordinates: ties always resolve to the lowest (rodovia, km).
    post_cells = posts.groupBy("lat", "lon").agg(
        F.min(struct("rodovia", "km")).alias("name")
    )
    post_cells = post_cells.filter(F.abs(col("lat") + col("lon")) < float("inf"))
    for name, axis in zip(cell_cols, to_cartesian_km(post_point())):
        cells = sequence(
            floor((axis - buffer_km) / cell_km), floor((axis + buffer_km) / cell_km)
        )
        post_cells = post_cells.withColumn(name, explode(cells))
    grid_index = post_cells.groupBy(cell_cols).agg(
        collect_list(struct("lat", "lon", "name")).alias("posts")
    )
    grid_index = broadcast_if_small(grid_index, growth=8)

    def to_distance_struct(post: Column) -> Column:
        distance = haversine_distance_km(reported_point(), (post["lat"], post["lon"]))
        return struct(distance.alias("distance_km"), post["name"].alias("name"))

    point_cell = dict(
        zip(
            cell_cols,
            (floor(axis / cell_km) for axis in to_cartesian_km(reported_point())),
        )
    )
    matched_post = when(col("nearest.distance_km") <= radius_km, col("nearest"))
    return (
        skew_join(points.withColumns(point_cell), grid_index, cell_cols, "left")
        .withColumn("nearest", array_min(transform("posts", to_distance_struct)))
        .select(
            *points.columns,
            matched_post["name"]["rodovia"].alias("rodovia"),
            matched_post["name"]["km"].alias("km"),
            matched_post["distance_km"].alias("distance_km"),
        )
    )
