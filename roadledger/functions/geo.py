"""Geospatial expressions for coordinates and distances."""

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    format_string,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from roadledger.functions.text import is_absent, to_number

EARTH_RADIUS_KM = 6371.0
# SIRGAS 2000, the Brazilian geodetic datum.
SRID = 4674

Point = tuple[Column, Column]
"""Latitude and longitude in degrees."""


def fill_coordinate(raw: Column, fallback: Column) -> Column:
    """Parse a reported coordinate, using ``fallback`` if none was reported.

    Non-numeric text returns null, because falling back would mask the data error.
    """
    return when(is_absent(raw), fallback).otherwise(to_number(raw))


def is_valid_point(point: Point) -> Column:
    """Check that both coordinates are present and within range. Never returns null."""
    latitude, longitude = point
    return coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), lit(False))


def haversine_distance_km(point_a: Point, point_b: Point) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    (lat_a, lon_a), (lat_b, lon_b) = point_a, point_b
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    # For antipodal points, rounding can push the sum just above 1, where the arcsine is undefined.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(F.abs(haversine))), lit(pi / 2))


def to_cartesian_km(point: Point) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred Cartesian coordinates in km."""
    latitude, longitude = (radians(coordinate) for coordinate in point)
    return (
        EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def grid_cell(degrees: Column, cells_per_degree: Column | int) -> Column:
    """Return the index of the grid row or column containing a coordinate."""
    return floor(degrees * cells_per_degree).cast("int")


def to_ewkt_point(point: Point) -> Column:
    """Format a point as extended well-known text (EWKT), which spatial databases load directly."""
    latitude, longitude = point
    ewkt = format_string(f"SRID={SRID};POINT(%.8f %.8f)", longitude, latitude)
    return when(latitude.isNotNull() & longitude.isNotNull(), ewkt)
