"""Validate reported locations against the road network, and check network coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lead, lit, stack, when

from roadledger.functions.geo import haversine_distance_km
from roadledger.functions.text import is_informative, normalise_label
from roadledger.operators.geocoding import post_point, with_distance_to_post
from roadledger.operators.incidents import (
    ROAD_LOCATION_COLUMNS,
    count_distinct_accidents,
    reported_point,
)
from roadledger.operators.joins import join_intervals
from roadledger.operators.network import (
    SEGMENT_BOUNDS,
    get_measurable_segments,
    normalise_segments,
)
from roadledger.schemas import KEY


def find_coordinate_outliers(
    incidents: DataFrame, posts: DataFrame, limit_km: float = 3.0
) -> DataFrame:
    """Return incidents reported over ``limit_km`` from their km post, with the likely error."""
    latitude, longitude = reported_point()

    def is_near_post(lat: Column, lon: Column) -> Column:
        return haversine_distance_km((lat, lon), post_point()) <= limit_km

    one_sign_flipped = is_near_post(-latitude, longitude) | is_near_post(
        latitude, -longitude
    )
    has_sign_error = one_sign_flipped | is_near_post(-latitude, -longitude)
    diagnosis = (
        when((latitude == 0) | (longitude == 0), "zero")
        .when(is_near_post(longitude, latitude), "swapped")
        .when(has_sign_error, "sign")
        .otherwise("far")
    )
    return (
        with_distance_to_post(incidents, posts)
        .filter(col("distance_km") > limit_km)
        .select(
            *KEY,
            *ROAD_LOCATION_COLUMNS,
            "latitude",
            "longitude",
            "distance_km",
            diagnosis.alias("diagnosis")
        )
    )


def find_gaps_and_overlaps(segments: DataFrame) -> DataFrame:
    """Return each highway's maximal km intervals covered by no segment or by multiple segments.

    Uses a sweep line: a running sum counts the active segments after each segment boundary.
    """
    highway_window = Window.partitionBy("highway").orderBy("from_km")
    boundary_events = stack(lit(2), "km_inicial", lit(1), "km_final", lit(-1))
    depth = F.sum("step").over(highway_window)
    coverage_type = (
        when(depth == 0, "gap").when(depth > 1, "overlap").otherwise("covered")
    )
    return (
        get_measurable_segments(segments)
        .select("highway", boundary_events.alias("from_km", "step"))
        .groupBy("highway", "from_km")
        .agg(F.sum("step").alias("step"))
        .withColumn("kind", coverage_type)
        .withColumn(
            "continues", lag("kind").over(highway_window).eqNullSafe(col("kind"))
        )
        .filter(~col("continues"))
        .select(
            "highway",
            "from_km",
            lead("from_km").over(highway_window).alias("to_km"),
            "kind",
        )
        .filter(col("to_km").isNotNull() & (col("kind") != "covered"))
    )


def count_accidents_in_gaps_and_overlaps(
    accidents: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count the accidents strictly inside each interval from ``find_gaps_and_overlaps``."""
    intervals = find_gaps_and_overlaps(segments)
    interval_key = ["highway", "from_km"]
    matched = join_intervals(
        accidents, intervals, highway="highway", km="km", bounds=("from_km", "to_km")
    )
    inside = matched.filter((col("km") > col("from_km")) & (col("km") < col("to_km")))
    return intervals.join(
        count_distinct_accidents(inside, interval_key), interval_key, "left"
    ).fillna(0, ["accidents"])


def find_municipality_mismatches(
    accidents: DataFrame, segments: DataFrame
) -> DataFrame:
    """Count mismatched accidents by ``reported`` and ``expected`` (network) municipality.

    An accident on a boundary matches if it reports the municipality on either side.
    """
    named_segments = (
        normalise_segments(segments)
        .select(
            "highway", *SEGMENT_BOUNDS, normalise_label(col("municipio")).alias("name")
        )
        .filter(is_informative(col("name")))
    )
    reported = accidents.select(
        *KEY, "highway", "km", normalise_label(col("nome_municipio")).alias("reported")
    ).filter(is_informative(col("reported")))
    mismatches = (
        join_intervals(
            reported, named_segments, highway="highway", km="km", bounds=SEGMENT_BOUNDS
        )
        .groupBy(reported.columns)
        .agg(
            F.min("name").alias("expected"),
            bool_or(col("name") == col("reported")).alias("agrees"),
        )
        .filter(~col("agrees"))
    )
    return count_distinct_accidents(mismatches, ["reported", "expected"])
