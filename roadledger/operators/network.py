"""Road network reference data: km markers and road segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from roadledger.functions.chainage import network_length_key
from roadledger.functions.measures import total
from roadledger.functions.text import remove_spaces

# The value of ``administracao`` that marks the regulator's concession roads.
REGULATOR = "AGENCIA"
SEGMENT_BOUNDS = ("km_inicial", "km_final")


def get_km_posts(markers: DataFrame) -> DataFrame:
    """Return the lowest ``(lat, lon)`` per ``rodovia`` and ``km``, ignoring incomplete markers."""
    return (
        markers.dropna(subset=["rodovia", "km", "lat", "lon"])
        .groupBy("rodovia", "km")
        .agg(F.min(struct("lat", "lon")).alias("position"))
        .select("rodovia", "km", "position.*")
    )


def normalise_segments(segments: DataFrame) -> DataFrame:
    """Add ``highway`` with spaces removed, to match the format used in occurrences."""
    return segments.withColumn("highway", remove_spaces(col("rodovia")))


def get_measurable_segments(segments: DataFrame) -> DataFrame:
    """Return the ``highway`` and bounds of segments with a non-null highway and positive length."""
    is_measurable = col("highway").isNotNull() & (col("km_inicial") < col("km_final"))
    return (
        normalise_segments(segments)
        .filter(is_measurable)
        .select("highway", *SEGMENT_BOUNDS)
    )


def concession_segments(
    segments: DataFrame, administrator: str = REGULATOR
) -> DataFrame:
    """Return the segments managed by ``administrator`` (exact match)."""
    return segments.filter(col("administracao") == administrator)


def road_length_by_lot(
    segments: DataFrame, administrator: str = REGULATOR
) -> DataFrame:
    """Sum concession road length per lot and highway, and add the join key used by dashboards."""
    return (
        concession_segments(segments, administrator)
        .dropna(subset=["lote", "rodovia"])
        .groupBy("lote", "rodovia")
        .agg(total("extensao"))
        .withColumn("id_extensao", network_length_key(col("lote"), col("rodovia")))
    )
