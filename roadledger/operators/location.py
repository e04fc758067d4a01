"""Repair of occurrence locations using km markers and road segments.

The joins match on raw text, so these steps must run before any text cleaning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    get,
    sort_array,
    struct,
    when,
)

from roadledger.functions import chainage
from roadledger.functions.geo import fill_coordinate
from roadledger.functions.text import is_absent
from roadledger.operators import joins
from roadledger.operators.network import SEGMENT_BOUNDS, normalise_segments
from roadledger.operators.ordered import top_n_per_group
from roadledger.operators.sizing import broadcast_if_small
from roadledger.schemas import SEGMENTS

HIGHWAY_COLUMN = "nome_reduzido_rodovia"

# Segment columns added to matching accidents, mapped to their output names.
_SEGMENT_ATTRIBUTES = {
    "municipio": "segment_municipio",
    "reg_adm_sp": "regiao_administrativa",
    "regional_der": "regional_der",
    "jurisdicao": "jurisdicao",
}


def join_km_markers(rows: DataFrame, markers: DataFrame) -> DataFrame:
    """Left join marker ``lat`` and ``lon`` on highway and whole km, giving one row per match."""
    marker_lookup = markers.select(
        col("rodovia").alias(HIGHWAY_COLUMN), col("km").alias("num_km"), "lat", "lon"
    )
    return joins.skew_join(
        rows, broadcast_if_small(marker_lookup), [HIGHWAY_COLUMN, "num_km"], "left"
    )


def deduplicate_markers(markers: DataFrame) -> DataFrame:
    """Keep one marker per highway and km, choosing the lowest latitude and then longitude."""
    order = [asc_nulls_last("lat"), asc_nulls_last("lon")]
    return top_n_per_group(markers, ["rodovia", "km"], order)


def repair_coordinates(rows: DataFrame, markers: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``, each falling back to the marker's if not reported."""
    coordinate_exprs = {
        "latitude": fill_coordinate(col("cod_latitude"), col("lat")),
        "longitude": fill_coordinate(col("cod_longitude"), col("lon")),
    }
    return (
        join_km_markers(rows, markers).withColumns(coordinate_exprs).drop("lat", "lon")
    )


def add_linear_reference(
    rows: DataFrame, complement_in_metres: bool = False
) -> DataFrame:
    """Add the decimal ``km`` and the labels ``rodovia_km`` and ``id_extensao``."""
    to_km = chainage.metre_km if complement_in_metres else chainage.written_km
    highway = col(HIGHWAY_COLUMN)
    whole_km = col("num_km")
    return rows.withColumns(
        {
            "km": to_km(whole_km, col("qtd_complemento")),
            "rodovia_km": chainage.road_km_label(highway, whole_km),
            "id_extensao": chainage.accident_length_key(
                col("cod_concessionaria"), highway
            ),
        }
    )


def join_road_segments(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Left join rows to every segment containing their ``km``. A shared endpoint matches both."""
    attributes = [
        col(source).alias(name) for source, name in _SEGMENT_ATTRIBUTES.items()
    ]
    intervals = normalise_segments(segments).select(
        "highway", *SEGMENT_BOUNDS, *attributes
    )
    return joins.join_intervals(
        rows,
        intervals,
        highway=HIGHWAY_COLUMN,
        km="km",
        bounds=SEGMENT_BOUNDS,
        how="left",
    )


def _nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by ``columns``, with nulls last in each."""
    pairs = ((col(name).isNull().alias(f"no_{name}"), col(name)) for name in columns)
    return struct(*(field for pair in pairs for field in pair))


def join_first_segment(
    rows: DataFrame,
    segments: DataFrame,
    order: Sequence[str] = tuple(SEGMENTS.names[1:]),
) -> DataFrame:
    """Join like ``join_road_segments``, but keep only the first matching segment in ``order``.

    Segments are collected into a small sorted array per km bucket, and each row takes the first
    match in its bucket. This avoids fan-out and re-aggregation, so ``rows`` may be a stream.
    """
    candidate = struct(
        _nulls_last_sort_key(order), *SEGMENT_BOUNDS, *_SEGMENT_ATTRIBUTES
    )
    segments_by_bucket = (
        joins.explode_km_buckets(normalise_segments(segments), *SEGMENT_BOUNDS)
        .groupBy(col("highway").alias(HIGHWAY_COLUMN), "bucket")
        .agg(sort_array(collect_set(candidate)).alias("candidates"))
    )
    segments_by_bucket = broadcast_if_small(
        segments_by_bucket, growth=joins.LAST_BUCKET + 1
    )
    matches = F.filter(
        "candidates", lambda s: col("km").between(s["km_inicial"], s["km_final"])
    )
    bucketed = rows.withColumn("bucket", joins.km_bucket(col("km")))
    return (
        joins.skew_join(
            bucketed, segments_by_bucket, [HIGHWAY_COLUMN, "bucket"], "left"
        )
        .withColumn("segment", get(matches, 0))
        .withColumns(
            {name: col("segment")[field] for field, name in _SEGMENT_ATTRIBUTES.items()}
        )
        .drop("bucket", "candidates", "segment")
    )


def fill_municipality(rows: DataFrame) -> DataFrame:
    """Add ``municipio`` from the reported value, falling back to the joined segment's."""
    reported = col("nome_municipio")
    filled = when(is_absent(reported), col("segment_municipio")).otherwise(reported)
    return rows.withColumn("municipio", filled).drop("segment_municipio")


def locate_on_network(
    rows: DataFrame, segments: DataFrame, first_only: bool = False
) -> DataFrame:
    """Add municipality, region, regional office and jurisdiction to rows that have a ``km``."""
    join_segments = join_first_segment if first_only else join_road_segments
    return fill_municipality(join_segments(rows, segments))
