"""Jobs that upsert delivered files into the marker and road network tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc_nulls_last,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from roadledger import schemas
from roadledger.operators.joins import skew_join
from roadledger.operators.network import normalise_segments
from roadledger.operators.ordered import top_n_per_group
from roadledger.sinks.versioned import VersionedTable

# Each row stores its delivery metadata, so that a late-arriving older file cannot overwrite it.
_DELIVERY_SCHEMA = schemas.struct(
    file_name=schemas.STRING, delivered_at=schemas.TIMESTAMP
)
_MARKER_TABLE_SCHEMA = StructType([*schemas.MARKERS, *_DELIVERY_SCHEMA])
_SEGMENT_TABLE_SCHEMA = StructType([*schemas.SEGMENTS, *_DELIVERY_SCHEMA])


def add_delivery_time(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the ``delivered_at`` timestamp of each row's source file."""
    return skew_join(df, files_df.select("file_name", "delivered_at"), ["file_name"])


def _get_latest_markers(markers_df: DataFrame) -> DataFrame:
    order_by = [
        desc_nulls_last("delivered_at"),
        desc_nulls_last("file_name"),
        "lat",
        "lon",
        asc_nulls_last("lote"),
    ]
    valid_df = markers_df.dropna(subset=["rodovia", "km", "lat", "lon"])
    return top_n_per_group(valid_df, ["rodovia", "km"], order_by)


def marker_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned marker table, which has one position per highway and km."""
    return VersionedTable(spark, folder, _MARKER_TABLE_SCHEMA)


def initialise_marker_table(target: VersionedTable, markers_df: DataFrame) -> None:
    """Initialise the marker table from markers that have no delivery metadata."""
    target.replace(_get_latest_markers(markers_df.to(_MARKER_TABLE_SCHEMA)))


def initialise_network_table(target: VersionedTable, updates_df: DataFrame) -> None:
    """Upsert markers, keeping the latest delivery of each regardless of processing order."""
    target.replace(_get_latest_markers(target.read().unionByName(updates_df)))


def network_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned road network table."""
    return VersionedTable(spark, folder, _SEGMENT_TABLE_SCHEMA)


def store_network(target: VersionedTable, segments_df: DataFrame) -> None:
    """Initialise the network table from segments that have no delivery metadata."""
    target.replace(segments_df.to(_SEGMENT_TABLE_SCHEMA))


def upsert_network(target: VersionedTable, updates_df: DataFrame) -> None:
    """Keep only each highway's rows from its latest workbook, regardless of processing order."""
    df = normalise_segments(target.read()).withColumn("is_new", lit(False))
    new_df = normalise_segments(updates_df).filter(col("highway").isNotNull())
    df = df.unionByName(new_df.withColumn("is_new", lit(True)).select(df.columns))
    # ``is_new`` breaks ties, so a redelivered workbook replaces its own stored rows.
    version = struct("delivered_at", "file_name", "is_new")
    latest_versions_df = df.groupBy("highway").agg(F.max(version).alias("newest"))
    is_current = col("highway").isNull() | (version == col("newest"))
    target.replace(
        skew_join(df, latest_versions_df, ["highway"], "left").filter(is_current)
    )


def compare_networks(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count how often each distinct segment row appears in the old and new networks."""
    old_df = before_df.withColumn("is_new", lit(False))
    new_df = after_df.withColumn("is_new", lit(True))
    return (
        old_df.unionByName(new_df.select(old_df.columns))
        .groupBy(schemas.SEGMENTS.names)
        .agg(
            count_if(~col("is_new")).alias("rows_before"),
            count_if("is_new").alias("rows_after"),
        )
    )
