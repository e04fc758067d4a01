"""Projections of the curated table onto its published schemas."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, shiftright, xxhash64

from roadledger import schemas
from roadledger.functions.geo import to_ewkt_point
from roadledger.operators.bundles import (
    pack_string_columns,
    repartition_packed,
    unpack_string_columns,
)
from roadledger.operators.ordered import compute_block_offsets, hash_block_bits


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, such as separately curated years, by column name."""
    return reduce(DataFrame.unionByName, dfs)


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Convert column names to uppercase, as used in published files."""
    return df.toDF(*(name.upper() for name in df.columns))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert column names to lowercase, as used in databases and this library."""
    return df.toDF(*(name.lower() for name in df.columns))


def project_open_data(curated: DataFrame) -> DataFrame:
    """Select the 24 columns of the open data schema."""
    return curated.select(schemas.OPEN_DATA.names)


def project_bi(curated: DataFrame) -> DataFrame:
    """Select the 54 columns of the dashboard table."""
    return curated.select(schemas.BI.names)


def add_row_index(curated: DataFrame) -> DataFrame:
    """Add a zero-based ``index`` to the curated rows, ordered by year.

    Within a year, rows are ordered by a content hash, so the index is deterministic regardless of
    partitioning. The leading bits of the hash split each year into evenly sized blocks.
    ``curated`` is read more than once, so it should be materialised.
    """
    block_key = ["source_year", "_block"]
    block_bits = hash_block_bits(curated.sparkSession)
    hashed = curated.withColumn("_hash", xxhash64(*curated.columns))
    hashed = hashed.withColumn("_block", shiftright("_hash", 64 - block_bits))
    # Safe to broadcast: at most 65,536 rows per year, regardless of table size.
    offsets = broadcast(compute_block_offsets(hashed, [], block_key))
    packed = repartition_packed(pack_string_columns(hashed), block_key)
    block_window = Window.partitionBy(block_key).orderBy(
        "_hash", *packed.drop("_hash", *block_key).columns
    )
    ranked = packed.withColumn("_place", row_number().over(block_window)).join(
        offsets, block_key
    )
    index = col("rows_before") + col("_place") - 1
    return unpack_string_columns(ranked).select(*curated.columns, index.alias("index"))


def drop_null_coordinates(curated: DataFrame) -> DataFrame:
    """Drop rows missing either coordinate. Implausible values are kept for map users to see."""
    return curated.dropna(subset=["latitude", "longitude"])


def project_spatial(curated: DataFrame) -> DataFrame:
    """Build the spatial point table.

    Rows are indexed before those without coordinates are dropped, so ``index`` may have gaps.
    """
    geometry = to_ewkt_point((col("latitude"), col("longitude")))
    points = drop_null_coordinates(add_row_index(curated)).withColumn(
        "geometry", geometry
    )
    return points.select(schemas.SPATIAL.names)
