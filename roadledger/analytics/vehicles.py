"""Accident analytics by vehicle type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    left,
    length,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from roadledger.functions.measures import total
from roadledger.operators.incidents import casualty_aggregates
from roadledger.operators.joins import skew_join, join_summaries
from roadledger.schemas import KEY


def aggregate_severity_by_vehicle_type(
    accidents: DataFrame, vehicles_by_type: DataFrame
) -> DataFrame:
    """Aggregate counts and severity by vehicle type. An accident counts once for each type involved.

    ``accidents`` has one row per key, and ``vehicles_by_type`` one per key and type.
    """
    return (
        skew_join(vehicles_by_type, accidents, KEY)
        .groupBy("vehicle_type")
        .agg(total("vehicles"), *casualty_aggregates())
        .withColumn("fatal_share", col("fatal_accidents") / col("accidents"))
    )


def build_vehicle_pair_matrix(accidents: DataFrame, fleets: DataFrame) -> DataFrame:
    """Count total and fatal accidents for each pair of co-occurring vehicle types.

    To avoid pairing individual vehicles, accidents are pre-aggregated by combination of types.
    Only the few distinct combinations are exploded, each into just the pairs it contributes to.
    """

    def to_type_presence(entry: Column) -> Column:
        return struct(
            entry["vehicle_type"].alias("type"), (entry["vehicles"] > 1).alias("twice")
        )

    type_combinations = (
        join_summaries(accidents, fleets)
        .groupBy(transform("fleet", to_type_presence).alias("mix"))
        .agg(*casualty_aggregates())
    )
    # "mix" is sorted by type. Pair each type with later ones, and with itself if it has 2+ vehicles.
    slice_start = col("place") + when(col("entry.twice"), 1).otherwise(2)
    paired_types = F.slice("mix.type", slice_start, size("mix"))
    return (
        type_combinations.select("*", posexplode("mix").alias("place", "entry"))
        .withColumn("type_b", explode(paired_types))
        .groupBy(col("entry.type").alias("type_a"), "type_b")
        .agg(total("accidents"), total("fatal_accidents"))
    )


def parse_vehicle_summary(published: DataFrame) -> DataFrame:
    """Parse the published ``TYPE=count|...`` strings into yearly counts per vehicle type.

    A type name containing ``|`` produces a token without a count, which is skipped.
    """
    token = col("piece")
    count_text = substring_index(token, "=", -1)
    vehicle_type = left(token, length(token) - length(count_text) - 1)
    return (
        published.groupBy("source_year", "veiculos_envolvidos")
        .agg(count("*").alias("mentions"))
        .withColumn("piece", explode(split("veiculos_envolvidos", r"\|")))
        .filter(token.rlike(r"=[0-9]{1,9}\z"))
        .groupBy("source_year", vehicle_type.alias("vehicle_type"))
        .agg(
            F.sum(count_text.cast("long") * col("mentions")).alias("vehicles"),
            total("mentions"),
        )
    )
