"""Empirical Bayes estimates of each kilometre's long-run accident count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, var_pop, when

from roadledger.operators.incidents import (
    ROAD_LOCATION_COLUMNS,
    count_distinct_accidents,
)


def estimate_expected_accidents(
    accidents_df: DataFrame, km_posts_df: DataFrame
) -> DataFrame:
    """Return each kilometre post's accident count, both raw and shrunk towards the highway mean.

    Under a Poisson model, the variance of a highway's counts equals their mean. The lower the
    overdispersion, the more ``weight`` the mean gets, so noise is not mistaken for a hotspot.
    """
    counts_df = count_distinct_accidents(accidents_df, ROAD_LOCATION_COLUMNS).toDF(
        "rodovia", "km", "accidents"
    )
    highway_window = Window.partitionBy("rodovia")
    mean = col("highway_mean")
    variance = col("variance")
    weight = col("weight")
    return (
        km_posts_df.select("rodovia", "km")
        .join(counts_df, ["rodovia", "km"], "left")
        .fillna(0, ["accidents"])
        .withColumn("highway_mean", avg("accidents").over(highway_window))
        .withColumn("variance", var_pop("accidents").over(highway_window))
        .withColumn("weight", when(variance > mean, mean / variance).otherwise(1.0))
        .withColumn("expected", weight * mean + (1 - weight) * col("accidents"))
        .drop("variance")
    )
