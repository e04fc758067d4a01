"""Approximate aggregations using sketches whose size is bounded regardless of data volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from roadledger.functions.measures import total
from roadledger.functions.scope import is_final
from roadledger.functions.text import is_informative, normalise_label
from roadledger.operators.evaluation import compute_once
from roadledger.operators.geocoding import with_distance_to_post
from roadledger.operators.incidents import filter_days_between
from roadledger.operators.standardise import FREE_TEXT_COLUMNS
from roadledger.periods import Periods

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
_SITE_SKETCH_BITS = 14


def build_site_sketches(incidents_df: DataFrame, periods: Periods) -> DataFrame:
    """Count ``records`` and build a mergeable HyperLogLog site ``sketch`` per operator and year."""
    valid_df = incidents_df.dropna(subset=["cod_concessionaria", "num_km"])
    site_key = concat_ws(":", "num_km", "highway")
    return (
        filter_days_between(valid_df, periods.first_day, periods.last_day)
        .groupBy("cod_concessionaria", year("day").alias("incident_year"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(site_key, _SITE_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_sites(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ``sites`` over a cube of operator and year; null marks a subtotal."""
    merged_sketch = hll_union_agg("sketch")
    # An unmerged sketch uses an estimator that depends on input order. Merging it with itself
    # switches to the estimator that depends only on the set of sites.
    site_estimate = hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))
    return sketches_df.cube("cod_concessionaria", "incident_year").agg(
        total("records"), site_estimate.alias("sites")
    )


def estimate_location_error_quantiles(
    incidents_df: DataFrame, km_posts_df: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate per-operator quantiles of the distance from reported coordinates to the km post.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    distances_df = with_distance_to_post(
        incidents_df.dropna(subset="cod_concessionaria"), km_posts_df
    )
    percentiles = [50, 90, 99]
    quantiles = percentile_approx(
        "distance_km", [pct / 100 for pct in percentiles], accuracy
    )
    return distances_df.groupBy("cod_concessionaria").agg(
        count("*").alias("records"),
        *(quantiles[i].alias(f"p{pct}_km") for i, pct in enumerate(percentiles)),
    )


def estimate_frequent_phrases(
    details_df: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find values that reach ``min_support`` in each free-text column, with estimated ``uses``.

    One frequent-items sketch per column avoids shuffling every distinct value. The sketch is sized
    to keep its error below 10% of ``min_support``, and the threshold is lowered by that tolerance.
    As a result, no frequent value is missed and none below 80% of ``min_support`` is returned.
    """
    tolerance = min_support / 10
    threshold = min_support - tolerance
    k = int(1 / (threshold - tolerance)) + 1
    max_items_tracked = int(4 / tolerance)
    text_cols = [name for name in details_df.columns if name in FREE_TEXT_COLUMNS]
    top_k = call_function("approx_top_k", col("phrase"), lit(k), lit(max_items_tracked))
    return (
        details_df.filter(is_final())
        .unpivot([], text_cols, "column_name", "typed")
        .filter(is_informative(col("typed")))
        .withColumn("phrase", normalise_label(col("typed")))
        .transform(compute_once, "phrase")
        .filter(is_informative(col("phrase")))
        .groupBy("column_name")
        .agg(top_k.alias("top"), count("*").alias("total"))
        .select("column_name", inline("top").alias("phrase", "uses"), "total")
        .filter(col("uses") >= threshold * col("total"))
    )
