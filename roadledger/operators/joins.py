"""Join strategies for skewed data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, greatest, least, lit, sequence

from roadledger.operators.sizing import broadcast_if_small
from roadledger.schemas import KEY
from roadledger.session import FORCE_SKEW_JOIN_CONF

BUCKET_KM = 4
# Positions outside 0 to 1,000 km are clamped to the first or last bucket, so an interval is
# replicated at most 251 times, even with extreme bounds.
LAST_BUCKET = 250


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that a hot key can be split across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. An aggregation on the same key
    just before or after the join would silently disable this. Adding a hash of the key to the join
    keys gives the join its own partitioning. The key must have the same types on both sides.

    Nothing is broadcast unless the caller has passed ``right`` through ``broadcast_if_small``.
    """
    hash_col = "_key_hash"
    while hash_col in left.columns:
        hash_col += "_"
    left, right = (df.withColumn(hash_col, F.hash(*on)) for df in (left, right))
    return left.hint("merge").join(right, [hash_col, *on], how).drop(hash_col)


def join_before_grouping(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join so that a downstream aggregation on a superset of ``on`` can reuse the shuffle.

    The aggregation needs its own shuffle only if a hot key causes the join to be split. Without
    ``FORCE_SKEW_JOIN_CONF`` Spark would not split the key, so this falls back to ``skew_join``.
    Neither side may already be partitioned by ``on``.
    """
    if left.sparkSession.conf.get(FORCE_SKEW_JOIN_CONF) != "true":
        return skew_join(left, right, on)
    return left.hint("merge").join(right, list(on))


def join_on_year_and_key(df: DataFrame, year_keys: DataFrame) -> DataFrame:
    """Inner join on year and occurrence key, partitioning by the key only.

    ``year_keys`` has one row per year and key, and is not reshuffled if already partitioned by key.
    Downstream aggregations and joins on the key need no shuffle either. Hot keys are not split.
    """
    year_keys = year_keys.withColumnRenamed("source_year", "_year")
    # Spark would make a plain equality part of the join key, and partition by it.
    is_same_year = col("source_year") - col("_year") == 0
    return df.hint("merge").join(year_keys, KEY).filter(is_same_year).drop("_year")


def join_summaries(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables that are already aggregated per occurrence key.

    Aggregated inputs have no hot keys, so the join reuses their partitioning.
    """
    return left.hint("merge").join(right, KEY, how)


def km_bucket(km: Column) -> Column:
    """Return the index of a position's ``BUCKET_KM``-wide bucket, non-decreasing in ``km``."""
    return floor(least(greatest(km / BUCKET_KM, lit(0.0)), lit(float(LAST_BUCKET))))


def explode_km_buckets(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode intervals to one row per overlapping ``bucket``, dropping null or reversed bounds."""
    buckets = sequence(km_bucket(col(start_col)), km_bucket(col(end_col)))
    return intervals.filter(col(start_col) <= col(end_col)).withColumn(
        "bucket", explode(buckets)
    )


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    *,
    highway: str,
    km: str,
    bounds: tuple[str, str],
    how: str = "inner",
) -> DataFrame:
    """Range join each point to every closed interval of its highway that contains its km.

    ``highway`` and ``km`` name columns of ``points``. ``intervals`` has a ``highway`` column and
    the two ``bounds``; its other columns must not occur in ``points``. The km bucket is part of
    the join key, so each point is compared only with nearby intervals rather than with every
    interval on the highway.
    """
    start_col, end_col = bounds
    bucketed = explode_km_buckets(intervals, start_col, end_col).withColumnRenamed(
        "highway", "_highway"
    )
    join_condition = (
        (col(highway) == col("_highway"))
        & (km_bucket(col(km)) == col("bucket"))
        & col(km).between(col(start_col), col(end_col))
    )
    joined = points.join(
        broadcast_if_small(bucketed, growth=LAST_BUCKET + 1), join_condition, how
    )
    return joined.drop("_highway", "bucket")
