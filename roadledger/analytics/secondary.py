"""Detect secondary accidents, which occur in the traffic queue caused by an earlier incident."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lag,
    last,
    lit,
    sequence,
    struct,
    when,
)

from roadledger.functions.temporal import to_epoch_seconds
from roadledger.operators.incidents import (
    ROAD_LOCATION_COLUMNS,
    filter_valid_timestamps,
)
from roadledger.operators.joins import skew_join
from roadledger.operators.ordered import top_n_per_group
from roadledger.schemas import KEY
from roadledger.storage import materialise

_SECONDS_PER_DAY = 86400


def _find_preceding_candidates(
    events_df: DataFrame, radius_km: int, lookback_seconds: int
) -> DataFrame:
    """Find up to two candidate preceding events for each site and second.

    ``best`` is the top-ranked event and ``other`` is the top-ranked event with a different key.
    An accident excludes only its own key, so two keys per site and second are enough. This bounds
    the size of each km and day partition regardless of event volume, and one time-ordered scan
    finds both candidates. Events near the end of a day are replicated into the next day's bucket.
    """
    bucket_seconds = max(_SECONDS_PER_DAY, lookback_seconds)
    event_time = col("second")
    km_offset = col("offset")
    time_buckets = sequence(
        floor(event_time / bucket_seconds),
        floor((event_time + lookback_seconds) / bucket_seconds),
    )
    replicated_df = (
        top_n_per_group(events_df, [*ROAD_LOCATION_COLUMNS, "second"], KEY, count=2)
        .withColumn("offset", explode(sequence(lit(-radius_km), lit(radius_km))))
        .select(
            "highway",
            (col("num_km").cast("long") + km_offset).alias("seen_from"),
            explode(time_buckets).alias("period"),
            "second",
            F.abs(km_offset).alias("km_apart"),
            *KEY,
        )
    )
    candidate_window = Window.partitionBy("highway", "seen_from", "period").orderBy(
        "second", *map(desc, ["km_apart", *KEY])
    )
    event = struct(struct(*KEY).alias("key"), "second", "km_apart")
    best_before_key_change = when(col("best.key") != struct(*KEY), col("best"))
    preceding_window = candidate_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        replicated_df.withColumn("best", lag(event).over(candidate_window))
        .withColumn(
            "other",
            last(best_before_key_change, ignorenulls=True).over(preceding_window),
        )
        .filter((event_time - col("best.second")).between(1, lookback_seconds))
        .filter(col("period") == floor(event_time / bucket_seconds))
        .select("highway", "seen_from", "second", "best", "other")
    )


def secondary_accidents(
    incidents_df: DataFrame,
    accident_keys_df: DataFrame,
    radius_km: int = 2,
    lookback_seconds: int = 7200,
) -> DataFrame:
    """Match accidents to the latest prior incident within ``radius_km`` and ``lookback_seconds``.

    An accident never matches its own key. Ties are broken by shortest distance, then lowest key.
    There is no pairwise self-join, so the cost scales with the number of events even when they
    are skewed towards one location, such as during a storm.
    """
    valid_df = (
        filter_valid_timestamps(incidents_df)
        .select(*KEY, *ROAD_LOCATION_COLUMNS, "moment")
        .dropna()
        .distinct()
    )
    events_df = materialise(
        valid_df.withColumn("second", to_epoch_seconds(col("moment"))), "events"
    )
    keyed_df = events_df.withColumn("seen_from", col("num_km").cast("long"))
    candidates_df = skew_join(
        keyed_df,
        _find_preceding_candidates(events_df, radius_km, lookback_seconds),
        ["highway", "seen_from", "second"],
    )
    primary_incident = when(col("best.key") != struct(*KEY), col("best")).otherwise(
        col("other")
    )
    matched_df = candidates_df.select(
        *valid_df.columns,
        primary_incident["key"]["cod_concessionaria"].alias("first_concessionaria"),
        primary_incident["key"]["num_ocorrencia"].alias("first_ocorrencia"),
        (col("second") - primary_incident["second"]).cast("int").alias("seconds_after"),
        primary_incident["km_apart"].alias("km_apart"),
    ).filter(col("seconds_after") <= lookback_seconds)
    return skew_join(matched_df, accident_keys_df, KEY)
