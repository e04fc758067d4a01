"""Streaming jobs that detect clusters of incidents at one location.

Their tables store events for all dates, with no aggregate spanning more than one day. The period
filter is applied only on read, so a job that resumes with a later ``as_of`` loses no data.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, to_date

from roadledger import schemas
from roadledger.functions.temporal import to_epoch_seconds
from roadledger.operators.incidents import (
    ROAD_LOCATION_COLUMNS,
    get_incidents,
    filter_valid_timestamps,
)
from roadledger.periods import Periods
from roadledger.sinks.layered import LayeredTable
from roadledger.streaming.repeats import deduplicate_stream
from roadledger.streaming.runner import StreamJob, create_merge_job

_SESSION_FIELDS = {
    "first_at": schemas.TIMESTAMP,
    "last_at": schemas.TIMESTAMP,
    "events": schemas.LONG,
}
_SITE_SESSIONS_SCHEMA = schemas.struct(
    highway=schemas.STRING, num_km=schemas.INT, **_SESSION_FIELDS
)
_HIGHWAY_SESSIONS_SCHEMA = schemas.struct(highway=schemas.STRING, **_SESSION_FIELDS)


def _deduplicate_events(
    occurrences: DataFrame, location_columns: list[str]
) -> DataFrame:
    """Deduplicate incidents by key, location and timestamp; emit each as a single-event session."""
    events_df = (
        filter_valid_timestamps(get_incidents(occurrences))
        .select(*schemas.KEY, *location_columns, "moment")
        .dropna()
    )
    session_columns = {
        "first_at": col("moment"),
        "last_at": col("moment"),
        "events": lit(1),
    }
    return (
        deduplicate_stream(events_df)
        .withColumns(session_columns)
        .select(*location_columns, *session_columns)
    )


def _aggregate_sessions(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def _start_date() -> Column:
    return to_date("first_at")


def _time_bucket(seconds: int) -> Column:
    return floor(to_epoch_seconds(col("first_at")) / seconds)


def _read_in_periods(table: LayeredTable, periods: Periods) -> DataFrame:
    return table.stored().filter(
        _start_date().between(periods.first_day, periods.last_day)
    )


def _merge_sessions(
    df: DataFrame, keys: Sequence[Column | str], gap_seconds: int
) -> DataFrame:
    """Merge sessions in each group that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = df.withColumn("pause", (col("first_at") - max_previous_end).cast("long"))
    episode_id = count_if(col("pause") > gap_seconds).over(window)
    return _aggregate_sessions(
        gaps_df.withColumn("episode", episode_id), *keys, "episode"
    )


def incident_episodes(
    occurrences: DataFrame, folder: str, periods: Periods, gap_seconds: int = 3600
) -> StreamJob:
    """Build a job that sessionises incidents at each km, with a maximum gap of ``gap_seconds``.

    Single-event sessions are stored too, because a late event may extend them or bridge two
    sessions; the job's ``read`` filters them out. Events in one time bucket always share a session,
    so they are pre-aggregated. A batch adds at most one row per site and bucket, even for hot keys.
    """
    table = LayeredTable(
        occurrences.sparkSession,
        folder,
        _SITE_SESSIONS_SCHEMA,
        combine=lambda df: _merge_sessions(
            df, [*ROAD_LOCATION_COLUMNS, _start_date()], gap_seconds
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            _aggregate_sessions(
                batch_df,
                *ROAD_LOCATION_COLUMNS,
                _start_date(),
                _time_bucket(gap_seconds),
            ),
            batch_id,
        )

    def read_episodes() -> DataFrame:
        episodes_df = _merge_sessions(
            _read_in_periods(table, periods), ROAD_LOCATION_COLUMNS, gap_seconds
        )
        multi_event_df = episodes_df.filter(col("events") > 1).select(
            _SITE_SESSIONS_SCHEMA.names
        )
        return multi_event_df.withColumnsRenamed(
            {"first_at": "started_at", "last_at": "ended_at"}
        )

    return replace(
        create_merge_job(
            _deduplicate_events(occurrences, ROAD_LOCATION_COLUMNS), table, write_batch
        ),
        read=read_episodes,
    )


def surge_alerts(
    occurrences: DataFrame,
    folder: str,
    periods: Periods,
    hours: int = 3,
    min_events: int = 3,
) -> StreamJob:
    """Build a job that alerts on each highway and window with at least ``min_events`` incidents.

    Windows are ``hours`` long and start every hour on the hour. Counts only increase, so an alert
    can be updated but is never retracted.
    """

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return _aggregate_sessions(df, "highway", _time_bucket(3600))

    table = LayeredTable(
        occurrences.sparkSession,
        folder,
        _HIGHWAY_SESSIONS_SCHEMA,
        combine=aggregate_hourly,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(aggregate_hourly(batch_df), batch_id)

    def read_alerts() -> DataFrame:
        window = F.window("first_at", f"{hours} hours", "1 hour")
        windowed_df = _read_in_periods(table, periods).withColumn(
            "window_start", window["start"]
        )
        return _aggregate_sessions(windowed_df, "highway", "window_start").filter(
            col("events") >= min_events
        )

    return replace(
        create_merge_job(
            _deduplicate_events(occurrences, ["highway"]), table, write_batch
        ),
        read=read_alerts,
    )
