"""Entry points that run each streaming job over all available data in a source directory.

With an ``output`` directory, a job reads new files from its source table's directory, and each
call resumes from the last checkpoint. The source must be append-only; the job fails if the table
has been rewritten. Without ``output``, a job replays the stored table from the start, in several
micro-batches, into a new scratch directory. Both modes return the job's target table.
"""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.network import get_km_posts
from roadledger.operators.sizing import estimate_partition_count
from roadledger.operators.standardise import FREE_TEXT_COLUMNS
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans.inputs import get_casualties_by_key
from roadledger.sources.tables import Tables
from roadledger.storage import new_scratch_path
from roadledger.streaming import alerts, figures, landing
from roadledger.streaming.arrivals import (
    check_append_only,
    replay_table,
    read_folder_stream,
)
from roadledger.streaming.runner import StreamJob


class _QueryContext:
    """Source tables and output location for a single run of a streaming query."""

    def __init__(self, spark: SparkSession, source: str, output: str | None):
        self.tables = Tables(spark, source)
        self.folder = output or new_scratch_path(spark, "stream")
        self._is_replay = output is None
        self._partitions: int | None = None

    def arrivals(self, name: str, whole_rows: bool = False) -> DataFrame:
        """Read a source table as a stream, dropping free-text columns unless ``whole_rows`` is set."""
        excluded_columns = [] if whole_rows else list(FREE_TEXT_COLUMNS)
        static_df = getattr(self.tables, name).drop(*excluded_columns)
        if not self._is_replay:
            check_append_only(static_df, f"{self.folder}/sources/{name}")
            return read_folder_stream(
                self.tables.spark, self.tables.path(name), static_df.schema
            )
        # Replay input is bounded, so the state partition count needs no headroom for growth.
        self._partitions = max(
            self._partitions or 1, estimate_partition_count(static_df)
        )
        return replay_table(self.tables, name, without=excluded_columns)

    def finish(self, job: StreamJob) -> DataFrame:
        return job.catch_up(self._partitions)


def stream_ingest_occurrences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming occurrence rows, dropping duplicates."""
    ctx = _QueryContext(spark, source, output)
    occurrences = ctx.arrivals("occurrences", whole_rows=True)
    return ctx.finish(landing.ingest_occurrences(occurrences, ctx.folder))


def stream_match_accidents(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Join the occurrence and accident detail streams."""
    ctx = _QueryContext(spark, source, output)
    occurrences = ctx.arrivals("occurrences")
    details = ctx.arrivals("details")
    return ctx.finish(
        landing.match_accidents(occurrences, details, ctx.folder, periods)
    )


def stream_apply_revisions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Consume the change feed and upsert the latest state of each revised occurrence."""
    ctx = _QueryContext(spark, source, output)
    revisions = ctx.arrivals("revisions", whole_rows=True)
    return ctx.finish(landing.apply_revisions(revisions, ctx.folder))


def stream_daily_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily totals per operator, including late-arriving occurrences."""
    ctx = _QueryContext(spark, source, output)
    casualties = get_casualties_by_key(ctx.tables)
    return ctx.finish(
        figures.daily_report(ctx.arrivals("occurrences"), casualties, ctx.folder)
    )


def stream_victim_severity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each occurrence's casualty counts and severity category as victim records arrive."""
    ctx = _QueryContext(spark, source, output)
    victims = ctx.arrivals("victims")
    return ctx.finish(figures.victim_severity(victims, ctx.tables.lookups, ctx.folder))


def stream_live_map(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Geocode incoming occurrences and assign their administrative region."""
    ctx = _QueryContext(spark, source, output)
    network = get_km_posts(ctx.tables.markers), ctx.tables.segments
    return ctx.finish(
        figures.live_map(ctx.arrivals("occurrences"), *network, ctx.folder)
    )


def stream_incident_episodes(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Sessionise consecutive incidents at the same kilometre into episodes."""
    ctx = _QueryContext(spark, source, output)
    return ctx.finish(
        alerts.incident_episodes(ctx.arrivals("occurrences"), ctx.folder, periods)
    )


def stream_surge_alerts(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Emit an alert when a highway's incident count spikes within a three-hour window."""
    ctx = _QueryContext(spark, source, output)
    return ctx.finish(
        alerts.surge_alerts(ctx.arrivals("occurrences"), ctx.folder, periods)
    )
