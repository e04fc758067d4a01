"""Extraction, curation, publication and maintenance jobs, each run on a folder of source tables.

Jobs that write data take an ``output`` folder and default to a new scratch directory. Jobs that
ingest delivered files read them from the ``deliveries`` folder if given, or from a source table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.operators import (
    extract,
    involvement,
    location,
    network,
    revisions,
    standardise,
)
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans import daily_report as report
from roadledger.plans import network_upkeep, refresh
from roadledger.plans.curation import Corrections, curate, curate_day
from roadledger.plans.publication import Publication
from roadledger.schemas import YEAR_KEY
from roadledger.sinks import outputs
from roadledger.sources import marker_files, workbooks
from roadledger.sources.tables import CURATION_INPUTS, SOURCES, Tables
from roadledger.storage import exists, materialise, read_folders, new_scratch_path


def extract_accidents(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Extract each period's finalised, reportable accidents, joined to their occurrences."""
    tables = Tables(spark, source)
    return extract.extract_accidents(tables.occurrences, tables.details, periods)


def extract_vehicles(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Extract each period's finalised vehicle records, based on the occurrence date."""
    tables = Tables(spark, source)
    return extract.extract_involved(tables.vehicles, tables.occurrences, periods)


def extract_victims(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Extract each period's finalised victim records, based on the occurrence date."""
    tables = Tables(spark, source)
    return extract.extract_involved(tables.victims, tables.occurrences, periods)


def summarise_vehicles(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Summarise each occurrence's vehicles as a string of harmonised types and counts."""
    tables = Tables(spark, source)
    occurrence_years = involvement.get_occurrence_years(tables.occurrences, periods)
    return involvement.summarise_vehicles(
        occurrence_years, tables.vehicles, tables.lookups
    )


def pivot_victims(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Pivot each occurrence's victim counts into six severity columns."""
    tables = Tables(spark, source)
    occurrence_years = involvement.get_occurrence_years(tables.occurrences, periods)
    return involvement.pivot_victims(occurrence_years, tables.victims, tables.lookups)


def classify_severity(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Join vehicles and victims to each accident and classify it as fatal, injury or victimless."""
    tables = Tables(spark, source)
    years = involvement.get_accident_years(tables.occurrences, tables.details, periods)
    return involvement.classify_severity(
        years, tables.vehicles, tables.victims, tables.lookups
    )


def repair_coordinates(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return accident coordinates, filling missing values from the km markers."""
    accidents = extract_accidents(spark, source, periods)
    repaired = location.repair_coordinates(accidents, Tables(spark, source).markers)
    return repaired.select(
        *YEAR_KEY, location.HIGHWAY_COLUMN, "num_km", "latitude", "longitude"
    )


def linear_reference(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each accident's decimal km, highway-km label and road-length key."""
    accidents = location.add_linear_reference(extract_accidents(spark, source, periods))
    return accidents.select(*YEAR_KEY, "km", "rodovia_km", "id_extensao")


def locate_on_network(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Join each accident to the segments that contain it and return their administrative areas."""
    accidents = location.add_linear_reference(extract_accidents(spark, source, periods))
    return location.locate_on_network(accidents, Tables(spark, source).segments).select(
        *YEAR_KEY,
        "km",
        "municipio",
        "regiao_administrativa",
        "regional_der",
        "jurisdicao"
    )


def standardise_text(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Clean the 25 free-text accident columns and return them under their published names."""
    accidents = standardise.standardise_text(extract_accidents(spark, source, periods))
    return accidents.select(*YEAR_KEY, *standardise.FREE_TEXT_COLUMNS.values())


def parse_date_time(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each accident's raw and parsed date and time."""
    accidents = standardise.parse_date_time(extract_accidents(spark, source, periods))
    return accidents.select(
        *YEAR_KEY, "data_ocorrencia", "hora_ocorrencia", "data", "hora"
    )


def harmonise_labels(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Map operator-specific codes and spellings to the canonical published labels."""
    lookups = Tables(spark, source).lookups
    accidents = standardise.harmonise_labels(
        extract_accidents(spark, source, periods), lookups
    )
    return accidents.select(
        *YEAR_KEY, *standardise.LABEL_COLUMNS.values(), "iluminacao"
    )


def curate_accidents(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build the curated accident table."""
    return curate(Tables(spark, source), periods)


def curate_corrected(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build the curated accident table with all optional corrections enabled."""
    return curate(Tables(spark, source), periods, Corrections.all())


def _load_validated_inputs(spark: SparkSession, source: str) -> Tables:
    return Tables(spark, source).checked(CURATION_INPUTS)


def publish_all(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Publish the open data, BI table and spatial table, and return summary metrics for each."""
    folder = output or new_scratch_path(spark, "publication")
    publication = Publication(Tables(spark, source), folder, periods)
    publication.run()
    return publication.summary().drop("written_by_run")


def write_yearly_csv(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Write the open data as one CSV output per year and read it back."""
    open_data = outputs.OpenData(
        spark, output or new_scratch_path(spark, "publication")
    )
    open_data.write_years(
        curate(_load_validated_inputs(spark, source), periods), periods.years
    )
    return open_data.read(periods.years)


def write_bi_parquet(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Write all years to the Parquet table for BI dashboards and read it back."""
    target = outputs.FolderTarget(
        spark, output or new_scratch_path(spark, "publication"), "bi"
    )
    outputs.write_bi_table(
        curate(_load_validated_inputs(spark, source), periods), target
    )
    return target.read()


def write_spatial_table(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | outputs.Target | None = None,
) -> DataFrame:
    """Overwrite the spatial table in a folder or database and read it back."""
    target = output or new_scratch_path(spark, "publication")
    if isinstance(target, str):
        target = outputs.FolderTarget(spark, target, "spatial")
    curated = materialise(
        curate(_load_validated_inputs(spark, source), periods), "curated"
    )
    outputs.write_spatial_table(curated, target)
    return target.read()


def daily_report(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return yesterday's accident, injury and fatality counts per operator, plus a total row."""
    return report.build_daily_report(
        curate_day(Tables(spark, source), periods, periods.yesterday)
    )


def daily_report_backfill(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the daily report archive up to yesterday and return the reports for that range."""
    start = periods.first_day
    end = min(periods.last_day, periods.yesterday)
    archive = report.report_archive(spark, output or new_scratch_path(spark, "reports"))
    report.backfill_reports(
        archive, curate(_load_validated_inputs(spark, source), periods), start, end
    )
    return archive.read().filter(col("report_day").between(start, end))


def road_length_by_lot(
    spark: SparkSession, source: str, administrator: str = network.REGULATOR
) -> DataFrame:
    """Calculate the length of the concession network per lot and highway."""
    return network.road_length_by_lot(Tables(spark, source).segments, administrator)


def _read_marker_files(
    spark: SparkSession, source: str, deliveries: str | None
) -> DataFrame:
    if deliveries:
        return marker_files.read_marker_folder(spark, deliveries)
    return Tables(spark, source).checked(["marker_files"]).marker_files


def _read_workbooks(
    spark: SparkSession, source: str, deliveries: str | None
) -> DataFrame:
    if deliveries:
        return workbooks.read_workbook_folder(spark, deliveries)
    return Tables(spark, source).checked(["workbooks"]).workbooks


def _read_reference_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read markers or segments from ``source``; empty if absent, as deliveries may supply them."""
    tables = Tables(spark, source)
    if exists(spark, tables.path(name)):
        return getattr(tables.checked([name]), name)
    return read_folders(spark, [], SOURCES[name].schema)


def load_marker_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Load valid records from the delivered marker files and quarantine invalid ones."""
    folder = output or new_scratch_path(spark, "marker-files")
    return marker_files.load_marker_files(
        _read_marker_files(spark, source, deliveries), folder
    ).accepted


def load_network_workbooks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Load segment rows from the delivered network workbooks and record rejects separately."""
    folder = output or new_scratch_path(spark, "workbooks")
    return workbooks.load_network_workbooks(
        _read_workbooks(spark, source, deliveries), folder
    ).accepted


def upsert_km_markers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Upsert delivered markers into the marker table, keeping one position per highway and km."""
    folder = output or new_scratch_path(spark, "markers")
    files = _read_marker_files(spark, source, deliveries)
    loaded = marker_files.load_marker_files(files, folder).accepted
    target = network_upkeep.marker_table(spark, folder)
    if not target.version():
        network_upkeep.initialise_marker_table(
            target, _read_reference_table(spark, source, "markers")
        )
    network_upkeep.initialise_network_table(
        target, network_upkeep.add_delivery_time(loaded, files)
    )
    return target.read().drop("delivered_at")


def apply_network_editions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Replace each highway's segments with its latest delivered edition and return the diff."""
    folder = output or new_scratch_path(spark, "network")
    files = _read_workbooks(spark, source, deliveries)
    loaded = workbooks.load_network_workbooks(files, folder).accepted
    target = network_upkeep.network_table(spark, folder)
    if not target.version():
        network_upkeep.store_network(
            target, _read_reference_table(spark, source, "segments")
        )
    before = target.read()
    network_upkeep.upsert_network(
        target, network_upkeep.add_delivery_time(loaded, files)
    )
    return network_upkeep.compare_networks(before, target.read())


def merge_revisions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving and corrected records into the occurrence table and read it back."""
    tables = Tables(spark, source).checked(["occurrences", "revisions"])
    target = refresh.occurrence_table(
        spark, output or new_scratch_path(spark, "occurrences")
    )
    if not target.version():
        target.replace(tables.occurrences)
    refresh.merge_revisions(target, tables.revisions)
    return target.read()


def incremental_refresh(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Apply revisions to the stored curated table and return the published rows that changed."""
    tables = _load_validated_inputs(spark, source).checked(["revisions"])
    target = refresh.curated_table(spark, output or new_scratch_path(spark, "curated"))
    if not target.version():
        target.replace(curate(tables, periods))
    return refresh.refresh_curated(target, tables, periods)


def occurrence_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write and return the history of each revised occurrence's status, date and location."""
    change_feed = Tables(spark, source).checked(["revisions"]).revisions
    target = outputs.FolderTarget(
        spark, output or new_scratch_path(spark, "revisions"), "history"
    )
    target.replace(revisions.build_occurrence_history(change_feed))
    return target.read()
