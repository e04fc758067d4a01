"""Data quality audit queries. Each runs on one directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from roadledger.operators import geocoding
from roadledger.operators.incidents import get_incidents
from roadledger.operators.network import get_km_posts
from roadledger.operators.projections import union_by_name
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans import inputs
from roadledger.plans.curation import Corrections, curate
from roadledger.plans.queries import curate_accidents
from roadledger.quality import duplicates, labels, places, published, records, sampling
from roadledger.sources.marker_files import parse_marker_files
from roadledger.sources.tables import FACTS, SOURCES, Tables
from roadledger.sources.workbooks import parse_network_workbooks
from roadledger.storage import materialise, new_scratch_path


def quarantine_occurrences(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid occurrences separately, and return the invalid ones with reasons."""
    occurrences = Tables(spark, source).checked(["occurrences"]).occurrences
    rejected = records.quarantine(
        occurrences, output or new_scratch_path(spark, "quarantine")
    ).rejected
    return rejected.select(
        "cod_concessionaria",
        "num_ocorrencia",
        "data_ocorrencia",
        "hora_ocorrencia",
        "num_km",
        "qtd_complemento",
        "cod_latitude",
        "cod_longitude",
        "reasons",
    )


def exclusion_audit(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Report why accident records are excluded from the published data, per operator."""
    tables = Tables(spark, source)
    return records.audit_exclusions(tables.occurrences, tables.details, periods)


def key_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count missing, duplicate and orphaned keys in the four fact tables."""
    tables = Tables(spark, source)
    facts = {SOURCES[name].stored_name: getattr(tables, name) for name in FACTS}
    return records.audit_key_integrity(facts, parent=SOURCES["occurrences"].stored_name)


def missing_occurrence_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each operator's occurrence numbers, which suggest undelivered records."""
    tables = Tables(spark, source)
    return records.missing_occurrence_numbers(tables.occurrences, tables.details)


def double_count_audit(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Find accidents that appear more than once in the curated table."""
    return published.audit_double_counts(curate_accidents(spark, source, periods))


def field_completeness(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute the missing-value rate of each published column, per operator and year."""
    return published.compute_field_completeness(
        curate_accidents(spark, source, periods)
    )


def validate_lookups(spark: SparkSession, source: str) -> DataFrame:
    """Find defects in the manually maintained label lookups. Raises on a duplicate raw value."""
    return labels.find_lookup_defects(Tables(spark, source).lookups)


def unmapped_labels(spark: SparkSession, source: str) -> DataFrame:
    """Find codes and spellings with no lookup entry, with how often and how widely they occur."""
    tables = Tables(spark, source)
    facts = [tables.occurrences, tables.details, tables.vehicles, tables.victims]
    return labels.find_unmapped_labels(facts, tables.lookups)


def suggest_label_mappings(spark: SparkSession, source: str) -> DataFrame:
    """Suggest lookup entries by matching each unmapped spelling to the closest known one."""
    tables = Tables(spark, source)
    facts = [tables.occurrences, tables.details, tables.vehicles]
    unmapped = labels.find_unmapped_labels(facts, tables.lookups, labels.TEXT_LOOKUPS)
    return labels.suggest_mappings(unmapped, tables.lookups)


def municipality_spelling_groups(spark: SparkSession, source: str) -> DataFrame:
    """Build a municipality lookup that groups similar spellings under the most frequent one."""
    spellings = labels.count_spellings(
        Tables(spark, source).occurrences, "nome_municipio"
    )
    return labels.group_spellings(materialise(spellings, "spellings"))


def coordinate_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find reported coordinates that are far from their km post, with the likely error."""
    tables = Tables(spark, source)
    return places.find_coordinate_outliers(
        get_incidents(tables.occurrences), get_km_posts(tables.markers)
    )


def interpolate_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Interpolate between neighbouring km posts for incidents without usable coordinates."""
    tables = Tables(spark, source)
    return geocoding.interpolate_coordinates(
        get_incidents(tables.occurrences), get_km_posts(tables.markers)
    )


def snap_to_nearest_post(spark: SparkSession, source: str) -> DataFrame:
    """Infer highway and km from coordinates for occurrences with no road location."""
    tables = Tables(spark, source)
    missing_location = geocoding.filter_missing_road_location(tables.occurrences)
    return geocoding.snap_to_nearest_post(
        missing_location, get_km_posts(tables.markers)
    )


def network_gaps_overlaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps and overlaps in the road network, and count the accidents in each."""
    tables = Tables(spark, source)
    accidents = inputs.accident_rows(tables, "highway", "km")
    return places.count_accidents_in_gaps_and_overlaps(accidents, tables.segments)


def municipality_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find reported municipalities that differ from the network's municipality at that km."""
    tables = Tables(spark, source)
    accidents = inputs.accident_rows(tables, "highway", "km", "nome_municipio")
    return places.find_municipality_mismatches(accidents, tables.segments)


def duplicate_report_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group likely duplicate accident reports filed under different occurrence numbers."""
    accidents = inputs.accident_rows(
        Tables(spark, source), "highway", "num_km", "moment"
    )
    return duplicates.duplicate_report_groups(accidents)


def audit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic stratified sample of one in 50 accidents."""
    return sampling.audit_sample(inputs.get_distinct_accidents(Tables(spark, source)))


def correction_impact(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compare yearly published metrics to those with all optional corrections enabled."""
    tables = Tables(spark, source)
    corrected = curate(tables, periods, Corrections.all())
    return published.compute_correction_impact(curate(tables, periods), corrected)


def revision_delays(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the delay between an occurrence and its revisions, per operator."""
    return records.compute_revision_delays(Tables(spark, source).revisions)


def rejected_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Count rejections by file and reason for fully or partially rejected deliveries."""
    tables = Tables(spark, source)
    parsed = parse_marker_files(tables.marker_files), parse_network_workbooks(
        tables.workbooks
    )
    reasons = union_by_name(df.select("file_name", "reason") for df in parsed).dropna()
    return reasons.groupBy("file_name", "reason").agg(count("*").alias("rejections"))
