"""Analytics query entry points. Each reads from a single directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.analytics import (
    breakdowns,
    circumstances,
    maps,
    secondary,
    sites,
    sketches,
    trends,
    vehicles,
)
from roadledger.operators import involvement
from roadledger.operators.extract import get_accident_keys
from roadledger.operators.incidents import (
    get_incident_keys,
    get_incidents,
    add_casualty_counts,
)
from roadledger.operators.network import get_km_posts
from roadledger.operators.standardise import LOOKUP_COLUMNS
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans import inputs
from roadledger.plans.queries import curate_accidents
from roadledger.sinks.outputs import FolderTarget
from roadledger.sources.tables import Tables
from roadledger.storage import new_scratch_path


def yearly_trend(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count accidents and casualties per operator and year, with year-over-year change."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "day"
    )
    return trends.compute_yearly_trend(accidents_df, periods)


def monthly_series(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build a gap-filled monthly series per highway, with rolling 12-month totals."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "highway", "day"
    )
    return trends.build_monthly_series(accidents_df, periods)


def daily_series(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build a network-wide daily series with a 7-day moving average and year-to-date deaths."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "day"
    )
    return trends.build_daily_series(accidents_df, periods)


def hour_weekday_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count accidents and fatal accidents by weekday and hour."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "moment"
    )
    return trends.build_hour_weekday_profile(accidents_df)


def period_comparison(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compare each highway's year-to-date metrics with the same period last year."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "highway", "day"
    )
    return trends.compare_year_to_date(accidents_df, periods.as_of)


def highway_ranking(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Rank highways by deaths in each year, and include the previous year's rank."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "highway", "day"
    )
    return trends.rank_highways(accidents_df, periods)


def death_free_spells(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute each highway's longest and current streak of days without a fatal accident."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "highway", "day"
    )
    return trends.compute_fatality_free_streaks(accidents_df, periods)


def unusual_days(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Detect days when an operator's accident count is anomalously high for that weekday."""
    accidents_df = inputs.accident_rows(Tables(spark, source), "day")
    return trends.detect_anomalous_days(accidents_df, periods)


def km_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count accidents and casualties per highway km, with a rolling 5 km accident total."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "highway", "num_km"
    )
    return sites.build_km_profile(accidents_df)


def critical_points(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return each operator's top ten kilometres by severity, with the number of years affected."""
    accidents_df = inputs.get_accident_rows_with_casualties(
        Tables(spark, source), "highway", "num_km", "day"
    )
    return sites.find_critical_points(accidents_df, periods)


def critical_stretches(spark: SparkSession, source: str) -> DataFrame:
    """Merge nearby high-accident kilometres into stretches that are candidates for road works."""
    accidents_df = inputs.accident_rows(Tables(spark, source), "highway", "num_km")
    return sites.find_critical_stretches(accidents_df)


def segment_accident_density(spark: SparkSession, source: str) -> DataFrame:
    """Compute accidents per km for each road segment, including segments with no accidents."""
    tables = Tables(spark, source)
    accidents_df = inputs.accident_rows(tables, "highway", "km")
    return sites.compute_segment_accident_density(accidents_df, tables.segments)


def accident_rate_per_km(spark: SparkSession, source: str) -> DataFrame:
    """Compute accidents and deaths per km of road under concession, by lot and highway."""
    tables = Tables(spark, source)
    accidents_df = inputs.get_accident_rows_with_casualties(tables, "highway")
    return sites.compute_accident_rate_per_km(
        accidents_df, tables.segments, tables.lookups
    )


def density_grid(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count accidents per grid cell at three resolutions, for zoomable density maps."""
    return maps.build_density_grid(curate_accidents(spark, source, periods))


def hotspot_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Find accident hotspots of any shape, including those that span multiple highways."""
    accidents_df = inputs.accident_rows(Tables(spark, source), "latitude", "longitude")
    return maps.find_hotspot_clusters(accidents_df)


def secondary_accidents(spark: SparkSession, source: str) -> DataFrame:
    """Match accidents to a recent nearby incident whose traffic queue may have caused them."""
    tables = Tables(spark, source)
    return secondary.secondary_accidents(
        get_incidents(tables.occurrences), get_accident_keys(tables.details)
    )


def severity_by_concessionaire(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count accidents, injuries and deaths by operator and severity category."""
    return breakdowns.aggregate_severity_by_concessionaire(
        curate_accidents(spark, source, periods)
    )


def jurisdiction_summary(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count yearly accidents by severity category for each jurisdiction and regional office."""
    return breakdowns.summarise_by_jurisdiction(
        curate_accidents(spark, source, periods)
    )


def region_municipality_totals(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count accidents and casualties per municipality, with region subtotals and a grand total."""
    return breakdowns.rollup_by_region_and_municipality(
        curate_accidents(spark, source, periods)
    )


def conditions_cube(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Build a cube of accident metrics by weather, visibility and lighting, with all subtotals."""
    return breakdowns.build_conditions_cube(curate_accidents(spark, source, periods))


def class_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Compute accident counts and fatality rates by class and subclass."""
    tables = Tables(spark, source)
    keys_df = add_casualty_counts(
        get_incident_keys(tables.occurrences), tables.victims, tables.lookups
    )
    details_df = inputs.get_details_for_keys(
        tables, keys_df, LOOKUP_COLUMNS["class"], LOOKUP_COLUMNS["subclass"]
    )
    return circumstances.aggregate_by_class(details_df, tables.lookups)


def leading_causes(spark: SparkSession, source: str) -> DataFrame:
    """Find each operator's top probable causes, covering 80% of accidents with a reported cause."""
    tables = Tables(spark, source)
    details_df = inputs.get_details_for_keys(
        tables, get_incident_keys(tables.occurrences), LOOKUP_COLUMNS["cause"]
    )
    return circumstances.find_leading_causes(details_df, tables.lookups)


def road_condition_risk(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute the relative risk of an accident being fatal under each road condition."""
    return circumstances.compute_road_condition_risk(
        curate_accidents(spark, source, periods)
    )


def risky_condition_sets(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Find frequent condition sets with an elevated share of casualty accidents."""
    return circumstances.find_risky_condition_sets(
        curate_accidents(spark, source, periods)
    )


def vehicle_type_severity(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate accident frequency and severity by vehicle type."""
    tables = Tables(spark, source)
    type_counts_df = involvement.count_vehicles_by_type(tables.vehicles, tables.lookups)
    return vehicles.aggregate_severity_by_vehicle_type(
        inputs.get_distinct_accidents(tables), type_counts_df
    )


def vehicle_pair_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often vehicle types co-occur in accidents, and how often those are fatal."""
    tables = Tables(spark, source)
    vehicle_counts_df = involvement.collect_vehicle_counts(
        tables.vehicles, tables.lookups
    )
    return vehicles.build_vehicle_pair_matrix(
        inputs.get_distinct_accidents(tables), vehicle_counts_df
    )


def unpack_vehicle_summary(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Parse the published vehicle summaries into yearly counts per vehicle type."""
    return vehicles.parse_vehicle_summary(curate_accidents(spark, source, periods))


def approx_distinct_sites(
    spark: SparkSession,
    source: str,
    periods: Periods = DEFAULT_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Write an HLL sketch per operator and year, and estimate distinct km sites with incidents."""
    occurrences_df = Tables(spark, source).checked(["occurrences"]).occurrences
    target = FolderTarget(
        spark, output or new_scratch_path(spark, "sketches"), "site_sketches"
    )
    target.replace(sketches.build_site_sketches(get_incidents(occurrences_df), periods))
    return sketches.estimate_distinct_sites(target.read())


def approx_location_error_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-operator quantiles of the distance from reported coordinates to the km post."""
    tables = Tables(spark, source)
    return sketches.estimate_location_error_quantiles(
        get_incidents(tables.occurrences), get_km_posts(tables.markers)
    )


def approx_frequent_phrases(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the most frequent values in raw free-text columns, as lookup table candidates."""
    return sketches.estimate_frequent_phrases(Tables(spark, source).details)
