"""Individual curation and publication steps, each run in isolation on a folder of source tables.

Use these to inspect a step's input and output when debugging a published value. They call the same
operators as the full pipeline.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger import schemas
from roadledger.functions import chainage, geo, scope, text
from roadledger.operators import (
    extract,
    involvement,
    location,
    network,
    projections,
    standardise,
)
from roadledger.periods import DEFAULT_PERIODS, Periods, to_date_int
from roadledger.plans import daily_report, queries
from roadledger.plans.curation import curate, curate_day, build_standardised_accidents
from roadledger.schemas import KEY, YEAR_KEY
from roadledger.sources.tables import Tables
from roadledger.storage import materialise

_VEHICLE_GROUP_COLUMN = "desc_grupo_veic_concessionaria"


def _select_accident_columns(
    spark: SparkSession, source: str, *raw: str, **derived: Column
) -> DataFrame:
    """Extract accidents and select their key plus the given raw and derived columns."""
    accidents = queries.extract_accidents(spark, source)
    return accidents.withColumns(derived).select(*YEAR_KEY, *raw, *derived)


def _get_accident_years(tables: Tables) -> DataFrame:
    return involvement.get_accident_years(
        tables.occurrences, tables.details, DEFAULT_PERIODS
    )


def filter_year_periods(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return occurrences that fall within a yearly period, tagged with that year."""
    return extract.filter_periods(Tables(spark, source).occurrences, periods)


def filter_date_range(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return occurrences whose integer date is in the covered range, including invalid dates."""
    start = to_date_int(periods.first_day)
    end = to_date_int(periods.last_day)
    return extract.in_date_range(Tables(spark, source).occurrences, start, end)


def filter_finalised(spark: SparkSession, source: str) -> DataFrame:
    """Return finalised occurrences."""
    return Tables(spark, source).occurrences.filter(scope.is_final())


def filter_in_scope(spark: SparkSession, source: str) -> DataFrame:
    """Return occurrences whose three flags allow publication."""
    return Tables(spark, source).occurrences.filter(scope.flags_allow_publication())


def filter_real_roads(spark: SparkSession, source: str) -> DataFrame:
    """Return occurrences with a non-placeholder highway."""
    return Tables(spark, source).occurrences.filter(scope.is_on_highway())


def filter_vehicle_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return vehicles whose group is populated."""
    return involvement.filter_labelled_vehicles(Tables(spark, source).vehicles)


def filter_concession_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return the segments of the regulator's concession roads."""
    return network.concession_segments(Tables(spark, source).segments)


def normalise_label(spark: SparkSession, source: str) -> DataFrame:
    """Return each vehicle's raw group and its normalised lookup key."""
    label = text.normalise_label(col(_VEHICLE_GROUP_COLUMN)).alias("label")
    return Tables(spark, source).vehicles.select(*KEY, _VEHICLE_GROUP_COLUMN, label)


def recode_vehicle(spark: SparkSession, source: str) -> DataFrame:
    """Return the group and harmonised type of each vehicle included in the counts."""
    tables = Tables(spark, source)
    return involvement.classify_vehicles(tables.vehicles, tables.lookups)


def count_vehicles_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Count finalised vehicle records by occurrence key and harmonised type."""
    tables = Tables(spark, source)
    return involvement.count_vehicles_by_type(tables.vehicles, tables.lookups)


def attach_vehicles(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's vehicle summary, or null if it has none."""
    tables = Tables(spark, source)
    joined = involvement.attach_vehicles(
        _get_accident_years(tables), tables.vehicles, tables.lookups
    )
    return joined.select(*YEAR_KEY, "veiculos_envolvidos")


def recode_victim(spark: SparkSession, source: str) -> DataFrame:
    """Return the condition code and severity of each victim included in the counts."""
    tables = Tables(spark, source)
    return involvement.classify_victims(tables.victims, tables.lookups)


def attach_victims(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's six victim counts, leaving missing counts as null."""
    tables = Tables(spark, source)
    joined = involvement.attach_victims(
        _get_accident_years(tables), tables.victims, tables.lookups
    )
    return joined.select(*YEAR_KEY, *involvement.VICTIM_COUNT_COLUMNS)


def default_victim_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's six victim counts, filling nulls with 0."""
    return involvement.fill_missing_victim_counts(attach_victims(spark, source))


def injured_total(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's three injury counts and their total."""
    return queries.classify_severity(spark, source).select(
        *YEAR_KEY, "vitima_leve", "vitima_moderada", "vitima_grave", "feridos"
    )


def severity_category(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's fatality and injury counts and the resulting severity category."""
    classified = queries.classify_severity(spark, source)
    return classified.select(*YEAR_KEY, "vitima_fatal", "feridos", "categoria")


def cast_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's reported coordinates as raw strings and numeric values."""
    latitude = col("cod_latitude")
    longitude = col("cod_longitude")
    numeric_columns = {
        "latitude": text.to_number(latitude),
        "longitude": text.to_number(longitude),
    }
    return _select_accident_columns(
        spark, source, "cod_latitude", "cod_longitude", **numeric_columns
    )


def join_km_markers(spark: SparkSession, source: str) -> DataFrame:
    """Join each accident to the coordinates of every marker matching its highway and km."""
    accidents = _select_accident_columns(
        spark, source, location.HIGHWAY_COLUMN, "num_km"
    )
    joined = location.join_km_markers(accidents, Tables(spark, source).markers)
    return joined.select(*accidents.columns, "lat", "lon")


def fill_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's reported and published coordinates."""
    accidents = queries.extract_accidents(spark, source)
    repaired = location.repair_coordinates(accidents, Tables(spark, source).markers)
    return repaired.select(
        *YEAR_KEY, "cod_latitude", "cod_longitude", "latitude", "longitude"
    )


def default_km_parts(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's whole km and complement, defaulting missing values to 0."""
    km_parts = {
        name: chainage.km_part(col(name)) for name in ("num_km", "qtd_complemento")
    }
    return _select_accident_columns(spark, source, **km_parts)


def compose_km(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's km parts, published km and km with the complement read as metres."""
    km_parts = col("num_km"), col("qtd_complemento")
    km_columns = {
        "km": chainage.written_km(*km_parts),
        "metre_km": chainage.metre_km(*km_parts),
    }
    return _select_accident_columns(
        spark, source, "num_km", "qtd_complemento", **km_columns
    )


def road_km_label(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's highway, whole km and combined highway-km label."""
    label = chainage.road_km_label(col(location.HIGHWAY_COLUMN), col("num_km"))
    return _select_accident_columns(
        spark, source, location.HIGHWAY_COLUMN, "num_km", rodovia_km=label
    )


def accident_length_key(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's highway and road-length key."""
    key = chainage.accident_length_key(
        col("cod_concessionaria"), col(location.HIGHWAY_COLUMN)
    )
    return _select_accident_columns(
        spark, source, location.HIGHWAY_COLUMN, id_extensao=key
    )


def network_length_key(spark: SparkSession, source: str) -> DataFrame:
    """Return each segment's lot, highway and road-length key."""
    key = chainage.network_length_key(col("lote"), col("rodovia")).alias("id_extensao")
    return Tables(spark, source).segments.select("lote", "rodovia", key)


def normalise_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return segments with the normalised highway name used as the join key for accidents."""
    return network.normalise_segments(Tables(spark, source).segments)


def join_road_segments(spark: SparkSession, source: str) -> DataFrame:
    """Join each accident to the bounds and areas of every segment that contains its km."""
    km = chainage.written_km(col("num_km"), col("qtd_complemento"))
    accidents = _select_accident_columns(
        spark, source, location.HIGHWAY_COLUMN, "nome_municipio", km=km
    )
    return location.join_road_segments(accidents, Tables(spark, source).segments)


def fill_municipality(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's reported and resolved municipality after the segment join."""
    filled = location.fill_municipality(join_road_segments(spark, source))
    return filled.select(*YEAR_KEY, "nome_municipio", "municipio")


def parse_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw integer date and parsed date."""
    return queries.parse_date_time(spark, source).select(
        *YEAR_KEY, "data_ocorrencia", "data"
    )


def parse_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw time string and parsed time of day."""
    return queries.parse_date_time(spark, source).select(
        *YEAR_KEY, "hora_ocorrencia", "hora"
    )


def lighting_label(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's lighting flag and its published label."""
    label = text.lighting_label(col("ind_iluminacao"))
    return _select_accident_columns(spark, source, "ind_iluminacao", iluminacao=label)


def _recode_column(spark: SparkSession, source: str, lookup: str) -> DataFrame:
    recoding = {"label": standardise.label_recoding(lookup)}
    recoded = Tables(spark, source).lookups.recode(
        queries.extract_accidents(spark, source), recoding
    )
    raw_value = col(standardise.LOOKUP_COLUMNS[lookup]).cast("string").alias("typed")
    return recoded.select(*YEAR_KEY, raw_value, "label")


def recode_concessionaire(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's operator code and its published label."""
    return _recode_column(spark, source, "concessionaire")


def recode_direction(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw direction and its published label."""
    return _recode_column(spark, source, "direction")


def recode_location(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw location on the road and its published label."""
    return _recode_column(spark, source, "location")


def recode_cause(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's cause code and its published label."""
    return _recode_column(spark, source, "cause")


def recode_weather(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw weather value and its published label."""
    return _recode_column(spark, source, "weather")


def recode_road_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw road profile (slope) and its published label."""
    return _recode_column(spark, source, "road_profile")


def recode_visibility(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw visibility value and its published label."""
    return _recode_column(spark, source, "visibility")


def recode_class(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw class and its published label."""
    return _recode_column(spark, source, "class")


def recode_subclass(spark: SparkSession, source: str) -> DataFrame:
    """Return each accident's raw type and its published subclass."""
    return _recode_column(spark, source, "subclass")


def rename_columns(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return standardised accidents with published column names, before the final projection."""
    return build_standardised_accidents(Tables(spark, source), periods)


def project_curated(spark: SparkSession, source: str) -> DataFrame:
    """Select the 58 published columns of the curated table."""
    return queries.curate_accidents(spark, source).select(schemas.PUBLISHED.names)


def union_years(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Curate the closed years and the latest year separately, then union the results."""
    tables = Tables(spark, source)
    closed_years = periods.years[:-1]
    latest_year = periods.years[-1:]
    batches = [
        Periods(years, periods.as_of) for years in (closed_years, latest_year) if years
    ]
    return projections.union_by_name(curate(tables, batch) for batch in batches)


def project_open_data(spark: SparkSession, source: str) -> DataFrame:
    """Return the open data rows without writing them."""
    return projections.project_open_data(queries.curate_accidents(spark, source))


def project_bi(spark: SparkSession, source: str) -> DataFrame:
    """Return the BI table rows without writing them."""
    return projections.project_bi(queries.curate_accidents(spark, source))


def row_index(spark: SparkSession, source: str) -> DataFrame:
    """Return the curated rows with the row index used in the spatial table."""
    curated = materialise(queries.curate_accidents(spark, source), "curated")
    return projections.add_row_index(curated)


def filter_valid_coordinates(spark: SparkSession, source: str) -> DataFrame:
    """Return the curated rows with non-null coordinates, as used in the spatial table."""
    return projections.drop_null_coordinates(queries.curate_accidents(spark, source))


def point_geometry(spark: SparkSession, source: str) -> DataFrame:
    """Return the coordinates and EWKT point geometry of each spatial table row."""
    geometry = geo.to_ewkt_point((col("latitude"), col("longitude"))).alias("geometry")
    points = filter_valid_coordinates(spark, source)
    return points.select("concessionaria", "id_mits", "latitude", "longitude", geometry)


def filter_previous_day(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return yesterday's curated rows, the input to the daily report."""
    return curate_day(Tables(spark, source), periods, periods.yesterday)


def daily_summary(
    spark: SparkSession, source: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the per-operator rows of the daily report, without the total row."""
    return daily_report.summarise_by_operator(
        filter_previous_day(spark, source, periods)
    )
