"""Incident and accident datasets for analyses, built directly from the source tables.

An *incident* is an in-scope occurrence row, of any date. An *accident row* is an incident whose
key has a finalised accident detail. A key may have several such rows, so analyses count distinct
keys. This avoids the double counting present in the curated table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from roadledger.functions import scope, severity
from roadledger.functions.chainage import written_km
from roadledger.functions.geo import Point, is_valid_point
from roadledger.functions.measures import total
from roadledger.functions.temporal import calendar_day, moment
from roadledger.functions.text import to_number
from roadledger.operators.evaluation import compute_once
from roadledger.operators.extract import in_date_range
from roadledger.operators.involvement import classify_victims
from roadledger.operators.joins import skew_join, join_summaries
from roadledger.operators.lookups import Lookups
from roadledger.periods import to_date_int
from roadledger.schemas import KEY

ROAD_LOCATION_COLUMNS = ["highway", "num_km"]

# Maps each derived column to its parser and raw source columns.
_DERIVED_COLUMNS = {
    "highway": (lambda col: col, ["nome_reduzido_rodovia"]),
    "km": (written_km, ["num_km", "qtd_complemento"]),
    "day": (calendar_day, ["data_ocorrencia"]),
    "moment": (moment, ["data_ocorrencia", "hora_ocorrencia"]),
    "latitude": (to_number, ["cod_latitude"]),
    "longitude": (to_number, ["cod_longitude"]),
}


def add_derived_columns(occurrences: DataFrame) -> DataFrame:
    """Derive ``highway``, ``km``, ``day``, ``moment`` and coordinates from the raw columns.

    Each column is added only if its source columns exist, and is null where they cannot be parsed.
    Spark prunes any that the job does not use.
    """
    available_cols = set(occurrences.columns)
    return occurrences.withColumns(
        {
            name: parse(*map(F.col, raw_cols))
            for name, (parse, raw_cols) in _DERIVED_COLUMNS.items()
            if available_cols.issuperset(raw_cols)
        }
    )


def reported_point() -> Point:
    """Return the coordinate columns added by ``add_derived_columns``."""
    return F.col("latitude"), F.col("longitude")


def has_valid_coordinates() -> Column:
    """Return a predicate that is true when an occurrence's derived coordinates are valid."""
    return is_valid_point(reported_point())


def get_incidents(occurrences: DataFrame) -> DataFrame:
    """Return the in-scope occurrence rows with derived columns added."""
    return add_derived_columns(occurrences.filter(scope.in_scope()))


def filter_days_between(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Keep rows with a valid day in the inclusive range. The range is pushed down to the scan."""
    in_range = in_date_range(df, to_date_int(start_date), to_date_int(end_date))
    return in_range.filter(F.col("day").isNotNull())


def filter_valid_points(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates."""
    return compute_once(df, "latitude", "longitude").filter(has_valid_coordinates())


def filter_valid_timestamps(df: DataFrame) -> DataFrame:
    """Keep rows whose date and time are both valid."""
    return compute_once(df, "moment").filter(F.col("moment").isNotNull())


def get_incident_keys(occurrences: DataFrame) -> DataFrame:
    """Return the distinct keys that have an in-scope occurrence row."""
    return occurrences.filter(scope.in_scope() & scope.has_key()).select(KEY).distinct()


def add_casualty_counts(
    keys: DataFrame, victims: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add ``injured`` and ``deaths`` counts to ``keys``, which must be distinct."""
    severity_col = F.col("severity")
    casualties = (
        classify_victims(victims, lookups)
        .filter(severity_col.isin(*severity.INJURY_SEVERITIES, severity.FATAL_SEVERITY))
        .groupBy(KEY)
        .agg(
            count_if(severity_col != severity.FATAL_SEVERITY).alias("injured"),
            count_if(severity_col == severity.FATAL_SEVERITY).alias("deaths"),
        )
    )
    return join_summaries(keys, casualties, "left").fillna(
        0, subset=["injured", "deaths"]
    )


def get_accident_rows(
    occurrences: DataFrame, accident_keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join incidents to the distinct ``accident_keys``, keeping any extra columns on the keys.

    Incidents are pruned to the key and the columns needed for ``columns`` (raw or derived), then
    deduplicated before the join.
    """
    dependencies = {name: raw_cols for name, (_, raw_cols) in _DERIVED_COLUMNS.items()}
    raw_cols = [source for name in columns for source in dependencies.get(name, [name])]
    deduplicated = (
        occurrences.filter(scope.in_scope())
        .select(*dict.fromkeys([*KEY, *raw_cols]))
        .distinct()
    )
    return add_derived_columns(skew_join(deduplicated, accident_keys, KEY))


def count_distinct_accidents(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the distinct keys in each group as ``accidents``."""
    deduplicated = df.select(*dict.fromkeys([*KEY, *group_cols])).distinct()
    return deduplicated.groupBy(*group_cols).agg(count("*").alias("accidents"))


def casualty_aggregates() -> list[Column]:
    """Return aggregate expressions for accidents, fatal accidents, injured and deaths.

    Assumes each key occurs once per group.
    """
    return [
        count("*").alias("accidents"),
        count_if(F.col("deaths") > 0).alias("fatal_accidents"),
        total("injured"),
        total("deaths"),
    ]


def count_casualties(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``casualty_aggregates`` for each group, counting each key once per group."""
    deduplicated = df.select(
        *dict.fromkeys([*KEY, *group_cols, "injured", "deaths"])
    ).distinct()
    return deduplicated.groupBy(*group_cols).agg(*casualty_aggregates())
