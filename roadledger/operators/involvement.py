"""Aggregation of vehicles and victims to one row per occurrence.

A vehicle or victim counts once for every occurrence row that its key has in the year. A row-level
join would fan out on heavily duplicated keys, so both sides are pre-aggregated and the counts are
multiplied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    transform,
)

from roadledger.functions import scope
from roadledger.functions.severity import (
    SEVERITY_COUNT_COLUMNS,
    injured_total,
    severity_category,
)
from roadledger.functions.text import normalise_label
from roadledger.operators.extract import (
    get_accident_keys,
    filter_finalised,
    filter_periods,
)
from roadledger.operators.joins import join_summaries
from roadledger.operators.lookups import Lookups, Recoding
from roadledger.periods import Periods
from roadledger.schemas import KEY, YEAR_KEY

VICTIM_COUNT_COLUMNS = list(SEVERITY_COUNT_COLUMNS.values())


def get_occurrence_years(occurrences: DataFrame, periods: Periods) -> DataFrame:
    """Count occurrence rows per year and key, and flag whether any of them is in scope."""
    return (
        filter_periods(occurrences.filter(scope.has_key()), periods)
        .groupBy(YEAR_KEY)
        .agg(F.count("*").alias("copies"), bool_or(scope.in_scope()).alias("in_scope"))
    )


def get_accident_years(
    occurrences: DataFrame, details: DataFrame, periods: Periods
) -> DataFrame:
    """Return the rows of ``get_occurrence_years`` that are published as accidents."""
    in_scope = (
        get_occurrence_years(occurrences, periods).filter("in_scope").drop("in_scope")
    )
    return join_summaries(in_scope, get_accident_keys(details))


def filter_labelled_vehicles(vehicles: DataFrame) -> DataFrame:
    """Keep vehicles whose group is neither null nor empty. Whitespace-only groups are kept."""
    return vehicles.filter(col("desc_grupo_veic_concessionaria") != "")


def classify_vehicles(vehicles: DataFrame, lookups: Lookups) -> DataFrame:
    """Return finalised, labelled vehicles with their canonical ``vehicle_type``."""
    group_label = normalise_label(col("desc_grupo_veic_concessionaria"))
    labelled = filter_labelled_vehicles(filter_finalised(vehicles))
    return lookups.recode(labelled, {"vehicle_type": Recoding("vehicle", group_label)})


def count_vehicles_by_type(vehicles: DataFrame, lookups: Lookups) -> DataFrame:
    """Count ``vehicles`` per key and ``vehicle_type``."""
    by_type = classify_vehicles(vehicles, lookups).groupBy(*KEY, "vehicle_type")
    return by_type.agg(F.count("*").alias("vehicles"))


def collect_vehicle_counts(vehicles: DataFrame, lookups: Lookups) -> DataFrame:
    """Collect each key's counts into a ``fleet`` array with one entry per type, sorted by type."""
    entries = sort_array(collect_list(struct("vehicle_type", "vehicles")))
    return (
        count_vehicles_by_type(vehicles, lookups)
        .groupBy(KEY)
        .agg(entries.alias("fleet"))
    )


def _format_vehicle_counts() -> Column:
    def format_entry(entry: Column) -> Column:
        count = entry["vehicles"] * col("copies")
        return concat(entry["vehicle_type"], lit("="), count.cast("string"))

    return array_join(transform("fleet", format_entry), "|")


def summarise_vehicles(
    year_keys: DataFrame, vehicles: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return a ``TYPE=count|...`` summary and total for each year and key that has vehicles.

    ``year_keys`` comes from ``get_occurrence_years``.
    """
    vehicle_count = aggregate(
        "fleet", lit(0).cast("long"), lambda acc, entry: acc + entry["vehicles"]
    )
    return join_summaries(year_keys, collect_vehicle_counts(vehicles, lookups)).select(
        *YEAR_KEY,
        _format_vehicle_counts().alias("veiculos_envolvidos"),
        (vehicle_count * col("copies")).alias("vehicles"),
    )


def attach_vehicles(
    year_keys: DataFrame, vehicles: DataFrame, lookups: Lookups
) -> DataFrame:
    """Add the vehicle summary to ``year_keys``. It is null for keys without vehicles."""
    joined = join_summaries(
        year_keys, collect_vehicle_counts(vehicles, lookups), "left"
    )
    return joined.withColumn("veiculos_envolvidos", _format_vehicle_counts()).drop(
        "fleet"
    )


def classify_victims(victims: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``severity`` to finalised victims. Those without one are excluded from all counts."""
    # Unmatched codes keep their raw value, which the filter rejects. If they became null, Spark
    # would push the filter down to the lookup table, causing an extra scan and broadcast.
    severity_recoding = Recoding("victim", col("cod_situacao"))
    classified = lookups.recode(
        filter_finalised(victims), {"severity": severity_recoding}
    )
    return classified.filter(col("severity").isin(*SEVERITY_COUNT_COLUMNS))


def attach_victims(
    year_keys: DataFrame, victims: DataFrame, lookups: Lookups, how: str = "left"
) -> DataFrame:
    """Add the six victim counts to ``year_keys``. They are null for keys without victims."""
    counts = [
        count_if(col("severity") == severity).alias(name)
        for severity, name in SEVERITY_COUNT_COLUMNS.items()
    ]
    joined = join_summaries(
        year_keys, classify_victims(victims, lookups).groupBy(KEY).agg(*counts), how
    )
    return joined.withColumns(
        {name: col(name) * col("copies") for name in VICTIM_COUNT_COLUMNS}
    )


def pivot_victims(
    year_keys: DataFrame, victims: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return victim counts by severity for each year and key that has victims.

    ``year_keys`` comes from ``get_occurrence_years``.
    """
    return attach_victims(year_keys, victims, lookups, "inner").select(
        *YEAR_KEY, *VICTIM_COUNT_COLUMNS
    )


def fill_missing_victim_counts(accidents: DataFrame) -> DataFrame:
    """Fill null victim counts with zero for accidents without victims."""
    return accidents.fillna(0, subset=VICTIM_COUNT_COLUMNS)


def classify_severity(
    year_keys: DataFrame, vehicles: DataFrame, victims: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return each accident's vehicle summary, victim counts, injured total and severity category.

    ``year_keys`` comes from ``get_accident_years``.
    """
    enriched = attach_victims(
        attach_vehicles(year_keys, vehicles, lookups), victims, lookups
    )
    return fill_missing_victim_counts(enriched).select(
        *YEAR_KEY,
        "veiculos_envolvidos",
        *VICTIM_COUNT_COLUMNS,
        injured_total().alias("feridos"),
        severity_category(col("vitima_fatal"), injured_total()).alias("categoria"),
    )
