"""Build the curated accident table, the source of all published outputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadledger.functions import scope
from roadledger.functions.chainage import accident_length_key
from roadledger.functions.text import clean, remove_spaces
from roadledger.operators import extract, involvement, joins, location, standardise
from roadledger.operators.bundles import pack_string_columns, unpack_string_columns
from roadledger.operators.crowding import has_hot_key
from roadledger.operators.evaluation import compute_once
from roadledger.operators.key_filter import KeyFilter
from roadledger.operators.ordered import sorted_distinct
from roadledger.operators.sizing import coalesce_if_small
from roadledger.periods import Periods, to_date_int
from roadledger.schemas import CURATED, KEY, YEAR_KEY
from roadledger.sources.tables import FACTS, UNDATED_FACTS, Tables
from roadledger.storage import materialise

# Text columns that are cleaned last, because matching and fallbacks need their raw values.
_FINAL_CLEANUP_COLUMNS = [
    "rodovia",
    "rodovia_km",
    "id_extensao",
    "veiculos_envolvidos",
    "municipio",
    "regiao_administrativa",
    "regional_der",
    "jurisdicao",
]


@dataclass(frozen=True)
class Corrections:
    """Fixes for known data issues. All are opt-in because they change previously published figures.

    Attributes:
        metre_km: read the km complement as metres, so that 12 with 50 is 12.05 rather than 12.5.
        pad_times: restore dropped leading zeros, so that ``13005`` is 01:30:05.
        lot_labels: prefix ``id_extensao`` with the lot instead of digits of the operator code.
        one_segment: keep only the first segment when several contain the km.
        one_marker: keep only the first marker when a km is listed several times.
        count_once: count each vehicle or victim once, even if its occurrence is duplicated.
    """

    metre_km: bool = False
    pad_times: bool = False
    lot_labels: bool = False
    one_segment: bool = False
    one_marker: bool = False
    count_once: bool = False

    @classmethod
    def all(cls) -> Corrections:
        """Return an instance with every correction enabled."""
        return cls(**{field.name: True for field in fields(cls)})


NO_CORRECTIONS = Corrections()


def curate(
    tables: Tables, periods: Periods, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Return the distinct published rows of all accidents in ``periods``, with ``source_year``.

    An accident has several rows if its source rows, markers or segments conflict. Occurrences and
    details are each standardised and deduplicated before the join, so duplicates do not fan out
    and the result is distinct without another shuffle. Keys are counted eagerly to detect skew.
    With no hot key, each side is shuffled once; otherwise each join gets its own shuffles, so that
    skewed partitions can be split.
    """
    curated_df = _build_accidents(tables, periods, corrections, CURATED.names)
    # The operator code is not published, so two codes sharing a label can still produce duplicates.
    return (
        curated_df
        if tables.lookups.keeps_codes_apart("concessionaire")
        else curated_df.distinct()
    )


def build_standardised_accidents(tables: Tables, periods: Periods) -> DataFrame:
    """Return the distinct ``curate`` rows before the final projection drops the two km parts."""
    output_cols = [*CURATED.names, "num_km", "qtd_complemento"]
    return _build_accidents(tables, periods, NO_CORRECTIONS, output_cols)


def _build_accidents(
    tables: Tables,
    periods: Periods,
    corrections: Corrections,
    output_cols: Sequence[str],
) -> DataFrame:
    is_skewed = has_hot_key([tables.occurrences, tables.details], KEY)
    occurrences_df = _select_and_pack(
        _prepare_occurrences(tables, periods, corrections, is_skewed), output_cols
    )
    details_df = _select_and_pack(_prepare_details(tables), output_cols)
    if is_skewed:
        joined_df = joins.skew_join(
            occurrences_df.distinct(), details_df.distinct(), KEY
        )
    else:
        details_df = details_df.repartition(*KEY)
        joined_df = joins.join_summaries(
            sorted_distinct(occurrences_df), sorted_distinct(details_df)
        )
    return unpack_string_columns(joined_df).select(*output_cols)


def _prepare_occurrences(
    tables: Tables, periods: Periods, corrections: Corrections, is_skewed: bool
) -> DataFrame:
    """Build each accident's time, location, vehicle and victim columns. Step order matters."""
    lookups = tables.lookups
    accident_years_df = involvement.get_accident_years(
        tables.occurrences, tables.details, periods
    )
    if corrections.count_once:
        accident_years_df = accident_years_df.withColumn("copies", lit(1))
    involvement_df = involvement.classify_severity(
        accident_years_df, tables.vehicles, tables.victims, lookups
    )
    df = pack_string_columns(
        extract.filter_publishable_occurrences(tables.occurrences, periods)
    )
    if is_skewed:
        df = unpack_string_columns(
            joins.join_before_grouping(df, involvement_df, YEAR_KEY)
        )
    else:
        df = unpack_string_columns(joins.join_on_year_and_key(df, involvement_df))

    # Duplicate markers and segments would only add rows that are deduplicated downstream.
    markers_df = coalesce_if_small(tables.markers.drop("lote")).distinct()
    segments_df = coalesce_if_small(tables.segments).distinct()
    if corrections.one_marker:
        markers_df = location.deduplicate_markers(tables.markers)
    df = location.repair_coordinates(df, markers_df)
    df = location.add_linear_reference(df, corrections.metre_km)
    df = location.locate_on_network(df, segments_df, corrections.one_segment)

    df = df.withColumn("rodovia", col(location.HIGHWAY_COLUMN))
    df = standardise.clean_columns(df, _FINAL_CLEANUP_COLUMNS)
    df = standardise.harmonise_labels(df, lookups)
    df = standardise.standardise_text(
        standardise.parse_date_time(df, corrections.pad_times)
    )
    if corrections.lot_labels:
        highway = remove_spaces(col(location.HIGHWAY_COLUMN))
        lot_length_key = accident_length_key(col("concessionaria"), highway)
        df = df.withColumn("id_extensao", clean(lot_length_key))
    return standardise.rename_columns(df, keep=KEY)


def _prepare_details(tables: Tables) -> DataFrame:
    """Standardise the finalised details, which describe each accident and its conditions."""
    df = standardise.harmonise_labels(
        extract.filter_finalised(tables.details), tables.lookups, skip=KEY
    )
    # The generator splits Spark's generated method, which is otherwise too large to JIT-compile.
    df = standardise.standardise_text(compute_once(df, "iluminacao"))
    return standardise.rename_columns(df, keep=KEY).drop("concessionaria", "id_mits")


def _select_and_pack(df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    return pack_string_columns(
        df.select(*KEY, *(name for name in df.columns if name in output_cols))
    )


def restrict_to_keys(
    tables: Tables, keys_df: DataFrame, fact_names: Sequence[str] = FACTS
) -> Tables:
    """Filter the named fact tables to the keys in ``keys_df``, to curate part of a large source.

    The keys are materialised first. The fact tables are then filtered during the scan, which needs
    no shuffle as long as the key set is small.
    """
    key_filter = KeyFilter(materialise(keys_df.select(KEY).distinct(), "keys"))
    return tables.replacing(
        **{name: key_filter.matching(getattr(tables, name)) for name in fact_names}
    )


def curate_year(
    tables: Tables, year: int, as_of: date, corrections: Corrections = NO_CORRECTIONS
) -> DataFrame:
    """Curate a single year without processing the undated facts of other years."""
    period = Periods((year,), as_of)
    keys_df = extract.filter_publishable_occurrences(tables.occurrences, period)
    year_tables = restrict_to_keys(tables, keys_df, UNDATED_FACTS)
    return curate(year_tables, period, corrections)


def curate_day(tables: Tables, periods: Periods, day: date) -> DataFrame:
    """Return the curated rows of a single day without curating the other days."""
    date_int = to_date_int(day)
    day_df = extract.in_date_range(tables.occurrences, date_int, date_int).filter(
        scope.in_scope()
    )
    # A key's rows on other days of the same year still multiply its vehicle and victim counts.
    year_df = extract.in_date_range(tables.occurrences, *periods.bounds(day.year))
    filtered_tables = restrict_to_keys(tables.replacing(occurrences=year_df), day_df)
    return curate(filtered_tables, periods).filter(col("data") == day)
