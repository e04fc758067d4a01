"""Filters and joins that extract the source rows for a run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadledger.functions import scope
from roadledger.functions.temporal import source_year
from roadledger.operators.joins import skew_join
from roadledger.periods import Periods
from roadledger.schemas import KEY, YEAR_KEY

_SELECTION_COLUMNS = [
    "cod_status",
    "ind_relatorio_concessionaria",
    "ind_fora_concessao",
    "ind_nao_localizado",
]


def in_date_range(occurrences: DataFrame, start_date: int, end_date: int) -> DataFrame:
    """Filter occurrences to an inclusive date range, given as ``yyyyMMdd`` integers."""
    return occurrences.filter(col("data_ocorrencia").between(start_date, end_date))


def filter_periods(occurrences: DataFrame, periods: Periods) -> DataFrame:
    """Filter occurrences to ``periods`` and add the period's year as ``source_year``."""
    date_int = col("data_ocorrencia")
    return occurrences.filter(periods.hold(date_int)).withColumn(
        "source_year", source_year(date_int)
    )


def filter_finalised(facts: DataFrame) -> DataFrame:
    """Keep the finalised fact rows that have a key, and drop the status column."""
    return facts.filter(scope.is_final() & scope.has_key()).drop("cod_status")


def get_accident_keys(details: DataFrame) -> DataFrame:
    """Return the distinct keys that have a finalised accident detail."""
    return filter_finalised(details).select(KEY).distinct()


def filter_publishable_occurrences(
    occurrences: DataFrame, periods: Periods
) -> DataFrame:
    """Keep in-scope occurrences within ``periods``, and drop columns used only for filtering."""
    return filter_periods(occurrences.filter(scope.in_scope()), periods).drop(
        *_SELECTION_COLUMNS
    )


def extract_accidents(
    occurrences: DataFrame, details: DataFrame, periods: Periods
) -> DataFrame:
    """Inner join finalised accident details to publishable occurrences on the occurrence key."""
    joined = skew_join(
        filter_finalised(details),
        filter_publishable_occurrences(occurrences, periods),
        KEY,
    )
    return joined.select(
        *YEAR_KEY, *(name for name in joined.columns if name not in YEAR_KEY)
    )


def extract_involved(
    involved: DataFrame, occurrences: DataFrame, periods: Periods
) -> DataFrame:
    """Return finalised vehicles or victims, once per matching occurrence row within ``periods``.

    The occurrence only supplies the date; its status and flags are ignored.
    """
    finalised = filter_finalised(involved)
    joined = skew_join(
        finalised, filter_periods(occurrences, periods).select(YEAR_KEY), KEY
    )
    return joined.select("source_year", *finalised.columns)
