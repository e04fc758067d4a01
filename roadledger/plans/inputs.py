"""Shared input DataFrames for audits, analyses and models.

Callers specify the columns they need. Rows are projected to those columns and deduplicated before
any join, so heavily duplicated records are reduced on the map side.
"""

from pyspark.sql import DataFrame

from roadledger.operators import incidents
from roadledger.operators.extract import get_accident_keys, filter_finalised
from roadledger.operators.joins import skew_join, join_summaries
from roadledger.schemas import KEY
from roadledger.sources.tables import Tables


def accident_rows(tables: Tables, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of in-scope occurrences with a finalised accident detail."""
    return incidents.get_accident_rows(
        tables.occurrences, get_accident_keys(tables.details), columns
    )


def get_casualties_by_key(tables: Tables) -> DataFrame:
    """Return one row of ``injured`` and ``deaths`` per key with a finalised accident detail."""
    return incidents.add_casualty_counts(
        get_accident_keys(tables.details), tables.victims, tables.lookups
    )


def get_accident_rows_with_casualties(tables: Tables, *columns: str) -> DataFrame:
    """Return ``accident_rows`` with the ``injured`` and ``deaths`` counts of each row's key."""
    return incidents.get_accident_rows(
        tables.occurrences, get_casualties_by_key(tables), columns
    )


def get_distinct_accidents(tables: Tables) -> DataFrame:
    """Return one row per key in ``accident_rows``, with its ``injured`` and ``deaths`` counts."""
    return join_summaries(
        get_casualties_by_key(tables), incidents.get_incident_keys(tables.occurrences)
    )


def get_details_for_keys(
    tables: Tables, keys_df: DataFrame, *columns: str
) -> DataFrame:
    """Join ``columns`` of the finalised details onto ``keys_df``, which must have unique keys."""
    return skew_join(
        filter_finalised(tables.details).select(*KEY, *columns).distinct(), keys_df, KEY
    )
