"""Victim severity levels and accident severity categories."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Maps each severity in the victim lookup to its published count column.
SEVERITY_COUNT_COLUMNS = {
    "ILESA": "vitima_ilesa",
    "LEVE": "vitima_leve",
    "MODERADA": "vitima_moderada",
    "GRAVE": "vitima_grave",
    "FATAL": "vitima_fatal",
    "SEMINFO": "vitimas_sem_info",
}
INJURY_SEVERITIES = ["LEVE", "MODERADA", "GRAVE"]
FATAL_SEVERITY = "FATAL"

# The published accident categories.
FATAL_ACCIDENT = "ACIDENTE FATAL"
INJURY_ACCIDENT = "ACIDENTE COM FERIDOS"
VICTIMLESS_ACCIDENT = "ACIDENTE SEM VITIMAS"


def injured_total() -> Column:
    """Sum the slight, moderate and serious injury counts; 0 if there are no victims."""
    slight, moderate, serious = (
        col(SEVERITY_COUNT_COLUMNS[severity]) for severity in INJURY_SEVERITIES
    )
    return coalesce(slight + moderate + serious, lit(0))


def severity_category(deaths: Column, injured: Column) -> Column:
    """Classify an accident by severity. Uninjured and unknown-severity victims have no effect."""
    return (
        when(deaths > 0, FATAL_ACCIDENT)
        .when(injured > 0, INJURY_ACCIDENT)
        .otherwise(VICTIMLESS_ACCIDENT)
    )
