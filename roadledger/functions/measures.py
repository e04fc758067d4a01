"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide


def total(name: str) -> Column:
    """Sum a column, keeping its name. Returns 0 for empty or all-null input."""
    return coalesce(F.sum(name), lit(0)).alias(name)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``; null if ``previous`` is 0 or null."""
    return try_divide(current - previous, previous)


def report_metrics() -> list[Column]:
    """Return accident, injury and fatality aggregates for curated data with one row per accident."""
    return [count("*").alias("acidentes"), total("feridos"), total("vitima_fatal")]


def report_totals() -> list[Column]:
    """Return aggregates that roll up ``report_metrics`` across groups."""
    return [total("acidentes"), total("feridos"), total("vitima_fatal")]
