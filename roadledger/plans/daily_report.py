"""Daily report of accidents, injuries and deaths per operator, with a total row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lit, row_number, when

from roadledger import schemas
from roadledger.functions.measures import report_metrics, report_totals
from roadledger.functions.temporal import explode_days
from roadledger.operators.constants import single_row_df
from roadledger.sinks.versioned import VersionedTable, partition_by_year

TOTAL = "TOTAL"

_ARCHIVE_SCHEMA = schemas.struct(
    report_day=schemas.DATE,
    is_total=schemas.BOOLEAN,
    concessionaria=schemas.STRING,
    acidentes=schemas.LONG,
    feridos=schemas.LONG,
    vitima_fatal=schemas.LONG,
)


def summarise_by_operator(curated_df: DataFrame) -> DataFrame:
    """Aggregate the report metrics by operator."""
    return curated_df.groupBy("concessionaria").agg(*report_metrics())


def _append_total_rows(lines_df: DataFrame, report_keys_df: DataFrame) -> DataFrame:
    """Append a total row for each report in ``report_keys_df``, including reports with no lines."""
    is_total = col("is_total")
    exploded_df = lines_df.withColumn("is_total", explode(lit([False, True])))
    zeros_df = report_keys_df.withColumn("is_total", lit(True))
    label = (
        when(is_total, TOTAL).otherwise(col("concessionaria")).alias("concessionaria")
    )
    return (
        exploded_df.unionByName(zeros_df, allowMissingColumns=True)
        .groupBy(*report_keys_df.columns, is_total, label)
        .agg(*report_totals())
    )


def build_daily_report(curated_day_df: DataFrame) -> DataFrame:
    """Build one day's report as numbered lines, sorted by operator name with the total last."""
    lines_df = _append_total_rows(
        summarise_by_operator(curated_day_df),
        single_row_df(curated_day_df.sparkSession),
    )
    # Only one row per operator remains, so an unpartitioned window is safe.
    line_no = row_number().over(Window.orderBy("is_total", "concessionaria"))
    return lines_df.select(line_no.alias("line_no"), *lines_df.drop("is_total").columns)


def build_daily_reports(
    curated_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build the report for every day from ``start_date`` to ``end_date`` in a single pass."""
    lines_df = (
        curated_df.filter(col("data").between(start_date, end_date))
        .groupBy(col("data").alias("report_day"), "concessionaria")
        .agg(*report_metrics())
    )
    days_df = single_row_df(curated_df.sparkSession).select(
        explode_days(start_date, end_date).alias("report_day")
    )
    return _append_total_rows(lines_df, days_df)


def report_archive(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the versioned table of archived daily reports."""
    return VersionedTable(
        spark, folder, _ARCHIVE_SCHEMA, partition_by_year("report_day")
    )


def backfill_reports(
    archive: VersionedTable, curated_df: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite the archived reports from ``start_date`` to ``end_date``, preserving other days."""
    years = range(start_date.year, end_date.year + 1)
    retained_df = archive.read(years).filter(
        ~col("report_day").between(start_date, end_date)
    )
    archive.replace_partitions(
        retained_df.unionByName(build_daily_reports(curated_df, start_date, end_date)),
        years,
    )
