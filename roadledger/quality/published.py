"""Data quality checks for the curated table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    substr,
)
from pyspark.sql.types import StructField

from roadledger import schemas
from roadledger.functions.measures import report_metrics
from roadledger.functions.text import is_informative, strip
from roadledger.operators.joins import skew_join
from roadledger.operators.sizing import broadcast_if_small
from roadledger.operators.standardise import LABEL_COLUMNS
from roadledger.storage import materialise


def audit_double_counts(curated: DataFrame) -> DataFrame:
    """Return accidents with multiple curated rows, and their overcounted casualties.

    Filters to the few duplicated keys first, because two distinct counts expand each row to three.
    """
    accident_key = ["source_year", "concessionaria", "id_mits"]
    coord_cols = ["latitude", "longitude"]
    location_cols = ["municipio", "regiao_administrativa", "regional_der", "jurisdicao"]
    df = materialise(
        curated.select(
            *accident_key, *coord_cols, *location_cols, "feridos", "vitima_fatal"
        ),
        "rows",
    )
    duplicate_keys = (
        df.groupBy(accident_key).count().filter(col("count") > 1).select(accident_key)
    )
    duplicate_keys = broadcast_if_small(
        materialise(duplicate_keys, "repeated-accidents")
    )
    return (
        skew_join(df, duplicate_keys, accident_key, "left_semi")
        .groupBy(accident_key)
        .agg(
            count("*").alias("curated_rows"),
            count_distinct(struct(*coord_cols)).alias("points"),
            count_distinct(struct(*location_cols)).alias("places"),
            (F.sum("feridos") - F.max("feridos")).alias("extra_injured"),
            (F.sum("vitima_fatal") - F.max("vitima_fatal")).alias("extra_deaths"),
        )
    )


def _is_populated(field: StructField) -> Column:
    value = col(field.name)
    if field.dataType != schemas.STRING:
        return value.isNotNull()
    # Curation already trims all strings except labels, which come verbatim from the lookups.
    return is_informative(
        strip(value) if field.name in LABEL_COLUMNS.values() else value
    )


def compute_field_completeness(curated: DataFrame) -> DataFrame:
    """Count null, blank or "not reported" values per published column, year and operator."""
    group_cols = ["source_year", "concessionaria"]
    populated_counts = [
        count_if(_is_populated(field)).alias(f"_{field.name}")
        for field in schemas.PUBLISHED
    ]
    missing_count = col("curated_rows") - col("filled")
    return (
        curated.groupBy(group_cols)
        .agg(count("*").alias("curated_rows"), *populated_counts)
        .unpivot([*group_cols, "curated_rows"], None, "counter", "filled")
        .select(
            *group_cols,
            substr("counter", lit(2)).alias("column_name"),
            "curated_rows",
            missing_count.alias("missing"),
            (missing_count / col("curated_rows")).alias("missing_share"),
        )
    )


def compute_correction_impact(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Compare yearly report metrics between published and corrected curations of one source."""
    metric_cols = ["acidentes", "feridos", "vitima_fatal"]
    before, after = (
        curated.groupBy("source_year").agg(*report_metrics())
        for curated in (published, corrected)
    )
    after = after.withColumnsRenamed(
        {name: f"{name}_corrected" for name in metric_cols}
    )
    return before.join(after, "source_year", "full").fillna(0)
