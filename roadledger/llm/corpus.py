"""Column expressions and table helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_sort_key(*tie_breakers: Column | str) -> Column:
    """Build a sort key that orders documents by ``doc_id``, nulls last, then by ``tie_breakers``."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", *tie_breakers)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` of ``num_folds`` stable folds; null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the given struct ``fields`` to ``df`` as columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    columns = {field: col(temp_col)[field] for field in fields}
    return df.withColumn(temp_col, struct_col).withColumns(columns).drop(temp_col)
