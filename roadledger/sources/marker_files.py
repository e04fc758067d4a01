"""Ingest delivered CSV files of km markers.

Spark's CSV reader applies one column order to all files, but here the order varies by file. Records
and fields are therefore parsed with regexes, and columns are resolved from each file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    when,
)

from roadledger.functions.text import strip, to_number
from roadledger.schemas import MARKERS
from roadledger.sources import deliveries

# A field is quoted only if it starts with a quote. All quantifiers are possessive, so matching
# runs in linear time and cannot overflow the stack on large files.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"\G({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BOM_PATTERN = r"\A\x{FEFF}"
_INTEGER_KM_PATTERN = r"\A[+-]?[0-9]{1,9}\z"


def read_marker_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.csv`` files in ``folder`` as UTF-8 text for ``load_marker_files``."""
    files = deliveries.read_folder(spark, folder, "csv")
    return files.withColumn(
        "file_body", make_valid_utf8(col("file_body").cast("string"))
    )


def _parse_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unquoted).otherwise(field)

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return transform(fields, unquote)


def _parse_records(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, with its file's ``header``.

    A file missing a required column yields a single row with a null record instead.
    """
    body = regexp_replace("file_body", _BOM_PATTERN, "")
    lines = array_remove(regexp_extract_all(body, lit(_RECORD_PATTERN), 1), "")
    required_columns = lit([name.upper() for name in MARKERS.names])
    records = when(size("absent") == 0, F.slice("lines", 2, size("lines")))
    return (
        files.select("file_name", lines.alias("lines"))
        .withColumn("header", _parse_fields(coalesce(get("lines", 0), lit(""))))
        .withColumn("absent", array_except(required_columns, "header"))
        .select(
            "file_name",
            "header",
            "absent",
            explode(records.otherwise(array(lit(None).cast("string")))).alias("record"),
        )
    )


def parse_marker_files(files: DataFrame) -> DataFrame:
    """Parse each record into five typed columns, with a rejection ``reason`` if it is invalid."""

    def get_field(name: str) -> Column:
        index = array_position("header", name.upper()).cast("int") - 1
        return nullif(get("fields", index), lit(""))

    def is_invalid_number(name: str) -> Column:
        return col(name).isNotNull() & to_number(col(name)).isNull()

    parsed_km = when(
        strip(col("km")).rlike(_INTEGER_KM_PATTERN), strip(col("km")).cast("int")
    )
    reason = (
        when(size("absent") > 0, concat_ws(" ", lit("missing column:"), "absent"))
        .when(size("fields") != size("header"), "field count differs from the header")
        .when(parsed_km.isNull(), "KM is not a whole number")
        .when(is_invalid_number("lat"), "LAT is not a number")
        .when(is_invalid_number("lon"), "LON is not a number")
    )
    return (
        _parse_records(files)
        .withColumn("fields", _parse_fields(col("record")))
        .withColumns({name: get_field(name) for name in MARKERS.names})
        .withColumn("reason", reason)
        .select(
            "file_name",
            "rodovia",
            parsed_km.alias("km"),
            to_number(col("lat")).alias("lat"),
            to_number(col("lon")).alias("lon"),
            "lote",
            "reason",
            when(col("reason").isNotNull(), col("record")).alias("record"),
        )
    )


def load_marker_files(files: DataFrame, folder: str) -> deliveries.ValidationResult:
    """Load the markers in ``files`` into ``folder``, quarantining rejected files and records."""
    accepted_df, rejected_df = deliveries.load(files, parse_marker_files, folder)
    return deliveries.ValidationResult(
        accepted_df.drop("record"), rejected_df.select("file_name", "reason", "record")
    )
