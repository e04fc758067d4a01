"""Read the source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadledger import schemas
from roadledger.functions.text import nan_to_null
from roadledger.operators.lookups import Lookups


class Source(NamedTuple):
    """A source table's storage name and declared schema."""

    stored_name: str
    schema: StructType


SOURCES = {
    "occurrences": Source("road_occurrences", schemas.OCCURRENCES),
    "details": Source("accident_details", schemas.DETAILS),
    "vehicles": Source("accident_vehicles", schemas.VEHICLES),
    "victims": Source("accident_victims", schemas.VICTIMS),
    "revisions": Source("occurrence_revisions", schemas.REVISIONS),
    "markers": Source("km_markers", schemas.MARKERS),
    "segments": Source("road_segments", schemas.SEGMENTS),
    "labels": Source("label_lookups", schemas.LOOKUPS),
    "marker_files": Source("marker_files", schemas.MARKER_FILES),
    "workbooks": Source("network_workbooks", schemas.WORKBOOKS),
}
UNDATED_FACTS = ("details", "vehicles", "victims")
FACTS = ("occurrences", *UNDATED_FACTS)
CURATION_INPUTS = (*FACTS, "markers", "segments", "labels")


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


def check_schema(name: str, actual: StructType, expected: StructType) -> None:
    """Raise if an expected column is missing or mistyped. Case and extra columns are ignored."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")


def _lazy_table_property(name: str) -> cached_property:
    return cached_property(lambda tables: tables._open(name))


class Tables:
    """A job's inputs: Parquet tables in one folder, each of which a DataFrame can override.

    ``Tables(spark, folder, occurrences=df)`` takes the occurrences from ``df``, for example
    a database extract, and the rest from ``folder``. Tables are loaded lazily on first access. Each
    has exactly its declared columns, and NaN is read as null.
    """

    occurrences = _lazy_table_property("occurrences")
    details = _lazy_table_property("details")
    vehicles = _lazy_table_property("vehicles")
    victims = _lazy_table_property("victims")
    revisions = _lazy_table_property("revisions")
    markers = _lazy_table_property("markers")
    segments = _lazy_table_property("segments")
    labels = _lazy_table_property("labels")
    marker_files = _lazy_table_property("marker_files")
    workbooks = _lazy_table_property("workbooks")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        for name, df in overrides.items():
            check_schema(name, df.schema, SOURCES[name].schema)
        self.spark = spark
        self.folder = folder
        self._frames = overrides

    def path(self, name: str) -> str:
        """Return the storage path of a table in ``SOURCES``."""
        if self.folder is None:
            raise ValueError(
                f"no folder to read {name} from, and no DataFrame given for it"
            )
        return f"{self.folder}/{SOURCES[name].stored_name}.parquet"

    def _open(self, name: str) -> DataFrame:
        schema = SOURCES[name].schema
        df = self._frames.get(name)
        if df is None:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        if df.columns != schema.names:
            df = df.select(schema.names)
        if double_columns := [
            field.name for field in schema if field.dataType == schemas.DOUBLE
        ]:
            df = df.withColumns(
                {column: nan_to_null(col(column)) for column in double_columns}
            )
        return df

    @cached_property
    def lookups(self) -> Lookups:
        """Validated lookups for recoding values, built from the ``labels`` table."""
        return Lookups(self.labels)

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **{**self._frames, **overrides})

    def checked(self, names: Iterable[str]) -> Tables:
        """Validate the named tables against their declared schemas and return ``self``.

        Missing Parquet columns are read as null, so jobs that publish or write call this first.
        """
        for name in names:
            if name not in self._frames:
                stored_name, schema = SOURCES[name]
                check_schema(
                    stored_name, self.spark.read.parquet(self.path(name)).schema, schema
                )
        return self
