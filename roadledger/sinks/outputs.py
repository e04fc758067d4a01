"""Writers for the three published outputs: open-data CSV, the BI table and the spatial table.

Each has a fixed path in the output directory and overwrites only that path. A failed write raises
and leaves the previous files in place.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from roadledger import schemas
from roadledger.operators import projections
from roadledger.session import partitioned_write
from roadledger.sources.database import Database
from roadledger.storage import materialise, overwrite_partitions

# Standard CSV dialect. By default Spark trims, escapes with a backslash and quotes empty strings.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _uppercase_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(field.name.upper(), field.dataType) for field in schema]
    )


@dataclass(frozen=True)
class OpenData:
    """One folder of CSV files per year: ``open_data/source_year=2024``."""

    spark: SparkSession
    folder: str

    def path(self, year: int) -> str:
        """Return the partition directory for ``year``."""
        return f"{self.folder}/open_data/source_year={year}"

    def write_year(self, curated: DataFrame, year: int) -> None:
        """Overwrite the partition for ``year``."""
        self.write_years(curated, [year])

    def write_years(self, curated: DataFrame, years: Sequence[int]) -> None:
        """Overwrite the ``years`` partitions in one pass. An empty year gets a header-only file."""
        columns = [col(name).alias(name.upper()) for name in schemas.OPEN_DATA.names]
        rows = curated.filter(col("source_year").isin(*years)).select(
            *columns, "source_year"
        )
        with partitioned_write(self.spark, side_by_side=True):
            overwrite_partitions(
                rows,
                f"{self.folder}/open_data",
                "source_year",
                years,
                format="csv",
                **_CSV_OPTIONS,
            )

    def read(self, years: Sequence[int]) -> DataFrame:
        """Read the published rows for ``years`` with their ``source_year``, validating headers."""
        schema = _uppercase_schema(schemas.OPEN_DATA).add("source_year", schemas.INT)
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS,
            basePath=f"{self.folder}/open_data",
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
        )
        return projections.lowercase_columns(
            reader.csv([self.path(year) for year in years])
        )


class Target(Protocol):
    """A table that is fully overwritten on each write."""

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. Raises on failure."""

    def read(self) -> DataFrame:
        """Read the table with lowercase column names."""


@dataclass(frozen=True)
class FolderTarget:
    """A Parquet table stored at ``table=NAME`` under ``folder``."""

    spark: SparkSession
    folder: str
    name: str

    @property
    def path(self) -> str:
        """The directory containing the table's data files."""
        return f"{self.folder}/table={self.name}"

    def replace(self, rows: DataFrame) -> None:
        """Write the new files to a staging directory, then move them into place."""
        with_table_name = rows.withColumn("table", lit(self.name))
        overwrite_partitions(
            with_table_name, self.folder, "table", [self.name], format="parquet"
        )

    def read(self) -> DataFrame:
        """Read the table with lowercase column names."""
        return projections.lowercase_columns(self.spark.read.parquet(self.path))


@dataclass(frozen=True)
class DatabaseTarget:
    """A database table whose rows are replaced without dropping the table.

    This preserves its views, grants and column types. For PostGIS, create the table once with a
    ``geometry`` column.
    """

    spark: SparkSession
    database: Database
    table: str
    connections: int = 16

    def replace(self, rows: DataFrame) -> None:
        """Load a staging table, then replace the target's rows in a single transaction.

        The target keeps its previous rows until the commit, and after any failure. A task lost just
        after its own commit is retried and duplicates rows, so the staged count is checked first.
        """
        load_df = materialise(rows, "load")
        staging_table = f"{self.table}_{uuid.uuid4().hex[:8]}"
        url = self.database.url
        options = self.database.options()
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        columns = ", ".join(map(dialect.quoteIdentifier, load_df.columns))
        load_df.limit(0).write.jdbc(url, staging_table, "error", options)
        try:
            load_df.coalesce(self.connections).write.jdbc(
                url, staging_table, "append", options
            )
            loaded = self._read(
                f"(SELECT COUNT(*) AS loaded FROM {staging_table}) counted"
            ).first()[0]
            if loaded != (expected := load_df.count()):
                raise RuntimeError(
                    f"{self.table} would get {loaded} rows instead of {expected}"
                )
            load_df.limit(0).write.jdbc(url, self.table, "ignore", options)
            self.database.transact(
                self.spark,
                f"DELETE FROM {self.table}",
                f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}",
            )
        finally:
            self.database.transact(self.spark, f"DROP TABLE {staging_table}")

    def read(self) -> DataFrame:
        """Read the table, in parallel if it has an ``index`` column to partition on."""
        df = self._read(self.table)
        if "index" not in df.columns:
            return df
        index_col = self.database.column("index")
        max_index_query = (
            f"(SELECT MAX({index_col}) AS highest FROM {self.table}) bounds"
        )
        upper_bound = (self._read(max_index_query).first()[0] or 0) + 1
        return self._read(
            self.table,
            column="index",
            lowerBound=0,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _read(self, source: str, **partitioning) -> DataFrame:
        options = self.database.options()
        return self.spark.read.jdbc(
            self.database.url, source, properties=options, **partitioning
        )


def write_bi_table(curated: DataFrame, target: Target) -> None:
    """Overwrite the BI table used by dashboards."""
    target.replace(projections.uppercase_columns(projections.project_bi(curated)))


def write_spatial_table(stored_curated: DataFrame, target: Target) -> None:
    """Overwrite the spatial point table used by GIS tools."""
    target.replace(projections.project_spatial(stored_curated))
