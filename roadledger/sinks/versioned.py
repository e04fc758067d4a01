"""Versioned Parquet tables with atomic commits, so readers never see a partial update."""

import json
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, xxhash64, year
from pyspark.sql.types import StructType

from roadledger import storage
from roadledger.operators.joins import skew_join
from roadledger.operators.sizing import broadcast_if_small
from roadledger.session import partitioned_write

# Maximum write tasks per partition, before adaptive query execution splits it further.
_WRITERS_PER_PARTITION = 4
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column's name and an integer expression for its value.

    Set ``is_coarse`` if there are few enough partitions for each task to write a file to every one.
    Writes then skip the shuffle.
    """

    name: str
    value: Callable[[], Column]
    is_coarse: bool = False

    def column(self) -> Column:
        """Return the partition column, with nulls mapped to -1."""
        return coalesce(self.value().cast("long"), lit(-1)).alias(self.name)

    def values_in(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values of ``df``."""
        return {row[0] for row in df.select(self.column()).distinct().collect()}


UNPARTITIONED = Partitioning("part", lambda: lit(0))


def partition_by_year(column_name: str) -> Partitioning:
    """Partition by the calendar year of a date or timestamp column."""
    return Partitioning("year", lambda: year(column_name))


def partition_by_occurrence_number(
    width: int = 65536, num_blocks: int = 4096
) -> Partitioning:
    """Partition into blocks of consecutive occurrence numbers.

    Numbers are assigned sequentially and most corrections affect recent records, so a batch of
    changes touches few blocks. Block IDs wrap at ``num_blocks``, which bounds the partition count.
    """
    return Partitioning(
        "block", lambda: pmod(floor(col("num_ocorrencia") / width), num_blocks)
    )


@dataclass(frozen=True)
class TransactionalTable(ABC):
    """A partitioned table whose writes are staged and then committed through a manifest file.

    Each write goes to a new folder under ``data``. It becomes visible once the next manifest, which
    lists every active folder, is created under ``versions``. A job that fails before the commit
    leaves the table unchanged. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partitioning: Partitioning = UNPARTITIONED

    @abstractmethod
    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later commits."""

    @abstractmethod
    def _paths_in_use(self) -> set[str]:
        """Return the current version's data folders, relative to the table root."""

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._head()["version"]

    def last_batch_id(self) -> int:
        """Return the ID of the last committed micro-batch, or -1 if there is none."""
        return self._head()["batch_id"]

    def superseded_folders(self) -> list[str]:
        """List folders the current version does not reference, for a retention job to delete."""
        active_paths = self._paths_in_use()
        return [
            f"{self.folder}/data/{write_id}/{name}"
            for write_id in storage.list_names(self.spark, f"{self.folder}/data")
            for name in storage.list_names(self.spark, f"{self.folder}/data/{write_id}")
            if f"data/{write_id}/{name}" not in active_paths
        ]

    def _head(self) -> dict:
        manifest_path = storage.find_last_match(
            self.spark, f"{self.folder}/versions", "*.json"
        )
        if manifest_path is None:
            return {"version": 0, "batch_id": -1, "partitions": {}, "layers": []}
        return json.loads(storage.read_text(self.spark, manifest_path))

    def _open(
        self, path_maps: list[dict], partitions: Iterable[int] | None
    ) -> DataFrame:
        """Read the paths returned by ``_write`` calls, optionally pruned to ``partitions``."""
        selected = None if partitions is None else {str(value) for value in partitions}
        folders = [
            f"{self.folder}/{path}"
            for path_map in path_maps
            for value, path in path_map.items()
            if selected is None or value in selected
        ]
        return storage.read_folders(self.spark, folders, self.schema)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Stage ``df`` in a new data folder and return the path of each non-empty partition."""
        data_dir = f"data/{uuid.uuid4().hex}"
        df = df.select(*self.schema.names, self.partitioning.column())
        if not self.partitioning.is_coarse:
            salt = pmod(xxhash64(*self.schema.names), _WRITERS_PER_PARTITION)
            salted_df = df.withColumn("_writer", salt)
            df = salted_df.hint("rebalance", self.partitioning.name, "_writer").drop(
                "_writer"
            )
        with partitioned_write(self.spark, side_by_side=self.partitioning.is_coarse):
            df.write.partitionBy(self.partitioning.name).parquet(
                f"{self.folder}/{data_dir}"
            )
        names = storage.list_names(self.spark, f"{self.folder}/{data_dir}")
        return {name.partition("=")[2]: f"{data_dir}/{name}" for name in names}

    def _commit(self, head: dict, batch_id: int | None, **content) -> None:
        """Commit a manifest containing ``content`` as the next version after ``head``."""
        manifest = {
            "version": head["version"] + 1,
            "batch_id": head["batch_id"] if batch_id is None else batch_id,
            **content,
        }
        path = f"{self.folder}/versions/{manifest['version']:010d}.json"
        storage.create_text(self.spark, path, json.dumps(manifest))
        _log.info("committed %s", path)


@dataclass(frozen=True)
class VersionedTable(TransactionalTable):
    """A copy-on-write table in which each commit rewrites only the affected partitions."""

    def partition_folders(self) -> dict[int, str]:
        """Return the current data folder for each partition value."""
        paths = self._head()["partitions"]
        return {int(value): f"{self.folder}/{path}" for value, path in paths.items()}

    def stored(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return the raw stored rows, including any internal metadata that ``read`` omits."""
        return self._open([self._head()["partitions"]], partitions)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later commits."""
        return self.stored(partitions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_partitions(df, self.partition_folders())

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[int], batch_id: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may also add new partitions."""
        head, written = self._head(), self._write(df)
        replaced = {str(value) for value in partitions}
        retained = {
            value: path
            for value, path in head["partitions"].items()
            if value not in replaced
        }
        if conflicts := retained.keys() & written.keys():
            raise ValueError(
                f"rows fall into partitions that were to stay: {sorted(conflicts)}"
            )
        self._commit(head, batch_id, partitions=retained | written)

    def merge(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``, then insert ``df``.

        The columns of ``keys_df`` must determine the partition, and every row of ``df`` must match
        a key. ``keys_df`` is read twice, so it should be materialised.
        """
        if affected := self.partitioning.values_in(keys_df):
            target_df = self.stored(affected)
            retained_df = skew_join(
                target_df, broadcast_if_small(keys_df), keys_df.columns, "left_anti"
            )
            self.replace_partitions(
                retained_df.unionByName(df.select(self.schema.names)), affected
            )

    def _paths_in_use(self) -> set[str]:
        return set(self._head()["partitions"].values())
