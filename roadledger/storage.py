"""File system helpers for folders, small files and the cluster's shared scratch space.

Any Hadoop-compatible path is supported: local, HDFS or an object store.
"""

import re
import tempfile
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, when, xxhash64
from pyspark.sql.types import StructType

from roadledger.session import partitioned_write


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the name and size of every file in ``folder``, including hidden and empty files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_statuses = filter(lambda status: status.isFile(), fs.listStatus(hadoop_path))
    return {status.getPath().getName(): status.getLen() for status in file_statuses}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def fingerprint(df: DataFrame) -> str:
    """Hash the metadata of the input files of ``df``, or return a random ID if it has none."""
    if not (paths := [_escape_glob(unquote(path)) for path in df.inputFiles()]):
        return uuid.uuid4().hex
    files = df.sparkSession.read.format("binaryFile").load(paths)
    metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(metadata_hash)).first()[0]


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last glob match in ``folder``, or None. Scales better than a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{_escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another run has already written {path}")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The name of a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/roadledger-{sc.applicationId}/{label}-{uuid.uuid4().hex}"
    )


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss and gives the planner accurate size stats.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an entire Parquet table, regardless of the session's partition overwrite mode."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with partitioned_write(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def overwrite_partitions(
    df: DataFrame, parent: str, column: str, values: Sequence[int | str], **options
) -> None:
    """Overwrite ``parent/column=value`` for each of ``values`` with the matching rows of ``df``.

    Spark stages the new files and commits them only after all tasks succeed, so readers see the
    old files until then. ``options`` are passed to ``DataFrameWriter.save``.
    """
    spark = df.sparkSession
    paths = [f"{parent}/{column}={value}" for value in values]
    old_files = [find_last_match(spark, path, "part-*") for path in paths]
    writer = df.write.partitionBy(column).option("partitionOverwriteMode", "dynamic")
    with partitioned_write(spark):
        writer.save(parent, mode="overwrite", **options)
    # Dynamic overwrite skips partitions with no new rows. File names are unique per write, so an
    # unchanged name identifies a partition that still needs to be emptied.
    for path, old_file in zip(paths, old_files):
        if find_last_match(spark, path, "part-*") == old_file:
            df.drop(column).limit(0).write.save(path, mode="overwrite", **options)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders)


def split_and_write(
    df: DataFrame, condition: Column, folder: str, statuses: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Write the rows matching ``condition`` and all remaining rows as two tables in a single pass.

    This overwrites ``folder`` with one ``status=`` partition for each of ``statuses``. Both tables
    are read back and returned, each with its own accurate size statistics.
    """
    spark = df.sparkSession
    labelled_df = df.withColumn(
        "status", when(condition, statuses[0]).otherwise(statuses[1])
    )
    overwrite_table(labelled_df, folder, partition_by=["status"])
    partition_names = list_names(spark, folder)

    def read_partition(status: str) -> DataFrame:
        paths = [
            f"{folder}/{name}" for name in partition_names if name == f"status={status}"
        ]
        return read_folders(spark, paths, df.schema)

    return read_partition(statuses[0]), read_partition(statuses[1])
