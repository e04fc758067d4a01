"""File-based streaming sources for incoming records."""

from collections.abc import Sequence
from hashlib import sha256
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadledger.sources.tables import Tables
from roadledger.storage import create_text, list_names, read_text, new_scratch_path

FILES_PER_BATCH = 1000


class SourceReplacedError(RuntimeError):
    """Raised when tracked source files are missing, as their rows may reappear in new files."""


def check_append_only(source_df: DataFrame, state_dir: str) -> None:
    """Raise if ``source_df`` was rewritten since an earlier call with the same ``state_dir``.

    File streams track input by file name and would double-count a rewritten table. One sentinel
    file per subfolder is recorded in ``state_dir`` and must still exist on subsequent calls.
    """
    spark = source_df.sparkSession
    files = set(source_df.inputFiles())
    recorded_names = list_names(spark, state_dir)
    for name in recorded_names:
        if (sentinel := read_text(spark, f"{state_dir}/{name}")) not in files:
            raise SourceReplacedError(
                f"{sentinel} is gone; follow a rewritten table from a new folder"
            )
    sentinels = {
        sha256(path.rpartition("/")[0].encode()).hexdigest(): path for path in files
    }
    for name in sentinels.keys() - recorded_names:
        create_text(spark, f"{state_dir}/{name}", sentinels[name])


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` and its subfolders as a stream."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(folder)


def replay_table(
    tables: Tables, name: str, without: Sequence[str] = (), batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``batches`` micro-batches, or more if it is very large.

    Use this to run a streaming job over historical data. The table is read in place unless it has
    too few files, in which case its rows are copied unchanged into more files in scratch space.
    """
    spark = tables.spark
    df = getattr(tables, name).drop(*without)
    folder = tables.path(name)
    num_files = len(df.inputFiles())
    if num_files < batches:
        folder = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", ceil(df.count() / batches)).parquet(folder)
        num_files = len(list_names(spark, folder))
    files_per_batch = min(max(num_files // batches, 1), FILES_PER_BATCH)
    return read_folder_stream(spark, folder, df.schema, files_per_batch)
