"""Ingest externally delivered files as rows of ``file_name``, ``delivered_at``, ``file_body``."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from roadledger.operators.constants import create_literal_df
from roadledger.storage import list_files, split_and_write

# File names that Spark's readers treat as hidden and skip.
_HIDDEN_NAME_PATTERN = re.compile(r"\.|_[^=]*\Z")


class ValidationResult(NamedTuple):
    """The accepted rows of a load, and the rejected rows with their rejection reasons."""

    accepted: DataFrame
    rejected: DataFrame


def read_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read one row per file in ``folder`` with the given extension (case-insensitive).

    ``delivered_at`` is the file's modification time. Spark skips empty files and those whose name
    marks them as hidden or in progress. These still get a row, with the reason in ``unread``.
    """
    pattern = "*." + "".join(f"[{letter}{letter.upper()}]" for letter in extension)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    skipped_files = [
        (name, "the file is hidden by its name" if size else "the file is empty")
        for name, size in list_files(spark, folder).items()
        if name.lower().endswith(f".{extension}")
        and (_HIDDEN_NAME_PATTERN.match(name) or not size)
    ]
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        col("content").alias("file_body"),
    ).unionByName(
        create_literal_df(spark, skipped_files, "file_name string, unread string"),
        allowMissingColumns=True,
    )


def load(
    files: DataFrame, parse: Callable[[DataFrame], DataFrame], folder: str
) -> ValidationResult:
    """Parse ``files`` and write the accepted and rejected rows. Skipped files are also rejected."""
    if "unread" not in files.columns:
        return write_accepted_and_rejected(parse(files), "reason", folder)
    skipped_df = files.select("file_name", col("unread").alias("reason")).dropna()
    parsed_df = parse(files.filter(col("unread").isNull()))
    return write_accepted_and_rejected(
        parsed_df.unionByName(skipped_df, allowMissingColumns=True), "reason", folder
    )


def write_accepted_and_rejected(
    df: DataFrame, reason_column: str, folder: str
) -> ValidationResult:
    """Write rows with a null ``reason_column`` as accepted, the rest as rejected; read both back.

    The tables are ``screened/status=accepted`` and ``screened/status=rejected`` in ``folder``. Both
    are written in a single pass, so every row lands in exactly one and nothing is parsed twice.
    """
    accepted_df, rejected_df = split_and_write(
        df, col(reason_column).isNull(), f"{folder}/screened", ("accepted", "rejected")
    )
    return ValidationResult(accepted_df.drop(reason_column), rejected_df)
