"""Ingest delivered xlsx workbooks containing editions of the road network."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, rint, when
from pyspark.sql.types import StructField

from roadledger import schemas
from roadledger.functions.text import to_number
from roadledger.operators.sizing import repartition_if_small
from roadledger.sources import deliveries, xlsx

NETWORK_SHEET = "MALHA_RODOVIARIA_SP"

# Pickle the xlsx parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "reason": pa.string(),
    }
)


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.xlsx`` files in ``folder`` for ``load_network_workbooks``."""
    return deliveries.read_folder(spark, folder, "xlsx")


def read_sheets(workbooks: DataFrame, sheet: str, columns: list[str]) -> DataFrame:
    """Read each row's ``columns`` as text ``cells``; emit a ``reason`` row per rejected file."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(batch["file_name"], batch["file_body"]):
                try:
                    table = xlsx.read_table(body.as_py(), sheet, columns)
                    rows = [
                        {"sheet_row": row_num, "cells": cells}
                        for row_num, cells in table
                    ]
                except xlsx.RejectedWorkbook as error:
                    rows = [{"reason": str(error)}]
                records = [{"file_name": name.as_py(), **row} for row in rows]
                yield pa.RecordBatch.from_pylist(records, _DECODED_SCHEMA)

    return repartition_if_small(workbooks.select("file_name", "file_body")).mapInArrow(
        decode_batches,
        "file_name string, sheet_row int, cells array<string>, reason string",
    )


def _cast_cell(text: Column, field: StructField) -> Column:
    if field.dataType == schemas.STRING:
        return text
    number = to_number(text)
    if field.dataType == schemas.INT:
        return when(number == rint(number), number.try_cast("int"))
    return number


def parse_network_workbooks(
    workbooks: DataFrame, sheet: str = NETWORK_SHEET
) -> DataFrame:
    """Parse each segment into ten typed columns, and emit one ``reason`` row per rejected file."""
    cells_df = read_sheets(
        workbooks, sheet, [name.upper() for name in schemas.SEGMENTS.names]
    )
    columns = [
        _cast_cell(get("cells", index), field).alias(field.name)
        for index, field in enumerate(schemas.SEGMENTS)
    ]
    return cells_df.select("file_name", "sheet_row", *columns, "reason")


def load_network_workbooks(
    workbooks: DataFrame, folder: str, sheet: str = NETWORK_SHEET
) -> deliveries.ValidationResult:
    """Load the segments in ``workbooks`` into ``folder`` and report the rejected workbooks."""
    parse = partial(parse_network_workbooks, sheet=sheet)
    accepted_df, rejected_df = deliveries.load(workbooks, parse, folder)
    return deliveries.ValidationResult(
        accepted_df, rejected_df.select("file_name", "reason")
    )
