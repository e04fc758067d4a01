"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation. Without this step, a row that makes
    up a third of the input would send a third of every micro-batch to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())


def deduplicate_stream(df: DataFrame, as_digest: bool = False) -> DataFrame:
    """Emit each distinct row on first arrival and drop duplicates, however late they arrive.

    There is no watermark, so every distinct row stays in state. With ``as_digest``, only its
    SHA-256 digest is stored, so the state for wide rows does not become a second copy of the table.
    """
    locally_deduplicated = _deduplicate_locally(df)
    if not as_digest:
        return locally_deduplicated.dropDuplicates()
    row_json = to_json(struct(*df.columns), {"ignoreNullFields": "true"})
    with_digest = locally_deduplicated.withColumn("_digest", unhex(sha2(row_json, 256)))
    return with_digest.dropDuplicates(["_digest"]).drop("_digest")
