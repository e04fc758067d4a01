"""Write streams to tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadledger.session import overridden
from roadledger.sinks.versioned import TransactionalTable
from roadledger.storage import read_folders, overwrite_table, new_scratch_path

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream and its target table. Resumes from its checkpoint if rebuilt on the same directory."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if it is omitted.

        ``partitions`` sets the state partition count, which is fixed on the first start and defaults
        to the session's shuffle partitions. RocksDB is used unless the session configures its own
        state store provider.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query copies the session config on startup, so the overrides are only needed until then.
        with _START_LOCK:
            overrides = (
                {}
                if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
                else dict(_ROCKSDB_STATE_CONF)
            )
            if partitions:
                overrides["spark.sql.shuffle.partitions"] = str(partitions)
            with overridden(self.spark, overrides):
                return self.writer.trigger(**trigger).start()

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the target table."""
        self.start(partitions=partitions).awaitTermination()
        return self.read()


def create_append_job(
    df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Create a job that appends each row exactly once to a Parquet table in ``output_dir``."""
    spark = df.sparkSession
    table_path = f"{output_dir}/table"
    writer = df.writeStream.format("parquet").partitionBy(*partition_by)
    writer = writer.options(
        path=table_path, checkpointLocation=f"{output_dir}/checkpoint"
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(df.schema).parquet(table_path)
    )


def create_merge_job(
    changes: DataFrame,
    table: TransactionalTable,
    merge_batch: Callable[[DataFrame, int], None],
) -> StreamJob:
    """Create a job that calls ``merge_batch`` to commit each micro-batch and its ID to ``table``.

    Spark may replay the last micro-batch after a restart. The table tracks its last committed
    batch ID, which makes the write idempotent.
    """
    staging_path = new_scratch_path(table.spark, "batch")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Evaluating a micro-batch updates the streaming state, so materialise it exactly once,
        # even if it is then skipped or read several times.
        overwrite_table(batch, staging_path)
        last_committed_id = table.last_batch_id()
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint in {table.folder} is older than its table"
            )
        if batch_id > last_committed_id:
            merge_batch(
                read_folders(table.spark, [staging_path], batch.schema), batch_id
            )

    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{table.folder}/checkpoint")
    return StreamJob(changes.sparkSession, writer, table.read)
