"""Size-based join hints and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from roadledger.storage import materialise

_MEGABYTE = 1024 * 1024
# Maximum on-disk size of a broadcast table, in bytes.
BROADCAST_LIMIT = 16 * _MEGABYTE
# Maximum row count of a broadcast table after an explode.
BROADCAST_ROWS = 500_000


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate for ``df`` in bytes; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(df: DataFrame, growth: int = 1) -> DataFrame:
    """Add a broadcast hint to ``df`` if its size is known to be within ``BROADCAST_LIMIT``.

    Larger inputs and those of unknown size fall back to a shuffle join. Spark's size statistics
    ignore rows added by ``explode``, so ``growth`` gives the maximum fan-out per input row. If
    that worst case exceeds the limit, the rows are counted and checked against ``BROADCAST_ROWS``.
    """
    size_bytes = _estimate_size_bytes(df)
    if size_bytes > BROADCAST_LIMIT:
        return df
    if size_bytes * growth <= BROADCAST_LIMIT or df.count() <= BROADCAST_ROWS:
        return broadcast(df)
    return df.hint("merge")


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to one partition if it is small enough to broadcast.

    Aggregating it then needs no shuffle. Larger inputs are returned unchanged.
    """
    return df.coalesce(1) if _estimate_size_bytes(df) <= BROADCAST_LIMIT else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a few small files across the cores before expensive per-row work.

    Spark would otherwise use only one task per file. Large inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(num_cores, 4 * size_bytes // _MEGABYTE)
    if size_bytes > 32 * _MEGABYTE * num_cores or num_partitions < 2 * max(
        len(df.inputFiles()), 1
    ):
        return df
    return df.repartition(num_partitions)


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many partitions ``df`` needs, capped at the session's shuffle partitions."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        _estimate_size_bytes(df) // (8 * _MEGABYTE),
    )
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before a write if its shuffle would produce many small files.

    This happens when the session has far more shuffle partitions than the core count or the size
    of the source tables requires. Otherwise ``df`` is returned unchanged.
    """
    spark = df.sparkSession
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, size_bytes // (8 * _MEGABYTE)
    )
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > 10 * num_files
    )
    return df.repartition(num_files) if is_overpartitioned else df


def materialise_compacted(df: DataFrame, label: str) -> DataFrame:
    """Materialise a narrow shuffle result after applying ``compact_partitions``."""
    return materialise(compact_partitions(df), label)
