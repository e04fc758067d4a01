"""SparkSession configuration tuned for these jobs. They also run on any other session."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Whether to split skewed join partitions even if that adds a downstream shuffle.
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# One open writer per output partition lets a task skip the sort, which would spill to disk.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

SETTINGS = {
    "spark.ui.enabled": "false",
    # Hot keys are split by adaptive query execution; see ``operators.joins.skew_join``.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    FORCE_SKEW_JOIN_CONF: "true",
    # Keys and counts compress so well that the default of 1 MB would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job overflows the default codegen cache, and each stream would recompile its classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per session: the number of active partitioned writes, and the settings to restore after the last.
_active_writes: Counter[SparkSession] = Counter()
_write_settings: dict[SparkSession, ExitStack] = {}
_writes_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with ``SETTINGS`` and ``settings``. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("roadledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def partitioned_write(
    spark: SparkSession, side_by_side: bool = False
) -> Iterator[None]:
    """Wrap a partitioned write. ``side_by_side`` enables concurrent writers to avoid a sort.

    That setting is session-wide, and a write planned with it fails if it is unset. Writes are
    therefore reference-counted, and the setting is restored only when the last one exits.
    """
    with _writes_lock:
        settings_stack = _write_settings.setdefault(spark, ExitStack())
        if side_by_side:
            settings_stack.enter_context(overridden(spark, _CONCURRENT_WRITER_SETTINGS))
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                _write_settings.pop(spark).close()
