"""Helpers for measuring the shuffle writes and peak execution memory of Spark jobs."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class Traffic:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    held_bytes: int = 0


@contextmanager
def traffic_of(spark: SparkSession) -> Iterator[Traffic]:
    """Sum the stage metrics of jobs run by this thread inside the ``with`` block.

    The yielded metrics are populated only when the block exits.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Traffic()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if sc.statusTracker().getStageInfo(stage_id):
            stage_metrics = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage_metrics.shuffleWriteBytes()
            metrics.shuffled_rows += stage_metrics.shuffleWriteRecords()
            metrics.held_bytes += stage_metrics.peakExecutionMemory()


def shuffled_bytes(df: DataFrame) -> int:
    """Return the shuffle bytes written when computing all columns of ``df``."""
    with traffic_of(df.sparkSession) as metrics:
        df.write.format("noop").mode("overwrite").save()
    return metrics.shuffled_bytes
