"""Python workers are reused across tasks, so they must release freed memory to the OS."""

import re
from pathlib import Path

import pyarrow as pa

from roadledger.llm.batches import map_batches, map_texts


def test_map_texts_uses_system_allocator_like_numpy(spark):
    def get_allocator_name(texts):
        return pa.array([pa.default_memory_pool().backend_name] * len(texts))

    docs = spark.createDataFrame([("some words",), (None,)], "text string")
    assert (
        docs.select(map_texts(get_allocator_name, "string")).collect()
        == [("system",)] * 2
    )


def test_worker_releases_memory_after_task_completes(spark, monkeypatch):
    def get_rss_mb():
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            >> 10
        )

    def fragment_heap(batches):
        blocks = [b"x" * size for size in [20_000] * 10_000]
        # Retain a few scattered blocks so the heap cannot shrink automatically.
        retained_blocks.extend(blocks[::100])
        yield from batches

    df, retained_blocks = spark.range(1), []
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, task, schema: task)
    task = map_batches(df, fragment_heap, "id long")
    baseline_rss_mb = get_rss_mb()
    assert len(list(task(iter([pa.record_batch({"id": [1]})])))) == 1
    assert get_rss_mb() - baseline_rss_mb < 50
