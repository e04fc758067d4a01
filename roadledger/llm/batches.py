"""Vectorised processing of Arrow text batches within a Spark task."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from roadledger.llm.corpus import text_or_empty

# Bytes per Arrow batch sent to Python. With Spark's default of 64 MB, the JVM and Python buffers
# use hundreds of megabytes of off-heap memory per core.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bytes of text per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 20
# Per-row overhead in those arrays, which applies even to empty text.
_ROW_BYTES = 64
# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced, so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in slices of bounded size."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_with_memory_release(map(process_batch, batches))

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF non-deterministic so that a downstream filter does not evaluate it a second time.
    return arrow_udf(apply, return_type).asNondeterministic()(valid_utf8_text())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of small Arrow batches."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _iter_with_memory_release(func(batches)), schema
    )


def _iter_with_memory_release(results: Iterator) -> Iterator:
    """Yield a task's ``results`` and release freed memory to the operating system.

    Spark reuses a Python worker for the lifetime of its executor, so the worker would otherwise
    retain its peak memory. Arrow's default allocator also cannot reuse memory freed by numpy or a
    tokenizer, so all of them share the system allocator for the duration of the task.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    # The previous task's models are freed only after that task has ended.
    system_pool.release_unused()
    try:
        yield from results
    finally:
        # Arrow releases a pool's memory only while that pool is the default.
        system_pool.release_unused()
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size, unless it is explicitly configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``limit`` bytes each, without splitting any text."""
    return slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def combine(*parts: np.ndarray | int) -> np.ndarray:
    """Combine integer arrays element-wise into well-mixed 64-bit hashes. Argument order matters."""
    hashes = np.zeros(np.broadcast(*parts).shape, np.uint64)
    for part in parts:
        hashes += np.asarray(part).astype(np.uint64, copy=False)
        hashes *= _GOLDEN_RATIO_64
    for multiplier in _SPLITMIX_MULTIPLIERS:
        hashes ^= hashes >> np.uint64(30)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Sorting is much faster here than ``np.unique``'s hashing."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class Words(NamedTuple):
    """The words of a batch in order, dictionary-encoded as ``codes`` into a ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split on whitespace. ``owners`` holds the index of each word's source text."""
        word_lists = pc.utf8_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        non_empty = pc.binary_length(encoded.dictionary).to_numpy()[codes] > 0
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        return cls(encoded.dictionary, codes[non_empty], text_indices[non_empty])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word."""
        lower_vocab = pc.utf8_lower(self.vocabulary).cast(pa.large_binary())
        digests = map(
            xxhash.xxh3_64_intdigest, lower_vocab.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(lower_vocab))[self.codes]
