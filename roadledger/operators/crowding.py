"""Detect hot keys that would skew a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, xxhash64

from roadledger.operators.ordered import hash_block_bits

# Extra rows allowed in a bucket beyond four times the mean size; too few to cause a straggler.
_SKEW_TOLERANCE_ROWS = 1_000


def has_hot_key(dfs: Sequence[DataFrame], key_cols: Sequence[str]) -> bool:
    """Return whether shuffling ``dfs`` by ``key_cols`` would produce a heavily skewed partition.

    All rows are counted per hash bucket of the key, so only counts are shuffled. There are at least
    four buckets per shuffle partition, capped at 65,536. Rows with a null in the key never match in
    a join and are excluded.
    """
    bits = hash_block_bits(dfs[0].sparkSession)
    keys_df = reduce(DataFrame.union, (df.select(*key_cols) for df in dfs)).dropna()
    buckets_df = keys_df.groupBy(shiftright(xxhash64(*key_cols), 64 - bits)).count()
    bucket_sizes = [size for _, size in buckets_df.collect()]
    return (
        max(bucket_sizes, default=0)
        > 4 * sum(bucket_sizes) / 2**bits + _SKEW_TOLERANCE_ROWS
    )
