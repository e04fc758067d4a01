"""Filtering of a large table by a set of keys, without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from roadledger.operators import sizing
from roadledger.operators.joins import skew_join


class KeyFilter:
    """Semi-joins and anti-joins tables against ``keys``, using all its columns as the join key.

    Up to ``BROADCAST_ROWS`` keys are broadcast. The limit is a row count because a key takes a few
    bytes in storage but about a hundred when broadcast. Above it, only a single-hash Bloom filter
    of at most ``BROADCAST_ROWS`` 64-bit words is broadcast. Only rows that pass the Bloom filter
    are then shuffled for the exact join.

    ``keys`` is read several times, so it should be materialised. Duplicate keys are allowed, and
    nulls never match.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._on = keys.columns
        self._sieve = None
        if keys.count() <= sizing.BROADCAST_ROWS:
            self._keys = sizing.broadcast_if_small(keys)
            return
        key_hash = xxhash64(*self._on)
        self._word = pmod(shiftright(key_hash, 6), sizing.BROADCAST_ROWS)
        self._bit = pmod(key_hash, 64).cast("int")
        bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), self._bit))
        self._sieve = broadcast(
            keys.groupBy(self._word.alias("_word")).agg(bitmask.alias("_bits"))
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Pre-filter for an exact join, keeping all ``matching`` rows and any false positives."""
        return (
            self.matching(df) if self._sieve is None else self._sifted(df, passing=True)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key (left semi join)."""
        candidates = df if self._sieve is None else self._sifted(df, passing=True)
        return skew_join(candidates, self._keys, self._on, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that match no key (left anti join)."""
        if self._sieve is None:
            return skew_join(df, self._keys, self._on, "left_anti")
        false_positives = skew_join(
            self._sifted(df, passing=True), self._keys, self._on, "left_anti"
        )
        return false_positives.unionByName(self._sifted(df, passing=False))

    def _sifted(self, df: DataFrame, passing: bool) -> DataFrame:
        is_bit_set = getbit("_bits", self._bit).eqNullSafe(1)
        joined = df.join(self._sieve, self._word == col("_word"), "left")
        return joined.filter(is_bit_set if passing else ~is_bit_set).drop(
            "_word", "_bits"
        )
