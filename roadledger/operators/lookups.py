"""Mapping of road operators' codes and labels to canonical values via hand-maintained lookups."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, stack

from roadledger.operators.sizing import broadcast_if_small, coalesce_if_small


class DuplicateLookupEntry(ValueError):
    """Raised when a lookup contains a duplicate raw value, making the mapping ambiguous."""


class Recoding(NamedTuple):
    """A column to look up. Unmatched values are kept, or become null if ``keep_miss`` is false."""

    lookup: str
    value: Column
    keep_miss: bool = True


class Lookups:
    """A validated ``(lookup_name, raw_value, canonical)`` table.

    Entries are used exactly as supplied and applied once, so replacements never chain. Recoding is
    a join, and if the table is small, all recodings in a query plan reuse a single broadcast.
    """

    def __init__(self, table: DataFrame):
        self.table = table.select("lookup_name", "raw_value", "canonical")
        # Two codes can recode to the same text if a label is duplicated or looks like a code.
        is_label = col("is_label")
        stacked_values = stack(lit(2), lit(False), "raw_value", lit(True), "canonical")
        conflicts = (
            coalesce_if_small(self.table)
            .select("lookup_name", stacked_values.alias("is_label", "value"))
            .groupBy("lookup_name", "is_label", "value")
            .count()
            .filter((col("count") > 1) | is_label & col("value").rlike(r"\A-?[0-9]+\z"))
            .groupBy("lookup_name", "is_label")
            .agg(F.min("value"))
            .collect()
        )
        for name, is_label_conflict, value in conflicts:
            if not is_label_conflict:
                raise DuplicateLookupEntry(
                    f"lookup {name!r} lists {value!r} more than once"
                )
        self._merging = {name for name, _, _ in conflicts}
        join_key = _lookup_key(col("lookup_name"), col("raw_value"))
        self._by_entry = broadcast_if_small(self.table.select(join_key, "canonical"))

    def entries(self, name: str) -> DataFrame:
        """Return the ``raw_value`` and ``canonical`` pairs of the named lookup."""
        return self.table.filter(col("lookup_name") == name).drop("lookup_name")

    def recode(self, df: DataFrame, recodings: Mapping[str, Recoding]) -> DataFrame:
        """Add one string column per recoding. Numeric codes are cast to strings for the lookup."""
        raw_exprs = {
            f"_raw_{output}": recoding.value.cast("string")
            for output, recoding in recodings.items()
        }
        df, output_exprs = df.withColumns(raw_exprs), {}
        for (output, (name, _, keep_miss)), raw_col in zip(
            recodings.items(), raw_exprs
        ):
            key_col = f"_entry_{output}"
            canonical_col = f"_found_{output}"
            join_condition = _lookup_key(lit(name), col(raw_col)) == col(key_col)
            df = df.join(
                self._by_entry.toDF(key_col, canonical_col), join_condition, "left"
            )
            output_exprs[output] = (
                coalesce(canonical_col, raw_col) if keep_miss else col(canonical_col)
            )
        temp_cols = (
            f"_{prefix}_{output}"
            for prefix in ("raw", "entry", "found")
            for output in output_exprs
        )
        return df.withColumns(output_exprs).drop(*temp_cols)

    def keeps_codes_apart(self, name: str) -> bool:
        """Return whether distinct integer codes are guaranteed to recode to distinct strings."""
        return name not in self._merging


def _lookup_key(lookup_name: Column, raw_value: Column) -> Column:
    """Build a composite join key so Spark does not filter and broadcast the table per lookup."""
    return concat(lookup_name, lit("\x1f"), raw_value)
