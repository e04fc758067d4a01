"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(rows: DataFrame, *names: str) -> DataFrame:
    """Evaluate the named derived columns once, before any filters that reference them.

    Predicate pushdown inlines the full expression of each column that a filter references. Passing
    the columns through a generator blocks this, and also moves them to the end of the schema.
    """
    rename_map = {f"_{name}": name for name in names}
    generated_df = rows.select("*", inline(array(struct(*names))).alias(*rename_map))
    return generated_df.drop(*names).withColumnsRenamed(rename_map)
