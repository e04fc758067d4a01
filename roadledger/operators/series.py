"""Gap filling for count series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.measures import total
from roadledger.operators.constants import single_row_df


def fill_gaps(
    counts_df: DataFrame, group_cols: Sequence[str], **dimensions: Column
) -> DataFrame:
    """Add a row of zeros for each combination of dimension values missing from a group.

    Each keyword maps a column of ``counts_df`` to a generator of all its values. The remaining
    columns outside ``group_cols`` are the counts. With no ``group_cols``, the result is a single
    series, even if ``counts_df`` is empty.
    """
    measures = [
        name for name in counts_df.columns if name not in {*group_cols, *dimensions}
    ]
    if group_cols:
        # Derive the zeros from every measure so that both union branches reuse the same shuffle.
        zeros_df = counts_df.groupBy(*group_cols).agg(
            *((F.max(name) * 0).alias(name) for name in measures)
        )
    else:
        zeros_df = single_row_df(counts_df.sparkSession)
    for name, generator in dimensions.items():
        zeros_df = zeros_df.withColumn(name, generator)
    padded_df = counts_df.unionByName(zeros_df, allowMissingColumns=True)
    return padded_df.groupBy(*group_cols, *dimensions).agg(*map(total, measures))
