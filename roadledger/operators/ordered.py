"""Ordered window operations on groups that may be too large for one task.

A plain window sends each group to a single task. Here each group is split into *blocks*:
contiguous ranges of rows in sort order. Windows run within a block, and a one-row summary per block
propagates counts and values across block boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from roadledger.schemas import DOUBLE
from roadledger.storage import materialise


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int = 1,
) -> DataFrame:
    """Return the first ``count`` rows of each group, ordered by ``order_cols``.

    Spark applies the limit on the map side too, so only ``count`` rows per group and task are
    shuffled, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("_rank", rank).filter(col("_rank") <= count).drop("_rank")


def sorted_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate rows with a sort that a sort-merge join on the leading columns can reuse.

    Equivalent to ``df.distinct()``, but each task buffers its rows once rather than in two hash
    tables and a sort.
    """
    # Adding zero turns -0.0 into 0.0, as ``distinct`` does.
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    df = df.withColumns({name: col(name) + 0.0 for name in double_cols})
    return top_n_per_group(df, df.columns, df.columns[:1])


def hash_block_bits(spark: SparkSession) -> int:
    """Return how many leading bits of a uniform hash give a few blocks per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(num_partitions, spark.sparkContext.defaultParallelism)
    return min((4 * num_tasks).bit_length(), 16)


def assign_range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range partition rows into similar-sized blocks, numbered in sort order in ``block``.

    Range boundaries are sampled and may differ between evaluations, so the result is materialised.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "block", spark_partition_id()
    )
    return materialise(partitioned, "blocks")


def compute_block_offsets(
    df: DataFrame, group_cols: Sequence[str], block_cols: Sequence[str]
) -> DataFrame:
    """Return each block's offset in its group (``rows_before``) and group size (``group_rows``)."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(*block_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        df.groupBy(*group_cols, *block_cols)
        .count()
        .select(
            *group_cols,
            *block_cols,
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
                "rows_before"
            ),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )


def add_position_and_neighbours(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, plus lag and lead values that skip nulls.

    ``blocks`` comes from ``assign_range_blocks``. Each entry in ``previous`` adds a column with the
    nearest preceding non-null value of its expression in the group, and each entry in ``following``
    the nearest following one. ``group_cols`` must be non-null and ``order_cols`` must have no ties.
    """
    block_key = [*group_cols, "block"]

    def preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str], direction
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_aggs = [F.count("*").alias("_rows")]
    carry_exprs = {
        "_rows": F.sum("_rows").over(preceding_window(group_cols, ["block"], asc))
    }
    row_number = F.row_number().over(Window.partitionBy(block_key).orderBy(*order_cols))
    output_exprs = {"position": coalesce("_rows", lit(0)) + row_number}
    for exprs, direction, boundary_agg in (
        (previous, asc, max_by),
        (following, desc, min_by),
    ):
        for name, expr in (exprs or {}).items():
            boundary_col = f"_{name}"
            sort_key = when(expr.isNotNull(), struct(*order_cols))
            block_aggs.append(boundary_agg(expr, sort_key).alias(boundary_col))
            carry_exprs[boundary_col] = last(boundary_col, True).over(
                preceding_window(group_cols, ["block"], direction)
            )
            in_block_value = last(expr, True).over(
                preceding_window(block_key, order_cols, direction)
            )
            output_exprs[name] = coalesce(in_block_value, boundary_col)

    block_summaries = (
        blocks.groupBy(block_key).agg(*block_aggs).withColumns(carry_exprs)
    )
    # The windows reuse the shuffle of this join.
    return (
        blocks.hint("merge")
        .join(block_summaries, block_key)
        .withColumns(output_exprs)
        .drop(*carry_exprs)
    )
