"""Connected components of a large graph.

Every edge points from a node to a smaller ``parent``. Each iteration shrinks the graph in three ways:

1. The edges within each partition are contracted into stars.
2. Leaves are pruned, since they inherit the component of their parent. A converged component is all
   leaves, so it costs nothing in later iterations.
3. The rest goes through a large-star and a small-star step, from Kiveris et al., "Connected
   Components in MapReduce and Beyond" (2014). Each is an aggregation and a join, so no adjacency
   list is collected in one place, and a long chain needs only O(log n) iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from roadledger.operators.joins import skew_join
from roadledger.operators.sizing import compact_partitions, materialise_compacted
from roadledger.storage import new_scratch_path, split_and_write


def connected_components(df: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return each connected ``node`` and its ``component``, identified by its smallest node.

    ``df`` is an edge list with two non-null columns of the same numeric, string or binary type.
    Nodes with only self-loops are omitted. A task holds about ``chunk_edges`` edges in memory.
    """
    src, dst = df.columns
    edges = df.select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
    pruned_leaves = []
    while True:
        edges = edges.filter(F.col("node") != F.col("parent")).distinct()
        edges = materialise_compacted(
            _contract_within_partitions(edges, chunk_edges), "links"
        )
        internal_nodes = _find_internal_nodes(edges)
        if internal_nodes.isEmpty():
            break
        core_edges, leaf_edges = _split_leaf_edges(edges, internal_nodes)
        pruned_leaves.append(leaf_edges)
        edges = _small_star(_large_star(core_edges))
    for leaf_edges in reversed(pruned_leaves):
        edges = materialise_compacted(
            edges.union(_shortcut_to_grandparents(leaf_edges, edges)), "links"
        )
    roots = edges.select(F.col("parent").alias("node"), "parent").distinct()
    return edges.union(roots).withColumnRenamed("parent", "component")


def _find_internal_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a parent and at least one other edge. If none exist, only stars remain."""
    endpoints = stack(lit(2), "node", lit(True), "parent", lit(False))
    is_internal = bool_or("has_parent") & (count("*") > 1)
    by_node = edges.select(endpoints.alias("node", "has_parent")).groupBy("node")
    return by_node.agg(is_internal.alias("is_inner")).filter("is_inner")


def _split_leaf_edges(
    edges: DataFrame, internal_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    flagged_df = compact_partitions(skew_join(edges, internal_nodes, ["node"], "left"))
    path = new_scratch_path(edges.sparkSession, "links")
    core_edges, leaf_edges = split_and_write(
        flagged_df, F.col("is_inner"), path, ("core", "leaves")
    )
    return core_edges.drop("is_inner"), leaf_edges.drop("is_inner")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _shortcut_to_grandparents(edges: DataFrame, parent_by_node: DataFrame) -> DataFrame:
    joined_df = skew_join(
        edges, parent_by_node.toDF("parent", "grandparent"), ["parent"], "left"
    )
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    return _shortcut_to_grandparents(edges, _min_parent_per_node(edges)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    child = when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = skew_join(edges, _min_parent_per_node(edges), ["node"])
    return joined_df.select(child.alias("node"), F.col("least").alias("parent"))


def _contract_within_partitions(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Contract each chunk of edges into one star per local connected component."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        endpoints = pa.concat_arrays(
            [batch[col] for col in ("node", "parent") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            root_pairs = root[src], root[dst]
            np.minimum.at(root, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while (root != root[root]).any():
                root = root[root]
        children = np.flatnonzero(root != np.arange(len(nodes)))
        table = pa.table(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )
        return table.to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_edges:
                yield from contract_chunk(chunk)
                chunk = []
        if chunk:
            yield from contract_chunk(chunk)

    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
