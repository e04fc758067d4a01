"""Partition rows into shards of equal byte size, co-locating similar metadata with a k-d tree.

A node covering ``n`` shards is split along its widest dimension at the weighted median, or for odd
``n`` at the nearest weighted quantile that leaves whole shards on both sides. All nodes of a level
are split in the same few passes: each pass aggregates bytes into a histogram per node and narrows
the search to the bin containing the median. The search neither sorts nor shuffles input rows, and
collects one row per node to the driver. No Python runs on the executors.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from roadledger.llm.corpus import unique_column_name, text_or_empty
from roadledger.operators.ordered import compute_block_offsets, hash_block_bits
from roadledger.operators.sizing import broadcast_if_small
from roadledger.storage import materialise

RECORD_OVERHEAD_BYTES = 16
# The tree is embedded in the query plan as a literal, so its size is capped.
MAX_SHARDS = 1 << 18
HISTOGRAM_BINS = 4096
# A median search converges once its bin holds one row, or at most this fraction of node bytes.
TOLERANCE = 0.001
# A key is a coordinate followed by a tie-break hash, so rows with equal metadata can be split.
_COORDINATE_BITS = 20
_ID_BITS = 30
_REPEAT_BITS = 12
_TIE_BREAK_BITS = _ID_BITS + _REPEAT_BITS


class _MedianSearch(NamedTuple):
    """State of the weighted median search for one node.

    Keys ``low`` to ``high`` cover ``held`` bytes, and the median is ``wanted`` bytes into them.
    """

    axis: int
    low: int
    high: int
    wanted: int
    held: int
    node_bytes: int

    def is_open(self) -> bool:
        return self.low < self.high and self.held > TOLERANCE * self.node_bytes

    def last_key_on_the_left(self) -> int:
        return self.high if 2 * self.wanted >= self.held else self.low - 1


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes, including record overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    size: Column,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based, consecutive ``slot`` within that shard.

    Pass either ``target_bytes`` per shard or the number of ``shards``. A shard deviates from an
    even split by about one row at most, and may be empty if rows are fewer or larger than shards.

    Each dimension is normalised to its range over the whole table. Numeric ``dimensions`` keep
    their order, with null and non-finite values lowest; others are ordered by a hash. Ties are
    broken by a hash of ``doc_id``, and duplicate ids at random, so skewed values cannot overfill a
    shard. Slots are ordered by the same hashes. A null, zero or negative ``size`` counts as one
    byte.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    point_col = unique_column_name(df, "point")
    points, total_bytes = _with_points(df, point_col, dimensions, size)
    if shards is None:
        shards = max(1, -(-total_bytes // target_bytes))
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards is not between 1 and {MAX_SHARDS}")

    # Node ``n`` of a level has the children ``2n`` and ``2n + 1``, and covers a range of shards.
    level, splits, keys = [range(shards)], [], col(point_col)["keys"]
    while any(len(shard_ids) > 1 for shard_ids in level):
        node_points = points.select(f"{point_col}.keys", f"{point_col}.size")
        node_points = node_points.withColumn(
            "node", _traverse_kd_tree(splits, col("keys"))
        )
        medians = _find_weighted_medians(node_points, level, len(dimensions))
        splits.append(
            [
                median and (median.axis, median.last_key_on_the_left())
                for median in medians
            ]
        )
        level = [half for shard_ids in level for half in _bisect_shards(shard_ids)]
    shard = _lookup_node_entry(
        [shard_ids.start for shard_ids in level], "int", _traverse_kd_tree(splits, keys)
    )
    return _with_slots(points.withColumn("shard", shard), point_col, shards)


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], target_bytes: int
) -> None:
    """Write ``docs`` to the new directory ``path``, one Parquet file per shard, in slot order."""
    sharded = assign_shards(docs, dimensions, stored_size(), target_bytes=target_bytes)
    sorted_docs = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _bisect_shards(shards: range) -> tuple[range, range]:
    return shards[: len(shards) // 2], shards[len(shards) // 2 :]


def _json_literal(nested_lists: Sequence, schema: str) -> Column:
    return from_json(lit(json.dumps(nested_lists)), schema)


def _lookup_node_entry(entries: Sequence, entry_type: str, node: Column) -> Column:
    """Look up each row's node entry. Uses a generator so it is not inlined into later filters."""
    return explode(F.slice(_json_literal(entries, f"array<{entry_type}>"), node + 1, 1))


def _traverse_kd_tree(
    splits: Sequence[Sequence[tuple[int, int] | None]], keys: Column
) -> Column:
    """Return the node for ``keys``, given an (axis, maximum left key) split per level and node."""

    def select_child(node: Column, level: Column) -> Column:
        goes_left = keys[level[node][0].cast("int")] <= level[node][1]
        return 2 * node + when(goes_left, 0).otherwise(1)

    return aggregate(
        _json_literal(splits, "array<array<array<bigint>>>"), lit(0), select_child
    )


def _coordinate(df: DataFrame, name: str) -> Column:
    if not isinstance(df.schema[name].dataType, NumericType):
        return xxhash64(name).cast("double")
    value = col(name).cast("double")
    return when(F.abs(value) < float("inf"), value)


def _with_points(
    df: DataFrame, point_col: str, dimensions: Sequence[str], size: Column
) -> tuple[DataFrame, int]:
    """Add a struct of ``size``, ``tie`` and one key per dimension; also return the total bytes."""
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    salt = pmod(xxhash64(monotonically_increasing_id()), 1 << _REPEAT_BITS)
    raw_point = struct(
        greatest(size.cast("long"), lit(1)).alias("size"),
        (shiftleft(id_hash, _REPEAT_BITS) + salt).alias("tie"),
        array(*(_coordinate(df, name) for name in dimensions)).alias("keys"),
    )
    points = materialise(df.withColumn(point_col, raw_point), "shard-points")
    values = [col(point_col)["keys"][axis] for axis in range(len(dimensions))]
    extents = [struct(F.min(value), F.max(value) - F.min(value)) for value in values]
    total_bytes, *extents = points.agg(F.sum(col(point_col)["size"]), *extents).first()

    def build_key(
        value: Column, min_value: float | None, width: float | None
    ) -> Column:
        normalised = coalesce((value - lit(min_value)) / (width or 1.0), lit(0.0))
        quantised = floor(normalised * ((1 << _COORDINATE_BITS) - 1))
        return shiftleft(quantised, _TIE_BREAK_BITS) + col(point_col)["tie"]

    keys = array(*(build_key(value, *extent) for value, extent in zip(values, extents)))
    return (
        points.withColumn(point_col, col(point_col).withField("keys", keys)),
        total_bytes or 0,
    )


def _find_weighted_medians(
    points: DataFrame, level: Sequence[range], num_axes: int
) -> list[_MedianSearch | None]:
    """Return the converged search per node of ``level``; None for empty or single-shard nodes."""
    keys = [col("keys")[axis] for axis in range(num_axes)]
    extents = array(*(array(F.min(key), F.max(key)) for key in keys))
    searches: list[_MedianSearch | None] = [None] * len(level)
    for node, size, bounds in (
        points.groupBy("node").agg(F.sum("size"), extents).collect()
    ):
        if (shards := len(level[node])) > 1:
            widths = [
                (high >> _TIE_BREAK_BITS) - (low >> _TIE_BREAK_BITS)
                for low, high in bounds
            ]
            axis, target = widths.index(max(widths)), size * (shards // 2) // shards
            searches[node] = _MedianSearch(axis, *bounds[axis], target, size, size)
    while any(
        pending := [
            search if search and search.is_open() else None for search in searches
        ]
    ):
        for node, low, high, target, size in _find_median_bins(
            points, pending
        ).collect():
            searches[node] = searches[node]._replace(
                low=low, high=high, wanted=target, held=size
            )
    return searches


def _find_median_bins(
    points: DataFrame, searches: Sequence[_MedianSearch | None]
) -> DataFrame:
    """Return the bin of each node where cumulative bytes first exceed the search target."""
    axis, low, high, target = (col("search")[field] for field in range(4))
    key = get("keys", axis.cast("int"))
    bin_width = call_function("div", high - low, lit(HISTOGRAM_BINS)) + 1
    bin_index = call_function("div", key - low, bin_width)
    bytes_before = F.sum("held").over(Window.partitionBy("node").orderBy("bin")) - col(
        "held"
    )
    return (
        points.withColumn(
            "search", _lookup_node_entry(searches, "array<bigint>", col("node"))
        )
        .filter(key.between(low, high))
        .groupBy("node", target.alias("wanted"), bin_index.alias("bin"))
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("size").alias("held"),
        )
        .select(
            "node",
            "low",
            "high",
            (col("wanted") - bytes_before).alias("wanted"),
            "held",
        )
        .filter((col("wanted") >= 0) & (col("wanted") < col("held")))
    )


def _with_slots(df: DataFrame, point_col: str, shards: int) -> DataFrame:
    """Number the rows of each shard in blocks, so that no task has to sort a whole shard."""
    block_col = unique_column_name(df, "block")
    start_col = unique_column_name(df, "start")
    tie_breaker = col(point_col)["tie"]
    bits = max(hash_block_bits(df.sparkSession) + 1 - shards.bit_length(), 0)
    block_id = shiftleft(col("shard").cast("long"), bits) + shiftright(
        tie_breaker, _TIE_BREAK_BITS - bits
    )
    blocks = df.withColumn(block_col, block_id)
    offsets = compute_block_offsets(blocks, ["shard"], [block_col])
    starts = materialise(
        offsets.select(block_col, col("rows_before").alias(start_col)), "slot-starts"
    )
    window = Window.partitionBy(block_col).orderBy(
        shiftright(tie_breaker, _REPEAT_BITS), "doc_id", tie_breaker
    )
    return (
        blocks.join(broadcast_if_small(starts), block_col)
        .withColumn("slot", col(start_col) + row_number().over(window) - 1)
        .drop(point_col, block_col, start_col)
    )
