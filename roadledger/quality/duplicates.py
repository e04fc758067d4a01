"""Detect likely duplicate accidents reported by one operator under different occurrence numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, explode, floor, lit, split

from roadledger.functions.temporal import to_epoch_seconds
from roadledger.operators.components import connected_components
from roadledger.operators.incidents import filter_valid_timestamps
from roadledger.operators.joins import skew_join
from roadledger.schemas import KEY
from roadledger.storage import materialise

_GRID_CELL_KEY = ["cod_concessionaria", "highway", "num_km", "slot"]
# (km, time slot) offsets to four of a cell's eight neighbours. Symmetry covers the other four.
_NEIGHBOUR_OFFSETS = [(1, 0), (-1, 1), (0, 1), (1, 1)]


def _node_id(number_column: str) -> Column:
    return concat_ws(":", "cod_concessionaria", number_column)


def _build_duplicate_edges(reports: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Build at most five edges per report, with the same connectivity as an all-pairs comparison.

    Reports in the same grid cell (km and time slot) all match, so each is linked only to the cell's
    minimum occurrence number. Neighbouring cells are linked if their closest reports match.
    """
    cells = reports.groupBy(_GRID_CELL_KEY).agg(
        F.min("num_ocorrencia").alias("least"),
        F.max("num_ocorrencia").alias("greatest"),
        F.min("second").alias("first_at"),
        F.max("second").alias("last_at"),
    )
    multi_key_cells = cells.filter(col("least") != col("greatest"))
    intra_cell_edges = skew_join(reports, multi_key_cells, _GRID_CELL_KEY).select(
        _node_id("num_ocorrencia"), _node_id("least")
    )

    offset = col("step")
    probes = cells.withColumn(
        "step", explode(lit([list(pair) for pair in _NEIGHBOUR_OFFSETS]))
    ).select(
        "cod_concessionaria",
        "highway",
        (col("num_km") + offset[0]).alias("num_km"),
        (col("slot") + offset[1]).alias("slot"),
        col("least").alias("origin"),
        (col("last_at") + max_gap_seconds).alias("reach"),
    )
    neighbour_matches = skew_join(probes, cells, _GRID_CELL_KEY).filter(
        col("first_at") <= col("reach")
    )
    return intra_cell_edges.union(
        neighbour_matches.select(_node_id("origin"), _node_id("least"))
    ).toDF("one", "other")


def duplicate_report_groups(
    accidents: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Return each likely duplicate's key with its group's minimum occurrence number and size.

    Two keys match if the same operator reported them on the same highway, at most one km and
    ``max_gap_seconds`` apart. Matches are grouped transitively into connected components.
    """
    epoch_seconds = to_epoch_seconds(col("moment"))
    reports = (
        filter_valid_timestamps(accidents)
        .select(
            *KEY, "highway", col("num_km").cast("long"), epoch_seconds.alias("second")
        )
        .dropna()
        .withColumn("slot", floor(col("second") / max_gap_seconds))
    )
    key_parts = split("node", ":")
    members = connected_components(
        _build_duplicate_edges(materialise(reports, "reports"), max_gap_seconds)
    ).select(
        key_parts[0].cast("int").alias("cod_concessionaria"),
        key_parts[1].cast("long").alias("num_ocorrencia"),
        "component",
    )
    groups = members.groupBy("component").agg(
        F.min("num_ocorrencia").alias("first_ocorrencia"),
        count("*").alias("group_size"),
    )
    return skew_join(members, groups, ["component"]).drop("component")
