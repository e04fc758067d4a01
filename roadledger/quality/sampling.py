"""Deterministic sampling of accidents for auditing against the operators' own records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    conv,
    row_number,
    sha2,
    substring,
)

from roadledger.functions.severity import severity_category
from roadledger.operators.joins import skew_join
from roadledger.operators.ordered import compute_block_offsets, hash_block_bits
from roadledger.schemas import KEY
from roadledger.storage import materialise

_STRATIFICATION_COLUMNS = ["cod_concessionaria", "categoria"]


def audit_sample(accidents: DataFrame, one_in_n: int = 50) -> DataFrame:
    """Sample ``1 / one_in_n`` of the accidents per operator and severity category, rounding up.

    ``accidents`` must have one row per key. The keys with the lowest SHA-256 are selected, so the
    sample is reproducible. Counting keys per hash prefix identifies the few blocks that contain
    them, and only those blocks are sorted. ``weight`` scales the sample up to its stratum.
    """
    key_hash = sha2(concat_ws(":", *KEY), 256)
    # Only ``1 / one_in_n`` of the blocks are sorted, so use proportionally smaller blocks.
    prefix_bits = hash_block_bits(accidents.sparkSession) + one_in_n.bit_length()
    block_id = conv(substring(key_hash, 1, min(prefix_bits // 4, 4)), 16, 10).cast(
        "int"
    )
    category = severity_category(col("deaths"), col("injured"))
    keys = materialise(
        accidents.select(*KEY, category.alias("categoria"), block_id.alias("block")),
        "strata",
    )

    sample_size = ceil(col("group_rows") / one_in_n)
    candidate_blocks = compute_block_offsets(
        keys, _STRATIFICATION_COLUMNS, ["block"]
    ).filter(col("rows_before") < sample_size)
    rank_in_block = row_number().over(
        Window.partitionBy(*_STRATIFICATION_COLUMNS, "block").orderBy(key_hash)
    )
    return (
        skew_join(keys, candidate_blocks, [*_STRATIFICATION_COLUMNS, "block"])
        .withColumn("place", col("rows_before") + rank_in_block)
        .filter(col("place") <= sample_size)
        .select(
            *KEY,
            "categoria",
            col("group_rows").alias("stratum_size"),
            (col("group_rows") / sample_size).alias("weight"),
        )
    )
