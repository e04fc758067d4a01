"""The change feed of occurrence revisions, which may arrive late, out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from roadledger.functions.scope import has_key
from roadledger.operators.joins import join_summaries
from roadledger.operators.ordered import (
    top_n_per_group,
    assign_range_blocks,
    add_position_and_neighbours,
)
from roadledger.schemas import KEY

_REVISION_ORDER = ["revised_at", "revision_id"]
# A revision creates a new version of its occurrence only if one of these columns changes.
TRACKED_COLUMNS = [
    "is_deleted",
    "cod_status",
    "data_ocorrencia",
    "nome_reduzido_rodovia",
    "num_km",
]


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key, including deletions."""
    return top_n_per_group(
        revisions.filter(has_key()), KEY, [desc(name) for name in _REVISION_ORDER]
    )


def get_unapplied_revisions(revisions: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the ``latest_revisions`` whose key is missing from ``applied`` or outdated there.

    ``applied`` must have at most one row per key.
    """
    sort_key = struct(*_REVISION_ORDER)
    applied_versions = applied.select(*KEY, sort_key.alias("applied"))
    joined = join_summaries(latest_revisions(revisions), applied_versions, "left")
    return joined.filter(col("applied").isNull() | (sort_key > col("applied"))).drop(
        "applied"
    )


def build_occurrence_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of revised occurrences, with a validity interval per version.

    ``valid_to`` is the start of the next version, and null for the current one. A key with many
    revisions is processed across multiple tasks.
    """
    deduplicated = (
        revisions.filter(has_key())
        .select(*KEY, *_REVISION_ORDER, *TRACKED_COLUMNS)
        .distinct()
    )
    blocks = assign_range_blocks(deduplicated, [*KEY, *_REVISION_ORDER])
    state = struct(*TRACKED_COLUMNS)
    with_prev_state = add_position_and_neighbours(
        blocks, KEY, _REVISION_ORDER, previous={"state_before": state}
    )
    changes = with_prev_state.filter(~state.eqNullSafe(col("state_before"))).select(
        blocks.columns
    )
    versions = add_position_and_neighbours(
        changes, KEY, _REVISION_ORDER, following={"valid_to": col("revised_at")}
    )
    return versions.select(
        *KEY,
        col("position").cast("int").alias("version_no"),
        "revision_id",
        col("revised_at").alias("valid_from"),
        "valid_to",
        *TRACKED_COLUMNS,
    )
