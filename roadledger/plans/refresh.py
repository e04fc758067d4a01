"""Jobs that apply revisions to stored tables incrementally, without a full rebuild."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from roadledger import schemas
from roadledger.operators.bundles import pack_string_columns, unpack_string_columns
from roadledger.operators.joins import skew_join
from roadledger.operators.key_filter import KeyFilter
from roadledger.operators.revisions import latest_revisions, get_unapplied_revisions
from roadledger.operators.standardise import label_recoding
from roadledger.periods import Periods
from roadledger.plans.curation import (
    NO_CORRECTIONS,
    Corrections,
    curate,
    restrict_to_keys,
)
from roadledger.schemas import KEY
from roadledger.sinks.layered import LayeredTable
from roadledger.sinks.versioned import (
    Partitioning,
    VersionedTable,
    partition_by_occurrence_number,
)
from roadledger.sources.tables import UNDATED_FACTS, Tables
from roadledger.storage import materialise

# The occurrence key in the curated table, which stores the operator's label instead of its code.
_PUBLISHED_KEY = ["concessionaria", "id_mits"]


class _RevisedOccurrenceTable(VersionedTable):
    """Occurrence table that stores revision metadata and keeps deleted keys as tombstones."""

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        return _drop_deleted(self.stored(partitions))

    def _write(self, rows: DataFrame) -> dict[str, str]:
        return super()._write(rows.to(self.schema))


def occurrence_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the occurrence table that revisions are merged into."""
    return _RevisedOccurrenceTable(
        spark, folder, schemas.REVISIONS, partition_by_occurrence_number()
    )


def revision_table(spark: SparkSession, folder: str) -> LayeredTable:
    """Return the table holding the latest revision of each revised key, including deletes."""
    return LayeredTable(spark, folder, schemas.REVISIONS, combine=latest_revisions)


def curated_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the stored curated table, partitioned by year."""
    by_year = Partitioning("year", lambda: col("source_year"), is_coarse=True)
    return VersionedTable(spark, folder, schemas.CURATED, by_year)


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("is_deleted").eqNullSafe(True)).select(
        schemas.OCCURRENCES.names
    )


def merge_revisions(target: VersionedTable, revisions: DataFrame) -> None:
    """Replace all rows of each revised key with its latest revision, or delete them.

    ``target`` must be an ``occurrence_table``. It tracks the current revision of each key, so the
    merge is idempotent and change feeds can be applied in any order.
    """
    existing = target.stored(target.partitioning.values_in(revisions))
    applied = existing.dropna("all", subset=["revision_id", "revised_at", "is_deleted"])
    pending = materialise(get_unapplied_revisions(revisions, applied), "revisions")
    target.merge(pending.select(KEY), pending)


def refresh_curated(
    target: VersionedTable,
    tables: Tables,
    periods: Periods,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Update ``target`` to match a full curation of the revised source and return the changes.

    Only keys with unapplied revisions are reprocessed, and only year partitions with a changed
    published row are rewritten. The result marks those rows as ``removed`` or ``added``. The other
    tables and the periods must be the same as those used to build ``target``.
    """
    lookups = tables.lookups
    applied = revision_table(tables.spark, f"{target.folder}/applied")

    def add_published_key(rows: DataFrame) -> DataFrame:
        labelled = lookups.recode(
            rows, {"concessionaria": label_recoding("concessionaire")}
        )
        return labelled.withColumn("id_mits", col("num_ocorrencia"))

    pending = materialise(
        get_unapplied_revisions(tables.revisions, applied.read()), "revisions"
    )
    affected_keys = add_published_key(pending.select(KEY)).select(_PUBLISHED_KEY)
    affected_keys = KeyFilter(materialise(affected_keys, "keys"))
    occurrences = _drop_deleted(pending)
    if not lookups.keeps_codes_apart("concessionaire"):
        # Codes that share a label are indistinguishable in stored rows, so reprocess all matches.
        latest = latest_revisions(applied.stored().unionByName(pending))
        unrevised = skew_join(tables.occurrences, latest.select(KEY), KEY, "left_anti")
        all_occurrences = add_published_key(
            unrevised.unionByName(_drop_deleted(latest))
        )
        occurrences = materialise(
            affected_keys.matching(all_occurrences), "occurrences"
        )

    revised = tables.replacing(occurrences=occurrences)
    after = curate(
        restrict_to_keys(revised, occurrences, UNDATED_FACTS), periods, corrections
    )
    before = affected_keys.matching(target.read())
    diff = materialise(_diff_rows(before, after), "changes")

    changes = diff.filter(col("change_kind").isNotNull())
    if years := target.partitioning.values_in(changes):
        unaffected = affected_keys.others(target.read(years))
        is_current = ~col("change_kind").eqNullSafe("removed")
        current = diff.filter(is_current & col("source_year").isin(*years))
        target.replace_partitions(
            unaffected.unionByName(current.drop("change_kind")), years
        )
    # Record applied revisions last: if the job fails just before this, a retry finds no changes.
    if not pending.isEmpty():
        applied.add(pending)
    return changes.select("change_kind", *schemas.CURATED.names)


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two deduplicated DataFrames. ``change_kind`` is null for rows present in both."""
    tagged = before.withColumn("side", lit(-1)).unionByName(
        after.withColumn("side", lit(1))
    )
    tagged = pack_string_columns(tagged)
    net_change = F.sum("side")
    change_kind = when(net_change > 0, "added").when(net_change < 0, "removed")
    diff = tagged.groupBy(tagged.drop("side").columns).agg(
        change_kind.alias("change_kind")
    )
    return unpack_string_columns(diff).select(*schemas.CURATED.names, "change_kind")
