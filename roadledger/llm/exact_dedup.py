"""Exact deduplication that handles skew by keeping very frequent texts out of the shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests. These are counted exactly and the row to
keep for each is broadcast, so their duplicates are resolved map-side. Every other digest covers a
small share of the rows and goes through a regular shuffle. No Python runs on the executors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    monotonically_increasing_id,
    sha2,
    struct,
)

from roadledger.llm.corpus import unique_column_name, text_or_empty
from roadledger.storage import materialise

# A text above this share of the rows is a heavy hitter. At most 1 / share of them are broadcast.
HEAVY_HITTER_SHARE = 0.0005


def find_duplicate_groups(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Only identical texts are duplicates; null is treated as empty. Each group keeps the row with the
    largest id, with null ids ranked lowest. If that row is repeated, only one occurrence is kept.
    """
    digests = docs.select("doc_id", sha2(text_or_empty(), 256).alias("text_sha256"))
    flagged = _with_dedup_result(digests, "text_sha256", "verdict", heavy_share)
    return flagged.select("doc_id", "verdict.*", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, heavy_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all their columns."""
    digest_col = unique_column_name(docs, "digest")
    result_col = unique_column_name(docs, "verdict")
    hashed = docs.withColumn(digest_col, sha2(text_or_empty(), 256))
    flagged = _with_dedup_result(hashed, digest_col, result_col, heavy_share)
    return flagged.filter(col(result_col)["kept"]).drop(digest_col, result_col)


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return up to ``1 / share`` values of ``column``, including all above that share of rows.

    ``freqItems`` is the Misra-Gries algorithm as a Spark aggregate: each task keeps ``1 / share``
    counters and decrements them all when none is free for a new value. Only those summaries are
    shuffled, and they are merged in the same way. Spark requires a share of at least 0.0001.
    """
    summary = df.stat.freqItems([column], share)
    return summary.select(explode(summary.columns[0]).alias(column))


def _with_dedup_result(
    df: DataFrame, digest_col: str, result_col: str, heavy_share: float
) -> DataFrame:
    """Add ``result_col``, a struct of ``keep_id``, ``group_size`` and ``kept``, to ``df``."""
    row_id_col = unique_column_name(df, "serial")
    group_col = unique_column_name(df, "group")
    # Materialise so that texts are hashed once and every pass sees the same row ids.
    materialised = materialise(
        df.withColumn(row_id_col, monotonically_increasing_id()), "digests"
    )
    sort_key = struct("doc_id", row_id_col)
    max_key = F.max(sort_key)
    group_size = count("*")

    candidates = broadcast(find_heavy_hitters(materialised, digest_col, heavy_share))
    verified = (
        materialised.join(candidates, digest_col, "left_semi")
        .groupBy(digest_col)
        .agg(struct(max_key.alias("winner"), group_size.alias("size")).alias(group_col))
        .filter(col(group_col)["size"] > max(1.0, heavy_share * materialised.count()))
    )
    heavy_hitters = broadcast(materialise(verified, "heavy-digests"))

    window = Window.partitionBy(digest_col)
    unskewed_rows = materialised.join(
        heavy_hitters, digest_col, "left_anti"
    ).withColumn(
        group_col,
        struct(
            max_key.over(window).alias("winner"), group_size.over(window).alias("size")
        ),
    )
    result = struct(
        col(group_col)["winner"]["doc_id"].alias("keep_id"),
        col(group_col)["size"].alias("group_size"),
        (col(group_col)["winner"] == sort_key).alias("kept"),
    )
    all_rows = materialised.join(heavy_hitters, digest_col).unionByName(unskewed_rows)
    return all_rows.withColumn(result_col, result).drop(row_id_col, group_col)
