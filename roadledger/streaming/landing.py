"""Streaming jobs that ingest, join and upsert source records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from roadledger import schemas
from roadledger.functions.scope import has_key, in_scope
from roadledger.functions.temporal import calendar_day, source_year
from roadledger.operators.extract import filter_finalised
from roadledger.operators.joins import skew_join
from roadledger.operators.key_filter import KeyFilter
from roadledger.operators.revisions import latest_revisions
from roadledger.periods import Periods
from roadledger.plans.refresh import revision_table
from roadledger.schemas import KEY
from roadledger.sinks.layered import LayeredTable
from roadledger.sinks.versioned import partition_by_occurrence_number
from roadledger.streaming.repeats import deduplicate_stream
from roadledger.streaming.runner import StreamJob, create_append_job, create_merge_job

_TIME_AND_LOCATION_COLUMNS = [
    "source_year",
    "data_ocorrencia",
    "hora_ocorrencia",
    "nome_reduzido_rodovia",
    "num_km",
]
_ACCIDENT_DETAIL_COLUMNS = ["cod_causa_provavel", "desc_class_acid_concessionaria"]


def ingest_occurrences(occurrences: DataFrame, output_dir: str) -> StreamJob:
    """Append deduplicated occurrences, partitioned by ``landing_year`` (0 if no valid date)."""
    year = coalesce(F.year(calendar_day(col("data_ocorrencia"))), lit(0))
    deduplicated = deduplicate_stream(
        occurrences.select(schemas.OCCURRENCES.names), as_digest=True
    )
    with_year = deduplicated.withColumn("landing_year", year)
    return create_append_job(with_year, output_dir, partition_by=["landing_year"])


def match_accidents(
    occurrences: DataFrame, details: DataFrame, output_dir: str, periods: Periods
) -> StreamJob:
    """Join occurrences to accident details, appending each pair once both sides have arrived.

    Both sides are buffered in a table rather than the state store. Each micro-batch uses a batch
    join against that buffer, so a hot key is split across tasks whenever it appears. Pairs are
    stored for all dates, and the ``periods`` filter is applied on read.
    """
    spark = occurrences.sparkSession
    year = source_year(col("data_ocorrencia"))
    events = occurrences.filter(in_scope() & has_key()).withColumn("source_year", year)
    combined = events.select(
        *KEY, struct(*_TIME_AND_LOCATION_COLUMNS).alias("occurrence")
    ).unionByName(
        filter_finalised(details).select(
            *KEY, struct(*_ACCIDENT_DETAIL_COLUMNS).alias("detail")
        ),
        allowMissingColumns=True,
    )
    join_buffer = LayeredTable(
        spark, output_dir, combined.schema, partition_by_occurrence_number()
    )
    pairs = LayeredTable(
        spark,
        f"{output_dir}/pairs",
        _join_pairs(join_buffer.read(), join_buffer.read()).schema,
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # If the job stops between the two commits, the batch is replayed with its pairs already stored.
        if pairs.last_batch_id() < batch_id:
            pairs.add(
                find_new_pairs(
                    join_buffer.read(join_buffer.partitioning.values_in(batch)), batch
                ),
                batch_id,
            )
        join_buffer.add(batch, batch_id)

    job = create_merge_job(combined, join_buffer, merge_batch)
    return replace(
        job, read=lambda: pairs.read().filter(periods.hold(col("data_ocorrencia")))
    )


def find_new_pairs(buffered: DataFrame, batch: DataFrame) -> DataFrame:
    """Return pairs with one side in ``batch`` and the other in ``batch`` or ``buffered``."""
    candidates = KeyFilter(batch.select(KEY)).candidates(buffered)
    return _join_pairs(batch, candidates.unionByName(batch)).union(
        _join_pairs(candidates, batch)
    )


def _join_pairs(occurrence_side: DataFrame, detail_side: DataFrame) -> DataFrame:
    occurrences = occurrence_side.select(*KEY, "occurrence").dropna()
    joined = skew_join(occurrences, detail_side.select(*KEY, "detail").dropna(), KEY)
    flattened = joined.select(*KEY, "occurrence.*", "detail.*")
    return flattened.select("source_year", *flattened.drop("source_year").columns)


def apply_revisions(revisions: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the latest revision for each key.

    Deletes are kept as tombstones so a late-arriving older revision cannot restore the key. All
    state lives in the target table, and each micro-batch writes only its own latest revisions.
    """
    table = revision_table(revisions.sparkSession, output_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(latest_revisions(batch), batch_id)

    return create_merge_job(revisions.filter(has_key()), table, merge_batch)
