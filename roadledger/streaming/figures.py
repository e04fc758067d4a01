"""Streaming jobs that maintain casualty aggregates and the incident map."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from roadledger import schemas
from roadledger.functions import severity
from roadledger.functions.measures import total
from roadledger.operators.geocoding import join_posts
from roadledger.operators.incidents import has_valid_coordinates, get_incidents
from roadledger.operators.involvement import classify_victims
from roadledger.operators.joins import skew_join
from roadledger.operators.location import join_first_segment
from roadledger.operators.lookups import Lookups
from roadledger.operators.sizing import broadcast_if_small
from roadledger.schemas import KEY
from roadledger.sinks.layered import LayeredTable
from roadledger.sinks.versioned import VersionedTable, partition_by_occurrence_number
from roadledger.storage import fingerprint
from roadledger.streaming.repeats import deduplicate_stream
from roadledger.streaming.runner import StreamJob, create_append_job, create_merge_job

_DAILY_REPORT_SCHEMA = schemas.struct(
    report_day=schemas.DATE,
    cod_concessionaria=schemas.INT,
    accidents=schemas.LONG,
    injured=schemas.LONG,
    deaths=schemas.LONG,
)


def _aggregate_by_day_and_operator(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("report_day", "cod_concessionaria")
    return grouped.agg(total("accidents"), total("injured"), total("deaths"))


def daily_report(
    occurrences: DataFrame, casualties: DataFrame, output_dir: str
) -> StreamJob:
    """Maintain accident, injury and death counts per day and operator.

    ``casualties`` is static, with one row per accident key. A snapshot is partitioned by occurrence
    number range so each micro-batch reads only the partitions for its keys. Restarts reuse the
    snapshot until its source files change. The stream is deduplicated on key and day, and each
    micro-batch adds the counts for new pairs to the table.
    """
    spark = occurrences.sparkSession
    snapshot_path = f"{output_dir}/casualties/{fingerprint(casualties)}"
    snapshot = VersionedTable(
        spark, snapshot_path, casualties.schema, partition_by_occurrence_number()
    )
    if not snapshot.version():
        snapshot.replace(casualties)
    report = LayeredTable(
        spark, output_dir, _DAILY_REPORT_SCHEMA, combine=_aggregate_by_day_and_operator
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        pruned_casualties = snapshot.read(snapshot.partitioning.values_in(batch))
        accidents = skew_join(pruned_casualties, broadcast_if_small(batch), KEY)
        report.add(
            _aggregate_by_day_and_operator(accidents.withColumn("accidents", lit(1))),
            batch_id,
        )

    key_days = (
        get_incidents(occurrences).select(*KEY, col("day").alias("report_day")).dropna()
    )
    return create_merge_job(deduplicate_stream(key_days), report, merge_batch)


def _aggregate_by_key(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(KEY).agg(
        total("victims"), total("feridos"), total("vitima_fatal")
    )
    category = severity.severity_category(col("vitima_fatal"), col("feridos"))
    return totals.withColumn("categoria", category)


def victim_severity(victims: DataFrame, lookups: Lookups, output_dir: str) -> StreamJob:
    """Maintain victim, injury and death counts and the severity category for each key.

    All state lives in the target table. Each micro-batch writes one row per changed key.
    """
    severity_col = col("severity")
    victim_counts = classify_victims(victims, lookups).select(
        *KEY,
        lit(1).alias("victims"),
        severity_col.isin(severity.INJURY_SEVERITIES).cast("int").alias("feridos"),
        (severity_col == severity.FATAL_SEVERITY).cast("int").alias("vitima_fatal"),
    )
    table = LayeredTable(
        victims.sparkSession,
        output_dir,
        _aggregate_by_key(victim_counts).schema,
        combine=_aggregate_by_key,
    )
    return create_merge_job(
        victim_counts,
        table,
        lambda batch, batch_id: table.add(_aggregate_by_key(batch), batch_id),
    )


def live_map(
    occurrences: DataFrame, posts: DataFrame, segments: DataFrame, output_dir: str
) -> StreamJob:
    """Append each incident's region and reported coordinates, falling back to its km post."""
    segments_with_region = segments.filter(col("reg_adm_sp").isNotNull())
    geocoded = join_posts(get_incidents(occurrences), posts, "left").withColumn(
        "reported", has_valid_coordinates()
    )
    has_reported_coords = col("reported")
    points = join_first_segment(
        geocoded.filter(has_reported_coords | col("lat").isNotNull()),
        segments_with_region,
        order=["reg_adm_sp"],
    ).select(
        *KEY,
        "data_ocorrencia",
        "highway",
        "km",
        when(has_reported_coords, col("latitude"))
        .otherwise(col("lat"))
        .alias("latitude"),
        when(has_reported_coords, col("longitude"))
        .otherwise(col("lon"))
        .alias("longitude"),
        when(has_reported_coords, "reported").otherwise("post").alias("point_source"),
        "regiao_administrativa",
    )
    return create_append_job(points, output_dir)
