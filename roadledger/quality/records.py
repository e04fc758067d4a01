"""Data quality checks for the raw fact tables and their join key."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    get,
    inline,
    lit,
    nvl,
    octet_length,
    percentile,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    stack,
    struct,
    try_subtract,
    unhex,
    when,
)

from roadledger.functions import scope
from roadledger.functions.measures import total
from roadledger.functions.temporal import calendar_day, time_of_day
from roadledger.functions.text import is_absent, to_number
from roadledger.operators.constants import single_row_df
from roadledger.operators.joins import join_summaries
from roadledger.operators.ordered import (
    assign_range_blocks,
    add_position_and_neighbours,
)
from roadledger.operators.projections import union_by_name
from roadledger.periods import Periods
from roadledger.schemas import KEY, OCCURRENCES
from roadledger.sources.deliveries import ValidationResult, write_accepted_and_rejected
from roadledger.sources.tables import check_schema


def add_rejection_reasons(occurrences: DataFrame) -> DataFrame:
    """Add ``reasons``: all of a row's failed checks joined by ``|``, or null for a valid row."""

    def is_malformed_number(name: str) -> Column:
        return ~is_absent(col(name)) & to_number(col(name)).isNull()

    km = col("num_km")
    rejection_rules = {
        "key": ~scope.has_key(),
        "date": calendar_day(col("data_ocorrencia")).isNull(),
        "time": time_of_day(col("hora_ocorrencia")).isNull(),
        "km": km.isNull() | (km < 0) | (col("qtd_complemento") < 0),
        "coordinate": is_malformed_number("cod_latitude")
        | is_malformed_number("cod_longitude"),
    }
    failures = concat_ws(
        "|", *(when(rule, name) for name, rule in rejection_rules.items())
    )
    reasons = when(col("reasons") != "", col("reasons"))
    return occurrences.withColumn("reasons", failures).withColumn("reasons", reasons)


def quarantine(occurrences: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid and invalid occurrences separately, with ``reasons`` on the invalid ones."""
    check_schema("occurrences", occurrences.schema, OCCURRENCES)
    return write_accepted_and_rejected(
        add_rejection_reasons(occurrences), "reasons", output_dir
    )


def audit_exclusions(
    occurrences: DataFrame, details: DataFrame, periods: Periods
) -> DataFrame:
    """Count accident details per operator and ``outcome``: published, or the exclusion reason.

    A key with multiple occurrence rows uses the row that passes the most checks before failing.
    """
    checks = {
        "outside_period": periods.hold(col("data_ocorrencia")),
        "occurrence_not_final": scope.is_final(),
        "not_reportable": scope.is_reportable(),
        "outside_concession": scope.is_inside_concession(),
        "not_located": scope.is_located(),
        "no_highway": scope.is_on_highway(),
    }
    failures = (
        when(~check.eqNullSafe(True), index)
        for index, check in enumerate(checks.values())
    )
    passed_count = coalesce(*failures, lit(len(checks)))
    max_passed = (
        occurrences.filter(scope.has_key())
        .groupBy(KEY)
        .agg(F.max(passed_count).alias("passed"))
    )

    detail_counts = details.groupBy(KEY).agg(
        count("*").alias("rows"), count_if(scope.is_final()).alias("final")
    )
    outcome = coalesce(get(lit([*checks, "kept"]), col("passed")), lit("no_occurrence"))
    outcome_counts = stack(
        lit(2), outcome, "final", lit("accident_not_final"), col("rows") - col("final")
    )
    return (
        join_summaries(detail_counts, max_passed, "left")
        .select("cod_concessionaria", outcome_counts.alias("outcome", "records"))
        .filter(col("records") > 0)
        .groupBy("cod_concessionaria", "outcome")
        .agg(total("records"))
    )


def _row_digest(df: DataFrame) -> Column:
    """Return the SHA-256 of a row. Values are length-prefixed to make the encoding unambiguous."""
    values = (col(name).cast("string") for name in df.columns)
    fields = (
        part for value in values for part in (nvl(octet_length(value), lit(-1)), value)
    )
    return unhex(sha2(concat_ws(":", *fields), 256))


def audit_key_integrity(facts: Mapping[str, DataFrame], parent: str) -> DataFrame:
    """Count missing, duplicate, conflicting and orphaned keys, with one row per fact table.

    ``parent`` names the table that should contain every key. All tables share a single shuffle of
    keys and row digests rather than full rows.
    """
    row_digests = union_by_name(
        df.select(*KEY, lit(index).alias("table"), _row_digest(df).alias("digest"))
        for index, df in enumerate(facts.values())
    )

    def aggregate_key_stats(table_index: int, table_name: str) -> Column:
        digest = when(col("table") == table_index, col("digest"))
        return struct(
            lit(table_name).alias("table_name"),
            count(digest).alias("rows"),
            (F.min(digest) != F.max(digest)).alias("differ"),
        )

    key_stats = array(
        *(aggregate_key_stats(index, name) for index, name in enumerate(facts))
    )
    is_orphan = col("usages")[list(facts).index(parent)]["rows"] == 0
    per_key = (
        row_digests.groupBy(KEY)
        .agg(key_stats.alias("usages"))
        .select(
            scope.has_key().alias("keyed"), is_orphan.alias("orphan"), inline("usages")
        )
    )
    table_names = explode(lit(list(facts)))
    all_tables = single_row_df(row_digests.sparkSession).select(
        table_names.alias("table_name")
    )
    has_key, row_count = col("keyed"), col("rows")
    return (
        per_key.unionByName(all_tables, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(~has_key, row_count)).alias("keyless_rows"),
            count_if(has_key & (row_count > 0)).alias("distinct_keys"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            count_if(has_key & col("differ")).alias("conflicting_keys"),
            F.sum(when(has_key & col("orphan"), row_count)).alias("orphan_rows"),
            F.max(when(has_key, row_count)).alias("most_rows"),
        )
        .fillna(0)
    )


def _find_gap_candidates(occurrences: DataFrame, details: DataFrame) -> DataFrame:
    """Return numbers found only in ``details``, and ``arrived`` numbers next to a possible gap.

    Numbers are packed into 64-bit bitmaps before the shuffle, and those inside a consecutive run
    are never unpacked. ``continues`` flags a number whose predecessor is known to have arrived.
    """
    number = col("num_ocorrencia")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(number, 64).cast("int")
    )
    bitmaps = (
        occurrences.select(*KEY, bit_mask.alias("arrivals"), lit(0).alias("details"))
        .union(details.select(*KEY, lit(0), bit_mask))
        .filter(scope.has_key())
        .groupBy("cod_concessionaria", shiftright(number, 6).alias("word"))
        .agg(bit_or("arrivals").alias("arrivals"), bit_or("details").alias("details"))
    )
    arrivals = col("arrivals")
    bit_index = col("place")
    prev_arrived = shiftleft(arrivals, 1)
    next_arrived = shiftrightunsigned(arrivals, 1)
    interior_mask = arrivals.bitwiseAND(prev_arrived).bitwiseAND(next_arrived)
    return (
        bitmaps.withColumn("place", explode(sequence(lit(0), lit(63))))
        .filter(
            bit_get(
                arrivals.bitwiseOR(col("details")).bitwiseXOR(interior_mask), bit_index
            )
            == 1
        )
        .select(
            "cod_concessionaria",
            (shiftleft("word", 6) + bit_index).alias("num_ocorrencia"),
            (bit_get(arrivals, bit_index) == 1).alias("arrived"),
            (bit_get(prev_arrived, bit_index) == 1).alias("continues"),
        )
    )


def missing_occurrence_numbers(occurrences: DataFrame, details: DataFrame) -> DataFrame:
    """Return each operator's missing number ranges, and how many numbers have accident details.

    Gaps are derived from neighbouring numbers, not enumerated, so their size does not affect cost.
    """
    arrived_number = when(col("arrived"), col("num_ocorrencia"))
    with_previous = add_position_and_neighbours(
        assign_range_blocks(_find_gap_candidates(occurrences, details), KEY),
        ["cod_concessionaria"],
        ["num_ocorrencia"],
        previous={"before": arrived_number},
    )
    ends_gap = ~col("continues") & (col("num_ocorrencia") > col("before") + 1)
    gap_rows = with_previous.filter(
        col("before").isNotNull() & (~col("arrived") | ends_gap)
    )
    return (
        gap_rows.groupBy(
            "cod_concessionaria", (col("before") + 1).alias("first_missing")
        )
        .agg(
            (F.max(arrived_number) - 1).alias("last_missing"),
            count_if(~col("arrived")).alias("with_details"),
        )
        .filter(col("last_missing").isNotNull())
        .select(
            "cod_concessionaria",
            "first_missing",
            "last_missing",
            try_subtract(col("last_missing") + 1, "first_missing").alias("missing"),
            "with_details",
        )
    )


def compute_revision_delays(revisions: DataFrame) -> DataFrame:
    """Compute the median, p95 and maximum days from occurrence to revision, per operator.

    Deletions have no occurrence date and are excluded. Delays are pre-aggregated into a small
    histogram of whole days, which makes exact percentiles cheap.
    """
    delay = datediff(
        col("revised_at").cast("date"), calendar_day(col("data_ocorrencia"))
    )
    histogram = (
        revisions.filter(scope.has_key())
        .select("cod_concessionaria", "revision_id", delay.alias("days"))
        .dropna()
        .distinct()
        .groupBy("cod_concessionaria", "days")
        .count()
    )
    return histogram.groupBy("cod_concessionaria").agg(
        F.sum("count").alias("revisions"),
        percentile("days", 0.5, col("count")).alias("median_days"),
        percentile("days", 0.95, col("count")).alias("p95_days"),
        F.max("days").alias("most_days"),
    )
