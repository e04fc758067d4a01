"""Tests for the query plan properties that let jobs scale to large, skewed data."""

import re
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lit, sequence

from roadledger import schemas, storage
from roadledger.analytics import queries as analytics
from roadledger.operators import sizing
from roadledger.operators.revisions import latest_revisions
from roadledger.periods import DEFAULT_PERIODS
from roadledger.plans import inputs, queries
from roadledger.plans.curation import curate
from roadledger.quality import queries as quality
from roadledger.session import FORCE_SKEW_JOIN_CONF, overridden
from roadledger.sources.tables import Tables
from roadledger.specifications import get_specification
from roadledger.streaming.landing import find_new_pairs
from tests.builders import (
    LABELS,
    make_accident_tables,
    make_coordinates,
    label,
    occurrence,
)
from tests.comparison import assert_matches_sql

LARGE_SCALE_CONF = {
    # Use Spark's default, so the plan shape alone determines whether a skewed join is split.
    FORCE_SKEW_JOIN_CONF: "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k",
    "spark.sql.shuffle.partitions": "48",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        queries.curate_accidents,
        queries.curate_corrected,
        quality.snap_to_nearest_post,
        quality.interpolate_coordinates,
        quality.suggest_label_mappings,
        quality.network_gaps_overlaps,
        analytics.secondary_accidents,
        analytics.vehicle_pair_matrix,
        analytics.monthly_series,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, awkward_source, plan_of, query
):
    plan = plan_of(query(spark, awkward_source))
    assert not re.findall(
        "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_source, plan_of
):
    plan = plan_of(analytics.yearly_trend(spark, awkward_source))
    scan = next(line for line in plan.splitlines() if "road_occurrences" in line)
    assert (
        "EqualTo(cod_status,F)" in scan
        and "LessThanOrEqual(data_ocorrencia,20261116)" in scan
    )
    assert "cod_latitude" not in scan and "desc_" not in scan


def test_curation_codegen_stays_under_jit_method_size_limit(
    spark, awkward_source, plan_of
):
    curated_df = queries.curate_accidents(spark, awkward_source)
    curated_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(curated_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


def test_curation_shuffles_wide_rows_at_most_twice(spark, awkward_source, plan_of):
    plan_nodes = plan_of(
        queries.curate_accidents(spark, awkward_source), "formatted"
    ).split("\n\n")
    shuffles = [node for node in plan_nodes if re.match(r"\s*\(\d+\) Exchange", node)]
    assert len(shuffles) == 8
    for column in ("tracado_pista", "polo_gerador"):
        assert sum(column in shuffle for shuffle in shuffles) == 1


def test_double_count_audit_expands_only_duplicated_accidents(
    spark, awkward_source, plan_of
):
    plan = plan_of(quality.double_count_audit(spark, awkward_source))
    assert plan.index("Expand") < plan.index("LeftSemi")


def test_tables_over_size_limit_are_joined_without_broadcast(
    spark, awkward_source, plan_of, monkeypatch
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(queries.curate_accidents(spark, awkward_source))
        joins = re.findall("BroadcastHash.*", plan)
        assert len([join for join in joins if "_entry_" not in join]) == 2 < len(joins)
        monkeypatch.setattr(sizing, "BROADCAST_LIMIT", 0)
        curated_df = queries.curate_accidents(spark, awkward_source)
        assert "Broadcast" not in plan_of(curated_df)
        assert_matches_sql(
            curated_df, get_specification("curate_accidents"), awkward_source
        )


@pytest.mark.parametrize(
    ("copies", "join"), [(2, "BroadcastHashJoin"), (20_000, "SortMergeJoin")]
)
def test_exploded_table_is_counted_before_broadcast(
    spark, awkward_source, plan_of, copies, join
):
    tables = Tables(spark, awkward_source)
    exploded_df = tables.markers.withColumn(
        "copy", explode(sequence(lit(1), lit(copies)))
    )
    size_checked_df = sizing.broadcast_if_small(exploded_df, growth=20_000)
    assert join in plan_of(tables.segments.join(size_checked_df, "rodovia"))


def test_daily_report_filters_facts_with_broadcast_semi_joins(
    spark, awkward_source, plan_of
):
    plan = plan_of(queries.daily_report(spark, awkward_source))
    assert set(re.findall(r"(\w+Join) .*LeftSemi", plan)) == {"BroadcastHashJoin"}


def test_daily_report_pushes_year_filter_down_to_occurrence_scans(
    spark, awkward_source, plan_of
):
    plan = plan_of(queries.daily_report(spark, awkward_source))
    scans = [line for line in plan.splitlines() if "road_occurrences" in line]
    assert scans and all(
        ", GreaterThanOrEqual(data_ocorrencia,2026" in scan for scan in scans
    )


@pytest.fixture
def one_key_has_a_third(spark, source):
    rng, numbers = Random(9), range(30_000)
    occurrences = [
        occurrence(n if n % 3 else 0, **make_coordinates(rng.random(), 1))
        for n in numbers
    ]
    return Tables(spark, source(**make_accident_tables(occurrences), files=8))


@pytest.mark.parametrize("always_split", ["true", "false"])
def test_both_curation_joins_split_skewed_partitions(
    spark, one_key_has_a_third, plan_of, always_split
):
    with overridden(spark, {**LARGE_SCALE_CONF, FORCE_SKEW_JOIN_CONF: always_split}):
        count_df = curate(one_key_has_a_third, DEFAULT_PERIODS).agg(count("latitude"))
        assert count_df.collect() == [(30_000,)]
    assert plan_of(count_df).count("skew=true") == 2


def test_hot_key_rows_are_deduplicated_across_skew_splits(spark, source, plan_of):
    rng = Random(4)
    latitudes = [rng.random() for _ in range(2_000)]
    hot_key_rows = [
        occurrence(0, **make_coordinates(latitude, 1)) for latitude in latitudes * 5
    ]
    other_rows = [
        occurrence(number, **make_coordinates(rng.random(), 1))
        for number in range(1, 2_001)
    ]
    tables = Tables(
        spark, source(**make_accident_tables(hot_key_rows + other_rows), files=8)
    )
    with overridden(spark, {**LARGE_SCALE_CONF, FORCE_SKEW_JOIN_CONF: "true"}):
        count_df = curate(tables, DEFAULT_PERIODS).agg(count("latitude"))
        assert count_df.collect() == [(4_000,)]
    assert re.search(r"skew=true\) \[source_year", plan_of(count_df))


def test_skew_join_applies_before_aggregation_on_join_key(
    spark, one_key_has_a_third, plan_of
):
    with overridden(spark, LARGE_SCALE_CONF):
        accidents_df = inputs.get_accident_rows_with_casualties(
            one_key_has_a_third, "latitude"
        )
        aggregated_df = accidents_df.groupBy(schemas.KEY).max("latitude")
        assert len(aggregated_df.collect()) == 20_001
    assert "skew=true" in plan_of(aggregated_df)


def test_micro_batch_uses_skew_join_for_new_hot_key(
    spark, one_key_has_a_third, plan_of
):
    tables = one_key_has_a_third
    occurrences_df = tables.occurrences.selectExpr(
        *schemas.KEY, "struct(cod_latitude) AS occurrence"
    )
    details_df = tables.details.selectExpr(
        *schemas.KEY, "struct(2024 AS source_year) AS detail"
    )
    batch_df = occurrences_df.unionByName(details_df, allowMissingColumns=True)
    with overridden(spark, LARGE_SCALE_CONF):
        count_df = find_new_pairs(batch_df.limit(0), batch_df).agg(
            count("cod_latitude")
        )
        assert count_df.collect() == [(30_000,)]
    assert "skew=true" in plan_of(count_df)


def test_large_micro_batch_keys_are_not_broadcast(spark, plan_of, monkeypatch):
    def make_join_input(numbers: range, occurrence_condition: str) -> DataFrame:
        df = spark.range(numbers.start, numbers.stop).selectExpr(
            "1 AS cod_concessionaria",
            "id AS num_ocorrencia",
            f"if({occurrence_condition}, struct(2024 AS source_year), null) AS occurrence",
            f"if({occurrence_condition}, null, struct(7 AS cause)) AS detail",
        )
        return storage.materialise(df, "halves")

    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 100)
    pairs_df = find_new_pairs(
        make_join_input(range(3000), "id % 2 = 0"),
        make_join_input(range(2000, 4000), "id % 2 = 1"),
    )
    with overridden(spark, LARGE_SCALE_CONF):
        assert not re.search("BroadcastHashJoin .*LeftSemi", plan_of(pairs_df))
    assert sorted(row.num_ocorrencia for row in pairs_df.collect()) == list(
        range(2000, 3000)
    )


def test_larger_lookup_table_adds_no_shuffle(spark, source, plan_of):
    extra_labels = [
        label("weather", f"spelling {number}", "BOA") for number in range(5000)
    ]
    source_dirs = [source(labels=labels) for labels in (LABELS, LABELS + extra_labels)]
    baseline_plan, large_lookup_plan = (
        plan_of(queries.curate_accidents(spark, path)) for path in source_dirs
    )
    assert baseline_plan.count("Exchange hashpartitioning") == large_lookup_plan.count(
        "Exchange hashpartitioning"
    )


def test_superseded_revisions_are_dropped_before_shuffle(
    spark, awkward_source, plan_of
):
    plan = plan_of(latest_revisions(Tables(spark, awkward_source).revisions))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_scratch_path_requires_shared_storage_on_cluster():
    def make_fake_session(**conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    hdfs_session = make_fake_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.new_scratch_path(hdfs_session, "keys").startswith(
        "hdfs:///shared/roadledger-app/keys-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(make_fake_session(), "keys")
