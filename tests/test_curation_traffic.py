"""Tests that curation shuffles each join side once and year partitions are written without a sort."""

from datetime import date
from random import Random

import pytest

from roadledger import schemas
from roadledger.operators.crowding import has_hot_key
from roadledger.operators.ordered import sorted_distinct
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans import publication, queries
from roadledger.plans.curation import curate
from roadledger.session import FORCE_SKEW_JOIN_CONF, overridden
from roadledger.sources.tables import Tables
from roadledger.specifications import get_specification
from tests import awkward
from tests.builders import (
    make_accident_tables,
    make_coordinates,
    make_detail,
    make_df,
    occurrence,
    make_vehicle,
    make_victim,
)
from tests.comparison import assert_matches_sql
from tests.traffic import traffic_of


def test_shuffles_rows_once_with_forced_skew_join_disabled(spark, source):
    num_accidents = 2_000
    tables = Tables(
        spark,
        source(**make_accident_tables([occurrence(n) for n in range(num_accidents)])),
    )
    with overridden(spark, {FORCE_SKEW_JOIN_CONF: "false"}), traffic_of(
        spark
    ) as metrics:
        assert len(curate(tables, DEFAULT_PERIODS).collect()) == num_accidents
    # Per accident: one occurrence row, one detail row and three key-only rows.
    assert metrics.shuffled_rows // num_accidents == 5


def test_curation_matches_sql_with_mixed_hot_and_regular_keys(spark, source):
    rng, tables = Random(3), awkward.tables(seed=11)
    days = [20230505, 20240310]
    hot_occurrence_key = 900_001
    hot_detail_key = 900_002
    skewed_rows = {
        "occurrences": [
            *(
                occurrence(
                    hot_occurrence_key,
                    day=rng.choice(days),
                    **make_coordinates(n % 7, 1),
                )
                for n in range(2_000)
            ),
            occurrence(hot_detail_key),
        ],
        "details": [
            *(
                make_detail(hot_detail_key, desc_pavimento=str(n % 5))
                for n in range(2_000)
            ),
            make_detail(hot_occurrence_key),
        ],
        "vehicles": [make_vehicle(hot_occurrence_key, "carro")],
        "victims": [make_victim(hot_occurrence_key, 1), make_victim(hot_detail_key, 1)],
    }
    source_dir = source(
        **tables | {name: [*tables[name], *rows] for name, rows in skewed_rows.items()}
    )
    curated_df = queries.curate_accidents(spark, source_dir)
    assert_matches_sql(curated_df, get_specification("curate_accidents"), source_dir)


def test_has_hot_key_detects_skew_and_ignores_nulls(spark):
    uniform_df = spark.range(10_000)
    skewed_df, null_key_df = (
        uniform_df.selectExpr(f"bigint({key}) AS id") for key in ("7", "null")
    )
    assert has_hot_key([uniform_df, skewed_df], ["id"])
    assert not has_hot_key([uniform_df, null_key_df], ["id"])
    assert not has_hot_key([uniform_df.limit(0)], ["id"])


def test_sorted_distinct_matches_builtin_distinct(spark):
    values = [None, 0.0, -0.0, 1.5, float("nan")]
    rows = [
        (key, value, text)
        for key in (1, None)
        for value in values
        for text in ("", None)
    ]
    rows = make_df(
        spark, "key int, value double, text string", [*rows, *rows, (2, -0.0, "a")]
    )
    actual = sorted_distinct(rows).collect()
    expected = rows.distinct().collect()
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


@pytest.mark.parametrize("whole_run", [True, False], ids=["publication", "open data"])
def test_writes_year_partitions_without_buffering_rows(
    spark, empty_source, tmp_path, monkeypatch, whole_run
):
    curated_df = spark.range(100).selectExpr(
        "id AS id_mits", "int(2023 + id % 2) AS source_year"
    )
    curated_df, periods = curated_df.to(schemas.CURATED), Periods.since(
        2023, as_of=date(2024, 12, 31)
    )
    monkeypatch.setattr(publication, "curate", lambda *_: curated_df)
    monkeypatch.setattr(publication.outputs, "write_spatial_table", lambda *_: None)
    job = publication.Publication(Tables(spark, empty_source), str(tmp_path), periods)
    with traffic_of(spark) as metrics:
        if whole_run:
            job.run()
        else:
            job.open_data.write_years(curated_df, periods.years)
    assert metrics.held_bytes == 0
    assert job.open_data.read(periods.years).count() == 100


def test_spatial_table_adds_one_shuffle_to_curation(spark, source, tmp_path):
    num_accidents = 2_000
    source_dir = source(
        **make_accident_tables(
            [occurrence(n, **make_coordinates(1, 2)) for n in range(num_accidents)]
        )
    )
    with overridden(spark, {FORCE_SKEW_JOIN_CONF: "false"}), traffic_of(
        spark
    ) as metrics:
        points_df = queries.write_spatial_table(spark, source_dir, output=str(tmp_path))
    assert metrics.shuffled_rows // num_accidents == 6
    assert sorted(row["index"] for row in points_df.collect()) == list(
        range(num_accidents)
    )
