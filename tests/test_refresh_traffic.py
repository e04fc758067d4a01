"""Tests that refreshing the curated table shuffles little more than the revised rows."""

import pytest
from pyspark.sql.functions import count

from roadledger import schemas
from roadledger.operators import sizing
from roadledger.operators.key_filter import KeyFilter
from roadledger.plans import refresh
from roadledger.session import overridden
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.traffic import traffic_of


def test_curated_table_is_partitioned_by_year_without_shuffle(spark, tmp_path):
    rows = [
        {"id_mits": number, "source_year": 2020 + number % 3} for number in range(30)
    ]
    curated_df = make_df(spark, schemas.CURATED, rows)
    target = refresh.curated_table(spark, str(tmp_path))
    with traffic_of(spark) as metrics:
        target.replace(curated_df)
    assert metrics.shuffled_rows == 0
    assert_same_rows(
        target.read([2021]), collect_rows(curated_df.filter("source_year = 2021"))
    )


@pytest.mark.parametrize("limit", [2, 1000], ids=["sifted", "broadcast"])
def test_key_filter_is_exact_with_null_and_duplicate_keys(spark, monkeypatch, limit):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", limit)
    matched_keys = [("a", number) for number in range(0, 200, 4)]
    null_keys = [(None, 4), ("a", None), (None, None)]
    unmatched_keys = (
        [("a", n) for n in range(200) if n % 4]
        + [("b", n) for n in range(200)]
        + null_keys
    )
    df = spark.createDataFrame(
        (matched_keys + unmatched_keys) * 2, "name string, number long"
    )
    key_filter = KeyFilter(
        spark.createDataFrame(matched_keys * 3 + null_keys, df.schema)
    )
    assert_same_rows(key_filter.matching(df), matched_keys * 2)
    assert_same_rows(key_filter.others(df), unmatched_keys * 2)
    assert set(matched_keys) <= set(collect_rows(key_filter.candidates(df)))


def test_rows_are_prefiltered_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 100)
    key_filter = KeyFilter(spark.range(0, 50_000, 100))
    df = spark.range(50_000)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with traffic_of(spark) as metrics:
            assert key_filter.others(df).agg(count("id")).collect() == [(49_500,)]
    assert 500 < metrics.shuffled_rows < 10_000
