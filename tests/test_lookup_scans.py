"""Tests that all recodings in a query plan reuse one scan and broadcast of the lookup table."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from roadledger.operators.involvement import classify_victims, classify_vehicles
from roadledger.periods import Periods
from roadledger.plans.curation import curate
from roadledger.session import overridden
from roadledger.sources.tables import Tables
from tests.builders import make_detail, label, occurrence, make_vehicle, make_victim
from tests.comparison import assert_same_rows


@pytest.fixture
def lookup_scans(spark, capsys):
    """Return a function that counts lookup table scans in an already collected DataFrame's plan."""

    def count_scans(df: DataFrame) -> int:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        return len(re.findall("FileScan.*label_lookups", final_plan))

    return count_scans


def test_classify_victims_reuses_lookup_scan_and_drops_unknown_severities(
    spark, source, lookup_scans
):
    labels = [label("victim", "1", "FATAL"), label("victim", "2", "OUTRA")]
    victims = [
        *(make_victim(1, condition) for condition in (1, 1, 2, 3, None)),
        make_victim(None, 1),
    ]
    tables = Tables(
        spark, source(labels=labels, victims=victims, vehicles=[make_vehicle(1, "van")])
    )
    severity_df = classify_victims(tables.victims, tables.lookups).select("severity")
    union_df = severity_df.union(
        classify_vehicles(tables.vehicles, tables.lookups).select("vehicle_type")
    )
    assert_same_rows(map(tuple, union_df.collect()), [("FATAL",), ("FATAL",), ("VAN",)])
    assert lookup_scans(union_df) == 1


def test_curation_scans_lookups_once_and_labels_every_concessionaire(
    spark, source, lookup_scans
):
    keys = [(1, 1), (1, 1), (2, 99), (3, None), (None, 1)]
    source_dir = source(
        occurrences=[occurrence(*key) for key in keys],
        details=[make_detail(*key) for key in keys],
        vehicles=[make_vehicle(1, "van")],
        victims=[make_victim(1, 1)],
        labels=[
            label("concessionaire", "1", "L01-ALFA"),
            label("victim", "1", "FATAL"),
        ],
    )
    curated_df = curate(Tables(spark, source_dir), Periods((2024,), date(2024, 12, 31)))
    actual = [
        (row.id_mits, row.concessionaria, row.vitima_fatal)
        for row in curated_df.collect()
    ]
    assert_same_rows(actual, [(1, "L01-ALFA", 2), (2, "99", 0)])
    assert lookup_scans(curated_df) == 1
