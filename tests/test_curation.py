"""Tests for the curated table, using an example with hand-computed results."""

from dataclasses import fields
from datetime import date

import pytest

from roadledger import schemas
from roadledger.operators.involvement import VICTIM_COUNT_COLUMNS
from roadledger.operators.standardise import PUBLISHED_NAMES, rename_columns
from roadledger.periods import DEFAULT_PERIODS, Periods
from roadledger.plans import queries, steps
from roadledger.plans.curation import Corrections, curate
from roadledger.sources.tables import Tables
from tests import builders
from tests.builders import (
    make_accident_tables,
    make_coordinates,
    make_detail,
    make_marker,
    occurrence,
    make_segment,
    make_vehicle,
    make_victim,
)
from tests.comparison import assert_same_rows

MISSING_VALUE = "NÃO INFORMADO"


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    occurrences = [
        occurrence(1, time="13005", qtd_complemento=50, cod_longitude="-46.9"),
        occurrence(1, 23, time="250000", km=20, **make_coordinates(-23.1, -46.1)),
        occurrence(
            2,
            time=None,
            km=20,
            nome_municipio=" delta ",
            **make_coordinates(MISSING_VALUE, MISSING_VALUE),
        ),
        occurrence(2, cod_status="A"),
        occurrence(3, day=20230229, time="000000", km=None, nome_municipio=""),
        occurrence(4, highway="FORA"),
        occurrence(5, highway=None),
        occurrence(6, day=20231299),
    ]
    return builders.write_tables(
        tmp_path_factory.mktemp("example"),
        **make_accident_tables(occurrences),
        vehicles=[
            *(make_vehicle(1, group) for group in ("carro", "Sedan ", "bus", "van")),
            *(make_vehicle(1, group, code=23) for group in ("bitrem", "carga")),
            *(make_vehicle(2, group) for group in (None, "")),
            make_vehicle(3, " "),
        ],
        victims=[
            *(
                make_victim(1, condition)
                for condition in (builders.SLIGHT, builders.DEAD)
            ),
            *(
                make_victim(1, condition, code=23)
                for condition in (builders.MODERATE, builders.SERIOUS)
            ),
            *(make_victim(2, condition) for condition in (builders.UNHURT, 99, None)),
        ],
        markers=[
            make_marker(0, -23.5, -46.7),
            make_marker(12, -23.4, -46.8),
            make_marker(20, -23.3, -46.85),
            make_marker(20, -23.2, -46.85),
        ],
        segments=[
            make_segment(0, 12.25, "Alfa"),
            make_segment(12.25, 20, "Beta"),
            make_segment(20, 40, "Gama"),
        ],
    )


@pytest.fixture(scope="module")
def curated(spark, example):
    return spark.createDataFrame(queries.curate_accidents(spark, example).toArrow())


def test_output_matches_curated_schema(curated):
    assert curated.schema.simpleString() == schemas.CURATED.simpleString()


def test_fills_missing_locations_and_keeps_all_distinct_matches(curated):
    assert_same_rows(
        curated.select(
            "concessionaria", "id_mits", "km", "latitude", "longitude", "municipio"
        ),
        [
            ("L01-ALFA", 1, 12.5, -23.4, -46.9, "BETA"),
            ("L30-GAMA", 1, 20.0, -23.1, -46.1, "BETA"),
            ("L30-GAMA", 1, 20.0, -23.1, -46.1, "GAMA"),
            ("L01-ALFA", 2, 20.0, -23.3, -46.85, "DELTA"),
            ("L01-ALFA", 2, 20.0, -23.2, -46.85, "DELTA"),
            ("L01-ALFA", 3, 0.0, None, None, MISSING_VALUE),
        ],
    )


def test_aggregates_vehicles_and_victims_per_accident(curated):
    assert_same_rows(
        curated.select(
            "veiculos_envolvidos", "vitima_ilesa", "feridos", "categoria"
        ).distinct(),
        [
            ("AUTOMÓVEL=2|VAN=1|ÔNIBUS=1", 0, 1, "ACIDENTE FATAL"),
            ("CARGA=1|CARGA DUPLA=1", 0, 2, "ACIDENTE COM FERIDOS"),
            (MISSING_VALUE, 2, 0, "ACIDENTE SEM VITIMAS"),
            ("=1", 0, 0, "ACIDENTE SEM VITIMAS"),
        ],
    )


def test_invalid_date_preserves_source_year(curated):
    assert_same_rows(
        curated.select(
            "id_extensao", "id_mits", "source_year", "data", "hora"
        ).distinct(),
        [
            ("_RX100", 1, 2024, date(2024, 3, 10), "13:00:05"),
            ("3_RX100", 1, 2024, date(2024, 3, 10), None),
            ("_RX100", 2, 2024, date(2024, 3, 10), None),
            ("_RX100", 3, 2023, None, "00:00:00"),
        ],
    )


CORRECTION_CASES = {
    "metre_km": ("id_mits = 1 AND km < 20", ["km", "municipio"], [(12.05, "ALFA")]),
    "pad_times": ("id_mits = 1 AND km < 20", ["km", "hora"], [(12.5, "01:30:05")]),
    "lot_labels": (
        "id_mits = 1",
        ["id_extensao"],
        [("01_RX100",), ("30_RX100",), ("30_RX100",)],
    ),
    "one_segment": ("km = 20", ["municipio"], [("BETA",), ("DELTA",), ("DELTA",)]),
    "one_marker": ("km = 20", ["latitude"], [(-23.1,), (-23.1,), (-23.3,)]),
    "count_once": ("id_mits = 2", ["vitima_ilesa"], [(1,), (1,)]),
}


@pytest.mark.parametrize("correction", [field.name for field in fields(Corrections)])
def test_each_correction_applies_independently(spark, example, correction):
    condition, columns, expected = CORRECTION_CASES[correction]
    corrected_df = curate(
        Tables(spark, example), DEFAULT_PERIODS, Corrections(**{correction: True})
    )
    assert_same_rows(corrected_df.filter(condition).select(columns), expected)


@pytest.mark.parametrize(
    ("as_of", "lines"),
    [
        (
            date(2024, 3, 11),
            [(1, "L01-ALFA", 3, 1, 1), (2, "L30-GAMA", 2, 4, 0), (3, "TOTAL", 5, 5, 1)],
        ),
        (date(2024, 3, 12), [(1, "TOTAL", 0, 0, 0)]),
    ],
)
def test_daily_report_covers_previous_day(spark, example, as_of, lines):
    assert_same_rows(
        queries.daily_report(spark, example, Periods.since(2020, as_of)), lines
    )


def test_deduplicates_rows_when_codes_share_a_label(spark, source):
    source_dir = source(
        **make_accident_tables([occurrence(1, code=1), occurrence(1, code=2)]),
        labels=[builders.label("concessionaire", code, "L01-ALFA") for code in (1, 2)],
    )
    assert queries.curate_accidents(spark, source_dir).count() == 1


def test_duplicate_inputs_do_not_cause_join_fan_out(spark, source):
    num_copies = 20_000
    source_dir = source(
        occurrences=[occurrence(1)] * num_copies,
        details=[make_detail(1)] * num_copies,
        vehicles=[make_vehicle(1, "van")] * num_copies,
        victims=[make_victim(1, builders.DEAD)] * num_copies,
    )
    result_df = queries.curate_accidents(spark, source_dir).select(
        "veiculos_envolvidos", "vitima_fatal"
    )
    assert_same_rows(result_df, [(f"VAN={num_copies**2}", num_copies**2)])


@pytest.mark.parametrize("years", [(), (2021, 2020), (2020, 2020)])
def test_periods_require_ascending_years(years):
    with pytest.raises(ValueError):
        Periods(years, date(2026, 1, 1))


def test_renames_all_fifty_columns_to_published_names(spark, example):
    published_columns = {
        *PUBLISHED_NAMES.values(),
        *VICTIM_COUNT_COLUMNS,
        "regiao_administrativa",
    }
    columns = set(steps.rename_columns(spark, example).columns)
    assert (
        len(published_columns) == 50
        and published_columns <= columns
        and columns.isdisjoint(PUBLISHED_NAMES)
    )
    renamed_df = rename_columns(queries.extract_accidents(spark, example))
    assert set(renamed_df.columns) - published_columns == {
        "source_year",
        "num_km",
        "qtd_complemento",
    }
