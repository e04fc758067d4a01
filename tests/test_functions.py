"""Tests for column expressions against hand-picked values and Python reference implementations."""

import sys
from datetime import date, datetime
from math import pi

import pytest
from pyspark.sql.functions import col

from roadledger.functions import chainage, geo, severity, temporal, text
from tests.builders import make_df


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(function, types, inputs):
        schema = ", ".join(
            f"argument_{i} {data_type}" for i, data_type in enumerate(types.split())
        )
        df = make_df(
            spark, schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
        )
        results = df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()
        return dict(zip(inputs, results))

    return evaluate_expression


def test_whitespace_matches_unicode_definition():
    assert set(text.WHITESPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }


def test_clean_fills_missing_values_before_trimming(evaluate):
    expected = {
        None: "NÃO INFORMADO",
        "": "NÃO INFORMADO",
        " \t": "",
        "\xa0pista  dupla\n": "PISTA  DUPLA",
        "na\u0303o": "NA\u0303O",
        "straße": "STRASSE",
        "\u200bx": "\u200bX",
        " " + "é" * 5000: "É" * 5000,
    }
    assert evaluate(text.clean, "string", expected) == expected


def test_to_number_parses_only_finite_decimals(evaluate):
    valid_cases = {
        "-22.5": -22.5,
        "\xa0+7.\t": 7.0,
        ".5": 0.5,
        "1E-2": 0.01,
        "007": 7.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-22,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1 2",
        "٣",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(text.to_number, "string", expected) == expected


def test_calendar_day_matches_python_date(evaluate):
    def parse_date(yyyymmdd):
        try:
            return date(yyyymmdd // 10000, yyyymmdd // 100 % 100, yyyymmdd % 100)
        except ValueError:
            return None

    raw_dates = [
        year * 10000 + mmdd for year in (1900, 2023, 2024) for mmdd in range(1400)
    ]
    expected = {n: parse_date(n) for n in raw_dates} | dict.fromkeys(
        [None, 0, 240310, -20240310, 120240310]
    )
    assert evaluate(temporal.calendar_day, "int", expected) == expected


def test_time_of_day_parses_unpadded_digits_like_strptime(evaluate):
    def parse_time(digits):
        try:
            return datetime.strptime(digits, "%H%M%S").time().isoformat()
        except ValueError:
            return None

    raw_times = [
        str(number).zfill(width)
        for width in range(1, 8)
        for number in range(0, 10**width, 3**width // 9 + 1)
    ]
    assert evaluate(temporal.time_of_day, "string", raw_times) == {
        t: parse_time(t) for t in raw_times
    }


def test_padding_changes_only_short_times(evaluate):
    expected = {
        "13005": "01:30:05",
        " 45 ": "00:00:45",
        "130005": "13:00:05",
        "1300059": None,
    }
    expected |= dict.fromkeys([None, "", "7:45", "240000"])
    assert (
        evaluate(lambda t: temporal.time_of_day(t, pad=True), "string", expected)
        == expected
    )


def test_timestamps_ignore_daylight_saving(evaluate):
    before_gap = (20240310, "013000")
    in_gap = (20240310, "023000")
    timestamps = evaluate(temporal.moment, "int string", [in_gap, (20230229, "120000")])
    assert list(timestamps.values()) == [datetime(2024, 3, 10, 2, 30), None]
    epoch_seconds = evaluate(
        lambda *cols: temporal.to_epoch_seconds(temporal.moment(*cols)),
        "int string",
        [before_gap, in_gap],
    )
    assert epoch_seconds[in_gap] - epoch_seconds[before_gap] == 3600


def test_km_offset_is_parsed_as_decimal_digits_or_metres(evaluate):
    inputs = [
        (12, 5),
        (12, 50),
        (12, 1200),
        (-1, 5),
        (None, None),
        (12, -1),
        (2**31 - 1, 0),
    ]
    expected_written_km = [12.5, 12.5, 12.12, -1.5, 0.0, None, 2**31 - 1]
    expected_metre_km = [12.005, 12.05, 13.2, -0.995, 0.0, None, 2**31 - 1]
    assert (
        list(evaluate(chainage.written_km, "int int", inputs).values())
        == expected_written_km
    )
    assert (
        list(evaluate(chainage.metre_km, "int int", inputs).values())
        == expected_metre_km
    )


def test_builds_length_keys_and_extracts_lot_numbers(evaluate):
    accident_keys = {(1, "RX1"): "_RX1", (23, "RX1"): "3_RX1", (1045, "RX1"): "04_RX1"}
    network_keys = {(7, "RX 1"): "07_RX 1", (112, "RX 1"): "112_RX 1"}
    lot_numbers = {"L07-ALFA": 7, "L112": 112, "ALFA L07": None, "L99999999999": None}
    assert (
        evaluate(chainage.accident_length_key, "int string", accident_keys)
        == accident_keys
    )
    assert (
        evaluate(chainage.network_length_key, "int string", network_keys)
        == network_keys
    )
    assert evaluate(chainage.lot_number, "string", lot_numbers) == lot_numbers


def test_fills_only_missing_coordinates(evaluate):
    expected = {
        (None, 1.0): 1.0,
        ("NÃO INFORMADO", 1.0): 1.0,
        ("não informado", 1.0): None,
        ("", 1.0): None,
        ("0", 1.0): 0.0,
    }
    assert evaluate(geo.fill_coordinate, "string double", expected) == expected


def test_computes_haversine_distance(evaluate):
    km_per_degree = geo.EARTH_RADIUS_KM * pi / 180
    expected = {
        (0.0, 179.5, 0.0, -179.5): pytest.approx(km_per_degree),
        (-22.0, -47.0, 22.0, 133.0): pytest.approx(180 * km_per_degree),
        (-22.0, -47.0, -22.0, -47.0): 0.0,
        (-22.0, -47.0, None, -47.0): None,
    }
    actual = evaluate(
        lambda *coords: geo.haversine_distance_km(coords[:2], coords[2:]),
        "double " * 4,
        expected,
    )
    assert actual == expected


def test_ewkt_point_puts_longitude_first(evaluate):
    expected = {
        (-22.5, -47.123456789): "SRID=4674;POINT(-47.12345679 -22.50000000)",
        (None, 1.0): None,
    }
    assert (
        evaluate(lambda *point: geo.to_ewkt_point(point), "double double", expected)
        == expected
    )


def test_severity_category_prioritises_fatalities_over_injuries(evaluate):
    expected = {
        (1, 5): "ACIDENTE FATAL",
        (0, 1): "ACIDENTE COM FERIDOS",
        (0, 0): "ACIDENTE SEM VITIMAS",
        (None, None): "ACIDENTE SEM VITIMAS",
    }
    assert evaluate(severity.severity_category, "long long", expected) == expected
