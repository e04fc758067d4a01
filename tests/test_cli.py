"""Test the command-line interface."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadledger import cli
from roadledger.catalog import QUERIES
from tests.builders import (
    make_accident_tables,
    make_coordinates,
    occurrence,
    make_revision,
    make_segment,
    make_workbook,
)
from tests.test_deliveries import COLUMNS, HEADER, SHEET, make_row_xml


@pytest.fixture
def folder(spark, source):
    return source(
        **make_accident_tables(
            [occurrence(1, qtd_complemento=50, **make_coordinates(-22, -47))]
        )
    )


def run(command: str) -> None:
    cli.main(command.split())


def test_list_describes_every_query(capsys):
    run("list")
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert {name for name, *description in entries if description} == set(QUERIES)


def test_run_saves_result(folder, tmp_path):
    run(f"run daily_report {folder} --as-of 2024-03-11 --save {tmp_path}")
    assert pq.read_table(tmp_path / "table=daily_report")["acidentes"].to_pylist() == [
        1,
        1,
    ]
    with pytest.raises(SystemExit, match="keeps no tables"):
        run(f"run daily_report {folder} --output {tmp_path}")


def test_publish_reflects_deliveries_and_revisions(spark, source, tmp_path):
    km_revision = make_revision(1, 8, occurrence(1, km=7))
    source_dir = source(
        **make_accident_tables([occurrence(1)]), revisions=[km_revision]
    )
    for table_name in ("km_markers", "road_segments"):
        Path(source_dir, f"{table_name}.parquet").unlink()
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "survey.csv").write_text(f"{HEADER}RX100,7,-22.5,-47.5,01")
    sheet_xml = make_row_xml(*COLUMNS) + make_row_xml("RX 100", "0", "9", "Vila Nova")
    (landing_dir / "network.xlsx").write_bytes(make_workbook({SHEET: sheet_xml}))

    run(
        f"run upsert_km_markers {source_dir} --deliveries {landing_dir} --output {tmp_path}/markers"
    )
    run(
        f"run apply_network_editions {source_dir} --deliveries {landing_dir} --output {tmp_path}/segments"
    )
    run(f"run merge_revisions {source_dir} --output {tmp_path}/occurrences")
    maintained_tables = ("markers", "segments", "occurrences")
    table_options = " ".join(
        f"--{name} {tmp_path}/{name}" for name in maintained_tables
    )
    run(
        f"publish {source_dir} {tmp_path}/out --first-year 2024 --as-of 2024-06-01 {table_options}"
    )

    published = pq.read_table(
        tmp_path / "out/table=bi", columns=["KM", "LATITUDE", "MUNICIPIO"]
    )
    assert published.to_pylist() == [
        {"KM": 7.0, "LATITUDE": -22.5, "MUNICIPIO": "VILA NOVA"}
    ]
    with pytest.raises(SystemExit, match="stored no table"):
        run(f"publish {source_dir} {tmp_path}/out --markers {landing_dir}")


def test_administrator_option_selects_segments(spark, source, tmp_path):
    source_dir = source(
        segments=[make_segment(0, 4, administracao="OTHER", lote=1, extensao=4.0)]
    )
    run(f"run road_length_by_lot {source_dir} --administrator OTHER --save {tmp_path}")
    assert pq.read_table(tmp_path / "table=road_length_by_lot")[
        "extensao"
    ].to_pylist() == [4.0]
