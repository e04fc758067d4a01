"""Tests for the published outputs and the publication job."""

import csv
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from roadledger import schemas
from roadledger.operators.lookups import DuplicateLookupEntry
from roadledger.operators.projections import add_row_index
from roadledger.periods import Periods
from roadledger.plans import queries
from roadledger.plans.publication import Publication, refresh_year
from roadledger.session import overridden
from roadledger.sinks import outputs
from roadledger.sources.tables import SchemaMismatch, Tables
from tests.builders import (
    LABELS,
    make_accident_tables,
    make_coordinates,
    make_df,
    label,
    occurrence,
)
from tests.comparison import assert_same_rows, collect_rows

PERIODS = Periods.since(2023, as_of=date(2025, 6, 30))


def list_part_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def read_csv_records(folder) -> list[list[str]]:
    records = []
    for path in list_part_files(folder):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == [name.upper() for name in schemas.OPEN_DATA.names]
        records += rows
    return records


@pytest.fixture
def tables(spark, source):
    occurrences = [
        occurrence(1, day=20230229),
        occurrence(2, **make_coordinates(-22, -47)),
        occurrence(3),
    ]
    return Tables(spark, source(**make_accident_tables(occurrences)))


def test_csv_parses_with_standard_reader_and_round_trips(spark, tmp_path):
    towns = [" a ", 'b, "c"', "d\r\ne", "f\ng", "h\\", "ç" * 9000, "", None]
    rows = [
        {"municipio": town, "data": date(2024, 1, 2), "source_year": 2024}
        for town in towns
    ]
    open_data = outputs.OpenData(spark, str(tmp_path))
    open_data.write_years(make_df(spark, schemas.CURATED, rows), [2024])

    records = read_csv_records(open_data.path(2024))
    town_index = schemas.OPEN_DATA.names.index("municipio")
    assert sorted(record[town_index] for record in records) == sorted(
        town or "" for town in towns
    )
    assert {record[0] for record in records} == {"2024-01-02"}
    actual_df = open_data.read([2024]).select("municipio")
    assert_same_rows(actual_df, [(town or None,) for town in towns])


def test_year_without_accidents_is_overwritten_with_header_only(spark, tmp_path):
    open_data = outputs.OpenData(spark, str(tmp_path))
    all_years_df = make_df(
        spark, schemas.CURATED, [{"source_year": year} for year in PERIODS.years]
    )
    open_data.write_years(all_years_df, PERIODS.years)
    open_data.write_years(all_years_df.filter("source_year = 2024"), [2024, 2025])

    assert [len(read_csv_records(open_data.path(year))) for year in PERIODS.years] == [
        1,
        1,
        0,
    ]
    assert list_part_files(open_data.path(2025))


def test_failed_write_preserves_previous_output(spark, tmp_path):
    open_data = outputs.OpenData(spark, str(tmp_path))
    bi = outputs.FolderTarget(spark, str(tmp_path), "bi")
    valid_df = (
        spark.range(4)
        .selectExpr("id AS id_mits", "2024 AS source_year")
        .to(schemas.CURATED)
    )
    failing_df = valid_df.withColumn(
        "rodovia", expr("if(id_mits = 3, raise_error('disk full'), '')")
    )
    for write in (partial(open_data.write_year, year=2024), bi.replace):
        write(valid_df)
        published_files = list_part_files(tmp_path)
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
        assert published_files <= list_part_files(tmp_path)
    assert open_data.read([2024]).count() == bi.read().count() == 4


def test_rerun_overwrites_previous_outputs(tables, tmp_path):
    (tmp_path / "notes.txt").write_text("not an output")
    publication = Publication(tables, str(tmp_path), PERIODS)
    publication.run()
    publication.run()

    assert_same_rows(
        publication.summary().select(
            "output_name", "row_count", "column_count", "written_by_run"
        ),
        [
            ("csv_2023", 1, 24, 2),
            ("csv_2024", 2, 24, 2),
            ("csv_2025", 0, 24, 2),
            ("bi", 3, 54, 2),
            ("spatial", 1, 60, 2),
        ],
    )
    bi_file, spatial_file = (
        list_part_files(tmp_path / f"table={name}").pop() for name in ("bi", "spatial")
    )
    assert pq.read_schema(bi_file).names == [name.upper() for name in schemas.BI.names]
    assert pq.read_schema(spatial_file).names == schemas.SPATIAL.names
    assert (tmp_path / "notes.txt").exists()


class _DiskFullIn2024(outputs.OpenData):
    def write_years(self, curated_df, years):
        super().write_years(curated_df.filter("id_mits < 3"), years)
        if 2024 in years:
            raise OSError("disk full")


def test_resume_writes_only_unfinished_outputs(spark, tables, tmp_path):
    failed_job = Publication(
        tables, str(tmp_path), PERIODS, parallel_writes=1, years_per_write=1
    )
    failed_job.open_data = _DiskFullIn2024(spark, str(tmp_path))
    with pytest.raises(OSError, match="disk full"):
        failed_job.run()
    completed_files, partial_files = (
        list_part_files(failed_job.open_data.path(year)) for year in (2023, 2024)
    )
    assert collect_rows(failed_job.summary().select("output_name")) == [("csv_2023",)]
    assert not Path(failed_job.bi.path).exists()

    with pytest.raises(ValueError, match="other parameters"):
        Publication(tables, str(tmp_path), Periods((2024,), PERIODS.as_of)).run(
            resume=True
        )

    resumed_job = Publication(Tables(spark, "/no/such/source"), str(tmp_path), PERIODS)
    assert resumed_job.run(resume=True) == ["csv_2024", "csv_2025", "bi", "spatial"]
    assert completed_files <= list_part_files(
        tmp_path
    ) and not partial_files & list_part_files(tmp_path)
    assert len(read_csv_records(resumed_job.open_data.path(2024))) == 2
    assert resumed_job.run(resume=True) == []


def test_resume_rewrites_all_years_of_failed_write(spark, tables, tmp_path):
    failed_job = Publication(tables, str(tmp_path), PERIODS, parallel_writes=1)
    failed_job.open_data = _DiskFullIn2024(spark, str(tmp_path))
    with pytest.raises(OSError, match="disk full"):
        failed_job.run()
    partial_files = list_part_files(tmp_path / "open_data")
    assert list(failed_job.ledger.finished()) == ["curated"]

    resumed_job = Publication(tables, str(tmp_path), PERIODS)
    assert resumed_job.run(resume=True) == [
        "csv_2023",
        "csv_2024",
        "csv_2025",
        "bi",
        "spatial",
    ]
    assert partial_files and not partial_files & list_part_files(tmp_path)
    assert [
        len(read_csv_records(resumed_job.open_data.path(year)))
        for year in PERIODS.years
    ] == [1, 2, 0]


class _Unreachable:
    def replace(self, df):
        raise ConnectionError("no route to the database")


def test_load_error_fails_the_run(tables, tmp_path):
    publication = Publication(tables, str(tmp_path), PERIODS, spatial=_Unreachable())
    with pytest.raises(ConnectionError):
        publication.run()
    assert "spatial" not in publication.ledger.finished()


def test_invalid_source_fails_before_writing(spark, source, tmp_path):
    duplicate_label_source = source(
        labels=[*LABELS, label("direction", "N", "NOROESTE")]
    )
    with pytest.raises(DuplicateLookupEntry):
        Publication(Tables(spark, duplicate_label_source), str(tmp_path), PERIODS).run()

    incomplete_tables = Tables(spark, source())
    victims = pq.read_table(incomplete_tables.path("victims"))
    pq.write_table(
        victims.drop_columns("cod_situacao"), incomplete_tables.path("victims")
    )
    with pytest.raises(
        SchemaMismatch, match="cod_situacao should be int but is missing"
    ):
        Publication(incomplete_tables, str(tmp_path), PERIODS).run()
    assert not list(tmp_path.iterdir())


def test_refresh_year_preserves_other_years(spark, tables, tmp_path):
    open_data = outputs.OpenData(spark, str(tmp_path))
    stale_rows = [{"source_year": year, "rodovia": "OLD"} for year in PERIODS.years]
    open_data.write_years(make_df(spark, schemas.CURATED, stale_rows), PERIODS.years)
    original_files = list_part_files(open_data.path(2023))

    refreshed_df = refresh_year(tables, str(tmp_path), 2024, PERIODS.as_of)
    assert collect_rows(refreshed_df.select("rodovia")) == [("RX100",)] * 2
    assert refresh_year(tables, str(tmp_path), 2025, PERIODS.as_of).isEmpty()
    assert list_part_files(open_data.path(2023)) == original_files


def test_row_index_is_contiguous_and_independent_of_partitioning(spark):
    rows = [
        {"id_mits": number // 3, "source_year": 2020 + number % 3}
        for number in range(900)
    ]
    curated_df = make_df(
        spark, schemas.select_fields(schemas.CURATED, ["source_year", "id_mits"]), rows
    )
    indexed_rows = sorted(
        collect_rows(add_row_index(curated_df)), key=lambda row: row[-1]
    )
    assert [index for *_, index in indexed_rows] == list(range(900))
    assert [year for year, *_ in indexed_rows] == sorted(
        row["source_year"] for row in rows
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "70"}):
        assert_same_rows(add_row_index(curated_df.repartition(3)), indexed_rows)
