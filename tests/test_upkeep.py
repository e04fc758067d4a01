"""Tests for in-place updates to stored tables."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from roadledger import schemas, storage
from roadledger.periods import DEFAULT_PERIODS
from roadledger.plans import daily_report, queries, refresh
from roadledger.plans.curation import curate
from roadledger.sinks import layered
from roadledger.sinks.versioned import partition_by_occurrence_number
from roadledger.sources.tables import Tables
from tests.builders import (
    make_accident_tables,
    make_df,
    label,
    occurrence,
    make_revision,
)
from tests.comparison import assert_same_rows, collect_rows


@pytest.fixture
def occurrences(spark, tmp_path):
    table = refresh.occurrence_table(spark, str(tmp_path))
    table = replace(table, partitioning=partition_by_occurrence_number(width=10))
    table.replace(
        make_df(spark, schemas.OCCURRENCES, map(occurrence, [1, 1, 2, 11, 21, None]))
    )
    return table


def test_merge_rewrites_only_affected_partitions(spark, occurrences):
    revisions = [
        make_revision(2, 9, occurrence(1, km=40)),
        make_revision(3, 8, occurrence(1), deleted=True),
        make_revision(4, 8, occurrence(21), deleted=True),
        make_revision(5, 8, occurrence(31, km=None)),
        make_revision(6, 8, occurrence(None), deleted=True),
    ]
    before = occurrences.partition_folders()
    for _ in range(2):
        refresh.merge_revisions(
            occurrences, make_df(spark, schemas.REVISIONS, revisions)
        )
        assert_same_rows(
            occurrences.read().select("num_ocorrencia", "num_km"),
            [(1, 40), (2, 12), (11, 12), (31, None), (None, 12)],
        )
    after = occurrences.partition_folders()
    assert {
        partition for partition in before if after.get(partition) == before[partition]
    } == {-1, 1}
    assert {before[0], before[2]} <= set(occurrences.superseded_folders())
    assert set(after.values()).isdisjoint(occurrences.superseded_folders())


def test_revision_batches_can_be_merged_in_reverse_order(spark, occurrences):
    batches = [
        [
            make_revision(1, 7, occurrence(1, km=50)),
            make_revision(2, 7, occurrence(2, km=50)),
        ],
        [
            make_revision(3, 9, occurrence(1, km=70)),
            make_revision(4, 8, occurrence(11), deleted=True),
        ],
        [
            make_revision(5, 9, occurrence(1, km=99)),
            make_revision(6, 9, occurrence(2), deleted=True),
            make_revision(7, 9, occurrence(11, km=5)),
        ],
    ]
    for batch in reversed(batches):
        refresh.merge_revisions(occurrences, make_df(spark, schemas.REVISIONS, batch))
    assert_same_rows(
        occurrences.read().select("num_ocorrencia", "num_km"),
        [(1, 99), (11, 5), (21, 12), (None, 12)],
    )
    assert occurrences.version() == 2


def test_layer_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layered, "LAYERS_PER_TIER", 2)
    table = refresh.revision_table(spark, str(tmp_path))
    row_counts = []
    for hour in (3, 9, 1, 4, 2):
        table.add(
            make_df(
                spark,
                schemas.REVISIONS,
                [make_revision(1, hour, occurrence(1, km=hour))],
            )
        )
        row_counts.append(table.stored().count())
    assert row_counts == [1, 1, 2, 1, 2] and len(table.superseded_folders()) == 3
    assert collect_rows(table.read().select("num_km")) == [(9,)]


def test_failed_write_leaves_table_unchanged(occurrences, monkeypatch):
    before = collect_rows(occurrences.read())
    failing_expr = when(
        col("num_ocorrencia") == 21, raise_error("executor lost")
    ).otherwise(0)
    with pytest.raises(Exception, match="executor lost"):
        occurrences.replace(occurrences.read().withColumn("num_km", failing_expr))

    def fail_before_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(storage, "create_text", fail_before_commit)
    with pytest.raises(InterruptedError):
        occurrences.replace(occurrences.read().limit(1))
    assert_same_rows(occurrences.read(), before)


def test_replace_partitions_rejects_overwriting_unlisted_partition(spark, occurrences):
    with pytest.raises(ValueError, match="were to stay"):
        occurrences.replace_partitions(
            make_df(spark, schemas.OCCURRENCES, [occurrence(12)]), [0]
        )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = f"{tmp_path}/versions/1.json"
    storage.create_text(spark, path, "ação")
    with pytest.raises(FileExistsError):
        storage.create_text(spark, path, "other")
    assert storage.read_text(spark, path) == "ação"
    assert storage.list_names(spark, f"{tmp_path}/versions") == ["1.json"]


def test_find_last_match_handles_glob_characters_in_folder_name(spark, tmp_path):
    folder = tmp_path / "run [1]{a}*"
    assert storage.find_last_match(spark, str(folder), "*.json") is None
    folder.mkdir()
    for name in ("02.json", "10.json", "01.json", "99.txt"):
        (folder / name).touch()
    assert storage.find_last_match(spark, str(folder), "*.json").endswith("/10.json")


@pytest.mark.parametrize(
    "second_label", ["L02-BETA", "L01-ALFA"], ids=["own", "shared"]
)
def test_incremental_refresh_matches_full_rebuild(
    spark, source, tmp_path, second_label
):
    rows = [
        occurrence(1),
        occurrence(1, 2, km=7),
        occurrence(2),
        occurrence(3, day=20210101),
    ]
    moved_row = occurrence(1, day=20250101)
    folder = source(
        **make_accident_tables([*rows, occurrence(4, day=20220101)]),
        revisions=[
            make_revision(1, 8, moved_row),
            make_revision(2, 8, occurrence(3, day=20210101, ind_nao_localizado=0)),
            make_revision(3, 8, occurrence(4), deleted=True),
        ],
        labels=[
            label("concessionaire", 1, "L01-ALFA"),
            label("concessionaire", 2, second_label),
        ],
    )
    tables = Tables(spark, folder)
    target = refresh.curated_table(spark, str(tmp_path))
    target.replace(curate(tables, DEFAULT_PERIODS))
    unchanged_partition_folder = target.partition_folders()[2021]

    changes_df = queries.incremental_refresh(spark, folder, output=str(tmp_path))

    assert_same_rows(
        changes_df.select("change_kind", "id_mits", "source_year"),
        [("removed", 1, 2024), ("added", 1, 2025), ("removed", 4, 2022)],
    )
    revised_tables = tables.replacing(
        occurrences=make_df(spark, schemas.OCCURRENCES, [moved_row, *rows[1:]])
    )
    assert_same_rows(
        target.read(), collect_rows(curate(revised_tables, DEFAULT_PERIODS))
    )
    assert target.partition_folders()[2021] == unchanged_partition_folder
    assert queries.incremental_refresh(spark, folder, output=str(tmp_path)).isEmpty()
    assert target.version() == 2


def test_refresh_curates_only_new_revisions(spark, source, tmp_path, monkeypatch):
    tables = Tables(
        spark,
        source(**make_accident_tables([occurrence(1), occurrence(2), occurrence(3)])),
    )
    target = refresh.curated_table(spark, str(tmp_path))
    curated_keys = []

    def curate_spy(inputs, *args):
        assert not any(
            "road_occurrences" in path for path in inputs.occurrences.inputFiles()
        )
        curated_keys.append(collect_rows(inputs.occurrences.select("num_ocorrencia")))
        return curate(inputs, *args)

    monkeypatch.setattr(refresh, "curate", curate_spy)
    first_batch = [make_revision(1, 9, occurrence(1, km=9))]
    second_batch = [
        make_revision(2, 8, occurrence(1, km=8)),
        make_revision(3, 8, occurrence(2, km=8)),
    ]
    for batch in (first_batch, second_batch):
        revised_tables = tables.replacing(
            revisions=make_df(spark, schemas.REVISIONS, batch)
        )
        refresh.refresh_curated(target, revised_tables, DEFAULT_PERIODS)
    assert curated_keys == [[(1,)], [(2,)]]
    assert_same_rows(target.read().select("id_mits", "km"), [(1, 9.0), (2, 8.0)])


def test_backfill_overwrites_only_requested_date_range(spark, tmp_path):
    days = [date(2023, 12, 30), date(2023, 12, 31), date(2024, 1, 1)]
    rows = [{"data": day, "concessionaria": "TOTAL", "feridos": 2} for day in days]
    curated_df = make_df(spark, schemas.CURATED, rows)
    archive = daily_report.report_archive(spark, str(tmp_path))
    daily_report.backfill_reports(archive, curated_df, days[0], days[2])
    daily_report.backfill_reports(archive, curated_df.limit(0), days[1], days[2])
    assert_same_rows(
        archive.read(),
        [
            (days[0], False, "TOTAL", 1, 2, 0),
            (days[0], True, "TOTAL", 1, 2, 0),
            (days[1], True, "TOTAL", 0, 0, 0),
            (days[2], True, "TOTAL", 0, 0, 0),
        ],
    )
