"""Tests for streaming jobs under interruptions, out-of-order input and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadledger.catalog import TOPICS
from roadledger.periods import Periods
from roadledger.sinks.layered import LayeredTable
from roadledger.sinks.versioned import VersionedTable
from roadledger.sources.tables import SOURCES, Tables
from roadledger.specifications import get_specification
from roadledger.streaming import landing, queries
from roadledger.streaming.arrivals import (
    SourceReplacedError,
    replay_table,
    read_folder_stream,
)
from tests.builders import (
    DEAD,
    make_arrow_table,
    make_detail,
    occurrence,
    make_revision,
    make_victim,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows

STREAMED_TABLES = dict.fromkeys(TOPICS["Streams"], ["occurrences"]) | {
    "stream_match_accidents": ["occurrences", "details"],
    "stream_apply_revisions": ["revisions"],
    "stream_victim_severity": ["victims"],
}


class Inbox:
    """A source directory whose streamed tables start empty and receive files incrementally."""

    def __init__(self, folder: Path, static_source: str, streamed_tables: list[str]):
        self.source = str(folder / "source")
        self.output = str(folder / "output")
        self.folders = {
            name: Path(self.source, f"{SOURCES[name].stored_name}.parquet")
            for name in streamed_tables
        }
        ignore_streamed = shutil.ignore_patterns(
            *(path.name for path in self.folders.values())
        )
        shutil.copytree(static_source, self.source, ignore=ignore_streamed)
        for path in self.folders.values():
            path.mkdir()

    def deliver(self, name: str, rows: list[dict]) -> None:
        folder = self.folders[name]
        path = folder / f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(SOURCES[name].schema, rows), path)


def run_in_instalments(spark, name, complete_source, folder):
    inbox = Inbox(folder, complete_source, STREAMED_TABLES[name])
    rows_by_table = {}
    for table, path in inbox.folders.items():
        rows_by_table[table] = pq.read_table(
            Path(complete_source, path.name)
        ).to_pylist()
        Random(table).shuffle(rows_by_table[table])
    for run_index in range(2):
        for table in rows_by_table:
            inbox.deliver(table, rows_by_table[table][run_index::2])
        result_df = TOPICS["Streams"][name](spark, inbox.source, output=inbox.output)
    return result_df


@pytest.fixture(scope="module")
def restarted(spark, awkward_source, tmp_path_factory):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                run_in_instalments,
                spark,
                name,
                awkward_source,
                tmp_path_factory.mktemp(name),
            )
            for name in STREAMED_TABLES
        }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_arrival_order_and_restarts(
    restarted, awkward_source, name
):
    assert_matches_sql(
        restarted[name].result(), get_specification(name), awkward_source
    )


def run_until_first_commit(spark, job, inbox):
    original_add = LayeredTable.add

    def commit_and_fail(table, df, batch_id):
        original_add(table, df, batch_id)
        raise InterruptedError("stopped before the stream noted the batch")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LayeredTable, "add", commit_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            job(spark, inbox.source, output=inbox.output)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (queries.stream_daily_report, "accidents"),
        (queries.stream_incident_episodes, "events"),
    ],
)
def test_batch_retry_is_idempotent(spark, source, tmp_path, job, count):
    inbox = Inbox(
        tmp_path, source(details=[make_detail(n) for n in (1, 2, 3)]), ["occurrences"]
    )
    inbox.deliver("occurrences", [occurrence(1), occurrence(2)])
    run_until_first_commit(spark, job, inbox)

    inbox.deliver("occurrences", [occurrence(2), occurrence(3)])
    assert_same_rows(
        job(spark, inbox.source, output=inbox.output).select(count), [(3,)]
    )


def test_lost_checkpoint_fails_instead_of_skipping_rows(spark, source, tmp_path):
    inbox = Inbox(tmp_path, source(), ["revisions"])
    target = VersionedTable(spark, inbox.output, SOURCES["revisions"].schema)
    target.replace_partitions(target.read(), [], batch_id=5)
    inbox.deliver("revisions", [make_revision(1, 8, occurrence(1))])
    with pytest.raises(StreamingQueryException, match="older than its table"):
        queries.stream_apply_revisions(spark, inbox.source, inbox.output)


def test_late_event_merges_episodes_across_year_boundary(spark, source, tmp_path):
    inbox = Inbox(tmp_path, source(), ["occurrences"])

    def process_events(*events):
        inbox.deliver(
            "occurrences", [occurrence(1, day=day, time=time) for day, time in events]
        )
        episodes_df = queries.stream_incident_episodes(
            spark, inbox.source, output=inbox.output
        )
        return episodes_df.select("started_at", "ended_at", "events")

    start = datetime(2023, 12, 31, 23)
    end = datetime(2024, 1, 1, 2)
    assert_same_rows(
        process_events(
            (20231231, "230000"),
            (20231231, "233000"),
            (20240101, "013000"),
            (20240101, "020000"),
        ),
        [
            (start, datetime(2023, 12, 31, 23, 30), 2),
            (datetime(2024, 1, 1, 1, 30), end, 2),
        ],
    )
    assert_same_rows(
        process_events((20240101, "003000"), (20240101, "030001")), [(start, end, 5)]
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_splits_table_into_micro_batches(spark, source, tmp_path, files):
    inbox = Inbox(tmp_path, source(), ["occurrences"])
    for file_index in range(files):
        inbox.deliver(
            "occurrences",
            [occurrence(number) for number in range(file_index, 90, files)],
        )
    stream_df = replay_table(Tables(spark, inbox.source), "occurrences", batches=3)
    query = stream_df.writeStream.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [30, 30, 30]


def test_bulk_duplicates_are_dropped_before_stateful_operator(spark, source, tmp_path):
    inbox = Inbox(tmp_path, source(), ["occurrences"])
    inbox.deliver(
        "occurrences", [occurrence(1)] * 25_000 + [occurrence(1, nome_municipio="")]
    )
    stream_df = read_folder_stream(
        spark, str(inbox.folders["occurrences"]), SOURCES["occurrences"].schema
    )
    job = landing.ingest_occurrences(stream_df, inbox.output)
    query = job.start()
    query.awaitTermination()
    assert job.read().count() == 2
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_hot_key_pairs_are_preserved_after_failure_between_commits(
    spark, source, tmp_path
):
    inbox = Inbox(tmp_path, source(), ["occurrences", "details"])
    inbox.deliver(
        "occurrences", [occurrence(1)] * 1500 + [occurrence(2), occurrence(3)]
    )
    inbox.deliver("details", [make_detail(2)] * 1200 + [make_detail(1), make_detail(3)])
    run_until_first_commit(spark, queries.stream_match_accidents, inbox)

    inbox.deliver("occurrences", [occurrence(3)] * 1100 + [occurrence(2)])
    inbox.deliver("details", [make_detail(1)])
    pairs_df = queries.stream_match_accidents(spark, inbox.source, output=inbox.output)

    assert_same_rows(
        pairs_df.groupBy("num_ocorrencia").count(), [(1, 3000), (2, 2400), (3, 1101)]
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("stream_surge_alerts", 2),
        ("stream_incident_episodes", 1),
        ("stream_match_accidents", 3),
    ],
)
def test_future_rows_are_included_after_as_of_advances(
    spark, source, tmp_path, name, rows
):
    inbox = Inbox(tmp_path, source(), ["occurrences", "details"])
    job = TOPICS["Streams"][name]
    event_times = [(20261116, "235000"), (20261117, "000500"), (20261117, "001000")]
    inbox.deliver(
        "occurrences", [occurrence(1, day=day, time=time) for day, time in event_times]
    )
    inbox.deliver("details", [make_detail(1)])
    today, tomorrow = (Periods.since(2020, date(2026, 11, day)) for day in (16, 17))
    assert job(spark, inbox.source, today, inbox.output).count() < rows
    resumed_rows = collect_rows(job(spark, inbox.source, tomorrow, inbox.output))
    assert len(resumed_rows) == rows
    assert_same_rows(
        job(spark, inbox.source, tomorrow, str(tmp_path / "fresh")), resumed_rows
    )


@pytest.mark.parametrize(
    ("name", "record"),
    [
        (
            "stream_apply_revisions",
            lambda n, hour: make_revision(n, hour, occurrence(n)),
        ),
        ("stream_victim_severity", lambda n, hour: make_victim(n, DEAD)),
        (
            "stream_incident_episodes",
            lambda n, hour: occurrence(n, km=n, time=f"{hour}0000"),
        ),
        ("stream_daily_report", lambda n, hour: occurrence(n, day=20200101 + hour)),
    ],
)
def test_small_late_batch_is_written_incrementally(
    spark, source, tmp_path, name, record
):
    (table,), numbers = STREAMED_TABLES[name], range(100_000)
    details = [make_detail(n) for n in numbers] if name == "stream_daily_report" else []
    inbox = Inbox(tmp_path, source(details=details), [table])

    def ingest_and_count_stored_rows(records):
        inbox.deliver(table, records)
        TOPICS["Streams"][name](spark, inbox.source, output=inbox.output)
        files = Path(inbox.output).rglob("part-*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    initial_count = ingest_and_count_stored_rows([record(n, 11) for n in numbers])
    assert initial_count >= len(numbers)
    assert (
        0
        < ingest_and_count_stored_rows([record(n, 10) for n in numbers[::10_000]])
        - initial_count
        <= 10
    )


def test_stored_casualties_are_refreshed_when_source_changes(spark, source, tmp_path):
    inbox = Inbox(
        tmp_path,
        source(details=[make_detail(1), make_detail(2)]),
        ["occurrences", "victims"],
    )
    for number in (1, 2):
        inbox.deliver("victims", [make_victim(number, DEAD)])
        inbox.deliver("occurrences", [occurrence(number)])
        report_df = queries.stream_daily_report(spark, inbox.source, inbox.output)
    assert_same_rows(report_df.select("accidents", "deaths"), [(2, 2)])


def test_rewritten_source_fails_instead_of_duplicating_rows(spark, source, tmp_path):
    inbox = Inbox(tmp_path, source(), ["victims"])
    inbox.deliver("victims", [make_victim(1, DEAD)])
    queries.stream_victim_severity(spark, inbox.source, inbox.output)
    (inbox.folders["victims"] / "0.parquet").rename(
        inbox.folders["victims"] / "anew.parquet"
    )
    with pytest.raises(SourceReplacedError, match="0.parquet is gone"):
        queries.stream_victim_severity(spark, inbox.source, inbox.output)
