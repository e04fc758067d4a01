"""Tests for marker file and network workbook ingestion. The malformed files are synthetic."""

import csv
import io
from contextlib import suppress
from math import isfinite

from hypothesis import given, settings
from hypothesis import strategies as st

from roadledger import schemas
from roadledger.plans import queries
from roadledger.quality.queries import rejected_deliveries
from roadledger.sources import marker_files, workbooks
from roadledger.sources.tables import Tables
from tests.builders import (
    make_delivery,
    make_df,
    make_marker,
    make_segment,
    make_workbook,
)
from tests.comparison import assert_same_rows, collect_rows

HEADER = "RODOVIA,KM,LAT,LON,LOTE\n"
SHEET = workbooks.NETWORK_SHEET
COLUMNS = [name.upper() for name in schemas.SEGMENTS.names]

_texts = st.text(' ,"\n\r\\aç0\t\u2028', max_size=6)
_coordinates = st.none() | st.floats(-180, 180)
_markers = st.tuples(
    _texts, st.integers(-999, 999), _coordinates, _coordinates, _texts, _texts
)
_layouts = st.tuples(
    st.permutations(range(6)),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n", "\r\n\r\n"]),
    st.sampled_from(["", "\ufeff"]),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(_markers, min_size=15, max_size=30),
    st.lists(_layouts, min_size=4, max_size=6),
)
def test_parses_any_column_order_quoting_and_line_ending(spark, records, layouts):
    files, expected = [], []
    for file_index, (column_order, quoting, line_ending, bom) in enumerate(layouts):
        buffer = io.StringIO()
        rows = [["RODOVIA", "KM", "LAT", "LON", "LOTE", "OBS"], *records]
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_ending)
        writer.writerows([row[i] for i in column_order] for row in rows)
        files.append(make_delivery(str(file_index), bom + buffer.getvalue()))
        for highway, *position, lot, _ in records:
            expected.append((str(file_index), highway or None, *position, lot or None))
    parsed_df = marker_files.parse_marker_files(
        make_df(spark, schemas.MARKER_FILES, files)
    )
    assert_same_rows(parsed_df, [(*row, None, None) for row in expected])


def test_quarantines_invalid_files_and_records_with_reason(spark, tmp_path):
    reason_by_record = {
        "RX1, +7 ,,-47.5,07": None,
        'RX 12" tubo,8,1,2,': None,
        "RX1,9,1,2": "field count differs from the header",
        " ": "field count differs from the header",
        "RX1,,1,2,3": "KM is not a whole number",
        "RX1,1.0,1,2,3": "KM is not a whole number",
        "RX1,1234567890,1,2,3": "KM is not a whole number",
        'RX1,1,"-22,5",2,3': "LAT is not a number",
        "RX1,1,1, ,3": "LON is not a number",
    }
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "mixed.csv").write_text(HEADER + "\n".join(reason_by_record))
    (inbox / "misnamed.csv").write_text("RODOVIA,km,LAT,LONG,LOTE\nRX1,1,1,2,3\n")
    (inbox / "blank.csv").write_text("\n")
    (inbox / "ignored.txt").write_text("not a marker file")

    files_df = marker_files.read_marker_folder(spark, str(inbox))
    accepted_df, rejected_df = marker_files.load_marker_files(files_df, str(tmp_path))

    assert_same_rows(
        accepted_df,
        [
            ("mixed.csv", "RX1", 7, None, -47.5, "07"),
            ("mixed.csv", 'RX 12" tubo', 8, 1.0, 2.0, None),
        ],
    )
    assert_same_rows(
        rejected_df,
        [
            *(
                ("mixed.csv", reason, record)
                for record, reason in reason_by_record.items()
                if reason
            ),
            ("misnamed.csv", "missing column: KM LON", None),
            ("blank.csv", "missing column: RODOVIA KM LAT LON LOTE", None),
        ],
    )


def test_long_files_and_fields_are_not_truncated(spark):
    content = HEADER + '"' + 'a""\n' * 50_000 + '",1,2,3,4\n' + "RX1,1,2,3,4\n" * 20_000
    files_df = make_df(
        spark, schemas.MARKER_FILES, [make_delivery("long.csv", content)]
    )
    parsed_df = marker_files.parse_marker_files(files_df)
    length_counts_df = (
        parsed_df.selectExpr("length(rodovia) AS size").groupBy("size").count()
    )
    assert_same_rows(length_counts_df, [(150_000, 1), (3, 20_000)])


def test_upsert_keeps_latest_delivery_regardless_of_load_order(spark, source, tmp_path):
    markers = [
        make_marker(1, 5.0, 5.0),
        make_marker(2, 6.0, 5.0),
        make_marker(2, 5.0, 6.0),
        make_marker(3, None, 5.0),
    ]
    newer = [
        make_delivery("a.csv", HEADER + "RX100,1,1,1,01\nRX100,4,1,1,01\n", day=2),
        make_delivery(
            "b.csv", HEADER + "RX100,1,2,2,\nRX100,1,3,1,02\nRX100,2,,1,02\n", day=2
        ),
    ]
    older = [make_delivery("z.csv", HEADER + "RX100,1,0,0,03\nRX100,5,0,0,03\n", day=1)]
    expected = [
        ("RX100", 1, 2.0, 2.0, None, "b.csv"),
        ("RX100", 2, 5.0, 6.0, "01", None),
        ("RX100", 4, 1.0, 1.0, "01", "a.csv"),
        ("RX100", 5, 0.0, 0.0, "03", "z.csv"),
    ]
    batch_df = queries.upsert_km_markers(
        spark, source(markers=markers, marker_files=newer + older)
    )
    assert_same_rows(batch_df, expected)
    for files in (newer, newer, older):
        source_dir = source(markers=markers, marker_files=files)
        incremental_df = queries.upsert_km_markers(spark, source_dir, str(tmp_path))
    assert_same_rows(incremental_df, expected)


def make_row_xml(*values: str) -> str:
    cells = "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)
    return f"<row>{cells}</row>"


def test_parses_inline_shared_and_numeric_cells(spark, source):
    rich_text_xml = "<r><t>RX</t></r><r><t> 100 </t></r><rPh><t>hint</t></rPh>"
    rows_xml = (
        make_row_xml("OBS", *reversed(COLUMNS))
        + '<row r="4"><c r="B4"><v>1.5E1</v></c><c r="C4"><v>7.0</v></c><c r="H4"><v>0042</v></c>'
        + '<c r="I4" t="s"><v>1</v></c><c t="b"><v>1</v></c><c t="s"><v>0</v></c>'
        + '<c r="AB4"><v>9</v></c></row>'
        + make_row_xml("only a remark", "")
        + make_row_xml("", "1,5", "7.5", "a_x000D_b", " ")
    )
    content = make_workbook(
        {"LEIA-ME": make_row_xml("RODOVIA"), SHEET: rows_xml},
        shared=[rich_text_xml, "<t> 12.5 </t>"],
    )
    assert_same_rows(
        queries.load_network_workbooks(
            spark, source(workbooks=[make_delivery("w", content)])
        ),
        [
            ("w", 4, "RX 100 ", None, 12.5, "0042", None, None, None, None, 7, 15.0),
            ("w", 6, None, None, None, None, None, None, " ", "a\rb", None, None),
        ],
    )


def test_rejects_invalid_workbooks_without_loading_their_rows(spark, tmp_path):
    valid_workbook = make_workbook(
        {SHEET: make_row_xml(*COLUMNS) + make_row_xml("RX 1")}
    )
    content_by_name = {
        "sound": valid_workbook,
        "cut": valid_workbook[:-60],
        "broken": make_workbook(
            {SHEET: make_row_xml(*COLUMNS) + make_row_xml("RX 2") + "<row>"}
        ),
        "draft": make_workbook(
            {"RASCUNHO": make_row_xml(*COLUMNS) + make_row_xml("RX 3")}
        ),
        "narrow": make_workbook(
            {SHEET: make_row_xml(*COLUMNS[:-1]) + make_row_xml("RX 4")}
        ),
    }
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, content in content_by_name.items():
        (inbox / f"{name}.xlsx").write_bytes(content)

    files_df = workbooks.read_workbook_folder(spark, str(inbox))
    accepted_df, rejected_df = workbooks.load_network_workbooks(files_df, str(tmp_path))

    assert collect_rows(accepted_df.select("file_name", "rodovia")) == [
        ("sound.xlsx", "RX 1")
    ]
    assert {
        name: reason.partition(":")[0] for name, reason in collect_rows(rejected_df)
    } == {
        "cut.xlsx": "unreadable",
        "broken.xlsx": "unreadable",
        "draft.xlsx": "missing sheet",
        "narrow.xlsx": "missing column",
    }


def test_latest_edition_replaces_all_segments_of_a_highway(spark, source):
    def make_edition(name, day, *rows):
        return make_delivery(
            name, make_workbook({SHEET: make_row_xml(*COLUMNS) + "".join(rows)}), day
        )

    unchanged_row = make_row_xml("RX 100", "0", "5", "Alfa")
    source_dir = source(
        segments=[
            make_segment(0.0, 5.0),
            make_segment(5.0, 9.0),
            make_segment(0.0, 1.0, rodovia="RX 300"),
            make_segment(0.0, 1.0, rodovia=None),
        ],
        workbooks=[
            make_edition(
                "z",
                1,
                make_row_xml("RX 100", "0", "1"),
                make_row_xml("RX 200", "0", "2"),
            ),
            make_edition("a", 2, make_row_xml("RX 100", "0", "3")),
            make_edition(
                "b",
                2,
                unchanged_row,
                unchanged_row,
                make_row_xml("RX100", "5", "7"),
                make_row_xml("", "1"),
            ),
        ],
    )
    changes_df = queries.apply_network_editions(spark, source_dir)
    assert_same_rows(
        changes_df.select("rodovia", "km_final", "rows_before", "rows_after"),
        [
            ("RX 100", 5.0, 1, 2),
            ("RX 100", 9.0, 1, 0),
            ("RX100", 7.0, 0, 1),
            ("RX 200", 2.0, 0, 1),
            ("RX 300", 1.0, 1, 1),
            (None, 1.0, 1, 1),
        ],
    )


def test_rejections_are_counted_per_file_and_reason(spark, source):
    source_dir = source(
        marker_files=[
            make_delivery("a.csv", HEADER + "RX1,x,1,1,1\n" * 2 + "RX1,1,1,1,1\n")
        ],
        workbooks=[make_delivery("b.xlsx", make_workbook({"RASCUNHO": ""}))],
    )
    assert_same_rows(
        rejected_deliveries(spark, source_dir),
        [
            ("a.csv", "KM is not a whole number", 2),
            ("b.xlsx", f"missing sheet: {SHEET}", 1),
        ],
    )


def test_sample_marker_files_match_python_csv_reader(spark, sample_source):
    def parse_coordinate(text):
        if text and not isfinite(float(text)):
            raise ValueError(text)
        return float(text) if text else None

    expected = []
    for name, _, content in collect_rows(Tables(spark, sample_source).marker_files):
        header, *records = filter(
            None, csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), ""))
        )
        for record in records:
            with suppress(KeyError, ValueError):
                row = dict(zip(header, record, strict=True))
                position = (
                    int(row["KM"]),
                    parse_coordinate(row["LAT"]),
                    parse_coordinate(row["LON"]),
                )
                expected.append(
                    (name, row["RODOVIA"] or None, *position, row["LOTE"] or None)
                )
    assert_same_rows(queries.load_marker_files(spark, sample_source), expected)


def test_every_file_in_folder_is_accepted_or_rejected(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    workbook = make_workbook({SHEET: make_row_xml(*COLUMNS) + make_row_xml("RX 1")})
    for extension, content in {
        "csv": f"{HEADER}RX100,1,1,1,01".encode(),
        "xlsx": workbook,
    }.items():
        for name in (
            f"UP.{extension.upper()}",
            f"_lot.{extension}",
            f".lot.{extension}",
        ):
            (inbox / name).write_bytes(content)
        (inbox / f"empty.{extension}").touch()
    for extension, read, load in (
        ("csv", marker_files.read_marker_folder, marker_files.load_marker_files),
        ("xlsx", workbooks.read_workbook_folder, workbooks.load_network_workbooks),
    ):
        accepted_df, rejected_df = load(
            read(spark, str(inbox)), str(tmp_path / extension)
        )
        assert collect_rows(accepted_df.select("file_name")) == [
            (f"UP.{extension.upper()}",)
        ]
        assert dict(collect_rows(rejected_df.select("file_name", "reason"))) == {
            f"_lot.{extension}": "the file is hidden by its name",
            f".lot.{extension}": "the file is hidden by its name",
            f"empty.{extension}": "the file is empty",
        }


def test_editions_accumulate_across_out_of_order_runs(spark, source, tmp_path):
    def make_edition(day, *highways):
        rows_xml = "".join(make_row_xml(highway, "0", str(day)) for highway in highways)
        return make_delivery(
            f"day {day}", make_workbook({SHEET: make_row_xml(*COLUMNS) + rows_xml}), day
        )

    for delivery in (
        make_edition(5, "RX 100"),
        make_edition(3, "RX100", "RX 2"),
        make_edition(3, "RX 2"),
    ):
        source_dir = source(segments=[make_segment(0, 9)], workbooks=[delivery])
        network_df = queries.apply_network_editions(spark, source_dir, str(tmp_path))
    assert_same_rows(
        network_df.select("rodovia", "km_final", "rows_before", "rows_after"),
        [("RX 100", 5.0, 1, 1), ("RX 2", 3.0, 1, 1)],
    )
