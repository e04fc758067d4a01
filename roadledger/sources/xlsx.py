"""A minimal xlsx parser that reads the cells of one sheet as text. Runs on executors."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

# Exceptions that reading a corrupt archive or malformed part can raise.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_MAX_ROW_NUMBER = 2**31 - 1


class RejectedWorkbook(Exception):
    """Raised when the requested table cannot be read. The message gives the reason."""


def _extract_text(container: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    runs = [*container.findall("{*}t"), *container.findall("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _read_cell_text(cell: ElementTree.Element, shared: list[str]) -> str:
    cell_type = cell.get("t")
    raw_value = cell.findtext("{*}v") or ""
    if cell_type == "inlineStr":
        return "".join(_extract_text(inline) for inline in cell.findall("{*}is"))
    if raw_value and cell_type == "s":
        return shared[int(raw_value)]
    if raw_value and cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return raw_value


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's ``tag`` elements, clearing each after use so large sheets fit in memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet: str
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each non-empty row's number and its non-empty cells, keyed by column number."""
    parts, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts[rel.get("Id")] = part
        if rel.get("Type", "").endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(entry) for entry in _iter_elements(archive, part, "si")
            ]
    rel_ids = [
        value
        for entry in _iter_elements(archive, "xl/workbook.xml", "sheet")
        for attribute, value in entry.items()
        if entry.get("name") == sheet and attribute.endswith("}id")
    ]
    if not rel_ids:
        raise RejectedWorkbook(f"missing sheet: {sheet}")

    row_num = 0
    for row in _iter_elements(archive, parts[rel_ids[0]], "row"):
        # Addresses are optional: a row or cell without one follows its predecessor.
        row_num = int(row.get("r", row_num + 1))
        column = 0
        cells = {}
        if not 0 < row_num <= _MAX_ROW_NUMBER:
            raise ValueError(f"impossible row number {row_num}")
        for cell in row.findall("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if text := _read_cell_text(cell, shared_strings):
                cells[column] = text
        if cells:
            yield row_num, cells


def read_table(
    body: bytes, sheet: str, columns: Sequence[str]
) -> list[tuple[int, list[str | None]]]:
    """Return each data row's number and ``columns`` values, skipping rows where all are empty."""
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            rows = _iter_sheet_rows(archive, sheet)
            _, header = next(rows, (0, {}))
            positions = {
                name: column for column, name in sorted(header.items(), reverse=True)
            }
            if missing_columns := [name for name in columns if name not in positions]:
                raise RejectedWorkbook(f"missing column: {' '.join(missing_columns)}")
            table = (
                (row_num, [row.get(positions[name]) for name in columns])
                for row_num, row in rows
            )
            return [(row_num, cells) for row_num, cells in table if any(cells)]
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise RejectedWorkbook(f"unreadable: {error}") from error
