"""Extract raw cell values from an .xlsx file. Type conversion is left to Spark."""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from xml.etree import ElementTree

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
)
_INVALID_CONTENT_ERRORS = (LookupError, ValueError, RuntimeError)

Cell = tuple[str | None, bool]
EMPTY_CELL: Cell = (None, False)


class UnreadableWorkbookError(Exception):
    """Raised when a workbook cannot be read. The message gives the reason."""


def read_rows(
    content: bytes | None, sheet_names: Sequence[str], headers: Sequence[str]
) -> Iterator[tuple[str, int, list[Cell]]]:
    """Yield the sheet name, row number and cells in `headers` order for each non-empty data row.

    Each cell is a `(text, is_number)` tuple. A corrupt file may raise after some rows have been yielded.
    """
    if not content:
        raise UnreadableWorkbookError("no content")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_paths, shared_strings = _read_workbook_metadata(archive)
            if missing_sheets := [
                name for name in sheet_names if name not in sheet_paths
            ]:
                raise UnreadableWorkbookError(
                    f"missing sheet: {', '.join(missing_sheets)}"
                )
            for name in sheet_names:
                for row_no, cells in _iter_sheet_rows(
                    archive, sheet_paths[name], shared_strings, headers
                ):
                    yield name, row_no, cells
    except _CORRUPT_FILE_ERRORS + _INVALID_CONTENT_ERRORS as error:
        raise UnreadableWorkbookError(f"unreadable: {error}") from error


def _iter_elements(
    archive: zipfile.ZipFile, member_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(member_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == tag:
                yield element
                element.clear()


def _read_workbook_metadata(
    archive: zipfile.ZipFile,
) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to archive paths, and the shared strings table."""
    paths_by_id = {}
    shared_strings = []
    sheet_paths = {}
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        member_path = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        paths_by_id[relationship.attrib["Id"]] = member_path
        if (
            relationship.get("Type", "").endswith("/sharedStrings")
            and member_path in archive.namelist()
        ):
            shared_strings = [
                _parse_rich_text(item)
                for item in _iter_elements(archive, member_path, "si")
            ]
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        sheet_paths[attributes["name"]] = paths_by_id[attributes["id"]]
    return sheet_paths, shared_strings


def _parse_rich_text(item: ElementTree.Element) -> str:
    return "".join(run.text or "" for run in item.findall("t") + item.findall("r/t"))


def _parse_cell(element: ElementTree.Element, shared_strings: list[str]) -> Cell | None:
    """Parse a cell, returning None if blank. Error values become `EMPTY_CELL`, so their row is still emitted."""
    cell_type = element.get("t", "n")
    text = (
        "".join(map(_parse_rich_text, element.findall("is")))
        if cell_type == "inlineStr"
        else element.findtext("v")
    )
    if text and cell_type == "s":
        text = shared_strings[int(text)]
    if not text:
        return None
    return EMPTY_CELL if cell_type == "e" else (text, cell_type == "n")


@lru_cache(maxsize=1024)
def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_sheet_rows(
    archive: zipfile.ZipFile,
    sheet_path: str,
    shared_strings: list[str],
    headers: Sequence[str],
) -> Iterator[tuple[int, list[Cell]]]:
    header_columns: dict[str | None, int] = {}
    row_no = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        # Row and cell references are optional and default to the next position.
        row_no, column_no, cells = int(row.get("r", row_no + 1)), 0, {}
        if not 0 < row_no < 2**31:
            raise ValueError(f"row number {row_no}")
        for element in row.findall("c"):
            column_no = (
                _parse_column_number(element.get("r", "").rstrip("0123456789"))
                or column_no + 1
            )
            if cell := _parse_cell(element, shared_strings):
                cells[column_no] = cell
        if row_no == 1:
            header_columns = {
                text: column for column, (text, _) in reversed(cells.items())
            }
        elif cells:
            yield row_no, [
                cells.get(header_columns.get(header), EMPTY_CELL) for header in headers
            ]
