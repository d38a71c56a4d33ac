"""Executor-side parser for the first sheet of an XLSX workbook, since Spark has no built-in reader for the format.

A workbook is a ZIP archive and is not splittable, but the format limits a sheet to about a million rows, and
rows are streamed as they are parsed.
"""

from __future__ import annotations

import posixpath
import re
import sys
import zlib
from collections.abc import Iterator, Mapping
from datetime import date, timedelta
from decimal import Decimal
from io import BytesIO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyarrow import fs
from pyspark import cloudpickle

# Excel stores dates as the number of days since this epoch.
EXCEL_EPOCH = date(1899, 12, 30)

Cell = str | Decimal

# Matches XLSX escapes for control characters and for underscores that would otherwise start an escape sequence.
_ESCAPE_PATTERN = re.compile("_x(00[01][0-9A-F]|005F)_")
# Exceptions raised by the ZIP, XML and number parsers for corrupt, encrypted or non-XLSX files.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    SyntaxError,
    LookupError,
    ArithmeticError,
    RuntimeError,
)


def workbook_records(
    folder: fs.FileSystem, path: str, columns: Mapping[str, str]
) -> Iterator[tuple]:
    """Yield ``(path, is_header, problem, *values)`` for the header and each row, stopping after the first error."""
    with folder.open_input_file(path) as file:
        content = file.read()
    null_values = (None,) * len(columns)
    try:
        rows = iter_sheet_rows(content)
        row_number, header = next(rows, (None, {}))
        if (
            row_number != 1
            or len(header) != len(columns)
            or set(header.values()) != set(columns)
        ):
            raise ValueError(f"row 1 must name exactly {', '.join(columns)}")
        yield path, True, None, *null_values
        index_by_name = {name: index for index, name in header.items()}
        parsers = [
            (index_by_name[name], _as_date if dtype == "date" else _as_text)
            for name, dtype in columns.items()
        ]
        for _, cells in rows:
            if cells.keys() & header.keys():
                yield path, False, None, *(
                    parse(cells[index]) if index in cells else None
                    for index, parse in parsers
                )
    except ValueError as error:
        yield path, False, str(error), *null_values
    except _CORRUPT_WORKBOOK_ERRORS as error:
        yield path, False, f"the workbook is unreadable: {error!r}", *null_values


def iter_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield the row number and non-empty cells, keyed by column number, for each row of the first sheet."""
    with ZipFile(BytesIO(content)) as archive:
        sheet_path, strings_path = _locate_parts(archive)
        strings = (
            [_rich_text(item) for item in _iter_elements(archive, strings_path, "si")]
            if strings_path
            else []
        )
        row_number = 0
        for row in _iter_elements(archive, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column_number = {}, 0
            for cell in row.findall(row.tag.removesuffix("row") + "c"):
                column_number = _column_number(cell.get("r", "")) or column_number + 1
                if (value := _cell_value(cell, strings)) != "":
                    cells[column_number] = value
            yield row_number, cells


def _locate_parts(archive: ZipFile) -> tuple[str, str | None]:
    """Return the archive paths of the first sheet in tab order and of the shared strings table, if present."""
    rels = [
        rel.attrib
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    ]
    targets = {
        rel["Id"]: posixpath.normpath(posixpath.join("xl", rel["Target"])).lstrip("/")
        for rel in rels
    }
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [value for name, value in first_sheet.items() if name.endswith("}id")][0]
    strings_targets = (
        targets[rel["Id"]] for rel in rels if rel["Type"].endswith("/sharedStrings")
    )
    strings_path = next(strings_targets, "xl/sharedStrings.xml")
    return targets[rel_id], strings_path if strings_path in archive.namelist() else None


def _iter_elements(
    archive: ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    namespace = cell.tag.removesuffix("c")
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(namespace + "v", "")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.findall(namespace + "is")))
    if cell_type == "s" and raw_value:
        return shared_strings[int(raw_value)]
    if cell_type == "n" and raw_value:
        return Decimal(raw_value)
    return raw_value.partition("T")[0] if cell_type == "d" else raw_value


def _rich_text(element: ElementTree.Element) -> str:
    """Extract the text of an ``si`` or ``is`` element, ignoring formatting and phonetic hints."""
    namespace = element.tag[:-2]
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in (element, *element.findall(namespace + "r"))
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _as_text(cell: Cell) -> str:
    return (
        str(int(cell))
        if isinstance(cell, Decimal) and cell == cell.to_integral_value()
        else str(cell)
    )


def _as_date(cell: Cell) -> date:
    try:
        if isinstance(cell, Decimal):
            return EXCEL_EPOCH + timedelta(days=int(cell))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cell):
            return date.fromisoformat(cell)
    except (ValueError, OverflowError):
        pass
    raise ValueError(f"not a real date: {cell}")


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
