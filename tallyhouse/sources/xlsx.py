"""Extract cell values from an .xlsx file as strings. Runs on executors; casting and validation are left to Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_ESCAPED_CONTROL_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_NUMBER_PATTERN = re.compile(r"[+-]?\d+(\.\d*)?([eE][+-]?\d{1,3})?")


def read_first_sheet(workbook: bytes, headers: Sequence[str]) -> list[tuple]:
    """Return the row number and the `headers` values of each data row, skipping rows where all of them are empty.

    `headers` must be lowercase. The sheet may have them in any case and order, and may have extra columns.
    """
    with zipfile.ZipFile(io.BytesIO(workbook)) as package:
        rows = _iter_sheet_rows(package)
        row_number, first_row = next(rows, (0, {}))
        header_cells = first_row if row_number == 1 else {}
        column_by_header = {
            header.lower(): column for column, header in reversed(header_cells.items())
        }
        if missing := [header for header in headers if header not in column_by_header]:
            raise ValueError(f"no column {', '.join(missing)}")
        projected_rows = (
            (row_number, *(cells.get(column_by_header[header]) for header in headers))
            for row_number, cells in rows
        )
        return [row for row in projected_rows if any(row[1:])]


def _iter_sheet_rows(package: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    relationships = ElementTree.fromstring(package.read("xl/_rels/workbook.xml.rels"))
    part_paths = {
        rel.get("Id"): posixpath.join("/xl", rel.get("Target")).lstrip("/")
        for rel in relationships
    }
    first_sheet = ElementTree.fromstring(package.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    sheet_path = next(
        part_paths[value]
        for name, value in first_sheet.attrib.items()
        if name.endswith("}id")
    )
    shared_strings = [
        _rich_text(item)
        for rel in relationships
        if rel.get("Type", "").endswith("/sharedStrings")
        for item in _iter_elements(package, part_paths[rel.get("Id")], "si")
    ]
    row_number = 0
    for row in _iter_elements(package, sheet_path, "row"):
        row_number = int(row.get("r", row_number + 1))
        column = 0
        cells = {}
        for cell in row:
            column = _column_number(cell.get("r")) if cell.get("r") else column + 1
            if text := _cell_text(cell, shared_strings):
                cells[column] = text
        yield row_number, cells


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    tag_suffix = f"}}{tag}"
    with package.open(posixpath.normpath(part)) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: Element) -> str:
    """Return a string item's plain text or its concatenated rich text runs, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if _local_name(child) == "r" else [child])
    ]
    text = "".join([node.text or "" for node in nodes if _local_name(node) == "t"])
    return _ESCAPED_CONTROL_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _cell_text(cell: Element, shared_strings: Sequence[str]) -> str:
    cell_type, value = cell.get("t", "n"), ""
    for child in cell:
        if child.tag.endswith("}is"):
            return _rich_text(child)
        if child.tag.endswith("}v"):
            value = child.text or ""
    if cell_type == "s" and value:
        return shared_strings[int(value)]
    if cell_type == "b" and value:
        return "TRUE" if value == "1" else "FALSE"
    # Codes stored as numbers must be returned without a decimal point or an exponent.
    if (
        cell_type == "n"
        and not value.isdigit()
        and _NUMBER_PATTERN.fullmatch(value)
        and (number := Decimal(value)) == int(number)
    ):
        return str(int(number))
    return value
