"""A minimal .xlsx writer and a reference parser for the sample workbooks."""

import html
import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

HEADER = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw cell XML, inserted verbatim after the cell's address attribute."""


def make_workbook(
    rows: Mapping[int, Sequence], shared: bool = True, first_tab: str = "sheet1"
) -> bytes:
    """Build a workbook with `rows`, keyed by row number, on the first sheet and unrelated data on the second."""
    shared_strings = []

    def render_cell(address: str, value: object) -> str:
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return f'<c r="{address}"{value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{html.escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows: Mapping[int, Sequence]) -> str:
        body = ""
        for row_no, values in sheet_rows.items():
            cells = "".join(
                render_cell(f"{chr(ord('A') + index)}{row_no}", value)
                for index, value in enumerate(values)
            )
            body += f'<row r="{row_no}">{cells}</row>'
        return (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}</sheetData></worksheet>"
        )

    other_tab = "sheet2" if first_tab == "sheet1" else "sheet1"
    parts = {
        f"worksheets/{first_tab}.xml": render_sheet(rows),
        f"worksheets/{other_tab}.xml": render_sheet({1: ["Notes"]}),
    }
    if shared:
        parts["sharedStrings.xml"] = (
            f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
        )
    relationship_types = ["worksheet", "worksheet", "sharedStrings"]
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{relationship_types[index]}" Target="{part}"/>'
        for index, part in enumerate(parts)
    )
    sheets_xml = '<sheet name="Lines" sheetId="7" r:id="r0"/><sheet name="Notes" sheetId="1" r:id="r1"/>'
    parts["workbook.xml"] = (
        f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{relationships}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for part, xml in parts.items():
            package.writestr(f"xl/{part}", xml)
    return buffer.getvalue()


def parse_sample_workbook_lines(content: bytes) -> list[tuple]:
    """Extract the valid lines of a sample workbook using regular expressions instead of an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        parts = {name: package.read(name).decode() for name in package.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub(r"<[^>]*>", "", xml))

    relationship_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[
        1
    ]
    sheet_xml = parts[
        "xl/"
        + re.search(
            rf'Id="{relationship_id}"[^>]*Target="([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )[1]
    ]
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
        )
    ]
    rows = {}
    for column, row_no, attributes, inner_xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet_xml, re.S
    ):
        value = (
            shared_strings[int(extract_text(inner_xml))]
            if 't="s"' in attributes
            else extract_text(inner_xml)
        )
        rows.setdefault(int(row_no), {})[column] = value or None
    columns = {header.lower(): column for column, header in rows.pop(1).items()}
    if any(header.lower() not in columns for header in HEADER):
        return []
    lines = []
    for row_no, cells in rows.items():
        values = [cells.get(columns[header.lower()]) for header in HEADER]
        (
            invoice,
            stock_code,
            description,
            quantity,
            serial_date,
            price,
            customer,
            country,
        ) = values
        if not any(values) or any(
            Decimal(field or 0) % 1 for field in (quantity, customer)
        ):
            continue
        invoice_date = serial_date and datetime(1899, 12, 30) + timedelta(
            seconds=round(float(serial_date) * 86400)
        )
        price = price and Decimal(price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        quantity, customer = quantity and int(Decimal(quantity)), customer and str(
            int(Decimal(customer))
        )
        lines.append(
            (
                row_no,
                invoice,
                stock_code,
                description,
                quantity,
                invoice_date,
                price,
                customer,
                country,
            )
        )
    return lines
