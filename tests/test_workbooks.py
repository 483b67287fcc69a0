"""Test workbook ingestion. The corrupt files used here are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.plain_sql import get_plain_sql
from tallyhouse.plans.ingest import export_workbooks
from tallyhouse.quality.queries import quality_report
from tallyhouse.sources import queries
from tallyhouse.sources.workbooks import read_workbooks, scan_workbooks
from tests.support.compare import assert_same_rows, run_sql, to_tuples
from tests.support.inputs import StagedLine, frame, write_tables
from tests.support.workbooks import (
    HEADER,
    RawCell,
    make_workbook,
    parse_sample_workbook_lines,
)

VALID_CELLS = [1001, "A1", " jug & lid ", 2, 44197.5, 1.25, 7, "Norland"]
EXPECTED_VALUES = (
    "1001",
    "A1",
    " jug & lid ",
    2,
    datetime(2021, 1, 1, 12),
    Decimal("1.25"),
    "7",
    "Norland",
)


def read(spark, *workbooks: bytes):
    return read_workbooks(
        frame(spark, enumerate(workbooks), "workbook_id bigint, file_bytes binary")
    )


def replace_cell(column: str, value: object) -> list:
    return [
        value if name == column else cell
        for name, cell in zip(HEADER, VALID_CELLS, strict=True)
    ]


@pytest.fixture(scope="module")
def sample_lines(data_root) -> list[tuple]:
    files = to_tuples(pq.read_table(data_root / "sf0.1" / "workbook_files.parquet"))
    return [
        (workbook_id, *line)
        for workbook_id, _, content in files
        for line in parse_sample_workbook_lines(content)
    ]


def test_parsing_is_independent_of_workbook_layout(spark):
    reordered = {
        1: ["Remarks", *map(str.upper, HEADER[::-1])],
        3: ["only a remark"],
        9: [0, *VALID_CELLS[::-1]],
    }
    workbooks = [
        make_workbook({1: HEADER, 2: VALID_CELLS}, shared=False),
        make_workbook(reordered, first_tab="sheet2"),
    ]
    assert_same_rows(
        read(spark, *workbooks, make_workbook({1: HEADER})).accepted,
        [(0, 2, *EXPECTED_VALUES), (1, 9, *EXPECTED_VALUES)],
    )


def test_cells_are_converted_to_column_types(spark):
    rich_text = RawCell(
        ' t="inlineStr"><is><r><t>two </t></r><r><t>runs_x000D_</t></r><rPh><t>hint</t></rPh></is>'
    )
    cases = [
        ("InvoiceNo", 1001.0, "1001"),
        ("StockCode", RawCell("><v>1.5E+3</v>"), "1500"),
        ("StockCode", 1.5, "1.5"),
        ("StockCode", "007.0", "007.0"),
        ("Description", "", None),
        ("Description", rich_text, "two runs\r"),
        ("Description", RawCell(' t="str"><f>A1</f><v>result</v>'), "result"),
        ("Quantity", -3.0, -3),
        ("InvoiceDate", 44197.999999999, datetime(2021, 1, 2)),
        ("InvoiceDate", None, None),
        ("UnitPrice", -1.00005, Decimal("-1.0001")),
        ("UnitPrice", 5e-05, Decimal("0.0001")),
        ("CustomerID", 17850.0, "17850"),
    ]
    rows = {
        sheet_row: replace_cell(column, cell)
        for sheet_row, (column, cell, _) in enumerate(cases, start=2)
    }
    lines = to_tuples(
        read(spark, make_workbook({1: HEADER, **rows})).accepted.orderBy("sheet_row")
    )
    actual = [
        line[2 + HEADER.index(column)]
        for line, (column, _, _) in zip(lines, cases, strict=True)
    ]
    assert actual == [value for _, _, value in cases]


def test_invalid_rows_are_rejected_with_failing_column(spark):
    cases = [
        ("Quantity", 1.5, "quantity"),
        ("Quantity", 2**31, "quantity"),
        ("Quantity", RawCell(' t="b"><v>1</v>'), "quantity"),
        ("InvoiceDate", "yesterday", "invoice_date"),
        ("InvoiceDate", 3e6, "invoice_date"),
        ("InvoiceDate", 1e300, "invoice_date"),
        ("UnitPrice", 1e8, "unit_price"),
        ("UnitPrice", RawCell(' t="e"><v>#DIV/0!</v>'), "unit_price"),
        ("CustomerID", 7.5, "customer_id"),
        ("CustomerID", 2**63, "customer_id"),
        ("CustomerID", "guest", "customer_id"),
    ]
    rows = {
        sheet_row: replace_cell(column, cell)
        for sheet_row, (column, cell, _) in enumerate(cases, start=3)
    }
    accepted, rejected = read(spark, make_workbook({1: HEADER, 2: VALID_CELLS, **rows}))
    assert_same_rows(accepted, [(0, 2, *EXPECTED_VALUES)])
    assert_same_rows(
        rejected.select("sheet_row", "reason"),
        enumerate((reason for *_, reason in cases), start=3),
    )


def test_unreadable_workbooks_are_rejected_without_failing_the_read(spark):
    valid_workbook = make_workbook({1: HEADER, 2: VALID_CELLS})
    invalid_workbooks = [
        b"",
        valid_workbook[: len(valid_workbook) // 2],
        make_workbook({1: HEADER[:-1], 2: VALID_CELLS}),
        make_workbook({2: HEADER, 3: VALID_CELLS}),
        make_workbook({1: HEADER, 2: VALID_CELLS, 3: [RawCell("><unclosed>")]}),
    ]
    accepted, rejected = read(spark, valid_workbook, *invalid_workbooks)
    assert_same_rows(accepted, [(0, 2, *EXPECTED_VALUES)])
    reasons = dict(to_tuples(rejected.select("workbook_id", "reason")))
    assert sorted(reasons) == [1, 2, 3, 4, 5] and "no column country" in reasons[3]


def test_export_writes_quality_report_staging_lines_and_rejects(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "north.XLSX").write_bytes(
        make_workbook({1: HEADER, 2: VALID_CELLS, 3: VALID_CELLS})
    )
    (tmp_path / "in" / "south.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "in" / "readme.txt").write_text("ignored")
    export_workbooks(scan_workbooks(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    [report] = (tmp_path / "out" / "quality_report").glob("*.csv")
    assert report.read_text().startswith(
        "metric,value\nTotal rows,2\nTotal columns,8\nExact duplicate rows,1\n"
    )
    files = (tmp_path / "out" / "staging").glob("*.csv")
    exported = [line for file in files for line in file.read_text().splitlines()[1:]]
    assert (
        exported == ["1001,A1, jug & lid ,2,2021-01-01 12:00:00,1.2500,7,Norland"] * 2
    )
    [rejected] = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert rejected.workbook_id.endswith("south.xlsx")


def test_read_workbooks_parses_sample_files(spark, data_root, sample_lines):
    assert_same_rows(
        queries.read_workbooks(spark, str(data_root / "sf0.1")), sample_lines
    )


def test_quality_report_on_sample_files_matches_plain_sql(
    spark, data_root, sample_lines, tmp_path
):
    tables_dir = write_tables(
        tmp_path, {"staging_lines": [StagedLine(0, *line[2:]) for line in sample_lines]}
    )
    report = queries.workbooks_to_staging_export(spark, str(data_root / "sf0.1"))
    assert_same_rows(report, run_sql(tables_dir, get_plain_sql(quality_report)))
