"""Tests for staging CSV load and export against Python's csv module. All malformed input is synthetic."""

import json
import math
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyhouse.plans import ingest
from tallyhouse.plans.run import CheckFailed, Run
from tallyhouse.sources import csv_records, queries
from tallyhouse.sources.archives import file_id_from_name
from tallyhouse.sources.csv_records import (
    extract_archive_lines,
    scan_lines,
    split_records,
)
from tallyhouse.sources.sheets import normalize_column_names, validate_sheet_rows
from tallyhouse.sources.staging_csv import read_csv_inferred, parse_records
from tallyhouse.sources.tables import INPUT_SCHEMAS
from tallyhouse.storage.exports import write_staging_csv
from tallyhouse.storage.warehouse import Warehouse
from tests.support import csv_files
from tests.support.compare import assert_same_rows, select, to_tuples
from tests.support.inputs import (
    CSV_HEADER,
    EDGE_CASE_CSV,
    StagedLine,
    make_edge_case_lines,
    frame,
    write_tables,
)


@pytest.fixture(params=["sample", "odd"])
def archive(request, data_root, odd_tables):
    """Return a Spark session, a data directory and the contents of its archived CSV files."""
    is_sample = request.param == "sample"
    data_dir = str(data_root / "sf0.01") if is_sample else odd_tables
    return (
        request.getfixturevalue("spark" if is_sample else "large"),
        data_dir,
        csv_files.read_archived_csv_texts(data_dir),
    )


def generate_random_csv_texts(count: int, length: int) -> dict[int, str]:
    rng = random.Random(2)
    fragments = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "é ", "\\"]
    return {
        file_id: "".join(rng.choices(fragments, k=length)) + "z"
        for file_id in range(count)
    }


def parse_numbered_records(texts: dict[int, str]) -> list[tuple]:
    return [
        (file_id, *record)
        for file_id, text in texts.items()
        for record in enumerate(csv_files.records_of(text))
    ]


def test_split_records_matches_python_csv_on_random_quotes_and_newlines(large):
    texts = generate_random_csv_texts(count=300, length=60)
    lines_df = extract_archive_lines(
        frame(large, texts.items(), "file_id bigint, file_text string")
    )
    assert_same_rows(
        split_records(lines_df).select("file_id", "record_no", "fields"),
        parse_numbered_records(texts),
    )


def test_large_file_is_read_in_multiple_partitions(spark, tmp_path):
    texts = generate_random_csv_texts(count=2, length=4000)
    for file_id, text in texts.items():
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines_df = scan_lines(session, str(tmp_path), file_id_from_name())
    assert lines_df.select("file_id", "block").distinct().count() > 30
    assert_same_rows(
        split_records(lines_df).select("file_id", "record_no", "fields"),
        parse_numbered_records(texts),
    )


def test_long_field_is_not_truncated(spark):
    text = 'said ""hello"", then\n' * 20_000
    lines_df = extract_archive_lines(
        frame(spark, [(1, f'a,"{text}",b')], "file_id bigint, file_text string")
    )
    assert to_tuples(split_records(lines_df).select("fields")) == [
        (["a", text.replace('""', '"'), "b"],)
    ]


def test_record_with_unclosed_quote_is_quarantined_line_by_line(
    large, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LONGEST_RECORD_BYTES", 2000)
    large.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    valid_lines = [f"{invoice_no},A,jug,1,,,," for invoice_no in range(600)]
    unclosed_quote_lines = ['7,A,"jug,1,,,,\r', "", *valid_lines]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.csv").write_text(
        "\n".join([CSV_HEADER, *valid_lines[:70], "bad", *unclosed_quote_lines])
    )
    (tmp_path / "in" / "2.csv").write_text(
        "\n".join([CSV_HEADER, '70,A,"two\nlines",1,,,,', *valid_lines[71:200]])
    )
    warehouse = Warehouse(large, str(tmp_path / "warehouse"))
    staging_df = ingest.load_staging(
        Run(warehouse), str(tmp_path / "in"), file_id_from_name()
    )

    assert_same_rows(
        staging_df.select("staging_id", "invoice_no"),
        [(i + 1, str(i)) for i in range(200)],
    )
    quarantine_df = warehouse.read("rejected_records").select(
        "record_no", "line_no", "reason", "record"
    )
    expected_unclosed = [
        (72, line_no, "unclosed_quote", text)
        for line_no, text in enumerate(unclosed_quote_lines, start=73)
    ]
    assert_same_rows(
        quarantine_df, [(71, 72, "field_count", "bad"), *expected_unclosed]
    )
    count_check = (
        warehouse.read("load_checks")
        .filter("check_name = 'every record is loaded or rejected'")
        .first()
    )
    assert json.loads(count_check.findings) == {
        "records_read": 202,
        "imported_rows": 200,
        "rejected_rows": 2,
    }


def test_scans_input_once_and_assigns_ids_without_global_sort(spark, tmp_path, capsys):
    (tmp_path / "1.csv").write_text(EDGE_CASE_CSV)
    lines_scanned = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda text: lines_scanned.add(1) or text, useArrow=False
    ).asNondeterministic()
    lines_df = scan_lines(spark, str(tmp_path)).withColumn("text", counting_udf("text"))
    staging_df = ingest.to_staging_rows(parse_records(split_records(lines_df)))
    staging_df.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    assert (staging_df.count(), lines_scanned.value) == (22, 23)


def test_load_staging(archive):
    session, data_dir, texts = archive
    assert_same_rows(queries.load_staging(session, data_dir), csv_files.staged(texts))


def test_csv_rejected_records(archive):
    session, data_dir, texts = archive
    assert_same_rows(
        queries.csv_rejected_records(session, data_dir), csv_files.rejected(texts)
    )


def test_infer_csv_schema(archive):
    session, data_dir, texts = archive
    type_checks = {
        "integer": csv_files.is_integer,
        "decimal": csv_files.is_decimal,
        "timestamp": csv_files.is_time,
    }
    expected = []
    for file_id, text in texts.items():
        header, *records = csv_files.records_of(text) or [[]]
        for index, name in enumerate(header):
            values = [
                record[index]
                for record in records
                if len(record) == len(header) and record[index]
            ]
            dtype = next(
                (
                    dtype
                    for dtype, matches_type in type_checks.items()
                    if all(map(matches_type, values))
                ),
                "text",
            )
            expected.append(
                (file_id, index + 1, name, dtype if values else "empty", len(values))
            )
    assert_same_rows(queries.infer_csv_schema(session, data_dir), expected)


def test_loads_directory_in_filename_order_and_quarantines_full_records(
    warehouse, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "b.csv").write_bytes(
        f'{CSV_HEADER}\n1,"x\ny",z\n{",," * 3},last'.encode()
    )
    (tmp_path / "in" / "a.csv").write_bytes(
        EDGE_CASE_CSV.replace("\n", "\r\n").encode("utf-8-sig")
    )
    staging_df = ingest.load_staging(Run(warehouse), str(tmp_path / "in"))
    expected = [
        *(line[:-1] for line in make_edge_case_lines()),
        (23, *[None] * 7, "last"),
    ]
    assert_same_rows(staging_df.drop("file_id", "imported_at"), expected)
    [(path, *rejected)] = to_tuples(warehouse.read("rejected_records"))
    assert path.endswith("/b.csv") and rejected == [
        1,
        2,
        False,
        "field_count",
        3,
        '1,"x\ny",z',
    ]


def test_export_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        " pad ",
        '"',
        '""',
        'a"b',
        ",",
        "\\",
        '\\"',
        "\\,",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\r",
    ]
    texts += ["\t", "#x", "小😀", "\n", " ", "null", "\N{NO-BREAK SPACE}", "x" * 50_000]
    lines = [
        StagedLine(1, text, text, text, customer_id=text, country=text)
        for text in texts
    ] + [StagedLine(2, *[None] * 8)]
    expected = [line[1:-1] for line in lines]
    assert_same_rows(
        ingest.export_staging(frame(spark, lines), str(tmp_path)), expected
    )
    files = dict(
        enumerate(
            path.read_bytes().decode() for path in (tmp_path / "staging").glob("*.csv")
        )
    )
    assert_same_rows((row[2:] for row in csv_files.staged(files)), expected)


def test_export_does_not_overwrite_and_supports_schema_inference(
    spark, edge_lines, tmp_path
):
    export_dir = str(tmp_path / "export")
    write_staging_csv(edge_lines, export_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        write_staging_csv(edge_lines, export_dir)
    dtypes = dict(read_csv_inferred(spark, export_dir).dtypes)
    assert (dtypes["invoice_no"], dtypes["quantity"], dtypes["unit_price"]) == (
        "string",
        "int",
        "double",
    )


def test_export_fails_validation_when_rows_are_missing(
    edge_lines, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ingest,
        "write_staging_csv",
        lambda df, path: write_staging_csv(df.limit(3), path),
    )
    with pytest.raises(CheckFailed, match="does not read back whole"):
        ingest.export_staging(edge_lines, str(tmp_path))


def test_sheet_numeric_values_are_normalized_or_rejected(spark):
    def make_row(quantity=1, price=1.0, customer=7.0):
        return (1, "1", "a", "b", quantity, datetime(2021, 1, 1), price, customer, "c")

    valid_rows = [
        make_row(price=1.00005, customer=17850.0),
        make_row(price=-1.00005, customer=1e15),
        make_row(None, math.nan, math.nan),
    ]
    invalid_rows = [
        make_row(quantity=2**31),
        make_row(price=1e8),
        make_row(price=math.inf),
        make_row(customer=7.5),
        make_row(customer=math.inf),
    ]
    accepted_df, rejected_df = validate_sheet_rows(
        normalize_column_names(
            frame(spark, valid_rows + invalid_rows, INPUT_SCHEMAS["sheet_rows"])
        )
    )
    expected = [
        (1, Decimal("1.0001"), "17850"),
        (1, Decimal("-1.0001"), "1" + "0" * 15),
        (None, None, None),
    ]
    assert_same_rows(
        accepted_df.select("quantity", "unit_price", "customer_id"), expected
    )
    assert Counter(row.reason for row in rejected_df.collect()) == {
        "quantity": 1,
        "unit_price": 2,
        "customer_id": 2,
    }
