"""Reference implementation of the staging load using Python's csv module."""

import csv
import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq


def read_archived_csv_texts(data_dir: object) -> dict[int, str]:
    """Return the contents of the archived CSV files in `data_dir`, keyed by file ID."""
    return {
        file["file_id"]: file["file_text"]
        for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()
    }


def records_of(text: str) -> list[list[str]]:
    """Parse CSV text into records, including the header and skipping empty lines."""
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def is_integer(field: str) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+", field))


def is_decimal(field: str) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", field))


def is_time(field: str) -> bool:
    try:
        return (
            datetime.fromisoformat(field).isoformat(" ", "seconds") == field
            and len(field) == 19
        )
    except ValueError:
        return False


def _parse_price(field: str) -> Decimal:
    return Decimal(field).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200))


def _get_rejection_reason(fields: list[str]) -> str | None:
    if len(fields) != 8:
        return "field_count"
    quantity, invoice_date, price = fields[3:6]
    if quantity and not (is_integer(quantity) and -(2**31) <= int(quantity) < 2**31):
        return "quantity"
    if invoice_date and not is_time(invoice_date):
        return "invoice_date"
    if price and not (is_decimal(price) and abs(_parse_price(price)) < 10**8):
        return "unit_price"
    return None


def _validate_records(
    texts: Mapping[int, str],
) -> Iterator[tuple[int, int, str | None, list[str]]]:
    for file_id in sorted(texts):
        for record_no, fields in enumerate(records_of(texts[file_id])[1:], start=1):
            yield file_id, record_no, _get_rejection_reason(fields), fields


def rejected(texts: Mapping[int, str]) -> list[tuple]:
    """Return the file ID, record number, rejection reason and field count of each invalid record."""
    return [
        (file_id, record_no, reason, len(fields))
        for file_id, record_no, reason, fields in _validate_records(texts)
        if reason
    ]


def staged(texts: Mapping[int, str]) -> list[tuple]:
    """Return the staging ID, file ID and eight typed values of each valid record."""
    parsers = [str, str, str, int, datetime.fromisoformat, _parse_price, str, str]
    valid_records = [
        (file_id, fields)
        for file_id, _, reason, fields in _validate_records(texts)
        if not reason
    ]
    return [
        (
            staging_id,
            file_id,
            *(
                parse(field) if field else None
                for parse, field in zip(parsers, fields, strict=True)
            ),
        )
        for staging_id, (file_id, fields) in enumerate(valid_records, start=1)
    ]
