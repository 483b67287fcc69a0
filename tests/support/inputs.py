"""Builders for input rows and tables. All values, whether realistic or malformed, are synthetic test data."""

import csv
import io
import math
import random
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import BUSINESS_COLUMNS, STAGING_SCHEMA
from tallyhouse.sources.tables import INPUT_SCHEMAS
from tests.support.workbooks import HEADER, make_workbook

CSV_HEADER = ",".join(BUSINESS_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,4)": pa.decimal128(12, 4),
    "decimal(18,4)": pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
}


class StagedLine(NamedTuple):
    """A staging table row. The defaults represent a typical completed sale."""

    staging_id: int
    invoice_no: str | None = "100"
    stock_code: str | None = "A1"
    description: str | None = "Blue jug"
    quantity: int | None = 1
    invoice_date: datetime | None = datetime(2021, 5, 3, 10)
    unit_price: Decimal | None = Decimal(2)
    customer_id: str | None = "7"
    country: str | None = "Norland"
    imported_at: datetime = datetime(2021, 5, 4, 2)


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string."""
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in map(str.split, re.split(r",\s", schema))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = STAGING_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the staging schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the input tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


# Together, these lines cover every status and quality flag.
_EDGE_CASE_CSV_BODY = """\
1001,10A,RED MUG,6,2010-12-01 08:26:00,2.55,9,United Kingdom
1001,10A,RED MUG,6,2010-12-01 08:26:00,2.55,9,United Kingdom
1001,10A," RED MUG ",6,2010-12-01 08:26:00,2.55,9,United Kingdom
1001,10a,red mug,6,2010-12-01 08:26:00,2.55,9,United Kingdom
1001,20,"FRAME 7"" OAK, SMALL",3,2010-12-01 08:26:00,1.015,9,United Kingdom
1002,10a,MUG RED,2,2011-01-02 10:00:00,2.55,10,France
C1003,10A,RED MUG,-2,2011-01-08 11:30:00,2.55,10,France
1004,30,,-5,2011-03-01 09:00:00,0,,United Kingdom
1004,30,,-5,2011-03-01 09:00:00,0,,United Kingdom
1005,30,damaged,-1,2011-03-01 09:05:00,4,,United Kingdom
1006,40,TEA TIN,10,2011-03-02 12:00:00,1.25,,EIRE
c1007,40,TEA TIN,-1,2011-03-03 13:00:00,1.25,11,EIRE
A1008,B,Bad debt,1,2011-03-04 14:00:00,-100,11,EIRE
1009,40,TEA TIN,4,2011-04-01 15:00:00,0,11,EIRE
1009,20,FRAME OAK,0,2011-04-01 15:00:00,1.015,11,EIRE
,40,TEA TIN,1,2011-04-04 16:00:00,1.25,11,EIRE
1010," ",LOOSE ITEM,2,2011-04-05 17:00:00,5,9,United Kingdom
1011,40,TEA TIN,2,2011-04-06 18:00:00,1.25,9,
C1012,40,TEA TIN,1,2011-04-07 19:00:00,1.25,9,United Kingdom
,40,TEA TIN,-3,2011-04-08 07:00:00,1.25,11,EIRE
1013,40,TEA TIN,8,,1.25,10,France
1014,40,TEA TIN,,2011-04-11 08:00:00,1.25,10,France
"""
EDGE_CASE_CSV = f"{CSV_HEADER}\n{_EDGE_CASE_CSV_BODY}"


def make_edge_case_lines() -> list[StagedLine]:
    """Return the 22 edge-case lines whose expected results were computed by hand."""
    parsers = [str, str, str, int, datetime.fromisoformat, Decimal, str, str]
    return [
        StagedLine(
            staging_id,
            *(
                parse(field) if field else None
                for parse, field in zip(parsers, fields, strict=True)
            ),
        )
        for staging_id, fields in enumerate(
            csv.reader(io.StringIO(_EDGE_CASE_CSV_BODY)), start=1
        )
    ]


_EDGE_CASE_STRINGS = [
    None,
    "",
    "  ",
    "unknown",
    " Unknown ",
    "tab\t",
    " pad",
    "two\nlines",
    "😀",
    "ｚ",
]
_DESCRIPTIONS = [
    "tall blue glass jug",
    "tall blue glass water jug",
    "jug glass  blue tall",
    'frame 7" oak, small',
    "café crème pot",
    "a b c d e f g h i",
    "a b c d e f g h j",
    "back\\slash " + "x" * 300,
]
# This local time falls in the Central European DST gap, when clocks jumped from 02:00 to 03:00.
_DST_TRANSITION = datetime(2021, 3, 28, 2, 30)


def _generate_adversarial_lines(
    rng: random.Random, first_id: int, invoices: range, start: datetime, days: int
) -> list[StagedLine]:
    def perturb_text(text: str) -> str | None:
        if rng.random() < 0.06:
            return rng.choice(_EDGE_CASE_STRINGS)
        return rng.choice([text] * 6 + [text.upper(), text.lower(), f" {text} "])

    def maybe_replace(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.05 else value

    rows = []
    for invoice in invoices:
        sale_time = start + timedelta(hours=rng.randrange(days * 24))
        customer = rng.choice(["7", "7", "7", "9", "10", "k1", str(invoice // 8)])
        country = rng.choice(
            ["Norland"] * 4 + ["Côte Verte", "Cote Verte", "all", f"Isle {first_id}"]
        )
        for product in rng.sample(range(14), rng.choice([1, 3, 5, 7, 14])):
            stock_code = f"p{product or first_id}"
            description = _DESCRIPTIONS[product % len(_DESCRIPTIONS)]
            price = Decimal(rng.choice(["1.005", "1.005", "2.5"])) * (product + 1)
            quantity = rng.randint(1, 6)
            events = [(str(invoice), quantity, sale_time)]
            if rng.random() < 0.2:
                cancellation_delay = timedelta(hours=rng.choice([0, 5, 24, 25, 700]))
                events.append(
                    (f"C{invoice}", -rng.randint(1, 9), sale_time + cancellation_delay)
                )
            for invoice_no, units, event_time in events:
                imported_at = event_time + timedelta(
                    days=rng.choice([1] * 8 + [14, 15])
                )
                fields = [
                    *map(perturb_text, (invoice_no, stock_code, description)),
                    maybe_replace(units, None, 0, -units, 70_000),
                    maybe_replace(
                        event_time,
                        None,
                        _DST_TRANSITION,
                        event_time + timedelta(days=400, microseconds=5),
                    ),
                    maybe_replace(
                        price, None, Decimal(0), -price, price * 10, price / 5
                    ),
                    *map(perturb_text, (customer, country)),
                ]
                rows.append([*fields, imported_at])
                if rng.random() < 0.1:
                    case_swapped = [
                        value.swapcase() if isinstance(value, str) else value
                        for value in fields
                    ]
                    rows.append(
                        [
                            *rng.choice([fields, case_swapped]),
                            imported_at + timedelta(days=rng.choice([0, 20])),
                        ]
                    )
    # Simulate skew: a third of all rows are duplicates of one line.
    rows += [["1", "p1", "flood", 2, start, Decimal(3), "7", "Norland", start]] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return [
        StagedLine(first_id + 2 * index, *fields) for index, fields in enumerate(rows)
    ]


def _generate_adversarial_csv_files(
    rng: random.Random, lines: Sequence[StagedLine]
) -> list[tuple]:
    edge_cases_by_position = {
        3: [
            "2.5",
            " 1",
            "1 ",
            "six",
            "2147483648",
            "-2147483648",
            "+007",
            "1e3",
            "１",
            "1\n",
        ],
        4: [
            "2021-02-30 10:00:00",
            "0000-01-01 00:00:00",
            "2021-01-01T10:00:00",
            "2021-01-01 24:00:00",
            "2021-1-1",
        ],
        5: [
            "1,5",
            ".5",
            "5.",
            "99999999.99995",
            "99999999.99994",
            "-0.00005",
            "NaN",
            "1." + "3" * 60,
            "9" * 60,
        ],
    }
    texts = ["", "\n\r\n", CSV_HEADER, f"\n{CSV_HEADER}\r\n \n,,,,,,,\n"]
    texts += [f'{CSV_HEADER}\n1,a,7" pot,1,,,,\n2,"open\n3,b']
    for start in range(0, 240, 40):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerow(BUSINESS_COLUMNS)
        for line in lines[start : start + 40]:
            fields = list(line[1:-1])
            if rng.random() < 0.4 and start:
                position = rng.choice(list(edge_cases_by_position))
                fields[position] = rng.choice(edge_cases_by_position[position])
            fields[2] = rng.choice([fields[2]] * 5 + ['a\r\n\r\n"b",\n"', "\n"])
            writer.writerow(rng.choice([fields] * 10 + [fields[:5], [*fields, ""], []]))
        texts.append(buffer.getvalue())
    return [
        (3 * index - 4, "branch.csv", text)
        for index, text in enumerate([*texts, texts[-1].rstrip("\r\n")])
    ]


def write_adversarial_tables(data_dir: Path) -> str:
    """Write small input tables to `data_dir`, filled with the edge cases their data contracts allow."""
    rng = random.Random(7)
    staged_lines = _generate_adversarial_lines(
        rng, 100, range(1000, 1110), datetime(2020, 11, 20), days=420
    )
    new_lines = _generate_adversarial_lines(
        rng, 9000, range(1100, 1125), datetime(2021, 12, 20), days=90
    )
    redelivered_lines = [
        line._replace(imported_at=datetime(2022, 2, 1)) for line in staged_lines[:30]
    ]
    reused_id_line = staged_lines[40]._replace(
        description="another line under an old id", imported_at=datetime(2022, 2, 2)
    )

    def make_dimension_rows(*values: str | None) -> list[tuple]:
        return [(2 * index + 1, value) for index, value in enumerate(values)]

    def sample_nullable_int(*common_values: int) -> int | None:
        return rng.choice([*common_values, *common_values, None, 404])

    def sample_nullable_float(value: object, *edge_cases: float) -> float | None:
        return rng.choice(
            [None if value is None else float(value)] * 9 + [math.nan, *edge_cases]
        )

    products = make_dimension_rows(
        "UNKNOWN", "p1", " P1", "P2", None, "", " ", "p3 ", "retired" * 5
    )
    facts = [
        (
            *(
                line.staging_id // 3,
                sample_nullable_int(20201120),
                sample_nullable_int(1, 3, 5),
                sample_nullable_int(3, 3, 5),
                sample_nullable_int(1, 3),
                line.invoice_no,
            ),
            *(line.invoice_date, line.quantity, line.unit_price),
            (line.quantity or 0) * (line.unit_price or Decimal(0))
            + rng.choice([0] * 9 + [Decimal("0.0001")]),
        )
        for line in staged_lines[:200]
    ]
    sheet_rows = [
        (
            *(*line[:4], rng.choice([line.quantity] * 20 + [2**31]), line.invoice_date),
            *(
                sample_nullable_float(
                    line.unit_price, 1.00005, -2.00005, 1e8, math.inf
                ),
                sample_nullable_float(17850, 17850.5, 1e15),
                line.country,
            ),
        )
        for line in staged_lines[:300]
    ]
    steps = ["load", "load", "Load", None]
    audit_log = [
        (
            3 * index,
            rng.choice(steps),
            sample_nullable_int(10, 12),
            sample_nullable_int(10),
            sample_nullable_int(0, 2),
            datetime(2020, 1, rng.randint(1, 9)),
        )
        for index in range(80)
    ]
    workbook = make_workbook(
        {1: HEADER, 2: [1001, "p1", " jug ", 2, 44197.5, 1.25, 7, "Norland"]}
    )
    tables = {
        "staging_lines": staged_lines,
        "incoming_lines": [
            *new_lines,
            *new_lines[:20],
            *redelivered_lines,
            reused_id_line,
        ],
        "workbook_files": [
            (1, "a.xlsx", workbook),
            (2, "a.xlsx", workbook),
            (3, "cut.xlsx", workbook[:200]),
        ],
        "csv_files": _generate_adversarial_csv_files(rng, staged_lines),
        "sheet_rows": sheet_rows,
        "prior_products": [
            (*product, rng.choice([None, *_DESCRIPTIONS])) for product in products
        ],
        "prior_customers": make_dimension_rows("7", "K1 ", "k1", None, "10", "9" * 21),
        "prior_countries": make_dimension_rows(
            "Unknown", "NORLAND", "norland", "Côte Verte", None
        ),
        "prior_facts": [*facts, *facts[:1] * 100],
        "etl_audit_log": audit_log,
    }
    return write_tables(data_dir, tables)
