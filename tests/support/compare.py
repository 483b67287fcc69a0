"""Compare results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.plain_sql import with_shared_relations
from tallyhouse.sources.tables import INPUT_SCHEMAS

type Rows = DataFrame | pa.Table | Iterable[Sequence]


def to_tuples(rows: Rows) -> list[tuple]:
    """Convert rows to plain tuples, preserving their order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> list:
    return [
        (
            (0,)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: object, query: str) -> pa.Table:
    """Run a self-contained query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return conn.sql(query).to_arrow_table()


def select(data_dir: object, query: str) -> list[tuple]:
    """Run a query that may reference the library's shared SQL relations and return its rows as tuples."""
    return to_tuples(run_sql(data_dir, with_shared_relations(query)))
