"""Load the reference DuckDB SQL that defines each query's expected result over the input tables.

Each statement is stored in the `sql` folder next to its query and named after it. It favors clarity over
performance, and the tests compare the Spark job's output against it. Statements may select from the shared
relations in `tallyhouse/sql`, which are added as common table expressions (CTEs).
"""

import re
from collections.abc import Callable
from importlib.resources import files


def _resolve_shared_relations(statement: str) -> dict[str, str]:
    """Return the shared relations that a statement depends on, directly or transitively, in dependency order."""
    dependencies = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        sql_file = files("tallyhouse") / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            dependencies |= {**_resolve_shared_relations(sql), name: sql}
    return dependencies


def with_shared_relations(statement: str) -> str:
    """Make a statement self-contained by prepending the shared relations it uses as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_shared_relations(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def get_plain_sql(query: Callable) -> str | None:
    """Return a query's self-contained reference SQL, or None if it has no SQL equivalent."""
    sql_file = files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
