"""Common DataFrame reshaping helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.expressions import alias_columns


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL `schema`.

    Decimals are rounded half away from zero. Overflow fails the job, with or without
    ANSI mode, so monetary values never silently become null.
    """
    target_schema = StructType.fromDDL(schema)
    if missing_cols := set(target_schema.names) - set(df.columns):
        raise ValueError(f"Columns are missing: {', '.join(sorted(missing_cols))}")
    return df.to(target_schema)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge one-row summaries with different columns into one row, without a join."""
    unioned = union_by_name(summaries)
    return unioned.agg(
        *alias_columns(**{name: f"max({name})" for name in unioned.columns})
    )


def unpivot_metrics(summary: DataFrame, name_col: str, value_col: str) -> DataFrame:
    """Unpivot a one-row summary into one row per column, with its 1-based position, name and value."""
    structs = ", ".join(
        f"struct({position} AS position, '{column}' AS {name_col}, `{column}` AS {value_col})"
        for position, column in enumerate(summary.columns, start=1)
    )
    return summary.select(F.expr(f"inline(array({structs}))"))


def row_count(df: DataFrame, output_col: str = "total_rows") -> DataFrame:
    """Return the row count as a one-row summary."""
    return df.agg(*alias_columns(**{output_col: "count(*)"}))


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 20) -> DataFrame:
    """Return the first `limit` rows, sorted by `order_by` so that the preview is reproducible."""
    return df.orderBy(*order_by).limit(limit)
