"""Lightweight facts and dimensions for running a single report directly on lines, without loading a warehouse.

Reports only need keys that uniquely identify members. Using the upper-case value as a natural key avoids
assigning surrogate keys and joining every line to the dimensions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import date_key
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.layers.dimensions import TEXT_DIMENSIONS, TextDimension
from tallyhouse.layers.fact import load_join_key
from tallyhouse.scratch import materialize

LINE_COUNT = "line_count"


def _with_natural_keys(lines: DataFrame) -> DataFrame:
    columns = lines.columns
    return lines.withColumns(
        {
            dim.key: load_join_key(dim)
            for dim in TEXT_DIMENSIONS
            if dim.line_column in columns
        }
    )


def build_line_facts(analytics: DataFrame) -> DataFrame:
    """Return the analytics lines that have an invoice date, with the fact key columns added."""
    dated_lines = analytics.filter("invoice_date IS NOT NULL")
    return _with_natural_keys(dated_lines).withColumn(
        "date_key", date_key("invoice_date")
    )


def aggregate_lines(
    analytics: DataFrame, grain: list[str], measures: list[str]
) -> DataFrame:
    """Sum `measures` by `grain` and materialize the result, so facts and dimensions share one pass over the lines."""
    agg_exprs = alias_columns(
        **{LINE_COUNT: "count(*)"}, **{name: f"sum({name})" for name in measures}
    )
    return materialize(
        analytics.groupBy(
            *grain, *alias_columns(is_dated="invoice_date IS NOT NULL")
        ).agg(*agg_exprs)
    )


def build_facts_from_totals(totals: DataFrame) -> DataFrame:
    """Return the dated rows of `aggregate_lines` output, with the fact key columns added."""
    return _with_natural_keys(totals.filter("is_dated"))


def build_dimension_from_totals(
    totals: DataFrame, dimension: TextDimension
) -> DataFrame:
    """Build a dimension to join to `build_facts_from_totals`. Undated lines are included, as in the warehouse."""
    return dimension.members(totals, LINE_COUNT).withColumn(
        dimension.key, F.upper(dimension.member_column)
    )
