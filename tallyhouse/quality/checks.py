"""Post-load data quality checks. Each returns its findings as a DataFrame to inspect, persist or enforce."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import date_key
from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.functions.numbers import sum_money_columns, percentage
from tallyhouse.functions.text import fill_unknown
from tallyhouse.layers.dimensions import (
    DATE_TABLE,
    PRODUCT_DIM,
    TEXT_DIMENSIONS,
    Dimensions,
    day_number_sql,
    count_dimension_members,
)
from tallyhouse.operators.frames import (
    preview,
    row_count,
    merge_summaries,
    union_by_name,
)
from tallyhouse.schemas import MEASURES

_REVENUE_MEASURES = [name for name in MEASURES if name != "transaction_value"]
_STATUS_COUNT_EXPRS = {
    f"{status}_rows": f"count_if(is_{status} = 1)"
    for status in ("completed", "cancelled", "adjustment", "review")
}


def verdict(condition: str) -> Column:
    """Return a column that is `PASS` if the SQL condition is true and `FAIL` otherwise."""
    return F.expr(f"if({condition}, 'PASS', 'FAIL')")


def _count_rows_by(lines: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    return (
        lines.groupBy(column)
        .agg(*alias_columns(total_rows="count(*)"), *extra_aggs)
        .orderBy(F.desc("total_rows"), column)
    )


def status_counts(cleaned: DataFrame) -> DataFrame:
    """Count lines per transaction status, in descending order of count."""
    return _count_rows_by(cleaned, "transaction_status")


def status_distribution(cleaned: DataFrame) -> DataFrame:
    """Return the line count and percentage of all lines for each transaction status."""
    counts = cleaned.groupBy("transaction_status").agg(
        *alias_columns(total_rows="count(*)")
    )
    return (
        counts.withColumn("all_rows", F.sum("total_rows").over(Window.partitionBy()))
        .select(
            *counts.columns,
            *alias_columns(percentage=percentage("total_rows", "all_rows")),
        )
        .orderBy(F.desc("total_rows"), "transaction_status")
    )


def quality_flag_counts(cleaned: DataFrame) -> DataFrame:
    """Count lines per data quality flag, in descending order of count."""
    return _count_rows_by(cleaned, "data_quality_flag")


def missing_customers(cleaned: DataFrame) -> DataFrame:
    """Count lines with a null customer ID after cleaning."""
    return cleaned.agg(
        *alias_columns(missing_customer_ids="count_if(customer_id IS NULL)")
    )


def customer_flag_counts(analytics: DataFrame) -> DataFrame:
    """Count lines with and without a customer ID."""
    return _count_rows_by(analytics, "has_customer_id")


def layer_row_counts(cleaned: DataFrame, analytics: DataFrame) -> DataFrame:
    """Return the row counts of the cleaned and analytics layers, which must be equal."""
    return merge_summaries(
        row_count(cleaned, "cleaned_rows"), row_count(analytics, "analytics_rows")
    )


def revenue_totals(analytics: DataFrame) -> DataFrame:
    """Return the completed, cancelled, adjustment and net revenue totals."""
    return analytics.agg(*sum_money_columns(*_REVENUE_MEASURES))


def revenue_by_status(analytics: DataFrame) -> DataFrame:
    """Sum all five measures per status, to show that each status contributes only to its own measures."""
    return _count_rows_by(
        analytics, "transaction_status", *sum_money_columns(*MEASURES)
    )


def indicator_totals(analytics: DataFrame) -> DataFrame:
    """Count lines per status indicator. The counts must add up to `total_rows`."""
    return analytics.agg(*alias_columns(**_STATUS_COUNT_EXPRS, total_rows="count(*)"))


def analytics_layer_checks(cleaned: DataFrame, analytics: DataFrame) -> DataFrame:
    """Compute row counts, indicator counts, customer coverage and revenue totals in one pass over each layer."""
    totals = analytics.agg(
        *alias_columns(
            analytics_rows="count(*)",
            **_STATUS_COUNT_EXPRS,
            rows_with_customer="count_if(has_customer_id = 1)",
            missing_customer_ids="count_if(customer_id IS NULL)",
        ),
        *sum_money_columns(*_REVENUE_MEASURES),
    )
    return merge_summaries(row_count(cleaned, "cleaned_rows"), totals)


def layer_totals(analytics: DataFrame) -> DataFrame:
    """Compute a load's control totals by status and `is_dated` in one pass. Returns at most eight rows."""
    count_exprs = alias_columns(
        total_rows="count(*)",
        indicated_rows=" + ".join(_STATUS_COUNT_EXPRS.values()),
        flagged_rows="count_if(has_customer_id = 1) + count_if(customer_id IS NULL)",
        incorrect_rows="count_if(transaction_value != quantity * unit_price)",
    )
    grouped = analytics.groupBy(
        "transaction_status", *alias_columns(is_dated="invoice_date IS NOT NULL")
    )
    return grouped.agg(
        *count_exprs, *alias_columns(**{name: f"sum({name})" for name in MEASURES})
    )


def value_mismatches(df: DataFrame, id_column: str) -> DataFrame:
    """The rows whose stored value is not exactly quantity times price. Rows with a null there pass."""
    expected_expr = "quantity * unit_price"
    return df.filter(f"transaction_value != {expected_expr}").select(
        id_column,
        "quantity",
        "unit_price",
        *alias_columns(
            stored_value="transaction_value",
            expected_value=f"CAST({expected_expr} AS decimal(28,4))",
            difference=f"CAST(transaction_value - {expected_expr} AS decimal(28,4))",
        ),
    )


def date_key_mismatches(fact: DataFrame) -> DataFrame:
    """Return facts whose date key does not match their invoice timestamp, so reports assign them to the wrong date.

    A foreign key check cannot catch these, because the wrong date usually exists in the date dimension too.
    """
    mismatch_conditions = {
        "missing_key": "date_key IS NULL",
        "missing_time": "expected_key IS NULL",
        "wrong_month": "date_key div 100 != expected_key div 100",
    }
    expected_columns = alias_columns(expected_key=date_key("invoice_datetime"))
    comparison = fact.select(
        "sales_key", "date_key", *expected_columns, "transaction_value"
    )
    return comparison.filter("NOT date_key <=> expected_key").withColumn(
        "problem", first_matching_label(mismatch_conditions, "wrong_day")
    )


def calendar_sample(analytics: DataFrame, size: int = 20) -> DataFrame:
    """Return the first lines' invoice timestamps and derived calendar features for manual inspection."""
    feature_columns = [name for name in analytics.columns if name.startswith("sales_")]
    first_lines = preview(analytics, ["analytics_id"], size)
    return first_lines.select(
        "invoice_date", "invoice_date_only", *feature_columns, "is_weekend"
    )


def first_dates(dim_date: DataFrame, size: int = 20) -> DataFrame:
    """Return the earliest rows of the date dimension, to help spot mistyped years."""
    return preview(dim_date, ["full_date"], size)


def description_conflicts(cleaned: DataFrame, size: int = 20) -> DataFrame:
    """Return the stock codes with the most conflicting descriptions, compared case-insensitively."""
    descriptions = (
        cleaned.filter("stock_code IS NOT NULL")
        .select("stock_code", "product_description")
        .distinct()
    )
    description_counts = descriptions.groupBy(
        *alias_columns(code="upper(stock_code)")
    ).agg(
        *alias_columns(
            stock_code="min(stock_code)",
            description_count="count(DISTINCT upper(product_description))",
        )
    )
    return (
        description_counts.filter("description_count > 1")
        .orderBy(F.desc("description_count"), "code")
        .limit(size)
        .drop("code")
    )


def _referenced_members(member_counts: DataFrame) -> DataFrame:
    """Normalize source values to join keys as `lookup_keys` does; `own_lines` counts lines with a non-null value."""
    preserves_nulls = F.col("dimension").isin("date", PRODUCT_DIM.name)
    join_key = F.when(preserves_nulls, F.upper("value")).otherwise(
        fill_unknown(F.upper("value"))
    )
    return member_counts.select(
        "dimension",
        "lines",
        *alias_columns(member=join_key, own_lines="nvl2(value, lines, 0)"),
    )


def _dimension_members(dimensions: Dimensions) -> DataFrame:
    """Return one row per member, plus a zero-count placeholder per dimension so empty dimensions still appear."""
    member_sources = {"date": (DATE_TABLE, day_number_sql("full_date"))}
    member_sources |= {
        dim.name: (dim.table, F.upper(dim.member_column)) for dim in TEXT_DIMENSIONS
    }
    member_dfs = [
        dimensions[table].select(
            *alias_columns(dimension=F.lit(name), member=member_expr, member_rows="1")
        )
        for name, (table, member_expr) in member_sources.items()
    ]
    placeholder_columns = alias_columns(
        dimension=F.explode(F.lit(list(member_sources))), member_rows="0"
    )
    return union_by_name(
        [
            *member_dfs,
            member_dfs[0]
            .sparkSession.range(1, numPartitions=1)
            .select(*placeholder_columns),
        ]
    )


def key_coverage(member_counts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Report each dimension's uniqueness and completeness, and the number of lines with no matching key.

    The output of `count_dimension_members` is unioned with the dimension members and aggregated rather than
    joined, so hot keys cannot cause skew.
    """
    sum_exprs = {name: f"sum({name})" for name in ("lines", "own_lines", "member_rows")}
    by_member = union_by_name(
        [_referenced_members(member_counts), _dimension_members(dimensions)]
    ).groupBy("dimension", "member")
    coverage_exprs = alias_columns(
        source_values="count_if(own_lines > 0)",
        dimension_rows="sum(member_rows)",
        distinct_members="count_if(member_rows > 0 AND member IS NOT NULL)",
        missing_keys="coalesce(sum(lines) FILTER (WHERE member_rows IS NULL OR member IS NULL), 0)",
    )
    return (
        by_member.agg(*alias_columns(**sum_exprs))
        .groupBy("dimension")
        .agg(*coverage_exprs)
    )


def dimension_key_checks(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute `key_coverage` for the given cleaned lines."""
    return key_coverage(count_dimension_members(lines), dimensions)


def dimension_counts(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return each dimension's row count and distinct member count alongside the number of distinct source values."""
    return dimension_key_checks(lines, dimensions).drop("missing_keys")


def missing_keys(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row with the counts of lines that have no matching date, product, customer or country key."""
    dimension_names = ["date", *(dim.name for dim in TEXT_DIMENSIONS)]
    count_exprs = {
        f"missing_{name}_keys": f"max(missing_keys) FILTER (WHERE dimension = '{name}')"
        for name in dimension_names
    }
    return dimension_key_checks(lines, dimensions).agg(*alias_columns(**count_exprs))


def fact_row_count_check(analytics: DataFrame, fact: DataFrame) -> DataFrame:
    """Report `PASS` if the analytics and fact row counts match. Undated lines produce no fact and cause a `FAIL`."""
    counts = merge_summaries(
        row_count(analytics, "analytics_rows"), row_count(fact, "fact_rows")
    )
    return counts.withColumn(
        "fact_row_count_check", verdict("analytics_rows = fact_rows")
    )


def reconcile_revenue(analytics: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the row count and five monetary totals for the analytics layer and the fact table, one row each."""
    totals = union_by_name(
        df.agg(
            *alias_columns(source_table=F.lit(label), total_rows="count(*)"),
            *sum_money_columns(*MEASURES),
        )
        for label, df in {"Analytics Layer": analytics, "Fact Sales": fact}.items()
    )
    return totals.withColumn(
        "fact_row_count_check",
        verdict("min(total_rows) OVER () = max(total_rows) OVER ()"),
    )
