"""Profile raw lines before cleaning: text is untrimmed, comparisons are case-sensitive and duplicates are included."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.frames import unpivot_metrics, row_count, merge_summaries
from tallyhouse.schemas import BUSINESS_COLUMNS

# Maps each quality report label to its source column, in output order.
REPORT_METRICS = {
    "Total rows": "imported_rows",
    "Total columns": "total_columns",
    "Exact duplicate rows": "duplicate_rows",
    "Missing customer IDs": "null_customer_id",
    "Missing descriptions": "null_description",
    "Negative quantities": "negative_quantity",
    "Zero quantities": "zero_quantity",
    "Negative unit prices": "negative_unit_price",
    "Zero unit prices": "zero_unit_price",
    "Cancelled transaction rows": "cancelled_rows",
    "Unique invoices": "unique_invoices",
    "Unique products": "unique_products",
    "Unique customers": "unique_customers",
    "Unique countries": "unique_countries",
}

_NULLABLE_COLUMNS = ("customer_id", "description")
_NULL_CONDITIONS = {f"null_{name}": f"{name} IS NULL" for name in _NULLABLE_COLUMNS}
_BLANK_CONDITIONS = {
    f"missing_{name}": f"coalesce(trim({name}), '') = ''" for name in _NULLABLE_COLUMNS
}
_ANOMALY_CONDITIONS = {
    f"{anomaly_type}_{name}": f"{name} {comparison}"
    for name in ("quantity", "unit_price")
    for anomaly_type, comparison in (("negative", "< 0"), ("zero", "= 0"))
}
_IS_CANCELLED = "startswith(invoice_no, 'C')"
_CANCELLED_ROW_CONDITIONS = {"cancelled_rows": _IS_CANCELLED}
_CANCELLED_INVOICE_EXPRS = {
    "cancelled_invoices": f"count(DISTINCT if({_IS_CANCELLED}, invoice_no, NULL))"
}
_DATE_RANGE_EXPRS = {
    "earliest_transaction": "min(invoice_date)",
    "latest_transaction": "max(invoice_date)",
}
_DISTINCT_COUNT_EXPRS = {
    "unique_invoices": "count(DISTINCT invoice_no)",
    "unique_products": "count(DISTINCT stock_code)",
    "unique_customers": "count(DISTINCT customer_id)",
    "unique_countries": "count(DISTINCT country)",
}
_DUPLICATE_COUNT_EXPRS = {
    "imported_rows": "coalesce(sum(copies), 0)",
    "duplicate_rows": "coalesce(sum(copies - 1), 0)",
}


def _conditional_counts(
    conditions: Mapping[str, str], weight: str = "1"
) -> list[Column]:
    return alias_columns(
        **{
            name: f"coalesce(sum(if({condition}, {weight}, 0)), 0)"
            for name, condition in conditions.items()
        }
    )


def _deduplicate_with_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their `copies`, so one scan yields both duplicate counts and other metrics."""
    return raw_df.groupBy(*BUSINESS_COLUMNS).agg(*alias_columns(copies="count(*)"))


def _duplicate_percentage() -> Column:
    return percentage("duplicate_rows", "imported_rows", half_even=True).alias(
        "duplicate_percentage"
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return row_count(df).withColumn("total_columns", F.lit(len(df.columns)))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the name and data type of each column without reading any data."""
    return df.sparkSession.createDataFrame(
        df.dtypes, "column_name string, data_type string"
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Return each column's data type and its count and percentage of null or NaN values, highest count first."""
    dtypes = dict(df.dtypes)
    missing_conditions = {
        name: f"`{name}` IS NULL"
        + (f" OR isnan(`{name}`)" if dtype in ("float", "double") else "")
        for name, dtype in dtypes.items()
    }
    column_stats = [
        F.struct(
            *alias_columns(
                column_name=F.lit(name),
                data_type=F.lit(dtype),
                missing_count=f"`{name}`",
            )
        )
        for name, dtype in dtypes.items()
    ]
    return (
        df.agg(
            *alias_columns(_rows="count(*)"), *_conditional_counts(missing_conditions)
        )
        .select("_rows", F.inline(F.array(*column_stats)))
        .withColumn(
            "missing_percentage", percentage("missing_count", "_rows", half_even=True)
        )
        .drop("_rows")
        .orderBy(F.desc("missing_count"), "column_name")
    )


def duplicate_summary(raw_df: DataFrame) -> DataFrame:
    """Return the count and percentage of exact duplicate rows, excluding first occurrences."""
    return (
        _deduplicate_with_counts(raw_df)
        .agg(*alias_columns(**_DUPLICATE_COUNT_EXPRS))
        .select("duplicate_rows", _duplicate_percentage())
    )


def numeric_anomalies(raw_df: DataFrame) -> DataFrame:
    """Count negative and zero quantities and unit prices."""
    return unpivot_metrics(
        raw_df.agg(*_conditional_counts(_ANOMALY_CONDITIONS)), "metric", "row_count"
    ).drop("position")


def cancellation_profile(raw_df: DataFrame) -> DataFrame:
    """Count the lines and distinct invoices whose invoice number starts with an uppercase C."""
    return raw_df.agg(
        *_conditional_counts(_CANCELLED_ROW_CONDITIONS),
        *alias_columns(**_CANCELLED_INVOICE_EXPRS),
    )


def date_range(raw_df: DataFrame) -> DataFrame:
    """Return the earliest and latest invoice timestamps."""
    return raw_df.agg(*alias_columns(**_DATE_RANGE_EXPRS))


def distinct_summary(raw_df: DataFrame) -> DataFrame:
    """Return exact distinct counts of invoices, products, customers and countries."""
    return unpivot_metrics(
        raw_df.agg(*alias_columns(**_DISTINCT_COUNT_EXPRS)), "metric", "unique_count"
    ).drop("position")


def blank_counts(raw_df: DataFrame) -> DataFrame:
    """Count customer IDs and descriptions that are null, empty or only spaces."""
    return raw_df.agg(*_conditional_counts(_BLANK_CONDITIONS))


def quality_report(raw_df: DataFrame) -> DataFrame:
    """Return the 14 `REPORT_METRICS` as rows of `position`, `metric` and `value`."""
    counts_df = _deduplicate_with_counts(raw_df).agg(
        *alias_columns(**_DUPLICATE_COUNT_EXPRS),
        *_conditional_counts(
            _NULL_CONDITIONS | _ANOMALY_CONDITIONS | _CANCELLED_ROW_CONDITIONS, "copies"
        ),
    )
    # Count distinct values before any shuffle, while an invoice's lines are co-located and partial aggregation is effective.
    distinct_counts_df = raw_df.agg(
        *alias_columns(
            total_columns=f"{len(BUSINESS_COLUMNS)}L", **_DISTINCT_COUNT_EXPRS
        )
    )
    return unpivot_metrics(
        merge_summaries(counts_df, distinct_counts_df).select(
            *alias_columns(**REPORT_METRICS)
        ),
        "metric",
        "value",
    )


def staging_import_check(raw_df: DataFrame) -> DataFrame:
    """Summarize a completed import in one row: row count, date range, blanks, exact duplicates and cancellations."""
    summary_df = _deduplicate_with_counts(raw_df).agg(
        *alias_columns(
            **_DUPLICATE_COUNT_EXPRS, **_DATE_RANGE_EXPRS, **_CANCELLED_INVOICE_EXPRS
        ),
        *_conditional_counts(_BLANK_CONDITIONS | _CANCELLED_ROW_CONDITIONS, "copies"),
    )
    duplicate_columns = ["duplicate_rows", _duplicate_percentage()]
    return summary_df.select(
        "imported_rows",
        *_DATE_RANGE_EXPRS,
        *_BLANK_CONDITIONS,
        *duplicate_columns,
        *_CANCELLED_ROW_CONDITIONS,
        *_CANCELLED_INVOICE_EXPRS,
    )
