"""Reports on non-cancelled lines with negative quantities, to verify they are stock adjustments rather than returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import row_count
from tallyhouse.schemas import LINE_COLUMNS


def negative_non_cancelled(cleaned_df: DataFrame) -> DataFrame:
    """Return negative-quantity adjustments that have an invoice number. Without one, a return cannot be ruled out."""
    return cleaned_df.filter(
        "quantity < 0 AND transaction_status = 'Adjustment' AND invoice_no IS NOT NULL"
    )


def adjustment_count(cleaned_df: DataFrame) -> DataFrame:
    """Count stock adjustment lines."""
    return row_count(negative_non_cancelled(cleaned_df), "negative_non_cancelled")


def adjustment_lines(cleaned_df: DataFrame) -> DataFrame:
    """Return all stock adjustment lines for review, ordered by invoice number."""
    lines_df = (
        negative_non_cancelled(cleaned_df)
        .select("source_staging_id", *LINE_COLUMNS)
        .drop("invoice_date")
    )
    return lines_df.orderBy(F.upper("invoice_no"), "source_staging_id")


def adjustment_reasons(cleaned_df: DataFrame, size: int = 50) -> DataFrame:
    """Return the most frequent stock adjustment notes, ignoring case. Null notes form their own group."""
    grouped_notes = negative_non_cancelled(cleaned_df).groupBy(
        *alias_columns(note="upper(product_description)")
    )
    counts_df = grouped_notes.agg(
        *alias_columns(
            product_description="min(product_description)", row_count="count(*)"
        )
    )
    sort_order = [F.desc("row_count"), F.asc_nulls_first("note")]
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    return (
        counts_df.orderBy(*sort_order)
        .limit(size)
        .select(position, "product_description", "row_count")
    )


def adjustment_customers(cleaned_df: DataFrame) -> DataFrame:
    """Count stock adjustment lines with and without a customer ID. A genuine stock adjustment has none."""
    customer_status = alias_columns(
        customer_status="nvl2(customer_id, 'Identified Customer', 'Missing Customer')"
    )
    return (
        negative_non_cancelled(cleaned_df)
        .groupBy(*customer_status)
        .agg(*alias_columns(row_count="count(*)"))
    )
