"""Run individual business reports directly on the staged lines in a data directory, without building a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.calendar import date_key
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import build_cleaned, build_cleaned_upper
from tallyhouse.layers.dimensions import (
    COUNTRY_DIM,
    CUSTOMER_DIM,
    PRODUCT_DIM,
    build_dim_date,
)
from tallyhouse.layers.summary import (
    LINE_COUNT,
    build_line_facts,
    aggregate_lines,
    build_facts_from_totals,
    build_dimension_from_totals,
)
from tallyhouse.reports import adjustment_notes, adjustments, business
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_staging


def _build_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_cleaned(read_staging(spark, data_dir))


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_line_facts(
        build_analytics(build_cleaned_upper(read_staging(spark, data_dir)))
    )


def _build_daily_facts(
    spark: SparkSession, data_dir: str, *measures: str
) -> tuple[DataFrame, DataFrame]:
    """Build daily totals of `measures` and the date dimension in a single pass over the lines."""
    grouped_by_day = _build_facts(spark, data_dir).groupBy(
        *alias_columns(invoice_date="invoice_date_only")
    )
    totals_df = materialize(
        grouped_by_day.agg(
            *alias_columns(**{name: f"sum({name})" for name in measures})
        )
    )
    # One row per day is small enough for a single partition, which avoids downstream shuffles.
    totals_df = totals_df.coalesce(1).withColumn("date_key", date_key("invoice_date"))
    return totals_df, build_dim_date(totals_df)


def _compute_totals(
    spark: SparkSession, data_dir: str, grain: list[str], measures: list[str]
) -> DataFrame:
    cleaned_df = build_cleaned(read_staging(spark, data_dir), in_place=True)
    return aggregate_lines(build_analytics(cleaned_df), grain, measures)


def _compute_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    grain = ["stock_code", "product_description", "is_completed"]
    return _compute_totals(spark, data_dir, grain, ["completed_revenue", "quantity"])


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall revenue, invoice, unit and customer totals."""
    return business.sales_kpis(_build_facts(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net revenue and month-over-month growth."""
    return business.monthly_growth(*_build_daily_facts(spark, data_dir, "net_revenue"))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed, cancelled and net revenue per month."""
    measures = "completed_revenue", "cancelled_value", "net_revenue"
    return business.monthly_revenue(*_build_daily_facts(spark, data_dir, *measures))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of invoices that are cancellations."""
    return business.cancellation_rate(_build_facts(spark, data_dir))


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue, invoices and identified customers per country."""
    totals_df = _compute_totals(
        spark,
        data_dir,
        ["country", "invoice_no", "customer_id", "has_customer_id"],
        ["net_revenue"],
    )
    return business.country_performance(
        build_facts_from_totals(totals_df),
        build_dimension_from_totals(totals_df, COUNTRY_DIM),
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by net revenue."""
    totals_df = _compute_totals(spark, data_dir, ["customer_id"], ["net_revenue"])
    return business.top_customers(
        build_facts_from_totals(totals_df),
        build_dimension_from_totals(totals_df, CUSTOMER_DIM),
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by completed revenue, with the same surrogate keys the warehouse assigns."""
    totals_df = _compute_product_totals(spark, data_dir)
    dim_product = PRODUCT_DIM.build(totals_df, LINE_COUNT)
    fact_df = build_facts_from_totals(totals_df).withColumnRenamed(
        PRODUCT_DIM.key, "member_value"
    )
    return business.top_products(
        fact_df.join(PRODUCT_DIM.keys_by_value(dim_product), "member_value"),
        dim_product,
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by completed revenue, including those with no completed sales in the ranking."""
    totals_df = _compute_product_totals(spark, data_dir)
    return business.product_revenue(
        build_facts_from_totals(totals_df),
        build_dimension_from_totals(totals_df, PRODUCT_DIM),
    )


def adjustment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-cancelled lines with negative quantities."""
    return adjustments.adjustment_count(_build_cleaned_lines(spark, data_dir))


def adjustment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled lines with negative quantities, ordered by invoice number."""
    return adjustments.adjustment_lines(_build_cleaned_lines(spark, data_dir))


def adjustment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent notes on non-cancelled lines with negative quantities."""
    return adjustments.adjustment_reasons(_build_cleaned_lines(spark, data_dir))


def adjustment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-cancelled lines with negative quantities, grouped by whether they have a customer ID."""
    return adjustments.adjustment_customers(_build_cleaned_lines(spark, data_dir))


def adjustment_note_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct stock adjustment note with its likely cause, line count and lost units."""
    return adjustment_notes.adjustment_note_groups(
        _build_cleaned_lines(spark, data_dir)
    )
