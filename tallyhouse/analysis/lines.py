"""Base view of cleaned invoice lines shared by all analyses and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import is_known
from tallyhouse.layers.analytics import revenue_measures
from tallyhouse.layers.cleaned import build_cleaned_upper
from tallyhouse.sources.tables import read_staging

# Join key between a cancellation and the sale it reverses.
PURCHASE_KEY = ("customer_id", "stock_code")


def with_net_revenue(lines: DataFrame) -> DataFrame:
    """Add revenue measures to classified lines, filling null `net_revenue` with zero."""
    return revenue_measures(lines).withColumn(
        "net_revenue", F.expr("coalesce(net_revenue, 0)")
    )


def build_sales_lines(cleaned: DataFrame) -> DataFrame:
    """Return dated cleaned lines with revenue measures, uppercasing text keys for case-insensitive grouping."""
    lines = cleaned.filter("invoice_date IS NOT NULL").select(
        *alias_columns(staging_id="source_staging_id"),
        *alias_columns(
            **{
                name: f"upper({name})"
                for name in ("invoice_no", "stock_code", "customer_id", "country")
            }
        ),
        "invoice_date",
        "quantity",
        "unit_price",
        "transaction_status",
    )
    return with_net_revenue(lines)


def read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the staging table in `data_dir`, then apply `build_sales_lines`."""
    return build_sales_lines(build_cleaned_upper(read_staging(spark, data_dir)))


def completed(lines: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to completed sales whose `required_columns` are neither null nor `UNKNOWN`."""
    sales = lines.filter("transaction_status = 'Completed'")
    return sales.filter(is_known(*required_columns)) if required_columns else sales


def cancelled(lines: DataFrame) -> DataFrame:
    """Filter to cancelled lines."""
    return lines.filter("transaction_status = 'Cancelled'")


def with_age_days(lines: DataFrame) -> DataFrame:
    """Add an `age` column with the days from each line's invoice date to the latest invoice date in `lines`."""
    latest_date = lines.agg(F.max(F.to_date("invoice_date"))).first()[0]
    return lines.withColumn(
        "age", F.datediff(F.lit(latest_date), F.to_date("invoice_date"))
    )
