"""Publish reports as warehouse tables, overwriting their previous versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import round_money
from tallyhouse.layers.dimensions import (
    COUNTRY_DIM,
    CUSTOMER_DIM,
    DATE_TABLE,
    PRODUCT_DIM,
    Dimensions,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.refresh import read_star
from tallyhouse.reports import adjustments, business
from tallyhouse.scratch import materialize
from tallyhouse.session import coalesce_for_aggregation, run_in_parallel
from tallyhouse.storage.warehouse import Warehouse

# The column summed for each business report's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "sales_kpis": "total_net_revenue",
    "monthly_growth": "total_net_revenue",
    "country_performance": "total_net_revenue",
    "top_products": "completed_revenue",
    "cancellation_rate": "cancellation_rate",
    "top_customers": "net_revenue",
}


def publish(
    warehouse: Warehouse, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each report to the table `report_<name>` and return the stored reports by name."""
    stored_reports = run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.replace(f"report_{name}", reports[name]),
        reports,
    )
    return dict(zip(reports, stored_reports, strict=True))


def business_reports(fact: DataFrame, dimensions: Dimensions) -> dict[str, DataFrame]:
    """Build the six business reports from a star schema, keyed by name."""
    return {
        "sales_kpis": business.sales_kpis(fact),
        "monthly_growth": business.monthly_growth(fact, dimensions[DATE_TABLE]),
        "country_performance": business.country_performance(
            fact, dimensions[COUNTRY_DIM.table]
        ),
        "top_products": business.top_products(fact, dimensions[PRODUCT_DIM.table]),
        "cancellation_rate": business.cancellation_rate(fact),
        "top_customers": business.top_customers(fact, dimensions[CUSTOMER_DIM.table]),
    }


def publish_business_reports(warehouse: Warehouse) -> DataFrame:
    """Publish the six business reports from the stored star schema; return their row counts and control totals."""
    fact, dimensions = read_star(warehouse)
    reports = business_reports(coalesce_for_aggregation(fact), dimensions)
    return union_by_name(
        report.agg(
            *alias_columns(
                report=F.lit(name),
                row_count="count(*)",
                control_total=round_money(f"sum({CONTROL_COLUMNS[name]})"),
            )
        )
        for name, report in publish(warehouse, reports).items()
    )


def investigate_adjustments(warehouse: Warehouse, cleaned: DataFrame) -> DataFrame:
    """Publish reports on negative, non-cancelled lines and their reasons; return the customer breakdown."""
    lines = materialize(adjustments.negative_non_cancelled(cleaned))
    customers = adjustments.adjustment_customers(lines)
    reports = {
        "adjustment_lines": adjustments.adjustment_lines(lines),
        "adjustment_reasons": adjustments.adjustment_reasons(lines),
        "adjustment_customers": customers.select(
            "*", *alias_columns(negative_non_cancelled="sum(row_count) OVER ()")
        ),
    }
    return publish(warehouse, reports)["adjustment_customers"]
