"""Business reports built from the fact table and its dimensions.

Every report aggregates by key before joining a dimension, which avoids line-level joins and skew from hot keys.
Monetary values are summed exactly and rounded once; rankings use the rounded amount and break ties by name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import round_money, sum_money_columns, percentage
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.frames import merge_summaries

_MONTH_COLUMNS = ("calendar_year", "calendar_month", "month_name")


def _distinct_invoice_customers(fact_df: DataFrame, group_key: str) -> DataFrame:
    """Return the distinct combinations of `group_key`, `invoice` and `customer` (null if unidentified).

    Spark expands its input once per distinct aggregate, so the input is deduplicated first. Monetary measures
    are summed separately, because they need no invoice-level shuffle and would only widen the shuffled rows.
    """
    id_columns = alias_columns(
        invoice="upper(invoice_no)",
        customer="if(has_customer_id = 1, customer_key, NULL)",
    )
    return fact_df.select(group_key, *id_columns).distinct()


def _monthly_totals(
    fact_df: DataFrame, dim_date: DataFrame, *measures: str
) -> DataFrame:
    sum_exprs = alias_columns(**{name: f"sum({name})" for name in measures})
    # Safe to broadcast: the date dimension has at most one row per calendar day.
    daily_df = (
        fact_df.groupBy("date_key")
        .agg(*sum_exprs)
        .join(F.broadcast(dim_date), "date_key")
    )
    return daily_df.groupBy(*_MONTH_COLUMNS).agg(*sum_exprs)


def _top_products(fact_df: DataFrame, dim_product: DataFrame, size: int) -> DataFrame:
    totals_df = fact_df.groupBy("product_key").agg(
        *sum_money_columns("completed_revenue"),
        *alias_columns(units_sold="sum(if(is_completed = 1, quantity, 0))"),
    )
    products_df = totals_df.join(dim_product, "product_key")
    return products_df.orderBy(
        F.desc("completed_revenue"), F.upper("stock_code")
    ).limit(size)


def sales_kpis(fact_df: DataFrame) -> DataFrame:
    """Return overall sales KPIs. Invoices and units cover completed sales only; customers cover all statuses."""
    sum_exprs = alias_columns(
        total_completed_revenue=round_money("sum(completed_revenue)"),
        total_net_revenue=round_money("sum(net_revenue)"),
        units_sold="sum(if(is_completed = 1, quantity, NULL))",
    )
    count_exprs = alias_columns(
        completed_invoices="count(DISTINCT if(is_completed = 1, invoice, NULL))",
        identified_customers="count(DISTINCT customer)",
    )
    return merge_summaries(
        fact_df.agg(*sum_exprs),
        _distinct_invoice_customers(fact_df, "is_completed").agg(*count_exprs),
    ).select(
        "total_completed_revenue",
        "total_net_revenue",
        "completed_invoices",
        "units_sold",
        "identified_customers",
    )


def monthly_revenue(fact_df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return completed, cancelled and net revenue for each month with data, in chronological order."""
    measures = ("completed_revenue", "cancelled_value", "net_revenue")
    monthly_df = _monthly_totals(fact_df, dim_date, *measures)
    return monthly_df.select(
        *_MONTH_COLUMNS, *(round_money(name).alias(name) for name in measures)
    ).orderBy(*_MONTH_COLUMNS)


def monthly_growth(fact_df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return monthly net revenue and its percentage change from the previous month with data.

    The denominator keeps its sign. Growth is null for the first month and after a month with zero net revenue.
    """
    monthly_df = _monthly_totals(fact_df, dim_date, "net_revenue")
    lagged_df = monthly_df.withColumn(
        "previous", F.lag("net_revenue").over(Window.orderBy(*_MONTH_COLUMNS))
    )
    return lagged_df.select(
        *_MONTH_COLUMNS,
        *alias_columns(
            total_net_revenue=round_money("net_revenue"),
            previous_month_revenue=round_money("previous"),
            growth_percentage=percentage("net_revenue - previous", "previous"),
        ),
    ).orderBy(*_MONTH_COLUMNS)


def country_performance(fact_df: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Return net revenue, invoices and identified customers per country across all statuses, highest revenue first."""
    revenue_df = fact_df.groupBy("country_key").agg(
        *alias_columns(total_net_revenue=round_money("sum(net_revenue)"))
    )
    count_exprs = {
        "total_invoices": "count(DISTINCT invoice)",
        "identified_customers": "count(DISTINCT customer)",
    }
    counts_df = (
        _distinct_invoice_customers(fact_df, "country_key")
        .groupBy("country_key")
        .agg(*alias_columns(**count_exprs))
    )
    totals_df = revenue_df.join(counts_df, "country_key").join(
        dim_country, "country_key"
    )
    countries_df = totals_df.select("country_name", "total_net_revenue", *count_exprs)
    return countries_df.orderBy(F.desc("total_net_revenue"), F.upper("country_name"))


def top_products(
    fact_df: DataFrame, dim_product: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top products by completed revenue. Services and the unknown product are included in the ranking."""
    top_products_df = _top_products(
        fact_df.filter("is_completed = 1"), dim_product, size
    )
    return top_products_df.select(
        "product_key",
        "stock_code",
        "product_description",
        "completed_revenue",
        "units_sold",
    )


def product_revenue(
    fact_df: DataFrame, dim_product: DataFrame, size: int = 20
) -> DataFrame:
    """Return the top products by completed revenue, ranking those with no completed sales at zero revenue and units."""
    top_products_df = _top_products(fact_df, dim_product, size)
    return top_products_df.select(
        "stock_code",
        "product_description",
        "units_sold",
        *alias_columns(revenue="completed_revenue"),
    )


def cancellation_rate(fact_df: DataFrame) -> DataFrame:
    """Return cancelled invoices as a percentage of all distinct invoices, including cancellations."""
    invoices_df = (
        fact_df.select(F.upper("invoice_no"), "is_cancelled").dropna().distinct()
    )
    counts_df = invoices_df.agg(
        *alias_columns(
            total_invoices="count(*)", cancelled_invoices="count_if(is_cancelled = 1)"
        )
    )
    return counts_df.withColumn(
        "cancellation_rate", percentage("cancelled_invoices", "total_invoices")
    )


def top_customers(
    fact_df: DataFrame,
    dim_customer: DataFrame,
    size: int = 10,
    include_unknown: bool = True,
) -> DataFrame:
    """Return the top customers by net revenue. Unidentified customers are grouped as `UNKNOWN` unless excluded."""
    customers_df = (
        dim_customer
        if include_unknown
        else dim_customer.filter(F.col("customer_id") != UNKNOWN)
    )
    totals_df = (
        fact_df.groupBy("customer_key")
        .agg(*sum_money_columns("net_revenue"))
        .join(customers_df, "customer_key")
    )
    ranked_df = totals_df.select("customer_id", "net_revenue").orderBy(
        F.desc("net_revenue"), F.upper("customer_id")
    )
    return ranked_df.limit(size)
