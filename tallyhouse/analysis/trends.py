"""Sales time series. All window functions run on pre-aggregated totals, never on line-level data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import completed
from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.text import null_if_unknown, fill_unknown
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.scratch import materialize

TOTAL_LABEL = "ALL"


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up line counts, exact invoice and customer counts, and net revenue by month, quarter, year and overall.

    Each period has one row per country and a total row flagged by `all_countries`.
    """
    group_cols = alias_columns(
        month=month_start("invoice_date"),
        country=fill_unknown("country"),
        customer=null_if_unknown("customer_id"),
    )
    # Pre-aggregate to invoice grain before rows are expanded for eight rollup levels and two distinct counts.
    invoices_df = lines.groupBy(*group_cols, "invoice_no").agg(
        *alias_columns(lines="count(*)", net="sum(net_revenue)")
    )
    year_sql = "left(string(month), 4)"
    periods_sql = f"array(left(string(month), 7), concat({year_sql}, '-Q', quarter(month)), {year_sql}, '{TOTAL_LABEL}')"
    grouped = invoices_df.withColumn(
        "period", F.explode(F.expr(periods_sql))
    ).groupingSets([["period", "country"], ["period"]], "period", "country")
    totals_df = grouped.agg(
        *alias_columns(
            all_countries="grouping(country) = 1",
            line_count="sum(lines)",
            invoices="count(DISTINCT invoice_no)",
            customers="count(DISTINCT customer)",
            net_revenue="sum(net)",
        )
    )
    return conform_to_schema(
        totals_df.fillna({"country": TOTAL_LABEL}),
        """period string, all_countries boolean, country string, line_count bigint, invoices bigint,
        customers bigint, net_revenue decimal(28,4)""",
    )


def weekday_hour_pattern(lines: DataFrame) -> DataFrame:
    """Aggregate completed invoices, units and revenue for each of the 168 hours of the week. Sunday is day 1."""
    by_hour = completed(lines).groupBy(
        *alias_columns(id="(dayofweek(invoice_date) - 1) * 24 + hour(invoice_date)")
    )
    sales_df = by_hour.agg(
        *alias_columns(
            invoices="count(DISTINCT invoice_no)",
            units="sum(quantity)",
            revenue="sum(transaction_value)",
        )
    )
    all_hours_df = (
        lines.sparkSession.range(7 * 24, numPartitions=1)
        .join(F.broadcast(sales_df), "id", "left")
        .fillna(0)
    )
    share = ratio("revenue", "sum(revenue) OVER ()")
    return conform_to_schema(
        all_hours_df.select(
            "*",
            *alias_columns(
                day_of_week="id div 24 + 1", sales_hour="id % 24", revenue_share=share
            ),
        ),
        """day_of_week tinyint, sales_hour tinyint, invoices bigint, units bigint, revenue decimal(28,4),
        revenue_share double""",
    )


def daily_revenue_trend(lines: DataFrame) -> DataFrame:
    """Return gap-filled daily net revenue from each country's first date, with rolling and year-to-date totals."""
    by_country_day = lines.groupBy(
        *alias_columns(
            country=fill_unknown("country"), sales_date="to_date(invoice_date)"
        )
    )
    daily_df = materialize(
        by_country_day.agg(*alias_columns(net_revenue="sum(net_revenue)"))
    )
    date_spine_df = (
        daily_df.groupBy("country")
        .agg(*alias_columns(first_day="min(sales_date)"))
        .withColumn("last_day", daily_df.agg(F.max("sales_date")).scalar())
        .select(
            "country",
            *alias_columns(sales_date="explode(sequence(first_day, last_day))"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("sales_date")
    windows = {
        "net_7_days": country_window.rowsBetween(-6, 0),
        "net_28_days": country_window.rowsBetween(-27, 0),
        "net_year_to_date": Window.partitionBy("country", F.year("sales_date")).orderBy(
            "sales_date"
        ),
    }
    series_df = date_spine_df.join(daily_df, ["country", "sales_date"], "left").fillna(
        {"net_revenue": 0}
    )
    return conform_to_schema(
        series_df.withColumns(
            {
                name: F.sum("net_revenue").over(window)
                for name, window in windows.items()
            }
        ),
        "country string, sales_date date, "
        + ", ".join(f"{name} decimal(28,4)" for name in ("net_revenue", *windows)),
    )


def like_for_like_growth(lines: DataFrame) -> DataFrame:
    """Compute month-to-date net revenue growth, using the last day of the latest, partial month as the cutoff."""
    daily_df = lines.groupBy(*alias_columns(sales_date="to_date(invoice_date)")).agg(
        *alias_columns(net="sum(net_revenue)")
    )
    monthly_df = (
        daily_df.withColumn("cutoff_day", F.expr("day(max(sales_date) OVER ())"))
        .groupBy(*alias_columns(observed=month_start("sales_date")), "cutoff_day")
        .agg(*alias_columns(net="sum(if(day(sales_date) <= cutoff_day, net, 0))"))
    )
    # Fill gaps: each observed month also generates zero-revenue rows for the missing months that follow it.
    fill_end_sql = (
        "coalesce(add_months(lead(observed) OVER (ORDER BY observed), -1), observed)"
    )
    series_df = (
        monthly_df.withColumn("until", F.expr(fill_end_sql))
        .withColumn(
            "month_start",
            F.expr("explode(sequence(observed, until, INTERVAL 1 MONTH))"),
        )
        .withColumn(
            "net_to_cutoff",
            F.expr("CAST(if(month_start = observed, net, 0) AS decimal(28,4))"),
        )
    )
    for name, lag_months in {"month_growth": 1, "year_growth": 12}.items():
        series_df = series_df.withColumn(
            "earlier",
            F.lag("net_to_cutoff", lag_months).over(Window.orderBy("month_start")),
        )
        series_df = series_df.withColumn(
            name, ratio("net_to_cutoff - earlier", "earlier")
        )
    return series_df.select(
        "month_start", "cutoff_day", "net_to_cutoff", "month_growth", "year_growth"
    )
