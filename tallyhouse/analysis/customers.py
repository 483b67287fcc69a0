"""Behavioral analyses of known customers, based on their completed purchases.

Per-customer windows and arrays operate on days or months rather than individual lines, so their size is
bounded by the date range even when sales are heavily skewed toward one customer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import completed
from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.text import null_if_unknown, is_known, fill_unknown
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.ordered import running, running_sum
from tallyhouse.operators.periods import build_validity_periods
from tallyhouse.scratch import materialize

RFM_LEVELS = 5

# Maps each score column to its underlying measure, signed so that higher is better.
_RFM_SCORE_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def _top_by_revenue_sql(column: str) -> str:
    return f"min(nvl2({column}, struct(-revenue, {column}), NULL)).{column}"


def country_concentration(lines: DataFrame) -> DataFrame:
    """Compute the share of each country's completed revenue that comes from its top customer and from guests."""
    sales = completed(lines).select(
        "transaction_value",
        *alias_columns(
            country=fill_unknown("country"),
            customer=null_if_unknown("customer_id"),
            invoice=F.when(is_known("customer_id"), F.col("invoice_no")),
        ),
    )
    grouped = sales.groupingSets(
        [["country", "customer"], ["country", "invoice"]],
        "country",
        "customer",
        "invoice",
    )
    by_country = grouped.agg(
        *alias_columns(revenue="if(grouping(customer) = 0, sum(transaction_value), 0)")
    ).groupBy("country")
    return by_country.agg(
        *alias_columns(
            revenue="CAST(sum(revenue) AS decimal(28,4))",
            customers="count(customer)",
            invoices_per_customer=ratio("count(invoice)", "count(customer)"),
            top_customer=_top_by_revenue_sql("customer"),
            top_customer_share=ratio(
                "max(nvl2(customer, revenue, NULL))", "sum(revenue)"
            ),
            guest_share=ratio("sum(nvl2(customer, 0, revenue))", "sum(revenue)"),
        )
    )


def customer_profile(lines: DataFrame) -> DataFrame:
    """Summarize each customer's purchase date range, gaps between purchase days, totals and top product."""
    sales = completed(lines, "customer_id").withColumn("day", F.to_date("invoice_date"))
    dimensions = ("day", "invoice_no", "stock_code")
    grouped = sales.groupingSets(
        [["customer_id", dimension] for dimension in dimensions],
        "customer_id",
        *dimensions,
    )
    aggregates = alias_columns(
        days="sort_array(collect_list(day))",
        invoices="count(invoice_no)",
        products="count(stock_code)",
        revenue="sum(nvl2(day, revenue, 0))",
        top_product=_top_by_revenue_sql("stock_code"),
    )
    customers = (
        grouped.agg(*alias_columns(revenue="sum(transaction_value)"))
        .groupBy("customer_id")
        .agg(*aggregates)
    )
    gaps_sql = "sort_array(transform(slice(days, 2, size(days)), (later, index) -> datediff(later, days[index])))"
    cadence_columns = alias_columns(
        first_purchase="array_min(days)",
        last_purchase="array_max(days)",
        purchase_days="size(days)",
        median_gap_days="(get(gaps, int((size(gaps) - 1) / 2)) + get(gaps, int(size(gaps) / 2))) / 2",
        longest_gap_days="array_max(gaps)",
    )
    return conform_to_schema(
        customers.withColumn("gaps", F.expr(gaps_sql)).select("*", *cadence_columns),
        """customer_id string, first_purchase date, last_purchase date, purchase_days bigint, invoices bigint,
        products bigint, revenue decimal(28,4), median_gap_days double, longest_gap_days int, top_product string""",
    )


def customer_country_history(lines: DataFrame) -> DataFrame:
    """Build validity periods for each customer's country, since the customer dimension does not track this history."""
    sales = completed(lines, "customer_id", "country").withColumn(
        "day", F.to_date("invoice_date")
    )
    return build_validity_periods(
        sales, "customer_id", "day", "country"
    ).withColumnRenamed("observed_dates", "purchase_days")


def _aggregate_customer_months(lines: DataFrame) -> DataFrame:
    grouped = completed(lines, "customer_id").groupBy(
        "customer_id", *alias_columns(month=month_start("invoice_date"))
    )
    return grouped.agg(
        *alias_columns(revenue="CAST(sum(transaction_value) AS decimal(28,4))")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each cohort, defined by first purchase month."""
    activity = (
        _aggregate_customer_months(lines)
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(*alias_columns(active="count(*)", revenue="sum(revenue)"))
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY month)"
    # Extend each active month over the inactive months that follow it, so the gaps can be zero-filled.
    month_ranges = activity.select(
        "*",
        *alias_columns(
            cohort_size=f"first(active) {cohort_window}",
            until=f"coalesce(add_months(lead(month) {cohort_window}, -1), max(month) OVER ())",
        ),
    )
    gap_filled = month_ranges.withColumn(
        "shown", F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
    ).select(
        "cohort_month",
        *alias_columns(months_since="int(months_between(shown, cohort_month))"),
        "cohort_size",
        *alias_columns(
            active_customers="if(shown = month, active, 0)",
            revenue="CAST(if(shown = month, revenue, 0) AS decimal(28,4))",
        ),
    )
    return gap_filled.withColumn("retention", ratio("active_customers", "cohort_size"))


def customer_revenue_bridge(lines: DataFrame) -> DataFrame:
    """Break down each month's current and prior-month revenue by new, retained, returned and lapsed customers."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    customer_months = _aggregate_customer_months(lines).withColumns(
        {
            "month_before": F.lag("month").over(customer_window),
            "revenue_before": F.lag("revenue").over(customer_window),
            "month_after": F.lead("month").over(customer_window),
        }
    )
    is_retained = "month_before = add_months(month, -1)"
    active_columns = alias_columns(
        month_start="month",
        movement=first_matching_label(
            {"new": "month_before IS NULL", "retained": is_retained}, "returned"
        ),
        revenue="revenue",
        previous_revenue=f"if({is_retained}, revenue_before, 0)",
    )
    lapsed_columns = alias_columns(
        month_start="add_months(month, 1)",
        movement="if(month_after = add_months(month, 1), NULL, 'lapsed')",
        revenue="0",
        previous_revenue="revenue",
    )
    bridge = (
        customer_months.select(
            F.inline(F.array(F.struct(*active_columns), F.struct(*lapsed_columns)))
        )
        .filter("movement IS NOT NULL")
        .groupBy("month_start", "movement")
        .agg(
            *alias_columns(
                customers="count(*)",
                revenue="sum(revenue)",
                previous_revenue="sum(previous_revenue)",
            )
        )
        .withColumn(
            "latest", F.expr("max(if(movement = 'lapsed', NULL, month_start)) OVER ()")
        )
    )
    return conform_to_schema(
        bridge.filter("month_start <= latest"),
        "month_start date, movement string, customers bigint, revenue decimal(28,4), previous_revenue decimal(28,4)",
    )


def compute_rfm_measures(lines: DataFrame) -> DataFrame:
    """Compute each customer's days since last purchase, distinct invoices and revenue, materializing the totals."""
    aggregates = alias_columns(
        last_day="max(to_date(invoice_date))",
        frequency="count(DISTINCT invoice_no)",
        monetary="CAST(sum(transaction_value) AS decimal(28,4))",
    )
    customers = materialize(
        completed(lines, "customer_id").groupBy("customer_id").agg(*aggregates)
    )
    recency = F.datediff(F.lit(customers.agg(F.max("last_day")).first()[0]), "last_day")
    return customers.select(
        "customer_id", *alias_columns(recency_days=recency), "frequency", "monetary"
    )


def rfm_segments(lines: DataFrame) -> DataFrame:
    """Assign recency, frequency and monetary scores from 1 to 5 by the share of customers with a strictly worse value.

    Instead of ranking customers individually, derive the minimum value for each score from a histogram of
    each measure, then compare every customer against those thresholds (at most 15).
    """
    customers = compute_rfm_measures(lines)
    measure_columns = alias_columns(
        **{
            name: f"CAST({measure} AS decimal(28,4))"
            for name, measure in _RFM_SCORE_MEASURES.items()
        }
    )
    unpivoted = customers.select(*measure_columns).unpivot(
        [], list(_RFM_SCORE_MEASURES), "score", "value"
    )
    histogram = unpivoted.groupBy("score", "value").agg(
        *alias_columns(customers="count(*)")
    )
    cumulative_counts = running(
        histogram,
        ["score"],
        ["value"],
        {"worse": running_sum("customers")},
        include_current=False,
    )
    level = alias_columns(
        level=f"1 + {RFM_LEVELS} * coalesce(worse, 0) div {max(customers.count(), 1)}"
    )
    thresholds = (
        cumulative_counts.groupBy("score", *level)
        .agg(*alias_columns(lowest="min(value)"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        measure = _RFM_SCORE_MEASURES[name]
        level_exprs = [
            f"if({measure} >= {row.lowest:f}, {row.level}, 1)"
            for row in thresholds
            if row.score == name
        ]
        return F.expr(f"array_max(array({', '.join(['1', *level_exprs])}))")

    scored = customers.withColumns(
        {name: build_score_column(name) for name in _RFM_SCORE_MEASURES}
    )
    return scored.withColumn("segment", F.concat_ws("", *_RFM_SCORE_MEASURES))
