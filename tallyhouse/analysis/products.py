"""Product revenue and pricing analyses."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import completed
from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.functions.numbers import ratio, meets_min_share
from tallyhouse.functions.text import is_known, fill_unknown
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import running, running_sum
from tallyhouse.operators.periods import build_validity_periods
from tallyhouse.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": Fraction(80, 100), "B": Fraction(95, 100)}
DEFAULT_ABC_CLASS = "C"


def top_products_by_market(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by completed revenue for each country and quarter, with their revenue share."""
    market_key = ["country", "quarter_start"]
    grain = alias_columns(
        country=fill_unknown("country"),
        quarter_start="trunc(to_date(invoice_date), 'quarter')",
        stock_code=fill_unknown("stock_code"),
    )
    sales = materialize(
        completed(lines)
        .groupBy(*grain)
        .agg(*alias_columns(revenue="sum(transaction_value)", units="sum(quantity)"))
    )
    # Spark applies the window limit in each task before the shuffle, so a large market is never shuffled in full.
    position = F.row_number().over(
        Window.partitionBy(*market_key).orderBy(F.desc("revenue"), "stock_code")
    )
    top_products = sales.withColumn("position", position).filter(f"position <= {top_n}")
    market_totals = sales.groupBy(*market_key).agg(
        *alias_columns(market_revenue="sum(revenue)")
    )
    return conform_to_schema(
        top_products.join(market_totals, market_key).withColumn(
            "market_share", ratio("revenue", "market_revenue")
        ),
        """country string, quarter_start date, position int, stock_code string, revenue decimal(28,4),
        units bigint, market_share double""",
    )


def product_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank all products by completed revenue and classify them using `ABC_CLASS_THRESHOLDS`."""
    products = (
        completed(lines, "stock_code")
        .groupBy("stock_code")
        .agg(*alias_columns(revenue="sum(transaction_value)"))
    )
    ranked = running(
        conform_to_schema(products, "stock_code string, revenue decimal(28,4)"),
        group_by=[],
        order_by=[F.desc("revenue"), "stock_code"],
        aggregates={"position": running_sum("1"), "so_far": running_sum("revenue")},
    )
    with_total = ranked.withColumn(
        "total", ranked.selectExpr("CAST(sum(revenue) AS decimal(28,4))").scalar()
    )
    preceding_revenue = "CAST(so_far AS decimal(28,4)) - revenue"
    class_conditions = {
        name: ~meets_min_share(preceding_revenue, "total", share)
        for name, share in ABC_CLASS_THRESHOLDS.items()
    }
    return with_total.select(
        "stock_code",
        "revenue",
        "position",
        *alias_columns(
            cumulative_share=ratio("so_far", "total"),
            abc_class=first_matching_label(class_conditions, DEFAULT_ABC_CLASS),
        ),
    )


def service_revenue(lines: DataFrame) -> DataFrame:
    """Compute net revenue from freight, rebates and other services, which product rankings include alongside goods.

    Services are identified by stock codes with no digits. `revenue_share` is each one's share of total net revenue.
    """
    service_code = F.when(
        is_known("stock_code") & ~F.col("stock_code").rlike("[0-9]"),
        F.col("stock_code"),
    )
    aggregates = alias_columns(
        line_count="count(*)", net_revenue="CAST(sum(net_revenue) AS decimal(28,4))"
    )
    totals = materialize(
        lines.groupBy(*alias_columns(stock_code=service_code)).agg(*aggregates)
    )
    services = totals.filter("stock_code IS NOT NULL").withColumn(
        "whole", totals.agg(F.sum("net_revenue")).scalar()
    )
    return services.select(
        *totals.columns, *alias_columns(revenue_share=ratio("net_revenue", "whole"))
    )


def price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in completed revenue into four effects that sum to it exactly.

    For a product sold in both months, `volume_effect` is the change in units at the prior month's average price and
    `price_effect` is the remainder. A product sold in only one month counts toward `gained_revenue` or `lost_revenue`.
    """
    grain = alias_columns(
        stock_code=fill_unknown("stock_code"), month_start=month_start("invoice_date")
    )
    aggregates = alias_columns(
        units="sum(quantity)", revenue="CAST(sum(transaction_value) AS decimal(28,4))"
    )
    monthly_sales = completed(lines).groupBy(*grain).agg(*aggregates)
    prior_month_columns = alias_columns(
        month_start="add_months(month_start, 1)",
        units_before="units",
        revenue_before="revenue",
    )
    # Integer division truncates the amount to four decimal places with no intermediate rounding.
    volume_effect_sql = (
        "(revenue_before * 10000 * (units - units_before) div units_before) * 0.0001"
    )
    bridge = (
        monthly_sales.join(
            monthly_sales.select("stock_code", *prior_month_columns),
            ["stock_code", "month_start"],
            "full",
        )
        .groupBy("month_start")
        .agg(
            *alias_columns(
                previous_revenue="sum(revenue_before)",
                volume_effect=f"sum({volume_effect_sql})",
                price_effect=f"sum(revenue - revenue_before - {volume_effect_sql})",
                gained_revenue="sum(revenue) FILTER (WHERE units_before IS NULL)",
                lost_revenue="-sum(revenue_before) FILTER (WHERE units IS NULL)",
                revenue="sum(revenue)",
            )
        )
        .withColumn("latest", F.expr("max(nvl2(revenue, month_start, NULL)) OVER ()"))
    )
    return conform_to_schema(
        bridge.filter("month_start <= latest").fillna(0),
        """month_start date, previous_revenue decimal(28,4), volume_effect decimal(28,4), price_effect decimal(28,4),
        gained_revenue decimal(28,4), lost_revenue decimal(28,4), revenue decimal(28,4)""",
    )


def product_price_history(lines: DataFrame) -> DataFrame:
    """Build validity periods for each product's price, using the most frequent unit price in each month."""
    sales = completed(lines, "stock_code").withColumn(
        "month", month_start("invoice_date")
    )
    periods = build_validity_periods(sales, "stock_code", "month", "unit_price")
    return periods.withColumnRenamed("observed_dates", "selling_months")


def price_outliers(lines: DataFrame, factor: int = 5, min_sales: int = 10) -> DataFrame:
    """Find completed lines priced at least `factor` times above or below their product's exact lower median price."""
    sales = materialize(
        completed(lines, "stock_code").select(
            "staging_id", "stock_code", "quantity", "unit_price"
        )
    )
    price_counts = sales.groupBy("stock_code", "unit_price").agg(
        *alias_columns(sales="count(*)")
    )
    cumulative_counts = running(
        price_counts, ["stock_code"], ["unit_price"], {"at_most": running_sum("sales")}
    )
    totals = (
        cumulative_counts.groupBy("stock_code")
        .agg(*alias_columns(total="sum(sales)"))
        .filter(f"total >= {min_sales}")
    )
    median_candidates = lookup(
        cumulative_counts, totals, ["stock_code"], "inner"
    ).filter("2 * at_most >= total")
    medians = materialize(
        median_candidates.groupBy("stock_code").agg(
            *alias_columns(median_price="min(unit_price)")
        )
    )
    outlier_conditions = {
        "high": f"unit_price >= {factor} * median_price",
        "low": f"{factor} * unit_price <= median_price",
    }
    flagged = lookup(sales, medians, ["stock_code"], "inner").select(
        "*",
        *alias_columns(
            direction=first_matching_label(outlier_conditions),
            revenue_effect="quantity * (unit_price - median_price)",
        ),
    )
    return conform_to_schema(
        flagged.filter("direction IS NOT NULL"),
        """staging_id bigint, stock_code string, unit_price decimal(12,4), median_price decimal(12,4),
        direction string, revenue_effect decimal(28,4)""",
    )


def adjustment_valuation(lines: DataFrame) -> DataFrame:
    """Value stock losses at the product's latest prior selling price, since most are recorded with a zero price."""
    key_columns = ["staging_id", "stock_code", "invoice_date"]
    losses = lines.filter("transaction_status = 'Adjustment'").select(
        *key_columns, *alias_columns(lost_units="-bigint(quantity)")
    )
    sales = completed(lines, "stock_code").select(*key_columns, "unit_price")
    priced_losses = asof_join(
        losses,
        sales,
        ["stock_code"],
        "invoice_date",
        "staging_id",
        "sale",
        rows_are_few=True,
    )
    return priced_losses.select(
        *losses.columns,
        *alias_columns(
            last_price="sale.unit_price",
            lost_value="CAST(lost_units * sale.unit_price AS decimal(28,4))",
        ),
    )
