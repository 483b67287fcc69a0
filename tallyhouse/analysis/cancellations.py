"""Match cancellations to the sales they reverse. A cancellation references only a customer and product, not a sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import PURCHASE_KEY, cancelled, completed
from tallyhouse.functions.calendar import month_start, seconds_between
from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.text import null_if_unknown, is_known
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.ordered import running, running_max, running_min, running_sum
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize


def _with_latest_sale(lines: DataFrame, measure: str) -> DataFrame:
    """As-of join each cancellation and its `measure` to the customer's latest prior `sale` of the same product."""
    columns = [*PURCHASE_KEY, "invoice_date", "staging_id", measure]
    cancellations = cancelled(lines).select(*columns)
    sales = completed(lines, *PURCHASE_KEY).select(*columns)
    return asof_join(
        cancellations,
        sales,
        PURCHASE_KEY,
        "invoice_date",
        "staging_id",
        "sale",
        rows_are_few=True,
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each cancellation to the customer's latest prior purchase of the product and compare quantities."""
    matched = _with_latest_sale(lines, "quantity")
    outcome_conditions = {
        "unidentified": ~is_known(*PURCHASE_KEY),
        "no_sale": "sale IS NULL",
        "irregular": "quantity IS NULL OR quantity >= 0",
        "full": "quantity = -sale.quantity",
        "partial": "quantity > -sale.quantity",
    }
    return matched.select(
        *alias_columns(
            cancel_staging_id="staging_id",
            sale_staging_id="sale.staging_id",
            lag_seconds=seconds_between(
                F.col("sale.invoice_date"), F.col("invoice_date")
            ),
            outcome=first_matching_label(outcome_conditions, "excess"),
        )
    )


def cancellations_by_sale_month(lines: DataFrame) -> DataFrame:
    """Aggregate cancellations by the month of the original sale and the number of months since that sale.

    Net revenue records a cancellation when it occurs, so recent months are overstated. `share_so_far`, the cumulative
    cancelled value divided by the month's sales to known customers, indicates how much cancellation to expect.
    """
    matched = _with_latest_sale(lines, "cancelled_value").filter("sale IS NOT NULL")
    sale_month = month_start("sale.invoice_date")
    cancel_month = month_start("invoice_date")
    grain = alias_columns(
        sale_month=sale_month,
        months_later=F.months_between(cancel_month, sale_month).cast("int"),
    )
    cancellation_totals = matched.groupBy(*grain).agg(
        *alias_columns(
            cancelled_lines="count(*)",
            cancelled_value="CAST(coalesce(sum(cancelled_value), 0) AS decimal(28,4))",
        )
    )
    sales_by_month = completed(lines, *PURCHASE_KEY).groupBy(
        *alias_columns(sale_month=month_start("invoice_date"))
    )
    joined = cancellation_totals.join(
        sales_by_month.agg(*alias_columns(sold="sum(transaction_value)")), "sale_month"
    )
    cumulative_cancelled = (
        "sum(cancelled_value) OVER (PARTITION BY sale_month ORDER BY months_later)"
    )
    return joined.withColumn("share_so_far", ratio(cumulative_cancelled, "sold")).drop(
        "sold"
    )


def allocate_cancelled_units(lines: DataFrame) -> DataFrame:
    """Allocate cancelled units to earlier sales in FIFO order, capped at each sale's quantity.

    For each customer and product, a sale covers an interval of the cumulative units sold. Each cancellation
    covers the next unallocated interval, capped at the units sold so far; any excess is discarded rather than
    carried forward. Allocations are the overlaps between sale and cancellation intervals. These are derived
    from running totals, which avoids joining sales to cancellations they do not overlap.
    """
    is_return = "transaction_status = 'Cancelled' AND quantity < 0"
    known_lines = lines.filter(is_known(*PURCHASE_KEY))
    return_keys = materialize(
        known_lines.filter(is_return).select(*PURCHASE_KEY).distinct()
    )
    movements = prefilter_by_keys(
        known_lines.filter(f"transaction_status = 'Completed' OR {is_return}"),
        return_keys,
    )
    event_columns = alias_columns(units="bigint(quantity)", is_return=is_return)
    events = materialize(
        movements.select(
            *PURCHASE_KEY, "invoice_date", "staging_id", "unit_price", *event_columns
        )
    )
    hot_keys = HotKeys.find(events, PURCHASE_KEY)
    event_order = ["invoice_date", "is_return", "staging_id"]

    total_aggs = {
        "sold": running_sum("greatest(units, 0)"),
        "asked": running_sum("greatest(-units, 0)"),
    }
    running_totals = running(
        events, PURCHASE_KEY, event_order, total_aggs, hot=hot_keys
    )
    min_balance_agg = {"lowest_balance": running_min("sold - asked")}
    intervals = (
        running(
            running_totals,
            PURCHASE_KEY,
            event_order,
            min_balance_agg,
            include_current=False,
            hot=hot_keys,
        )
        .withColumn(
            "start",
            F.expr(
                "if(is_return, asked + units + least(lowest_balance, 0), sold - units)"
            ),
        )
        .withColumn("stop", F.expr("least(start + abs(units), sold)"))
        .filter("start < stop")
        .select(*PURCHASE_KEY, "staging_id", "unit_price", "is_return", "start", "stop")
    )

    # Every overlap begins at an interval start, so each row only needs the latest sale and cancellation intervals.
    latest_interval_aggs = {
        "sale": running_max(
            "if(is_return, NULL, struct(stop, staging_id, unit_price))"
        ),
        "cancel": running_max("if(is_return, struct(stop, staging_id), NULL)"),
    }
    overlaps = running(
        intervals,
        PURCHASE_KEY,
        ["start", "is_return"],
        latest_interval_aggs,
        hot=hot_keys,
    )
    overlap_units = "(least(sale.stop, cancel.stop) - start)"
    return overlaps.filter("sale.stop > start AND cancel.stop > start").select(
        *alias_columns(
            cancel_staging_id="cancel.staging_id",
            sale_staging_id="sale.staging_id",
            units=overlap_units,
            reversed_revenue=f"CAST({overlap_units} * sale.unit_price AS decimal(28,4))",
        )
    )


def product_cancellation_rates(lines: DataFrame) -> DataFrame:
    """Compute cancellation metrics per product. `rate_index` is its unit cancellation rate over the overall rate."""
    is_cancelled = "transaction_status = 'Cancelled'"
    transactions = lines.filter(
        f"transaction_status = 'Completed' OR {is_cancelled}"
    ).filter(is_known("stock_code"))
    aggregates = alias_columns(
        units_sold=f"sum(if({is_cancelled}, 0, quantity))",
        units_cancelled=f"coalesce(sum(if({is_cancelled}, abs(bigint(quantity)), 0)), 0)",
        cancelled_value="CAST(coalesce(sum(cancelled_value), 0) AS decimal(28,4))",
        cancelling_customers=F.count_distinct(
            F.when(F.expr(is_cancelled), null_if_unknown("customer_id"))
        ),
    )
    products = materialize(transactions.groupBy("stock_code").agg(*aggregates))
    overall_rate = products.agg(
        ratio("sum(units_cancelled)", "sum(units_sold)")
    ).scalar()
    product_rates = products.withColumn(
        "unit_rate", ratio("units_cancelled", "units_sold")
    )
    return product_rates.withColumn(
        "rate_index", F.try_divide("unit_rate", overall_rate)
    )
