"""Completeness and timeliness checks: missing invoices and lines that arrive after month-end close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import strip_invisible_chars
from tallyhouse.layers.analytics import revenue_measures
from tallyhouse.layers.cleaned import classify_status, standardize_text
from tallyhouse.operators.frames import conform_to_schema, union_by_name
from tallyhouse.operators.ordered import running, running_max
from tallyhouse.schemas import LINE_COLUMNS
from tallyhouse.scratch import materialize

# An invoice number is an optional letter prefix for its type, then a serial number from a sequence shared by all types.
_SERIAL_NUMBER_PATTERN = r"^[A-Z]*([0-9]+)\z"


def invoice_number_gaps(cleaned: DataFrame) -> DataFrame:
    """Find gaps in the invoice serial number sequence, which may indicate missing invoices.

    `issued_after` and `issued_before` are the timestamps of the two adjacent invoices and bound the period to search.
    Invisible characters in an invoice number are ignored. A number that still cannot be parsed may account for a
    gap, so it is returned in its own row as `unreadable_number`, with its earliest and latest timestamps.
    """
    by_invoice = cleaned.filter("invoice_no IS NOT NULL").groupBy(
        *alias_columns(number=strip_invisible_chars(F.upper("invoice_no")))
    )
    serial = F.regexp_extract("number", _SERIAL_NUMBER_PATTERN, 1).try_cast("bigint")
    time_bounds = alias_columns(
        issued_after="min(invoice_date)", issued_before="max(invoice_date)"
    )
    invoices = materialize(by_invoice.agg(*time_bounds).withColumn("serial", serial))
    issued_serials = (
        invoices.filter("serial IS NOT NULL")
        .groupBy("serial")
        .agg(*alias_columns(time="min(issued_after)"))
    )
    running_aggs = {"previous": running_max("struct(serial, time)")}
    with_previous = running(
        issued_serials,
        group_by=[],
        order_by=["serial"],
        aggregates=running_aggs,
        include_current=False,
    )
    gaps = with_previous.filter("serial > previous.serial + 1").select(
        *alias_columns(
            first_missing="previous.serial + 1",
            last_missing="serial - 1",
            missing_invoices="serial - previous.serial - 1",
            issued_after="previous.time",
            issued_before="time",
        )
    )
    unparseable = (
        invoices.filter("serial IS NULL")
        .drop("serial")
        .withColumnRenamed("number", "unreadable_number")
    )
    return union_by_name([gaps, unparseable])


def revenue_after_close(staging: DataFrame, grace_days: int = 3) -> DataFrame:
    """Return each month's net revenue at close and the subsequent change from late-arriving lines.

    A month closes `grace_days` after its last day. Duplicate lines use their earliest import date, so a
    redelivery is never counted as late.
    """
    lines = standardize_text(staging, upper_case=True).filter(
        "invoice_date IS NOT NULL"
    )
    first_arrivals = lines.groupBy(*LINE_COLUMNS).agg(
        *alias_columns(arrived_on="to_date(min(imported_at))")
    )
    is_late = f"arrived_on > last_day(to_date(invoice_date)) + {grace_days}"
    agg_exprs = alias_columns(
        net_at_close=f"coalesce(sum(net_revenue) FILTER (WHERE NOT {is_late}), 0)",
        late_lines=f"count_if({is_late})",
        late_net=f"coalesce(sum(net_revenue) FILTER (WHERE {is_late}), 0)",
        net_revenue="coalesce(sum(net_revenue), 0)",
        last_changed_on="max(arrived_on)",
    )
    by_month = revenue_measures(classify_status(first_arrivals)).groupBy(
        *alias_columns(month_start=month_start("invoice_date"))
    )
    return conform_to_schema(
        by_month.agg(*agg_exprs),
        """month_start date, net_at_close decimal(28,4), late_lines bigint, late_net decimal(28,4),
        net_revenue decimal(28,4), last_changed_on date""",
    )
