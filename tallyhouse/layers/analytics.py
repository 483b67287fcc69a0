"""The analytics layer: cleaned lines enriched with revenue measures, calendar features and indicator columns."""

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import day_name, month_name, weekend_flag
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.layers.cleaned import DEFAULT_STATUS, STATUS_RULES
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.schemas import ANALYTICS_SCHEMA

# Maps each revenue measure to its amount expression and contributing statuses. Other statuses contribute zero.
# Net revenue is signed, so it differs from completed minus cancelled when a cancellation has a positive value.
REVENUE_RULES = {
    "completed_revenue": ("transaction_value", ["Completed"]),
    "cancelled_value": ("abs(transaction_value)", ["Cancelled"]),
    "adjustment_value": ("abs(transaction_value)", ["Adjustment"]),
    "net_revenue": ("transaction_value", ["Completed", "Cancelled"]),
}


def revenue_measures(lines: DataFrame) -> DataFrame:
    """Add the exact `transaction_value` and its derived revenue measures to classified lines."""
    measures = {
        name: f"if(transaction_status IN ({', '.join(map(repr, statuses))}), {amount}, 0)"
        for name, (amount, statuses) in REVENUE_RULES.items()
    }
    return lines.select(
        "*", *alias_columns(transaction_value="quantity * unit_price")
    ).select("*", *alias_columns(**measures))


def calendar_features(lines: DataFrame, time: str = "invoice_date") -> DataFrame:
    """Add date parts from a timezone-naive timestamp. Uses the calendar year, even for ISO week 52 in January."""
    return lines.select(
        "*",
        *alias_columns(
            invoice_date_only=f"to_date({time})",
            sales_year=f"year({time})",
            sales_quarter=f"quarter({time})",
            sales_month=f"month({time})",
            sales_month_name=month_name(time),
            sales_week=f"weekofyear({time})",
            sales_day=f"dayofmonth({time})",
            sales_day_name=day_name(time),
            sales_hour=f"hour({time})",
            is_weekend=weekend_flag(time),
        ),
    )


def status_indicators(lines: DataFrame) -> DataFrame:
    """Add a 0/1 indicator column per status, such as `is_completed`, that reports can sum."""
    statuses = [*STATUS_RULES, DEFAULT_STATUS]
    flags = {
        f"is_{status.lower()}": f"tinyint(transaction_status = '{status}')"
        for status in statuses
    }
    return lines.select("*", *alias_columns(**flags))


def customer_indicator(lines: DataFrame) -> DataFrame:
    """Add `has_customer_id`, which is 0 for guest purchases."""
    return lines.select(
        "*", *alias_columns(has_customer_id="tinyint(isnotnull(customer_id))")
    )


def build_analytics(cleaned_df: DataFrame) -> DataFrame:
    """Build one analytics row per cleaned row, without a shuffle. Numeric overflow fails the job."""
    enriched_df = (
        cleaned_df.transform(revenue_measures)
        .transform(calendar_features)
        .transform(status_indicators)
        .transform(customer_indicator)
    )
    lineage_cols = alias_columns(
        analytics_id="cleaned_id",
        source_cleaned_id="cleaned_id",
        created_at="current_timestamp()",
    )
    return conform_to_schema(enriched_df.select("*", *lineage_cols), ANALYTICS_SCHEMA)
