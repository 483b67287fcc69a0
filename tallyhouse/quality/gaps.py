"""Data quality checks beyond cleaning: sales gaps, recoverable customer IDs and near-duplicate dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import null_if_unknown, strip_invisible_chars
from tallyhouse.layers.dimensions import TEXT_DIMENSIONS
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize


def sales_gaps(cleaned_df: DataFrame) -> DataFrame:
    """Return each date range without a completed sale, which may indicate a closure or a missing load.

    A gap is `usually_closed` if it only covers days of the week with under half as many sales dates as the most active one.
    """
    sales_df = cleaned_df.filter(
        "transaction_status = 'Completed' AND invoice_date IS NOT NULL"
    )
    sales_dates_df = sales_df.select(
        *alias_columns(day="to_date(invoice_date)")
    ).distinct()
    weekday_counts_expr = ", ".join(
        f"count_if(weekday(day) = {weekday}) OVER ()" for weekday in range(7)
    )
    gaps_df = sales_dates_df.select(
        *alias_columns(
            first_day="day + 1",
            last_day="lead(day) OVER (ORDER BY day) - 1",
            open_days=f"array({weekday_counts_expr})",
        )
    )
    usually_closed_expr = "forall(sequence(first_day, last_day), day -> 2 * open_days[weekday(day)] < array_max(open_days))"
    metric_columns = alias_columns(
        days="datediff(last_day, first_day) + 1", usually_closed=usually_closed_expr
    )
    return gaps_df.filter("first_day <= last_day").select(
        "first_day", "last_day", *metric_columns
    )


def recover_customer_ids(cleaned_df: DataFrame) -> DataFrame:
    """Return lines missing a customer ID, filled with the uppercased ID of their invoice's only known customer.

    A customer ID of "unknown" is treated as null: it is never used as a fill value and can itself be filled.
    """
    lines_df = cleaned_df.filter("invoice_no IS NOT NULL").select(
        "source_staging_id",
        *alias_columns(
            invoice_no="upper(invoice_no)",
            customer_id=null_if_unknown(F.upper("customer_id")),
        ),
    )
    invoice_customers_df = materialize(
        lines_df.select("invoice_no", "customer_id")
        .distinct()
        .groupBy("invoice_no")
        .agg(
            *alias_columns(
                owner="min(customer_id)",
                named_buyers="count(customer_id)",
                buyers="count(*)",
            )
        )
        .filter("named_buyers = 1 AND buyers = 2")
        .select("invoice_no", *alias_columns(customer_id="owner"))
    )
    missing_customer_df = materialize(
        lines_df.filter("customer_id IS NULL").drop("customer_id")
    )
    return lookup(missing_customer_df, invoice_customers_df, ["invoice_no"], "inner")


def lookalike_members(cleaned_df: DataFrame) -> DataFrame:
    """Find products, customers and countries that differ from a more frequent one only in accents or invisible characters.

    The warehouse stores these as separate dimension members, so each one may wrongly split a total in the reports.
    """
    values_df = cleaned_df.select(
        *alias_columns(
            **{dim.name: F.upper(dim.line_column) for dim in TEXT_DIMENSIONS}
        )
    )
    members_df = materialize(
        values_df.unpivot([], values_df.columns, "dimension", "member")
        .dropna()
        .groupBy("dimension", "member")
        .agg(*alias_columns(line_count="count(*)"))
    )
    normalized_df = members_df.withColumn(
        "look", F.collate(strip_invisible_chars("member"), "UNICODE_CI_AI")
    )
    most_frequent_df = normalized_df.groupBy("dimension", "look").agg(
        *alias_columns(likely_member="min(struct(-line_count, member)).member")
    )
    return (
        normalized_df.join(most_frequent_df, ["dimension", "look"])
        .filter("member != likely_member")
        .drop("look")
    )
