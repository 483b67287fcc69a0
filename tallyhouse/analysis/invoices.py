"""Invoice-level summaries and stratified sampling for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import match_key, fill_unknown
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import running, running_sum


def invoice_summary(lines: DataFrame) -> DataFrame:
    """Build one header row per invoice number. `is_mixed` flags invoices with conflicting customers or countries."""
    invoice_lines = lines.filter("invoice_no IS NOT NULL")
    # String aggregates force a sort in Spark, so pre-aggregate with the strings in the grouping key to reduce rows.
    buyer_totals = invoice_lines.groupBy("invoice_no", "customer_id", "country").agg(
        *alias_columns(
            first_id="min(staging_id)",
            first_time="min(invoice_date)",
            lines="count(*)",
            units="sum(quantity)",
            net="sum(net_revenue)",
            is_cancelled="bool_or(transaction_status = 'Cancelled')",
        )
    )
    headers = buyer_totals.groupBy("invoice_no").agg(
        *alias_columns(
            invoice_time="min(first_time)",
            customer_id="min_by(customer_id, nvl2(customer_id, first_id, NULL))",
            country="min_by(country, nvl2(country, first_id, NULL))",
            line_count="sum(lines)",
            units="coalesce(sum(units), 0)",
            net_revenue="sum(net)",
            is_cancellation="bool_or(is_cancelled)",
            is_mixed="(min(customer_id) != max(customer_id) OR min(country) != max(country)) IS TRUE",
        )
    )
    product_counts = invoice_lines.groupBy("invoice_no").agg(
        *alias_columns(products="count(DISTINCT stock_code)")
    )
    return conform_to_schema(
        headers.join(product_counts, "invoice_no"),
        """invoice_no string, invoice_time timestamp_ntz, customer_id string, country string, line_count bigint,
        products bigint, units bigint, net_revenue decimal(28,4), is_cancellation boolean, is_mixed boolean""",
    )


def stratified_invoice_sample(
    staging: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one in every `sampling_interval` raw invoices per country, rounding the sample size up.

    Invoices are selected in order of a seeded hash of the invoice number, so the sample is deterministic and
    independent of date and size. An invoice with multiple countries is assigned to the one that sorts first.
    """
    invoices = (
        staging.groupBy(
            *alias_columns(
                invoice_no=match_key("invoice_no"), country=match_key("country")
            )
        )
        .agg(*alias_columns(raw_rows="count(*)"))
        .filter("invoice_no IS NOT NULL")
        .groupBy("invoice_no")
        .agg(
            *alias_columns(
                country=fill_unknown(F.min("country")), raw_rows="sum(raw_rows)"
            )
        )
        .withColumn("lot", F.expr(f"xxhash64({seed}, invoice_no)"))
    )
    ranked = running(
        invoices, ["country"], ["lot", "invoice_no"], {"turn": running_sum("1")}
    )
    country_counts = ranked.groupBy("country").agg(
        *alias_columns(country_invoices="count(*)")
    )
    sampled = lookup(ranked, country_counts, ["country"]).filter(
        f"(turn - 1) * {sampling_interval} < country_invoices"
    )
    return sampled.select("invoice_no", "country", "raw_rows", "country_invoices")


def get_invoice_lines(staging: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return all staging rows for the given `invoices`, which should be a stored or materialized DataFrame."""
    with_join_key = staging.withColumn("invoice", match_key("invoice_no"))
    return lookup(
        with_join_key,
        invoices.select(*alias_columns(invoice="invoice_no")),
        ["invoice"],
        "left_semi",
    ).drop("invoice")
