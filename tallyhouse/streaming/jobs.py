"""Streaming jobs over a landing folder. Run their writers nightly with `run_available_now` or continuously with `start`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.analysis.lines import (
    PURCHASE_KEY,
    cancelled,
    completed,
    with_net_revenue,
)
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import is_known, match_key, fill_unknown
from tallyhouse.layers.cleaned import classify_status, flag_quality, standardize_text
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.incremental import ingest_delivery
from tallyhouse.plans.ingest import to_staging_rows
from tallyhouse.plans.run import Run
from tallyhouse.schemas import FACT_TABLE, LINE_COLUMNS, QUARANTINE_TABLE, STAGING_TABLE
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_records import add_line_locations, split_records
from tallyhouse.sources.staging_csv import rejected_records, parse_records
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.lines import (
    EVENT_TIME_COLUMN,
    deduplicate_within_watermark,
    deduplicate_stream,
    group_invoices_within_batches,
    is_on_time,
    create_landing_reader,
    read_line_stream,
    with_event_time,
)
from tallyhouse.streaming.sinks import (
    batch_label,
    batch_writer,
    table_writer,
    watermarked_writer,
)

STREAMED_LINES_TABLE = "streamed_lines"
DAILY_REVENUE_TABLE = "daily_country_revenue"
LATE_LINES_TABLE = "late_lines"
INVOICE_HEADERS_TABLE = "invoice_headers"
UNLISTED_LINES_TABLE = "unlisted_lines"
UNLISTED_PRODUCTS_TABLE = "unlisted_products"
ALERTS_TABLE = "quick_cancellations"

# Salt buckets per (customer, product, day) join key. Cancellations are few, so they are replicated to every bucket.
ALERT_SALT_BUCKETS = 8

# A cancellation scans every bundled invoice for its customer and day, so skip bundling above this per-batch count.
MAX_BUNDLED_INVOICES = 4

_NET_REVENUE = "CAST(sum(net_revenue) AS decimal(28,4))"


def ingest_csv(
    warehouse: Warehouse, landing: str, file_id: Column | None = None
) -> list[DataStreamWriter]:
    """Ingest each CSV file exactly once, writing valid records to the staging table and quarantining the rest."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if warehouse.has_load(STAGING_TABLE, label):
            return
        records = materialize(parse_records(split_records(batch_df)))
        warehouse.append(QUARANTINE_TABLE, rejected_records(records), label=label)
        first_id = warehouse.next_row_id(STAGING_TABLE, "staging_id")
        warehouse.append(STAGING_TABLE, to_staging_rows(records, first_id), label=label)

    raw_lines = create_landing_reader(warehouse.spark).text(landing, lineSep="\n")
    return [
        batch_writer(
            add_line_locations(raw_lines, file_id),
            warehouse,
            STAGING_TABLE,
            process_batch,
        )
    ]


def extend_star(warehouse: Warehouse, landing: str) -> list[DataStreamWriter]:
    """Incrementally load new lines through every layer of an existing warehouse, with one run per micro-batch.

    Lines are deduplicated against the stored cleaned table, so the stream itself is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_delivery(Run(warehouse, f"star {batch_label(batch_id)}"), batch_df)

    return [
        batch_writer(
            read_line_stream(warehouse.spark, landing),
            warehouse,
            FACT_TABLE,
            process_batch,
        )
    ]


def _normalize_lines(raw_lines: DataFrame) -> DataFrame:
    return standardize_text(raw_lines, upper_case=True).select(*LINE_COLUMNS)


def clean_lines(warehouse: Warehouse, landing: str) -> list[DataStreamWriter]:
    """Uppercase and deduplicate lines, appending each on first arrival with its status and quality flag."""
    lines = deduplicate_stream(
        _normalize_lines(read_line_stream(warehouse.spark, landing))
    )
    return [
        table_writer(
            flag_quality(classify_status(lines)), warehouse, STREAMED_LINES_TABLE
        )
    ]


def track_daily_revenue(warehouse: Warehouse, landing: str) -> list[DataStreamWriter]:
    """Upsert net revenue per day and country. Route late and undated rows to a separate table."""
    raw_lines = read_line_stream(warehouse.spark, landing)
    on_time_lines = raw_lines.filter(is_on_time())
    lines = deduplicate_within_watermark(_normalize_lines(on_time_lines), raw_lines)
    daily_groups = with_net_revenue(classify_status(lines)).groupBy(
        F.window(EVENT_TIME_COLUMN, "1 day"),
        *alias_columns(
            sales_date="to_date(invoice_date)", country=fill_unknown("country")
        ),
    )
    aggregations = alias_columns(
        line_count="count(*)",
        cancelled_lines="count_if(transaction_status = 'Cancelled')",
        net_revenue=_NET_REVENUE,
    )
    revenue = daily_groups.agg(*aggregations).drop("window")
    return [
        watermarked_writer(
            revenue,
            on_time_lines,
            warehouse,
            DAILY_REVENUE_TABLE,
            ["sales_date", "country"],
        ),
        table_writer(raw_lines.filter(~is_on_time()), warehouse, LATE_LINES_TABLE),
    ]


def track_invoices(warehouse: Warehouse, landing: str) -> list[DataStreamWriter]:
    """Upsert one header per invoice as its lines arrive, with no limit on lateness."""
    invoice_lines = _normalize_lines(read_line_stream(warehouse.spark, landing)).filter(
        "invoice_no IS NOT NULL"
    )
    aggregations = alias_columns(
        line_count="count(*)",
        units="coalesce(sum(quantity), 0)",
        net_revenue=_NET_REVENUE,
        first_time="min(invoice_date)",
        last_time="max(invoice_date)",
    )
    headers = (
        with_net_revenue(classify_status(deduplicate_stream(invoice_lines)))
        .groupBy("invoice_no")
        .agg(*aggregations)
    )
    return [table_writer(headers, warehouse, INVOICE_HEADERS_TABLE, ["invoice_no"])]


def watch_unlisted_products(
    warehouse: Warehouse, landing: str, dim_product: DataFrame
) -> list[DataStreamWriter]:
    """Track streamed stock codes that are missing from `dim_product`, and when each was first seen.

    The result is aggregated from a stored table of distinct unmatched lines, so the stream is stateless.
    When the job is rebuilt with a dimension that contains a code, that code's lines and summary row are removed.
    """
    known_codes = materialize(
        dim_product.select(*alias_columns(stock_code=match_key("stock_code")))
        .dropna()
        .distinct()
    )
    lines = read_line_stream(warehouse.spark, landing).select(
        *alias_columns(stock_code=match_key("stock_code")),
        "imported_at",
        "staging_id",
        "description",
    )
    aggregations = alias_columns(
        line_count="count(*)",
        first_imported_at="min(imported_at)",
        first_description="min(struct(imported_at, staging_id, description)).description",
    )

    def refresh_tables(*new_batches: DataFrame) -> None:
        candidates = union_by_name(
            [warehouse.read(UNLISTED_LINES_TABLE), *new_batches]
        ).filter("stock_code IS NOT NULL")
        unmatched = warehouse.replace(
            UNLISTED_LINES_TABLE,
            lookup(candidates, known_codes, ["stock_code"], "left_anti").distinct(),
        )
        warehouse.replace(
            UNLISTED_PRODUCTS_TABLE, unmatched.groupBy("stock_code").agg(*aggregations)
        )

    warehouse.create(UNLISTED_LINES_TABLE, lines)
    refresh_tables()
    return [
        batch_writer(
            lines,
            warehouse,
            UNLISTED_PRODUCTS_TABLE,
            lambda batch_df, _: refresh_tables(batch_df),
        )
    ]


def _bundle_and_salt_sales(sales: DataFrame) -> DataFrame:
    """Group sales into `stock_codes` arrays and add a `salt`: 0 for a bundled invoice, nonzero for a single line."""
    can_bundle = f"customer_invoices <= {MAX_BUNDLED_INVOICES}"
    bundle_expr = f"explode(if({can_bundle}, array(stock_codes), transform(stock_codes, code -> array(code))))"
    salt_expr = f"if(size(stock_codes) > 1, 0, 1 + pmod(hash(invoice_no, invoice_date), {ALERT_SALT_BUCKETS - 1}))"
    bundled_sales = (
        group_invoices_within_batches(sales)
        .withColumn("stock_codes", F.expr(bundle_expr))
        .drop("customer_invoices")
    )
    return bundled_sales.withColumn("salt", F.expr(salt_expr))


def alert_quick_cancellations(
    warehouse: Warehouse, landing: str
) -> list[DataStreamWriter]:
    """Append an alert for each sale cancelled by its customer within 24 hours, regardless of arrival order."""
    raw_lines = read_line_stream(warehouse.spark, landing)
    on_time_lines = raw_lines.filter(is_on_time())
    lines = classify_status(
        _normalize_lines(on_time_lines).filter(is_known(*PURCHASE_KEY))
    )
    event_columns = [*PURCHASE_KEY, "invoice_no", "invoice_date"]
    # Sales far outnumber alerts, so it is cheaper to drop their remaining duplicates after the join.
    sales = with_event_time(_bundle_and_salt_sales(completed(lines)))
    cancellations = deduplicate_within_watermark(
        cancelled(lines).select(*event_columns), raw_lines
    )

    # Include the sale date and a salt in the join key to spread skewed (customer, product) keys across tasks.
    day_expr = "to_date(invoice_date)"
    sales = sales.select(
        "*",
        *alias_columns(sale_day=day_expr, product="if(salt = 0, '', stock_codes[0])"),
    )
    cancellations = cancellations.withColumn(
        "sale_day", F.expr(f"explode(array({day_expr}, {day_expr} - 1))")
    )
    cancellations = cancellations.withColumn(
        "salt", F.explode(F.lit(list(range(ALERT_SALT_BUCKETS))))
    )
    cancellations = cancellations.withColumn(
        "product", F.expr("if(salt = 0, '', stock_code)")
    )
    join_conditions = [
        *(
            f"sale.{key} = cancel.{key}"
            for key in ("customer_id", "product", "sale_day", "salt")
        ),
        "array_contains(sale.stock_codes, cancel.stock_code)",
        "(cancel.invoice_date BETWEEN sale.invoice_date AND sale.invoice_date + INTERVAL 24 HOURS) IS TRUE",
        # A looser time range on the watermarked columns lets Spark evict old rows from the join state.
        f"cancel.{EVENT_TIME_COLUMN} >= sale.{EVENT_TIME_COLUMN}",
        f"cancel.{EVENT_TIME_COLUMN} <= sale.{EVENT_TIME_COLUMN} + INTERVAL 2 DAYS",
    ]
    matches = sales.alias("sale").join(
        cancellations.alias("cancel"), F.expr(" AND ".join(join_conditions))
    )
    alert_columns = alias_columns(
        sale_invoice_no="sale.invoice_no",
        sale_time="sale.invoice_date",
        cancel_invoice_no="cancel.invoice_no",
        cancel_time="cancel.invoice_date",
    )
    alerts = matches.select(
        "sale.customer_id",
        "cancel.stock_code",
        *alert_columns,
        f"sale.{EVENT_TIME_COLUMN}",
    ).dropDuplicates()
    return [
        watermarked_writer(
            alerts.drop(EVENT_TIME_COLUMN), on_time_lines, warehouse, ALERTS_TABLE
        )
    ]
