"""Write the line-level layers, each with a storage layout optimized for its query patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import is_known
from tallyhouse.layers.dimensions import DIMENSION_TABLES, UNKNOWN_KEY
from tallyhouse.operators.frames import (
    conform_to_schema,
    row_count,
    merge_summaries,
    union_by_name,
)
from tallyhouse.plans.run import Check, Checks, Run
from tallyhouse.schemas import FACT_TABLE
from tallyhouse.storage.layout import LAYOUTS, MONTH_COLUMN
from tallyhouse.storage.warehouse import Warehouse

# The lookups that the fact table's layout is optimized for, mapped to their filter columns.
FACT_LOOKUPS = {
    "invoice": ("invoice_no_upper",),
    "day_status": (MONTH_COLUMN, "date_key", "transaction_status"),
    "customer_month": (MONTH_COLUMN, "customer_key"),
    "product_month": (MONTH_COLUMN, "product_key"),
}


def _is_partitioned_by_month(warehouse: Warehouse, table: str) -> bool:
    return (
        warehouse.exists(table)
        and warehouse.version(table).partition_by == MONTH_COLUMN
    )


def check_row_count_preserved(before: DataFrame, after: DataFrame) -> Check:
    """Build a check that applying a layout preserves the row count."""
    counts = merge_summaries(
        row_count(before, "rows_before"), row_count(after, "rows_after")
    )
    return Check("the layout keeps every row", counts, "rows_before = rows_after")


def compact_table(run: Run, table: str) -> DataFrame:
    """Rewrite a layer in its layout to compact the small files left by appends, and verify the row count."""
    df = run.warehouse.read(table)
    layout = LAYOUTS[table]
    verify = run.verifier(table, lambda stored: [check_row_count_preserved(df, stored)])
    run.warehouse.rewrite(table, layout.arrange(df), verify=verify, **layout.storage)
    return run.warehouse.read(table)


def replace_layer(
    run: Run,
    table: str,
    df: DataFrame,
    checks: Checks | None = None,
    *,
    clustered: bool = False,
) -> DataFrame:
    """Overwrite a layer using its layout, provided that `checks` pass. See `Layout.arrange` for `clustered`."""
    layout = LAYOUTS[table]
    verify = run.verifier(table, checks) if checks else None
    dimension_tables = DIMENSION_TABLES if table == FACT_TABLE else ()
    return run.warehouse.replace(
        table,
        layout.arrange(df, clustered),
        label=run.id,
        verify=verify,
        built_against=dimension_tables,
        **layout.storage,
    )


def append_to_layer(
    run: Run, table: str, df: DataFrame, checks: Checks | None = None
) -> DataFrame:
    """Idempotently append a run's rows in the layer's layout, provided that `checks` pass; return the stored rows."""
    if _is_partitioned_by_month(run.warehouse, table):
        df = LAYOUTS[table].arrange(df)
    verify = run.verifier(table, checks) if checks else None
    dimension_tables = DIMENSION_TABLES if table == FACT_TABLE else ()
    run.warehouse.append(
        table, df, label=run.id, verify=verify, built_against=dimension_tables
    )
    return run.warehouse.read_loads(table, run.id)


def probe_fact_layout(fact: DataFrame) -> DataFrame:
    """Run the four `FACT_LOOKUPS` on a fact table stored in its layout.

    Filter values come from the latest completed sale with a known customer, product and invoice number.
    """
    schema = "lookup string, line_count bigint, net_revenue decimal(28,4)"
    is_identified_sale = f"is_completed = 1 AND customer_key != {UNKNOWN_KEY} AND product_key != {UNKNOWN_KEY}"
    sales = fact.filter(is_identified_sale).filter(is_known("invoice_no_upper"))
    filter_columns = sorted(
        {name for columns in FACT_LOOKUPS.values() for name in columns}
    )
    latest_sale = (
        sales.orderBy(F.desc("invoice_datetime"), F.desc("source_staging_id"))
        .select(*filter_columns)
        .first()
    )
    if latest_sale is None:
        return fact.sparkSession.createDataFrame([], schema)
    results = []
    for lookup_name, columns in FACT_LOOKUPS.items():
        lines = fact
        for name in columns:
            lines = lines.filter(F.col(name) == latest_sale[name])
        aggregations = alias_columns(
            lookup=F.lit(lookup_name),
            line_count="count(*)",
            net_revenue="coalesce(sum(net_revenue), 0)",
        )
        results.append(lines.agg(*aggregations))
    return conform_to_schema(union_by_name(results), schema)
