"""Backfill facts from a legacy warehouse into the star schema so that reports cover the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import match_key, tidy
from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import to_cleaned_rows
from tallyhouse.layers.dimensions import Dimensions
from tallyhouse.layers.fact import build_fact_sales, with_dimension_values
from tallyhouse.operators.frames import row_count, merge_summaries
from tallyhouse.operators.joins import equi_join
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.incremental import (
    extend_dimensions,
    check_foreign_keys,
    require_no_unfinished_runs,
)
from tallyhouse.plans.layout import append_to_layer
from tallyhouse.plans.refresh import read_star
from tallyhouse.plans.run import Check, Run
from tallyhouse.schemas import CLEANED_TABLE, FACT_TABLE
from tallyhouse.scratch import materialize
from tallyhouse.storage.layout import LAYOUTS, filter_month_partitions

BACKFILL_STEP = "Backfill earlier facts"
UNDATED_TABLE = "undated_prior_facts"
LINEAGE_TABLE = "backfilled_keys"

# Deduplication key for facts. Descriptions are excluded because they are not stored in the fact table.
_CONTENT_COLUMNS = [
    "invoice_no",
    "invoice_date",
    "quantity",
    "unit_price",
    "stock_code",
    "customer_id",
    "country",
]


def _facts_to_lines(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    lines = with_dimension_values(fact, dimensions).withColumn(
        "invoice_no", match_key("invoice_no")
    )
    return lines.withColumnsRenamed(
        {"invoice_datetime": "invoice_date", "country_name": "country"}
    )


def _deduplicate_prior_lines(
    run: Run, prior_facts: DataFrame, prior_dimensions: Dimensions
) -> DataFrame:
    """Deduplicate the dated prior facts, adding a `copies` count and an `is_stored` flag for lines already loaded."""
    aggregations = alias_columns(
        prior_sales_key="min(sales_key)",
        copies="count(*)",
        product_description=tidy(F.min("product_description")),
    )
    lines = materialize(
        _facts_to_lines(prior_facts.dropna(subset="invoice_datetime"), prior_dimensions)
        .groupBy(*_CONTENT_COLUMNS)
        .agg(*aggregations)
    )
    current_facts, current_dimensions = read_star(run.warehouse)
    stored_lines = (
        _facts_to_lines(
            filter_month_partitions(
                current_facts, LAYOUTS[CLEANED_TABLE].months_of(lines)
            ),
            current_dimensions,
        )
        .select(*_CONTENT_COLUMNS)
        .distinct()
    )
    joined = equi_join(
        lines,
        stored_lines.withColumn("is_stored", F.lit(True)),
        _CONTENT_COLUMNS,
        "left",
        null_safe=True,
    )
    return materialize(joined.fillna({"is_stored": False}))


def _append_facts(
    run: Run, prior_facts: DataFrame, prior_dimensions: Dimensions
) -> None:
    warehouse = run.warehouse
    undated_facts = warehouse.replace(
        UNDATED_TABLE, prior_facts.filter("invoice_datetime IS NULL")
    )
    lines = _deduplicate_prior_lines(run, prior_facts, prior_dimensions)
    min_sales_key = (
        warehouse.read(FACT_TABLE).selectExpr("least(min(sales_key), 0)").first()[0]
    )
    numbered = number_rows(
        lines.filter("NOT is_stored"), "place", ["prior_sales_key", *_CONTENT_COLUMNS]
    )
    keyed_lines = numbered.withColumns(
        {
            "sales_key": min_sales_key - F.col("place"),
            "staging_id": F.lit(None).cast("bigint"),
        }
    )
    warehouse.append(
        LINEAGE_TABLE, keyed_lines.select("sales_key", "prior_sales_key"), label=run.id
    )
    analytics = build_analytics(to_cleaned_rows(keyed_lines, "sales_key"))
    extended_dimensions = extend_dimensions(run, analytics)

    def build_backfill_checks(appended_facts: DataFrame) -> list[Check]:
        counts = merge_summaries(
            row_count(prior_facts, "prior_rows"),
            row_count(appended_facts, "appended_rows"),
            lines.agg(
                *alias_columns(
                    duplicate_rows="coalesce(sum(copies - int(NOT is_stored)), 0)"
                )
            ),
            row_count(undated_facts, "undated_rows"),
        )
        counts_reconcile = "appended_rows + duplicate_rows + undated_rows = prior_rows"
        return [
            check_foreign_keys(appended_facts, extended_dimensions),
            Check("every earlier fact is accounted for", counts, counts_reconcile),
        ]

    append_to_layer(
        run,
        FACT_TABLE,
        build_fact_sales(analytics, extended_dimensions),
        build_backfill_checks,
    )


def backfill_history(
    run: Run, prior_facts: DataFrame, prior_dimensions: Dimensions
) -> DataFrame:
    """Append the `prior_facts`, keyed against `prior_dimensions`, that are missing from the star schema.

    Surrogate keys are remapped by natural key, and dates and measures are recomputed. Undated facts are quarantined.
    New sales keys are negative and decreasing, so they cannot collide with later batches. Backfilled lines have no
    staging row, so rerun the backfill after a rebuild. Returns the appended facts with their dimension values
    and `prior_sales_key`.
    """
    warehouse = run.warehouse
    if not run.has_loaded(FACT_TABLE):
        require_no_unfinished_runs(run)
        _append_facts(run, prior_facts, prior_dimensions)
    appended_facts = warehouse.read_loads(FACT_TABLE, run.id)
    run.log(BACKFILL_STEP, prior_facts, appended_facts)
    lineage = warehouse.read_loads(LINEAGE_TABLE, run.id)
    return with_dimension_values(appended_facts, read_star(warehouse)[1]).join(
        lineage, "sales_key"
    )
