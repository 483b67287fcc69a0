"""Roll back faulty nightly loads from a warehouse, overwriting only the affected month partitions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import to_cleaned_rows, standardize_text
from tallyhouse.layers.fact import build_fact_sales
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.joins import equi_join, prefilter_by_keys, split_by_ids
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.incremental import CONTENT_KEY_EXPRS, require_no_unfinished_runs
from tallyhouse.plans.refresh import read_star, build_reconciliation_checks
from tallyhouse.plans.run import Check, Checks, Run
from tallyhouse.quality.checks import layer_totals
from tallyhouse.schemas import (
    ANALYTICS_TABLE,
    CLEANED_TABLE,
    FACT_TABLE,
    LINE_COLUMNS,
    STAGING_TABLE,
    TEXT_COLUMNS,
)
from tallyhouse.storage.layout import LAYOUTS, filter_month_partitions

RETRACTION_STEP = "Retract nightly loads"

# Tables recording the cleaned lines that each retraction deleted and the replacements it inserted.
RETRACTED_TABLE = "retracted_lines"
RESTORED_TABLE = "restored_lines"


def _find_replacement_lines(
    run: Run, retracted: DataFrame, remaining_staging: DataFrame
) -> DataFrame:
    """Return the first duplicate of each retracted line in `remaining_staging`, if any, as a cleaned row."""
    retracted_keys = retracted.select(*alias_columns(**CONTENT_KEY_EXPRS))
    lines = standardize_text(remaining_staging).select("staging_id", *LINE_COLUMNS)
    content_hash = F.xxhash64(*map(F.expr, CONTENT_KEY_EXPRS.values())).alias("clue")
    candidates = prefilter_by_keys(
        lines.select("*", content_hash), retracted.select(content_hash)
    ).drop("clue")
    deduplicated = deduplicate(
        candidates, LINE_COLUMNS, "staging_id", ignore_case=TEXT_COLUMNS
    ).select("*", *alias_columns(**CONTENT_KEY_EXPRS))
    replacements = equi_join(
        deduplicated,
        retracted_keys,
        list(CONTENT_KEY_EXPRS),
        "left_semi",
        null_safe=True,
    ).drop(*CONTENT_KEY_EXPRS)
    first_id = run.warehouse.next_row_id(CLEANED_TABLE, "cleaned_id")
    return to_cleaned_rows(
        number_rows(replacements, "row_id", ["staging_id"], first_id), "row_id"
    )


def retract_loads(
    run: Run, staging: DataFrame, first_day: date, last_day: date
) -> None:
    """Delete from every layer the lines whose `staging` row was imported from `first_day` to `last_day`, inclusive.

    If another load delivered the same line, its first occurrence replaces the retracted one. Dimensions are
    unchanged. The loads are also deleted from the warehouse's own staging table, if it exists, so a rebuild
    cannot reintroduce them. Retracted and restored lines are persisted first, so an interrupted run can resume.
    """
    if run.has_logged(RETRACTION_STEP):
        return
    require_no_unfinished_runs(run)
    warehouse = run.warehouse
    is_retracted = F.expr(
        f"to_date(imported_at) BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    )
    if not run.has_loaded(RETRACTED_TABLE):
        staging_ids = staging.filter(is_retracted).select(
            *alias_columns(source_staging_id="staging_id")
        )
        lines_to_retract, _ = split_by_ids(warehouse.read(CLEANED_TABLE), staging_ids)
        warehouse.append(
            RETRACTED_TABLE,
            lines_to_retract.drop(*LAYOUTS[CLEANED_TABLE].lookup_columns),
            label=run.id,
        )
    retracted = warehouse.read_loads(RETRACTED_TABLE, run.id)
    if not run.has_loaded(RESTORED_TABLE):
        warehouse.append(
            RESTORED_TABLE,
            _find_replacement_lines(run, retracted, staging.filter(~is_retracted)),
            label=run.id,
        )
    restored = warehouse.read_loads(RESTORED_TABLE, run.id)
    affected_months = LAYOUTS[CLEANED_TABLE].months_of(retracted)

    def apply_retraction(
        table: str,
        id_column: str,
        replacements: DataFrame,
        build_checks: Checks | None = None,
    ) -> None:
        retracted_ids = retracted.select(F.col("cleaned_id").alias(id_column))
        _, retained = split_by_ids(
            filter_month_partitions(warehouse.read(table), affected_months),
            retracted_ids,
        )
        rows = LAYOUTS[table].arrange(
            retained.select(*replacements.columns).union(replacements), clustered=True
        )
        verify = run.verifier(table, build_checks) if build_checks else None
        warehouse.replace_partitions(
            table, rows, cleared=affected_months, label=run.id, verify=verify
        )

    def build_fact_checks(facts: DataFrame) -> list[Check]:
        # Exclude backfilled facts, which have neither a staging row nor an analytics line.
        totals = layer_totals(
            filter_month_partitions(warehouse.read(ANALYTICS_TABLE), affected_months)
        )
        return build_reconciliation_checks(
            totals, facts.filter("source_staging_id IS NOT NULL")
        )

    analytics = build_analytics(restored)
    apply_retraction(CLEANED_TABLE, "cleaned_id", restored)
    apply_retraction(ANALYTICS_TABLE, "analytics_id", analytics)
    apply_retraction(
        FACT_TABLE,
        "sales_key",
        build_fact_sales(analytics, read_star(warehouse)[1]),
        build_fact_checks,
    )
    if warehouse.exists(STAGING_TABLE):
        warehouse.rewrite(
            STAGING_TABLE, warehouse.read(STAGING_TABLE).filter(~is_retracted)
        )
    run.log(RETRACTION_STEP, retracted, restored)
