"""Load new batches incrementally, without a full rebuild.

Every append is labeled with its run ID, so runs are idempotent: a retry only completes the steps that a failure
left unfinished. Incoming lines are deduplicated against stored lines by content, regardless of their IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import build_sales_lines
from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import to_cleaned_rows, standardize_text
from tallyhouse.layers.dimensions import (
    DATE_TABLE,
    DIMENSION_TABLES,
    TEXT_DIMENSIONS,
    Dimensions,
    TextDimension,
    build_dim_date,
)
from tallyhouse.layers.fact import build_fact_sales
from tallyhouse.operators.dedup import deduplicate
from tallyhouse.operators.frames import (
    conform_to_schema,
    row_count,
    merge_summaries,
    union_by_name,
)
from tallyhouse.operators.joins import equi_join, fits_broadcast
from tallyhouse.operators.ordered import number_rows
from tallyhouse.plans.layout import append_to_layer
from tallyhouse.plans.run import Check, CheckFailed, Run
from tallyhouse.quality.constraints import (
    FACT_FOREIGN_KEYS,
    TableRules,
    constraint_violations,
)
from tallyhouse.schemas import (
    ANALYTICS_TABLE,
    CLEANED_TABLE,
    FACT_TABLE,
    LINE_COLUMNS,
    STAGING_TABLE,
    TEXT_COLUMNS,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import run_in_parallel
from tallyhouse.storage.layout import LAYOUTS, filter_month_partitions

MERGE_STEP = "Merge incoming lines"
INCREMENT_STEP = "Extend star schema and fact_sales"

MONTHLY_TABLE = "monthly_totals"
MONTHLY_SCHEMA = "month_start date, line_count bigint, net_revenue decimal(28,4)"

# Deduplication key for lines. Text columns are compared case-insensitively.
CONTENT_KEY_EXPRS = {
    f"_{name}": f"upper({name})" if name in TEXT_COLUMNS else name
    for name in LINE_COLUMNS
}


def new_lines(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the standardized `incoming` lines that are not in `stored`, keeping the first arrival among duplicates.

    `stored` must already be standardized. Only its potential matches are shuffled and, if it is partitioned by
    month, only the batch's partitions are read.
    """
    standardized = standardize_text(incoming).select(
        *LINE_COLUMNS, *alias_columns(arrival="struct(imported_at, staging_id)")
    )
    deduplicated = deduplicate(
        standardized, LINE_COLUMNS, "arrival", ignore_case=TEXT_COLUMNS
    )
    candidates = materialize(
        deduplicated.select("arrival.staging_id", *LINE_COLUMNS)
    ).select("*", *alias_columns(**CONTENT_KEY_EXPRS))

    filter_hash = F.xxhash64(*CONTENT_KEY_EXPRS).alias("clue")
    incoming_hashes = candidates.select(filter_hash)
    if not fits_broadcast(incoming_hashes):
        # Fall back to filtering by date: even a large batch has few enough distinct dates to broadcast.
        filter_hash = F.xxhash64(F.to_date("_invoice_date")).alias("clue")
        incoming_hashes = candidates.select(filter_hash).distinct()
    stored_keys = filter_month_partitions(
        stored, LAYOUTS[CLEANED_TABLE].months_of(candidates)
    ).select(*alias_columns(**CONTENT_KEY_EXPRS))
    potential_matches = (
        stored_keys.select("*", filter_hash)
        .join(F.broadcast(incoming_hashes), "clue", "left_semi")
        .drop("clue")
        .distinct()
    )
    return equi_join(
        candidates,
        potential_matches,
        list(CONTENT_KEY_EXPRS),
        "left_anti",
        null_safe=True,
    ).drop(*CONTENT_KEY_EXPRS)


def _insert_new_lines(run: Run, incoming: DataFrame) -> DataFrame:
    if run.has_loaded(CLEANED_TABLE):
        return run.warehouse.read_loads(CLEANED_TABLE, run.id)
    lines = new_lines(run.warehouse.read(CLEANED_TABLE), incoming)
    # A batch may reuse a staging ID for a different line, so row IDs continue from the highest stored ID.
    numbered = number_rows(
        lines,
        "row_id",
        ["staging_id"],
        run.warehouse.next_row_id(CLEANED_TABLE, "cleaned_id"),
    )
    return append_to_layer(run, CLEANED_TABLE, to_cleaned_rows(numbered, "row_id"))


def merge_lines(run: Run, incoming: DataFrame) -> None:
    """Insert a batch's new lines into the cleaned table and log the merge. Existing rows are never updated."""
    if not run.has_logged(MERGE_STEP):
        run.log(MERGE_STEP, incoming, _insert_new_lines(run, incoming))


def _extend_dimension(run: Run, table: str, lines: DataFrame) -> DataFrame:
    if not run.has_loaded(table):
        stored = run.warehouse.read(table)
        if table == DATE_TABLE:
            new_members = build_dim_date(lines).join(stored, "date_key", "left_anti")
        else:
            dimension = next(dim for dim in TEXT_DIMENSIONS if dim.table == table)
            new_members = dimension.additions(stored, dimension.members(lines))
        run.warehouse.append(table, new_members, label=run.id)
    return run.warehouse.read(table)


def extend_dimensions(run: Run, lines: DataFrame) -> Dimensions:
    """Insert new dimension members from stored or materialized cleaned lines. Existing members keep their keys."""
    dimension_dfs = run_in_parallel(
        run.warehouse.spark,
        lambda table: _extend_dimension(run, table, lines),
        DIMENSION_TABLES,
    )
    return dict(zip(DIMENSION_TABLES, dimension_dfs, strict=True))


def check_foreign_keys(facts: DataFrame, dimensions: Dimensions) -> Check:
    """Build a referential integrity check that every foreign key in `facts` exists in its dimension."""
    rules = {FACT_TABLE: TableRules(foreign_keys=FACT_FOREIGN_KEYS, max_lengths={})}
    violations = constraint_violations({FACT_TABLE: facts, **dimensions}, rules)
    return Check("every key exists in its dimension", violations, "violations = 0")


def require_no_unfinished_runs(run: Run) -> None:
    """Raise `CheckFailed` if another run wrote cleaned lines or dimensions but stopped before writing its facts.

    Loading on top of such a run would lose its lines or mix two sets of surrogate keys.
    """
    tables = (CLEANED_TABLE, *DIMENSION_TABLES)
    started_runs = {
        label
        for table in tables
        for label in run.warehouse.version(table).labelled_folders
    }
    if unfinished_runs := started_runs - {
        run.id,
        *run.warehouse.version(FACT_TABLE).labelled_folders,
    }:
        raise CheckFailed(
            f"Finish the run {', '.join(sorted(unfinished_runs))} or refresh the warehouse first"
        )


def load_increment(run: Run, incoming: DataFrame) -> None:
    """Load a batch's new lines into every stored layer. Existing dimension members and facts keep their keys."""
    if run.has_logged(INCREMENT_STEP):
        return
    require_no_unfinished_runs(run)
    warehouse = run.warehouse
    analytics = build_analytics(_insert_new_lines(run, incoming))
    if warehouse.exists(ANALYTICS_TABLE):
        append_to_layer(run, ANALYTICS_TABLE, analytics)
    dimensions = extend_dimensions(run, analytics)

    def build_increment_checks(facts: DataFrame) -> list[Check]:
        counts = merge_summaries(
            analytics.agg(*alias_columns(dated_lines="count(invoice_date)")),
            row_count(facts, "facts"),
        )
        return [
            check_foreign_keys(facts, dimensions),
            Check("every dated line became a fact", counts, "dated_lines = facts"),
        ]

    facts = append_to_layer(
        run, FACT_TABLE, build_fact_sales(analytics, dimensions), build_increment_checks
    )
    run.log(INCREMENT_STEP, incoming, facts)


def _append_to_staging(run: Run, incoming: DataFrame) -> DataFrame:
    """Append a batch to the staging table with new IDs in arrival order, and return the appended rows."""
    warehouse = run.warehouse
    if not run.has_loaded(STAGING_TABLE):
        deduplicated = incoming.distinct().withColumnRenamed("staging_id", "sent_id")
        first_id = warehouse.next_row_id(STAGING_TABLE, "staging_id")
        numbered = number_rows(
            deduplicated, "staging_id", ["imported_at", "sent_id"], first_id
        ).drop("sent_id")
        # Union with the empty staging table to add the columns that only file-based loads have.
        warehouse.append(
            STAGING_TABLE,
            union_by_name([warehouse.read(STAGING_TABLE).limit(0), numbered]),
            label=run.id,
        )
    return warehouse.read_loads(STAGING_TABLE, run.id)


def ingest_delivery(run: Run, incoming: DataFrame) -> None:
    """Run `load_increment`, first appending to the staging table if it exists so that a rebuild keeps the lines."""
    if run.has_logged(INCREMENT_STEP):
        return
    require_no_unfinished_runs(run)
    load_increment(
        run,
        (
            _append_to_staging(run, incoming)
            if run.warehouse.exists(STAGING_TABLE)
            else incoming
        ),
    )


def write_upserted_dimension(
    run: Run, dimension: TextDimension, existing: DataFrame, upserted: DataFrame
) -> DataFrame:
    """Write an upserted dimension, validating that surrogate keys are unique and still map to the same members."""

    def build_upsert_checks(stored: DataFrame) -> list[Check]:
        join_keys = [dimension.key, dimension.member_column]
        duplicate_key_count = stored.agg(
            *alias_columns(repeated_keys=f"count(*) - count(DISTINCT {dimension.key})")
        )
        changed_key_count = row_count(
            equi_join(existing, stored, join_keys, "left_anti", null_safe=True),
            "changed_keys",
        )
        return [
            Check("keys are unique", duplicate_key_count, "repeated_keys = 0"),
            Check("existing keys are unchanged", changed_key_count, "changed_keys = 0"),
        ]

    verify = run.verifier(dimension.table, build_upsert_checks)
    return run.warehouse.replace(
        dimension.table, upserted.select(*existing.columns), label=run.id, verify=verify
    )


def monthly_totals(cleaned: DataFrame) -> DataFrame:
    """Aggregate dated line count and net revenue by month. Both are additive, which allows incremental updates."""
    by_month = build_sales_lines(cleaned).groupBy(
        *alias_columns(month_start=month_start("invoice_date"))
    )
    return conform_to_schema(
        by_month.agg(
            *alias_columns(line_count="count(*)", net_revenue="sum(net_revenue)")
        ),
        MONTHLY_SCHEMA,
    )


def write_monthly_totals(run: Run, cleaned: DataFrame) -> DataFrame:
    """Overwrite the monthly totals table, partitioned by month."""
    return run.warehouse.replace(
        MONTHLY_TABLE, monthly_totals(cleaned), partition_by="month_start"
    )


def update_monthly_totals(run: Run, added_lines: DataFrame) -> DataFrame:
    """Add newly cleaned lines to the monthly totals, overwriting only affected partitions; return changes by month."""
    existing = run.warehouse.read(MONTHLY_TABLE)
    deltas = monthly_totals(added_lines)
    updated_totals = (
        union_by_name([existing, deltas.withColumn("gained", F.lit(True))])
        .groupBy("month_start")
        .agg(
            *alias_columns(
                line_count="sum(line_count)",
                net_revenue="sum(net_revenue)",
                gained="bool_or(gained)",
            )
        )
        .filter("gained")
    )
    run.warehouse.replace_partitions(
        MONTHLY_TABLE, conform_to_schema(updated_totals, MONTHLY_SCHEMA), label=run.id
    )
    previous_totals = existing.toDF("month_start", "lines_before", "net_before")
    change_columns = alias_columns(
        added_lines="line_count - coalesce(lines_before, 0)",
        net_change="CAST(net_revenue - coalesce(net_before, 0) AS decimal(28,4))",
        action=first_matching_label(
            {
                "inserted": "lines_before IS NULL",
                "restated": "line_count > lines_before",
            },
            "unchanged",
        ),
    )
    return (
        run.warehouse.read(MONTHLY_TABLE)
        .join(previous_totals, "month_start", "left")
        .select(*existing.columns, *change_columns)
    )
