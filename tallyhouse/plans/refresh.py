"""Rebuild the warehouse from staged lines, layer by layer.

Each step writes its table in a lookup-optimized layout, validates it, publishes it and logs it. Steps that
the same run has already published are skipped, so an interrupted run can be resumed by reusing its run ID.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import first_matching_label, alias_columns
from tallyhouse.functions.numbers import sum_money_columns
from tallyhouse.layers import cleaned as cleaning
from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.dimensions import (
    DIMENSION_TABLES,
    PRODUCT_DIM,
    Dimensions,
    TextDimension,
    dimensions_from,
    count_dimension_members,
)
from tallyhouse.layers.fact import build_fact_sales, can_broadcast_dimensions
from tallyhouse.operators.frames import row_count, merge_summaries, union_by_name
from tallyhouse.plans.layout import check_row_count_preserved, replace_layer
from tallyhouse.plans.run import Check, Checks, Run
from tallyhouse.quality import checks
from tallyhouse.quality.constraints import (
    FACT_FOREIGN_KEYS,
    WAREHOUSE_RULES,
    constraint_violations,
)
from tallyhouse.quality.duplicates import residual_duplicates
from tallyhouse.schemas import (
    ANALYTICS_TABLE,
    AUDIT_TABLE,
    CLEANED_TABLE,
    FACT_TABLE,
    LINE_COLUMNS,
    MEASURES,
    STAGING_TABLE,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import (
    coalesce_for_aggregation,
    run_in_parallel,
    get_load_session,
)
from tallyhouse.sources.tables import read_lines
from tallyhouse.storage.layout import MONTH_COLUMN
from tallyhouse.storage.warehouse import Warehouse

# Audit log step names for the three loads.
CLEANED_STEP = "Create cleaned_lines"
ANALYTICS_STEP = 'Removed "Adjustment" from net_revenue'
STAR_STEP = "Create star schema and fact_sales"

# The steps of a complete run, each listed under its legacy and current audit log names.
RUN_STEPS = (
    (CLEANED_STEP,),
    ("Create analytics_lines", ANALYTICS_STEP),
    ("Create fact_sales", STAR_STEP),
)

# Refresh checks reported by `read_load_findings`.
CONSTRAINT_CHECK = "constraints hold"
REVENUE_CHECK = "revenue by status"
DESCRIPTION_CHECK = "description conflicts"

# Checks that supply the row counts for the audit log.
_COVERAGE_CHECK = "rows and indicators are complete"
_FACT_COUNT_CHECK = "every line became a fact"

STAGES = ("cleaned", "analytics", "dimensions", "fact")

# A load writes every line, so it always cleans in place.
build_cleaned = partial(cleaning.build_cleaned, in_place=True)


def write_cleaned(
    run: Run, staging: DataFrame, cleaned_checks: Checks | None = None
) -> DataFrame:
    """Overwrite the cleaned table. Each task writes the lines it read, so only candidate duplicates are shuffled."""
    return replace_layer(
        run, CLEANED_TABLE, build_cleaned(staging), cleaned_checks, clustered=True
    )


def load_cleaned(run: Run, staging: DataFrame) -> DataFrame:
    """Replace the cleaned table, making sure that no duplicates remain."""

    def build_cleaned_checks(cleaned: DataFrame) -> list[Check]:
        duplicate_count = row_count(
            residual_duplicates(cleaned, LINE_COLUMNS, "cleaned_id"), "repeated_lines"
        )
        return [
            Check("no duplicates remain", duplicate_count, "repeated_lines = 0"),
            Check(
                "lines by status and flag",
                cleaned.groupBy("transaction_status", "data_quality_flag").count(),
            ),
        ]

    if not run.has_loaded(CLEANED_TABLE):
        write_cleaned(run, staging, build_cleaned_checks)
    cleaned = run.warehouse.read(CLEANED_TABLE)
    run.log(CLEANED_STEP, staging, cleaned)
    return cleaned


def _compute_totals(analytics: DataFrame) -> DataFrame:
    """Materialize the small layer totals and coalesce to one partition so further aggregation needs no shuffle."""
    return materialize(checks.layer_totals(analytics)).coalesce(1)


def load_analytics(run: Run, cleaned: DataFrame) -> DataFrame:
    """Rebuild the analytics table from the stored cleaned table, validating row counts and transaction values."""

    def build_analytics_checks(analytics: DataFrame) -> list[Check]:
        totals = _compute_totals(analytics)
        counts = totals.agg(
            *alias_columns(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in totals.columns
                    if "_rows" in name
                }
            )
        )
        coverage = merge_summaries(
            row_count(cleaned, "cleaned_rows"), counts.drop("incorrect_rows")
        )
        coverage_condition = "total_rows = cleaned_rows AND total_rows = indicated_rows AND total_rows = flagged_rows"
        agg_exprs = *alias_columns(total_rows="sum(total_rows)"), *sum_money_columns(
            *MEASURES
        )
        return [
            Check(_COVERAGE_CHECK, coverage, coverage_condition),
            Check(
                "values are quantity times price",
                counts.select("incorrect_rows"),
                "incorrect_rows = 0",
            ),
            Check(
                REVENUE_CHECK,
                totals.groupBy("transaction_status").agg(*agg_exprs),
                blocking=False,
            ),
        ]

    if not run.has_loaded(ANALYTICS_TABLE):
        clustered = MONTH_COLUMN in cleaned.columns
        replace_layer(
            run,
            ANALYTICS_TABLE,
            build_analytics(cleaned),
            build_analytics_checks,
            clustered=clustered,
        )
    analytics = run.warehouse.read(ANALYTICS_TABLE)
    metrics = run.figures(_COVERAGE_CHECK)
    run.log(
        ANALYTICS_STEP,
        metrics.get("cleaned_rows", cleaned),
        metrics.get("total_rows", analytics),
    )
    return analytics


def load_dimension(run: Run, dimension: TextDimension, lines: DataFrame) -> DataFrame:
    """Replace one dimension on its own, making sure that its members are unique."""

    def build_dimension_checks(written: DataFrame) -> list[Check]:
        duplicate_count = written.agg(
            *alias_columns(
                repeats=f"count(*) - count(DISTINCT upper({dimension.member_column}))"
            )
        )
        return [Check("members are unique", duplicate_count, "repeats = 0")]

    verify = run.verifier(dimension.table, build_dimension_checks)
    return run.warehouse.replace(
        dimension.table, dimension.build(lines), label=run.id, verify=verify
    )


def load_dimensions(run: Run, analytics: DataFrame) -> Dimensions:
    """Replace the four dimensions from one pass over the lines, making sure that their members are unique.

    Keys that will not resolve and stock codes with competing descriptions are only reported.
    """
    if pending_tables := [
        table for table in DIMENSION_TABLES if not run.has_loaded(table)
    ]:
        member_counts = materialize(
            count_dimension_members(coalesce_for_aggregation(analytics))
        )
        dimensions = dimensions_from(member_counts)
        coverage = checks.key_coverage(member_counts, dimensions)
        products = member_counts.filter(
            F.col("dimension") == PRODUCT_DIM.name
        ).withColumnRenamed("value", "stock_code")
        dimension_checks = [
            Check("members are unique", coverage, "dimension_rows = distinct_members"),
            Check("every key resolves", coverage, "missing_keys = 0", blocking=False),
            Check(
                DESCRIPTION_CHECK,
                checks.description_conflicts(products),
                blocking=False,
            ),
        ]
        run.check("dimensions", dimension_checks)
        run_in_parallel(
            analytics.sparkSession,
            lambda table: run.warehouse.replace(table, dimensions[table], label=run.id),
            pending_tables,
        )
    return {table: run.warehouse.read(table) for table in DIMENSION_TABLES}


def build_reconciliation_checks(totals: DataFrame, fact: DataFrame) -> list[Check]:
    """Build checks that reconcile facts with their source lines' `layer_totals`. Only undated lines may be missing."""
    agg_exprs = {
        "total_rows": "count(*)",
        **{name: f"sum({name})" for name in MEASURES},
    }
    comparison = merge_summaries(
        totals.agg(*alias_columns(analytics_rows="coalesce(sum(total_rows), 0)")),
        totals.filter("is_dated").agg(
            *alias_columns(
                **{f"dated_{name}": f"coalesce(sum({name}), 0)" for name in agg_exprs}
            )
        ),
        fact.agg(
            *alias_columns(
                **{
                    f"fact_{name}": f"coalesce({expr}, 0)"
                    for name, expr in agg_exprs.items()
                }
            )
        ),
    )
    counts = comparison.select("analytics_rows", "fact_total_rows")
    return [
        Check(
            "dated rows and money are conserved",
            comparison,
            " AND ".join(f"dated_{name} = fact_{name}" for name in agg_exprs),
        ),
        Check(
            _FACT_COUNT_CHECK,
            counts,
            "analytics_rows = fact_total_rows",
            blocking=False,
        ),
    ]


def load_fact(
    run: Run, analytics: DataFrame, dimensions: Dimensions, *, clustered: bool = False
) -> DataFrame:
    """Overwrite the fact table, reconcile it with the analytics layer and validate all tables' constraints.

    A mismatch with the dated lines, such as join fan-out from a duplicate dimension member, fails the load.
    Constraint violations are only reported, so an over-length value is neither truncated nor dropped. Lines
    derived from a month-partitioned table count as `clustered`, just like lines read directly from one.
    """
    warehouse = run.warehouse

    def build_fact_checks(fact: DataFrame) -> list[Check]:
        totals = _compute_totals(analytics)
        layers = {
            table: warehouse.read(table)
            for table in (CLEANED_TABLE, ANALYTICS_TABLE)
            if run.has_loaded(table)
        }
        violations = constraint_violations(
            {**layers, **dimensions, FACT_TABLE: coalesce_for_aggregation(fact)},
            WAREHOUSE_RULES,
        )
        return [
            *build_reconciliation_checks(totals, fact),
            Check(CONSTRAINT_CHECK, violations, "violations = 0", blocking=False),
        ]

    if not run.has_loaded(FACT_TABLE):
        fact_rows = build_fact_sales(analytics, dimensions, unique_members=True)
        # If every dimension is broadcast, the lines stay clustered by month and need no shuffle.
        is_month_clustered = (
            clustered or MONTH_COLUMN in analytics.columns
        ) and can_broadcast_dimensions(dimensions)
        replace_layer(
            run, FACT_TABLE, fact_rows, build_fact_checks, clustered=is_month_clustered
        )
    fact = warehouse.read(FACT_TABLE)
    metrics = run.figures(_FACT_COUNT_CHECK)
    run.log(
        STAR_STEP,
        metrics.get("analytics_rows", analytics),
        metrics.get("fact_total_rows", fact),
    )
    return fact


def run_stages(run: Run, staging: DataFrame, until: str = STAGES[-1]) -> None:
    """Run the `STAGES` in order, up to and including `until`."""
    selected_stages = STAGES[: STAGES.index(until) + 1]
    cleaned = load_cleaned(run, staging)
    if "analytics" in selected_stages:
        analytics = load_analytics(run, cleaned)
    if "dimensions" in selected_stages:
        dimensions = load_dimensions(run, analytics)
    if "fact" in selected_stages:
        load_fact(run, analytics, dimensions)


def refresh_warehouse(
    spark: SparkSession,
    staging_location: str | None,
    warehouse_location: str,
    *,
    namespace: str | None = None,
    run_id: str | None = None,
    until: str = STAGES[-1],
) -> Run:
    """Rebuild a warehouse from staged lines in Parquet, or from its own staging table if no location is given.

    Pass the `run_id` of an interrupted run to resume it. The views in the SQL `namespace` are updated only
    after the last stage finishes, so they always expose a complete build.
    """
    spark = get_load_session(spark)
    run = Run.start(Warehouse(spark, warehouse_location), run_id)
    staging = (
        read_lines(spark, staging_location)
        if staging_location
        else run.warehouse.read(STAGING_TABLE)
    )
    run_stages(run, staging, until)
    if namespace and until == STAGES[-1]:
        run.warehouse.register(namespace)
    return run


def write_star(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Write the cleaned layer and star schema as a quick working copy without audit rows; return the fact table."""
    run = Run(warehouse)
    analytics = build_analytics(write_cleaned(run, staging))
    dimensions = load_dimensions(run, analytics)
    fact = build_fact_sales(analytics, dimensions, unique_members=True)
    dated_lines = analytics.dropna(subset="invoice_date")
    clustered = can_broadcast_dimensions(dimensions)
    return replace_layer(
        run,
        FACT_TABLE,
        fact,
        lambda written: [check_row_count_preserved(dated_lines, written)],
        clustered=clustered,
    )


def read_star(warehouse: Warehouse) -> tuple[DataFrame, Dimensions]:
    """Read the fact table and the dimension versions it was built against, so keys match even during a rebuild."""
    version = warehouse.version(FACT_TABLE)
    dimensions = {
        table: warehouse.read(table, version.built_against[table])
        for table in DIMENSION_TABLES
    }
    return warehouse.read(FACT_TABLE, version.number), dimensions


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count, net revenue (where applicable) and audit row count for each table of a completed build."""
    step_by_table = {
        CLEANED_TABLE: CLEANED_STEP,
        ANALYTICS_TABLE: ANALYTICS_STEP,
        FACT_TABLE: STAR_STEP,
    }
    table_name_expr = first_matching_label(
        {table: F.col("etl_step") == step for table, step in step_by_table.items()}
    )
    summaries = [
        warehouse.read(AUDIT_TABLE)
        .select(*alias_columns(table_name=table_name_expr, logged="1"))
        .dropna()
    ]
    for table in (*step_by_table, *DIMENSION_TABLES):
        df = warehouse.read(table)
        revenue_exprs = (
            alias_columns(net="sum(net_revenue)") if "net_revenue" in df.columns else []
        )
        summaries.append(
            df.agg(
                *alias_columns(table_name=F.lit(table), stored="count(*)"),
                *revenue_exprs,
            )
        )
    agg_exprs = alias_columns(
        row_count="sum(stored)",
        net_revenue="CAST(sum(net) AS decimal(28,4))",
        audit_rows="count(logged)",
    )
    return union_by_name(summaries).groupBy("table_name").agg(*agg_exprs)


def read_load_findings(run: Run) -> DataFrame:
    """Return the constraint violations, revenue by status and description conflicts recorded by a refresh.

    Length checks cover the cleaned layer and uniqueness checks cover the star schema's keys. A null foreign key
    counts as a violation.
    """
    constraint_results = run.findings(
        CONSTRAINT_CHECK,
        "table_name string, column_name string, rule string, violations bigint",
    )
    is_dimension_key = F.col("column_name").isin(*FACT_FOREIGN_KEYS)
    check_conditions = {
        "length": f"rule = 'length' AND table_name = '{CLEANED_TABLE}'",
        "unique": (F.col("rule") == "unique")
        & (is_dimension_key | (F.col("column_name") == "sales_key")),
        "foreign_key": (F.col("table_name") == FACT_TABLE) & is_dimension_key,
    }
    group_keys = alias_columns(
        check_name=first_matching_label(check_conditions),
        subject="if(rule = 'unique', table_name, column_name)",
    )
    violation_counts = (
        constraint_results.groupBy(*group_keys)
        .agg(*alias_columns(found="sum(violations)"))
        .filter("check_name IS NOT NULL")
    )
    revenue_schema = (
        "transaction_status string, total_rows bigint, transaction_value decimal(18,2)"
    )
    info_by_check = {
        "revenue_by_status": run.findings(REVENUE_CHECK, revenue_schema),
        "description_conflicts": run.findings(
            DESCRIPTION_CHECK, "stock_code string, description_count bigint"
        ),
    }
    info_findings = union_by_name(
        df.toDF("subject", "found", *df.columns[2:]).select(
            F.lit(name).alias("check_name"), "*"
        )
        for name, df in info_by_check.items()
    )
    results = [
        info_findings.withColumn("verdict", F.lit("INFO")),
        violation_counts.withColumn("verdict", checks.verdict("found = 0")),
    ]
    return union_by_name(results).orderBy("verdict", "check_name", "subject")
