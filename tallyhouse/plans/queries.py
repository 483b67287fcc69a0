"""Run the warehouse jobs end to end on the input tables in a data directory, each in a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import month_start
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.layers.cleaned import (
    to_cleaned_rows,
    build_cleaned,
    build_cleaned_upper,
)
from tallyhouse.layers.dimensions import PRODUCT_DIM
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import (
    backfill,
    chain,
    incremental,
    layout,
    publish,
    refresh,
    retraction,
)
from tallyhouse.plans.run import Run
from tallyhouse.schemas import AUDIT_TABLE, CLEANED_TABLE, FACT_TABLE
from tallyhouse.scratch import materialize, new_scratch_path, new_namespace
from tallyhouse.session import get_load_session
from tallyhouse.sources.archives import (
    file_id_from_name,
    file_name_from_id,
    unpack_files,
)
from tallyhouse.sources.deliveries import split_by_import_time
from tallyhouse.sources.tables import (
    read_archive,
    read_prior_dimensions,
    read_staging,
    read_table,
    table_location,
)
from tallyhouse.storage.layout import LAYOUTS
from tallyhouse.storage.warehouse import Warehouse


def _build_star_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    spark = get_load_session(spark)
    warehouse = Warehouse.in_scratch(spark)
    refresh.write_star(warehouse, read_staging(spark, data_dir))
    return warehouse


def _run_refresh(spark: SparkSession, data_dir: str) -> Run:
    return refresh.refresh_warehouse(
        spark,
        table_location(data_dir, "staging_lines"),
        new_scratch_path(spark, "warehouse"),
    )


def _read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_lines")


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate every layer, appending to the existing audit log; return the three new audit rows."""
    warehouse = Warehouse.in_scratch(spark)
    staging_location = table_location(data_dir, "staging_lines")
    warehouse.replace(AUDIT_TABLE, read_table(spark, data_dir, "etl_audit_log"))
    run = refresh.refresh_warehouse(
        spark, staging_location, warehouse.location, namespace=new_namespace()
    )
    return run.audit_rows(
        refresh.CLEANED_STEP, refresh.ANALYTICS_STEP, refresh.STAR_STEP
    ).drop("executed_at")


def warehouse_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh before the fact load and resume it; return each table's row count, revenue and audit row count."""
    locations = table_location(data_dir, "staging_lines"), new_scratch_path(
        spark, "warehouse"
    )
    stopped_run = refresh.refresh_warehouse(spark, *locations, until="dimensions")
    resumed_run = refresh.refresh_warehouse(spark, *locations, run_id=stopped_run.id)
    return refresh.summarize_warehouse(resumed_run.warehouse)


def publish_business_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six business reports from a stored star schema; return each report's row count and control total."""
    return publish.publish_business_reports(_build_star_warehouse(spark, data_dir))


def adjustment_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review of negative, uncancelled lines; return the line counts with and without a customer."""
    return publish.investigate_adjustments(
        Warehouse.in_scratch(spark), build_cleaned(read_staging(spark, data_dir))
    )


def write_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table in a lookup-optimized layout and run one lookup of each type against it."""
    spark = get_load_session(spark)
    fact = refresh.write_star(
        Warehouse.in_scratch(spark), read_staging(spark, data_dir)
    )
    return layout.probe_fact_layout(fact)


def merge_incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming lines in batches, replaying the last batch in a separate run; return the cleaned layer."""
    spark = get_load_session(spark)
    warehouse = Warehouse.in_scratch(spark)
    existing_rows = refresh.write_cleaned(Run(warehouse), read_staging(spark, data_dir))
    batches = split_by_import_time(_read_incoming(spark, data_dir))
    batch_runs = [(Run(warehouse), batch) for batch in (*batches, batches[-1])]
    for run, batch in batch_runs:
        incremental.merge_lines(run, batch)
    rows_by_origin = {
        "stored": existing_rows,
        "incoming": warehouse.read_loads(
            CLEANED_TABLE, *(run.id for run, _ in batch_runs)
        ),
    }
    merged = union_by_name(
        df.select(*alias_columns(origin=F.lit(origin)), "*")
        for origin, df in rows_by_origin.items()
    )
    return merged.drop(
        "cleaned_id", "cleaned_at", *LAYOUTS[CLEANED_TABLE].lookup_columns
    )


def load_star_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the incoming lines into a star schema, preserving existing keys; return the appended facts."""
    spark = get_load_session(spark)
    run = Run(_build_star_warehouse(spark, data_dir))
    incremental.load_increment(run, _read_incoming(spark, data_dir))
    stock_codes = run.warehouse.read(PRODUCT_DIM.table).select(
        "product_key", *alias_columns(stock_code="upper(stock_code)")
    )
    key_columns = ["date_key", "product_key", "customer_key", "country_key"]
    new_facts = lookup(
        run.warehouse.read_loads(FACT_TABLE, run.id),
        stock_codes,
        ["product_key"],
        bulky=True,
    )
    return new_facts.select(
        "source_staging_id",
        *key_columns,
        "stock_code",
        "transaction_status",
        "net_revenue",
    )


def restate_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly totals, then overwrite only the months affected by new and late-arriving lines."""
    spark = get_load_session(spark)
    run = Run.in_scratch(spark)
    lines = build_cleaned_upper(read_staging(spark, data_dir), in_place=True)
    cleaned = layout.replace_layer(run, CLEANED_TABLE, lines, clustered=True)
    incremental.write_monthly_totals(run, cleaned)
    new_lines = incremental.new_lines(cleaned, _read_incoming(spark, data_dir))
    return incremental.update_monthly_totals(run, to_cleaned_rows(new_lines))


def workbooks_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from workbooks to published reports; return the control totals of every stage and report."""
    archive = read_archive(spark, data_dir, "workbook_files")
    workbook_dir = unpack_files(
        archive,
        new_scratch_path(spark, "workbooks"),
        file_name_from_id("workbook_id", "xlsx"),
        "file_bytes",
    )
    return chain.workbooks_to_reports(
        Run.in_scratch(spark),
        workbook_dir,
        new_scratch_path(spark, "export"),
        file_id_from_name(),
    )


def warehouse_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse; return the recorded constraint violations, revenue by status and description conflicts."""
    return refresh.read_load_findings(_run_refresh(spark, data_dir))


def backfill_prior_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a star schema from the prior warehouse; return the appended facts with their dimension members."""
    spark = get_load_session(spark)
    prior_star = read_table(spark, data_dir, "prior_facts"), read_prior_dimensions(
        spark, data_dir
    )
    return backfill.backfill_history(
        Run(_build_star_warehouse(spark, data_dir)), *prior_star
    ).select(
        *(
            "prior_sales_key",
            "invoice_no",
            "invoice_datetime",
            "date_key",
            "stock_code",
            "customer_id",
            "country_name",
        ),
        *(
            "quantity",
            "unit_price",
            "transaction_status",
            "transaction_value",
            "net_revenue",
        ),
    )


def retract_nightly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract the loads of the month with the most imported rows; return the facts, flagging restored rows."""
    spark = get_load_session(spark)
    run = Run(_run_refresh(spark, data_dir).warehouse)
    staging = read_staging(spark, data_dir)
    monthly_counts = staging.groupBy(
        *alias_columns(first=month_start("imported_at"), last="last_day(imported_at)")
    ).count()
    peak_month = monthly_counts.orderBy(F.desc("count"), "first").drop("count").first()
    retraction.retract_loads(run, staging, *(peak_month or (date.max, date.min)))
    restored_keys = run.warehouse.read(retraction.RESTORED_TABLE).select(
        *alias_columns(sales_key="cleaned_id", restored="true")
    )
    facts = lookup(
        run.warehouse.read(FACT_TABLE), restored_keys, ["sales_key"], bulky=True
    ).fillna({"restored": False})
    key_columns = ["date_key", "customer_key", "country_key"]
    return facts.select(
        "source_staging_id",
        "restored",
        "invoice_no",
        *key_columns,
        "transaction_status",
        "net_revenue",
    )
