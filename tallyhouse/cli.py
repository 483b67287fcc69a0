"""Run the warehouse jobs from a shell or a scheduler: `python -m tallyhouse --help`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis.lines import build_sales_lines
from tallyhouse.catalog import discover_queries
from tallyhouse.layers.dimensions import PRODUCT_DIM
from tallyhouse.models.tuning import SEARCH_SPECS, tune
from tallyhouse.operators.frames import preview
from tallyhouse.plans import (
    backfill,
    chain,
    comparison,
    incremental,
    ingest,
    layout,
    publish,
    refresh,
    retraction,
)
from tallyhouse.plans.run import CheckFailed, Run
from tallyhouse.quality.constraints import WAREHOUSE_RULES, constraint_violations
from tallyhouse.quality.profiling import describe_schema
from tallyhouse.schemas import AUDIT_TABLE, CLEANED_TABLE, STAGING_TABLE
from tallyhouse.session import build_session
from tallyhouse.sources.tables import read_lines, read_prior_dimensions, read_table
from tallyhouse.sources.workbooks import scan_workbooks
from tallyhouse.storage.audit import audit_history
from tallyhouse.storage.layout import LAYOUTS
from tallyhouse.storage.warehouse import TableNotFoundError, Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.sinks import run_available_now

STREAMING_JOBS = {
    "csv": jobs.ingest_csv,
    "cleaned-lines": jobs.clean_lines,
    "daily-revenue": jobs.track_daily_revenue,
    "invoices": jobs.track_invoices,
    "quick-cancellations": jobs.alert_quick_cancellations,
    "star": jobs.extend_star,
    "unlisted-products": lambda warehouse, landing_dir: jobs.watch_unlisted_products(
        warehouse, landing_dir, warehouse.read(PRODUCT_DIM.table)
    ),
}


def _start_run(spark: SparkSession, args: argparse.Namespace) -> Run:
    return Run.start(Warehouse(spark, args.warehouse), args.run_id)


def _export_workbooks(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a directory of workbooks to staging CSV files and a data quality report."""
    return ingest.export_workbooks(scan_workbooks(spark, args.workbooks), args.export)


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a directory of staging CSV files into the staging and cleaned tables."""
    return ingest.load_and_clean(_start_run(spark, args), args.csv, args.namespace)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a full refresh of every layer from staging data, with validation and audit logging."""
    refresh.refresh_warehouse(
        spark,
        args.staging,
        args.warehouse,
        namespace=args.namespace,
        run_id=args.run_id,
        until=args.until,
    )
    return _history(spark, args)


def _increment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load a Parquet batch of staging rows into every layer."""
    run = _start_run(spark, args)
    incremental.ingest_delivery(run, read_lines(spark, args.delivery))
    run.warehouse.register(args.namespace)
    return run.audit_rows(incremental.INCREMENT_STEP)


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the end-to-end pipeline from workbooks to published reports and show each stage's control totals."""
    run = _start_run(spark, args)
    control_totals_df = chain.workbooks_to_reports(run, args.workbooks, args.export)
    run.warehouse.register(args.namespace)
    return control_totals_df


def _retract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back the loads imported within a date range from every layer."""
    run = _start_run(spark, args)
    staging_df = (
        read_lines(spark, args.staging)
        if args.staging
        else run.warehouse.read(STAGING_TABLE)
    )
    retraction.retract_loads(run, staging_df, args.first_day, args.last_day)
    run.warehouse.register(args.namespace)
    return run.audit_rows(retraction.RETRACTION_STEP)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the star schema with facts from a directory of legacy warehouse tables."""
    run = _start_run(spark, args)
    prior_facts_df = read_table(spark, args.data_dir, "prior_facts")
    backfill.backfill_history(
        run, prior_facts_df, read_prior_dimensions(spark, args.data_dir)
    )
    run.warehouse.register(args.namespace)
    return run.audit_rows(backfill.BACKFILL_STEP)


def _loads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the stored loads and their sizes, unused loads first."""
    return comparison.stored_loads(Warehouse(spark, args.warehouse)).orderBy(
        "in_use", "table_name", "folder"
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows that the latest load of each table added, removed or changed."""
    warehouse = Warehouse(spark, args.warehouse)
    return comparison.compare_loads(warehouse, comparison.previous_versions(warehouse))


def _layout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table in its lookup-optimized layout, compacting small files from incremental loads."""
    run = _start_run(spark, args)
    layout.compact_table(run, args.table)
    run.warehouse.register(args.namespace)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the six business reports."""
    return publish.publish_business_reports(Warehouse(spark, args.warehouse))


def _adjustments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the report on negative-quantity lines that are not cancellations."""
    warehouse = Warehouse(spark, args.warehouse)
    return publish.investigate_adjustments(warehouse, warehouse.read(CLEANED_TABLE))


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count violations of the tables' unique, not-null, length and foreign-key constraints."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = {
        name: warehouse.read(name) for name in WAREHOUSE_RULES if warehouse.exists(name)
    }
    return constraint_violations(tables, WAREHOUSE_RULES).orderBy(
        "verdict", "table_name", "column_name", "rule"
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the audit log, newest first."""
    return audit_history(Warehouse(spark, args.warehouse).read(AUDIT_TABLE))


def _describe(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table's schema."""
    return describe_schema(Warehouse(spark, args.warehouse).read(args.table))


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table's first rows, ordered by its columns from left to right."""
    df = Warehouse(spark, args.warehouse).read(args.table)
    return preview(df, df.columns, args.rows)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job until all available data in its landing directory is processed."""
    run_available_now(
        STREAMING_JOBS[args.job](Warehouse(spark, args.warehouse), args.landing)
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune a model's hyperparameters on the period before its holdout and list the trials, best first."""
    search_spec = SEARCH_SPECS[args.model]
    trials = tune(
        build_sales_lines(Warehouse(spark, args.warehouse).read(CLEANED_TABLE)),
        search_spec,
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in search_spec.candidates),
            f"{search_spec.score} double",
        ]
    )
    return spark.createDataFrame(
        [(*map(str, trial.settings.values()), float(trial.score)) for trial in trials],
        schema,
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a directory of input tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Build and query a sales warehouse on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str, is_load: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for arg_name in positionals:
            subparser.add_argument(arg_name)
        if is_load:
            subparser.add_argument(
                "--namespace", default="sales", help="the SQL namespace for the tables"
            )
            subparser.add_argument("--run-id", help="the id of a stopped run to finish")
        return subparser

    add_command("export-workbooks", _export_workbooks, "workbooks", "export")
    add_command("load-csv", _load_csv, "warehouse", "csv", is_load=True)
    refresh_parser = add_command("refresh", _refresh, "warehouse", is_load=True)
    refresh_parser.add_argument(
        "--staging", help="Parquet staged lines to use instead of the warehouse's own"
    )
    refresh_parser.add_argument(
        "--until",
        choices=refresh.STAGES,
        default=refresh.STAGES[-1],
        help="the last stage to run",
    )
    add_command("increment", _increment, "warehouse", "delivery", is_load=True)
    add_command("run-all", _run_all, "warehouse", "workbooks", "export", is_load=True)
    retract_parser = add_command("retract", _retract, "warehouse", is_load=True)
    retract_parser.add_argument("first_day", type=date.fromisoformat)
    retract_parser.add_argument("last_day", type=date.fromisoformat)
    retract_parser.add_argument(
        "--staging",
        help="the Parquet staged lines that the warehouse was built from, if not its own",
    )
    add_command("backfill", _backfill, "warehouse", "data_dir", is_load=True)
    add_command("loads", _loads, "warehouse")
    add_command("changes", _changes, "warehouse")
    add_command("layout", _layout, "warehouse", is_load=True).add_argument(
        "table", choices=LAYOUTS
    )
    add_command("publish", _publish, "warehouse")
    add_command("adjustments", _adjustments, "warehouse")
    add_command("validate", _validate, "warehouse")
    add_command("history", _history, "warehouse")
    add_command("describe", _describe, "warehouse", "table")
    add_command("preview", _preview, "warehouse", "table")
    add_command("stream", _stream, "warehouse", "landing").add_argument(
        "job", choices=STREAMING_JOBS
    )
    add_command("tune", _tune, "warehouse").add_argument("model", choices=SEARCH_SPECS)
    add_command("query", _query, "data_dir").add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if a load fails validation or a table is missing, else 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result_df = args.handler(spark or build_session(args.master), args)
    except (CheckFailed, TableNotFoundError) as exc:
        print(f"{args.command} stopped: {exc}", file=sys.stderr)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.rows, truncate=60)
    return 0
