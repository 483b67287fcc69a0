"""End-to-end pipeline from a folder of workbooks to published reports, with control totals at every stage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.text import tidy
from tallyhouse.operators.frames import row_count, union_by_name
from tallyhouse.plans import ingest
from tallyhouse.plans.publish import publish_business_reports
from tallyhouse.plans.refresh import run_stages
from tallyhouse.plans.run import Check, Run
from tallyhouse.schemas import ANALYTICS_TABLE, CLEANED_TABLE, FACT_TABLE, STAGING_TABLE
from tallyhouse.scratch import materialize
from tallyhouse.sources.workbooks import read_workbooks, scan_workbooks

_MISSING_COUNT_COLUMNS = {
    "missing_customers": "customer_id",
    "missing_descriptions": "product_description",
}


def compute_control_totals(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return each stage's row count, missing customer and description counts, and exact total amount."""

    def summarize_stage(name: str, lines: DataFrame) -> DataFrame:
        lines = lines.withColumnRenamed("description", "product_description")
        missing_counts = {
            alias: F.count_if(F.isnull(tidy(column)))
            for alias, column in _MISSING_COUNT_COLUMNS.items()
            if column in lines.columns
        }
        total_expr = "CAST(coalesce(sum(quantity * unit_price), 0) AS decimal(28,4))"
        return lines.agg(
            *alias_columns(
                output_name=F.lit(name),
                row_count="count(*)",
                **missing_counts,
                control_total=total_expr,
            )
        )

    return union_by_name(summarize_stage(name, lines) for name, lines in stages.items())


def workbooks_to_reports(
    run: Run,
    workbook_folder: str,
    export_folder: str,
    workbook_id: Column | None = None,
) -> DataFrame:
    """Export workbooks to a new `export_folder`, load and refresh the warehouse from it, and publish the reports.

    Each stage reads the previous stage's stored output. The run fails before any layer is replaced unless the
    workbooks, their export and the staging table reconcile. Returns the control totals of every stage and report.
    """
    warehouse = run.warehouse
    lines = ingest.quarantine_rejected_rows(
        read_workbooks(scan_workbooks(warehouse.spark, workbook_folder, workbook_id)),
        export_folder,
    )
    ingest.export_quality_report(lines, export_folder)
    exported = ingest.export_staging(lines, export_folder)
    staging = ingest.load_staging(run, f"{export_folder}/{ingest.STAGING_FOLDER}")
    ingest_totals = materialize(
        compute_control_totals(
            {"workbook_rows": lines, "staging_csv": exported, STAGING_TABLE: staging}
        )
    )
    distinct_totals_count = row_count(
        ingest_totals.drop("output_name").distinct(), "different_totals"
    )
    run.check(
        STAGING_TABLE,
        [
            Check(
                "the load agrees with the workbooks",
                distinct_totals_count,
                "different_totals = 1",
            )
        ],
    )

    run_stages(run, staging)
    layer_totals = compute_control_totals(
        {
            table: warehouse.read(table)
            for table in (CLEANED_TABLE, ANALYTICS_TABLE, FACT_TABLE)
        }
    )
    report_totals = publish_business_reports(warehouse).withColumnRenamed(
        "report", "output_name"
    )
    return union_by_name([ingest_totals, layer_totals, report_totals])
