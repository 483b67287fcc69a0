"""Ingest source files: export workbooks to staging CSV, then load the CSV into the staging table as typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.layers.cleaned import classify_status, flag_quality, standardize_text
from tallyhouse.operators.frames import row_count, merge_summaries, union_by_name
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import running, running_sum
from tallyhouse.plans.refresh import load_cleaned
from tallyhouse.plans.run import Check, CheckFailed, Run
from tallyhouse.quality import profiling
from tallyhouse.schemas import BUSINESS_COLUMNS, QUARANTINE_TABLE, STAGING_TABLE
from tallyhouse.scratch import materialize
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.csv_records import scan_lines, split_records
from tallyhouse.sources.sheets import ValidationResult
from tallyhouse.sources.staging_csv import (
    filter_valid_records,
    read_export,
    rejected_records,
    parse_records,
)
from tallyhouse.sources.workbooks import read_workbooks
from tallyhouse.storage.exports import (
    csv_roundtrip,
    write_quality_report,
    write_staging_csv,
)

# The subfolders of an export.
STAGING_FOLDER = "staging"
REJECTED_FOLDER = "rejected"
REPORT_FOLDER = "quality_report"


def quarantine_rejected_rows(rows: ValidationResult, folder: str) -> DataFrame:
    """Write the rejected rows and their rejection reasons under `folder`, and return the accepted rows."""
    rows.rejected.write.parquet(f"{folder}/{REJECTED_FOLDER}")
    return rows.accepted


def export_staging(lines: DataFrame, folder: str) -> DataFrame:
    """Write lines as staging CSV under `folder`, verify the row count and columns, and return the data read back."""
    output_path = f"{folder}/{STAGING_FOLDER}"
    write_staging_csv(lines, output_path)
    comparison = csv_roundtrip(lines, output_path).first()
    if not (comparison.same_row_count and comparison.same_columns):
        raise CheckFailed(
            f"The export in {output_path} does not read back whole: {comparison.asDict()}"
        )
    return read_export(lines.sparkSession, output_path)


def export_quality_report(raw: DataFrame, folder: str) -> DataFrame:
    """Write the data quality report for the raw lines under `folder` and return it."""
    report = materialize(profiling.quality_report(raw))
    write_quality_report(report, f"{folder}/{REPORT_FOLDER}")
    return report


def export_workbooks(files: DataFrame, folder: str) -> DataFrame:
    """Export workbooks as staging CSV and a data quality report under a new `folder`, and return the report.

    No cleaning is applied, so the export can be compared line by line with its source.
    """
    lines = quarantine_rejected_rows(read_workbooks(files), folder)
    exporters = [export_staging, export_quality_report]
    _, report = run_in_parallel(
        files.sparkSession, lambda exporter: exporter(lines, folder), exporters
    )
    return report


def to_staging_rows(records: DataFrame, first_id: int = 1) -> DataFrame:
    """Return the valid typed records with an import timestamp and sequential IDs ordered by file and position.

    To avoid sorting the records, each block of 64 in a file is aggregated into a bitmask of its valid records. Only
    the bitmasks are sorted, and each ID is derived from their bit counts. `records` must be stored or materialized.
    """
    block_columns = alias_columns(
        stretch="record_no div 64", bit="shiftleft(1L, int(record_no % 64))"
    )
    valid_records = filter_valid_records(records).select("*", *block_columns)
    block_keys = ["file_id", "stretch"]
    bitmasks = valid_records.groupBy(*block_keys).agg(
        *alias_columns(mask="bit_or(bit)")
    )
    running_counts = materialize(
        running(bitmasks, [], block_keys, {"through": running_sum("bit_count(mask)")})
    )
    staging_id_expr = f"{first_id} + through - bit_count(shiftrightunsigned(mask, int(record_no % 64)))"
    return lookup(valid_records, running_counts, block_keys, "inner").select(
        *alias_columns(staging_id=staging_id_expr),
        "file_id",
        *BUSINESS_COLUMNS,
        *alias_columns(imported_at="localtimestamp()"),
    )


def load_staging(run: Run, folder: str, file_id: Column | None = None) -> DataFrame:
    """Overwrite the staging table from the CSV files in `folder`, and the quarantine table with rejected records.

    `staging_id` starts at 1 and is ordered by `file_id` (the path by default), then by position in the file.
    """
    warehouse = run.warehouse
    if run.has_loaded(STAGING_TABLE):
        return warehouse.read(STAGING_TABLE)
    records = materialize(
        parse_records(split_records(scan_lines(warehouse.spark, folder, file_id)))
    )
    quarantine = warehouse.replace(QUARANTINE_TABLE, rejected_records(records))

    def build_staging_checks(stored: DataFrame) -> list[Check]:
        counts = merge_summaries(
            row_count(records.filter("NOT continues"), "records_read"),
            row_count(stored, "imported_rows"),
            row_count(quarantine.filter("NOT continues"), "rejected_rows"),
        )
        return [
            Check(
                "every record is loaded or rejected",
                counts,
                "imported_rows + rejected_rows = records_read",
            ),
            Check("period", profiling.date_range(stored)),
            Check("blank values", profiling.blank_counts(stored)),
        ]

    verify = run.verifier(STAGING_TABLE, build_staging_checks)
    return warehouse.replace(
        STAGING_TABLE, to_staging_rows(records), label=run.id, verify=verify
    )


def load_and_clean(
    run: Run, folder: str, namespace: str, file_id: Column | None = None
) -> DataFrame:
    """Load CSV files into the staging and cleaned tables; return removed row counts by status and quality flag."""
    staging = load_staging(run, folder, file_id)
    cleaned = load_cleaned(run, staging)
    run.warehouse.register(namespace)
    group_columns = ("transaction_status", "data_quality_flag")
    staged = flag_quality(classify_status(standardize_text(staging)))
    combined = union_by_name(
        [
            staged.select(*group_columns, F.lit(1).alias("staged")),
            cleaned.select(*group_columns, F.lit(1).alias("kept")),
        ]
    )
    counts = alias_columns(
        staged_rows="count(staged)",
        cleaned_rows="count(kept)",
        rows_removed="count(staged) - count(kept)",
    )
    return combined.groupBy(*group_columns).agg(*counts)
