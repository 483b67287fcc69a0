"""Queries over the source files archived in a data directory. Output files and tables go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import ingest
from tallyhouse.plans.run import Run
from tallyhouse.schemas import QUARANTINE_TABLE
from tallyhouse.scratch import materialize, new_scratch_path, new_namespace
from tallyhouse.sources import staging_csv, workbooks
from tallyhouse.sources.archives import (
    file_id_from_name,
    file_name_from_id,
    unpack_files,
)
from tallyhouse.sources.csv_records import extract_archive_lines, split_records
from tallyhouse.sources.sheets import (
    ValidationResult,
    normalize_column_names,
    validate_sheet_rows,
)
from tallyhouse.sources.tables import read_archive, read_table
from tallyhouse.storage import exports
from tallyhouse.storage.warehouse import Warehouse


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> ValidationResult:
    return validate_sheet_rows(
        normalize_column_names(read_table(spark, data_dir, "sheet_rows"))
    )


def _read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_records(
        extract_archive_lines(read_archive(spark, data_dir, "csv_files"))
    )


def _unpack_csv_files(spark: SparkSession, data_dir: str) -> str:
    archive_df = read_archive(spark, data_dir, "csv_files")
    return unpack_files(
        archive_df,
        new_scratch_path(spark, "csv"),
        file_name_from_id("file_id", "csv"),
        "file_text",
    )


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed invoice lines from all workbooks, quarantining unreadable workbooks and invalid rows."""
    validation_result = workbooks.read_workbooks(
        read_archive(spark, data_dir, "workbook_files")
    )
    return ingest.quarantine_rejected_rows(
        validation_result, new_scratch_path(spark, "export")
    )


def workbooks_to_staging_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a directory of workbooks as staging CSV and return the quality report for their raw lines."""
    archive_df = read_archive(spark, data_dir, "workbook_files")
    workbook_dir = unpack_files(
        archive_df,
        new_scratch_path(spark, "workbooks"),
        file_name_from_id("workbook_id", "xlsx"),
        "file_bytes",
    )
    files_df = workbooks.scan_workbooks(spark, workbook_dir, file_id_from_name())
    return ingest.export_workbooks(files_df, new_scratch_path(spark, "export"))


def export_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sheet rows as staging CSV and return the rows read back from the export."""
    export_dir = new_scratch_path(spark, "export")
    return ingest.export_staging(
        ingest.quarantine_rejected_rows(_read_sheet_rows(spark, data_dir), export_dir),
        export_dir,
    )


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sheet rows as staging CSV and report whether the row count and column names are preserved."""
    lines = _read_sheet_rows(spark, data_dir).accepted
    export_dir = new_scratch_path(spark, "export")
    exports.write_staging_csv(lines, export_dir)
    return exports.csv_roundtrip(lines, export_dir)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into the staging table and return its rows, numbered in load order."""
    return ingest.load_staging(
        Run.in_scratch(spark), _unpack_csv_files(spark, data_dir), file_id_from_name()
    ).drop("imported_at")


def csv_to_cleaned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the CSV files; return staged, cleaned and removed rows by status and flag."""
    return ingest.load_and_clean(
        Run.in_scratch(spark),
        _unpack_csv_files(spark, data_dir),
        new_namespace(),
        file_id_from_name(),
    )


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV records that a load would reject, and return their location and rejection reason."""
    parsed_df = materialize(
        staging_csv.parse_records(_read_csv_records(spark, data_dir))
    )
    quarantine_df = Warehouse.in_scratch(spark).replace(
        QUARANTINE_TABLE, staging_csv.rejected_records(parsed_df)
    )
    return quarantine_df.filter("NOT continues").select(
        "file_id", "record_no", "reason", "field_count"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each CSV file."""
    return staging_csv.infer_csv_schema(_read_csv_records(spark, data_dir))
