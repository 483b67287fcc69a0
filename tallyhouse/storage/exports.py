"""CSV exports for downstream systems and users. Exports write to a new directory and never overwrite an existing one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import row_count, merge_summaries
from tallyhouse.schemas import BUSINESS_COLUMNS
from tallyhouse.sources.staging_csv import CSV_OPTIONS, read_csv_inferred

# Most readers cannot split a file with quoted line breaks, so limit files to about 100 MB.
RECORDS_PER_FILE = 1_000_000


def write_staging_csv(lines: DataFrame, path: str) -> None:
    """Write the business columns of `lines` as UTF-8 CSV with a header and second-precision timestamps."""
    writer = lines.select(*BUSINESS_COLUMNS).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, lineSep="\n")


def csv_roundtrip(lines: DataFrame, path: str) -> DataFrame:
    """Compare `lines` with their export at `path`, returning one row with row count and column name checks."""
    exported_df = read_csv_inferred(lines.sparkSession, path, infer_types=False)
    counts_df = merge_summaries(
        row_count(lines, "original_rows"), row_count(exported_df, "exported_rows")
    )
    return counts_df.select(
        "*",
        *alias_columns(
            same_row_count="original_rows = exported_rows",
            column_names=F.lit(",".join(exported_df.columns)),
            same_columns=F.lit(tuple(exported_df.columns) == BUSINESS_COLUMNS),
        ),
    )


def write_quality_report(report_df: DataFrame, path: str) -> None:
    """Write the 14-row quality report as a single `metric,value` CSV file."""
    report_df.repartition(1).sortWithinPartitions("position").select(
        "metric", "value"
    ).write.csv(path, header=True)
