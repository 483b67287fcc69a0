"""Read workbooks in parallel. Each is decoded by a single task; the format limits a sheet to about a million rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import union_by_name
from tallyhouse.scratch import materialize
from tallyhouse.sources import xlsx
from tallyhouse.sources.archives import file_id_from_path
from tallyhouse.sources.sheets import (
    STAGING_COLUMN_MAPPING,
    ValidationResult,
    normalize_column_names,
    validate_sheet_rows,
)

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def scan_workbooks(
    spark: SparkSession, path: str, workbook_id: Column | None = None
) -> DataFrame:
    """Read every .xlsx file in a directory as `workbook_id` (the file path by default) and `file_bytes`."""
    files_df = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    id_expr = file_id_from_path() if workbook_id is None else workbook_id
    return files_df.select(id_expr, "content").toDF("workbook_id", "file_bytes")


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into strings. An unreadable workbook yields one row with the error in `problem`."""
    headers = list(STAGING_COLUMN_MAPPING)
    string_fields_ddl = ", ".join(f"{name} string" for name in [*headers, "problem"])
    schema = StructType.fromDDL(
        f"workbook_id {dict(files_df.dtypes)['workbook_id']}, sheet_row int, {string_fields_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)
    read_first_sheet = xlsx.read_first_sheet

    def decode_workbook(workbook_id: int | str, content: bytes) -> pa.RecordBatch:
        try:
            rows = [
                dict(
                    zip(["sheet_row", *headers], row, strict=True),
                    workbook_id=workbook_id,
                )
                for row in read_first_sheet(content, headers)
            ]
            return pa.RecordBatch.from_pylist(rows, arrow_schema)
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can fail in the zip, compression or XML layer, each with its own exception types.
            error_row = {
                "workbook_id": workbook_id,
                "problem": f"unreadable workbook: {error!r}",
            }
            return pa.RecordBatch.from_pylist([error_row], arrow_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for workbook_id, content in zip(*batch.columns, strict=True):
                yield decode_workbook(workbook_id.as_py(), content.as_py())

    return files_df.select("workbook_id", "file_bytes").mapInArrow(
        decode_batches, schema
    )


def read_workbooks(files_df: DataFrame) -> ValidationResult:
    """Parse workbook files into typed invoice lines, rejecting invalid rows and unreadable workbooks."""
    decoded_df = materialize(normalize_column_names(decode_workbooks(files_df)))
    accepted_df, rejected_df = validate_sheet_rows(
        decoded_df.where("problem IS NULL").drop("problem")
    )
    unreadable_df = decoded_df.where("problem IS NOT NULL").selectExpr(
        "workbook_id", "problem AS reason"
    )
    return ValidationResult(accepted_df, union_by_name([rejected_df, unreadable_df]))
