"""Rename and cast spreadsheet rows to the staging schema, rejecting rows with values that cannot be cast."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import first_matching_label

# Maps lowercase sheet headers to staging column names.
STAGING_COLUMN_MAPPING = {
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoicedate": "invoice_date",
    "unitprice": "unit_price",
    "customerid": "customer_id",
    "country": "country",
}

# Day zero for Excel serial dates.
EXCEL_EPOCH = "1899-12-30 00:00:00"


class ValidationResult(NamedTuple):
    """Accepted rows with typed values, and rejected rows with their raw values and a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def normalize_column_names(
    df: DataFrame, column_mapping: Mapping[str, str] = STAGING_COLUMN_MAPPING
) -> DataFrame:
    """Lowercase all column names and rename those listed in `column_mapping`."""
    return df.toDF(
        *(column_mapping.get(header.lower(), header.lower()) for header in df.columns)
    )


def _whole_number_sql(col_name: str) -> str:
    return f"if(try_cast({col_name} AS double) % 1 = 0, try_cast({col_name} AS decimal(38,0)), NULL)"


def normalize_id(col_name: str) -> Column:
    """Format a whole number as a string without `.0` or an exponent. Returns null unless it is a 64-bit integer."""
    return F.expr(f"string(try_cast({_whole_number_sql(col_name)} AS bigint))")


def _excel_serial_to_timestamp(col_name: str) -> Column:
    seconds = f"round(try_cast({col_name} AS decimal(25,18)) * 86400)"
    return F.expr(
        f"TIMESTAMP_NTZ '{EXCEL_EPOCH}' + make_dt_interval(0, 0, 0, {seconds})"
    )


def validate_sheet_rows(df: DataFrame) -> ValidationResult:
    """Cast the four non-text columns and split the rows into accepted and rejected. Text columns are unchanged.

    Expects staging column names. Values may be typed or strings; a string date is parsed as an Excel serial date.
    NaN is treated as null. `reason` names the first column whose value cannot be cast.
    """
    dtypes = dict(df.dtypes)
    float_cols = [
        name for name, dtype in dtypes.items() if dtype in ("float", "double")
    ]
    df = df.withColumns({name: F.nanvl(name, F.lit(None)) for name in float_cols})
    invoice_ts = (
        _excel_serial_to_timestamp("invoice_date")
        if dtypes["invoice_date"] == "string"
        else F.col("invoice_date")
    )
    typed_cols = {
        "quantity": F.expr(f"try_cast({_whole_number_sql('quantity')} AS int)"),
        "invoice_date": F.when(F.year(invoice_ts).between(1, 9999), invoice_ts),
        "unit_price": F.expr("try_cast(unit_price AS decimal(12,4))"),
        "customer_id": normalize_id("customer_id"),
    }
    reason = first_matching_label(
        {
            name: F.isnotnull(name) & F.isnull(value)
            for name, value in typed_cols.items()
        }
    )
    return ValidationResult(
        accepted=df.filter(F.isnull(reason)).withColumns(typed_cols),
        rejected=df.withColumn("reason", reason).filter("reason IS NOT NULL"),
    )
