"""Read the input tables, each stored as `<name>.parquet` in a data directory, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import AUDIT_SCHEMA, STAGING_SCHEMA
from tallyhouse.sources.archives import repartition_if_small

INPUT_SCHEMAS = {
    "staging_lines": STAGING_SCHEMA,
    "incoming_lines": STAGING_SCHEMA,
    "workbook_files": "workbook_id bigint, file_name string, file_bytes binary",
    "csv_files": "file_id bigint, file_name string, file_text string",
    "sheet_rows": """
        row_no bigint, invoiceno string, stockcode string, description string, quantity bigint,
        invoicedate timestamp_ntz, unitprice double, customerid double, country string
    """,
    "prior_products": "product_key bigint, stock_code string, product_description string",
    "prior_customers": "customer_key bigint, customer_id string",
    "prior_countries": "country_key bigint, country_name string",
    "prior_facts": """
        sales_key bigint, date_key int, product_key bigint, customer_key bigint, country_key bigint,
        invoice_no string, invoice_datetime timestamp_ntz, quantity int, unit_price decimal(12,4),
        transaction_value decimal(18,4)
    """,
    "etl_audit_log": AUDIT_SCHEMA,
}

# Maps each dimension table to the input table that holds it for the prior warehouse.
PRIOR_DIMENSIONS = {
    "dim_product": "prior_products",
    "dim_customer": "prior_customers",
    "dim_country": "prior_countries",
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read staged lines from a Parquet file or directory."""
    return spark.read.schema(STAGING_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def read_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table that stores one source file per row, keyed by its first column."""
    archive_df = read_table(spark, data_dir, name)
    return repartition_if_small(archive_df, archive_df.columns[0])


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines that the warehouse is built from."""
    return read_table(spark, data_dir, "staging_lines")


def read_prior_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the prior warehouse's product, customer and country dimensions."""
    return {
        dimension: read_table(spark, data_dir, input_table)
        for dimension, input_table in PRIOR_DIMENSIONS.items()
    }
