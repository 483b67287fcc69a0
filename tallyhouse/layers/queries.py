"""Build one layer from the input tables in a data directory, write it to a scratch warehouse and return it."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.layers import analytics, cleaned, dimensions, fact
from tallyhouse.layers.dimensions import (
    COUNTRY_DIM,
    CUSTOMER_DIM,
    DATE_TABLE,
    PRODUCT_DIM,
    TextDimension,
)
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.operators.joins import lookup
from tallyhouse.plans import refresh
from tallyhouse.plans.incremental import write_upserted_dimension
from tallyhouse.plans.run import Run
from tallyhouse.schemas import ANALYTICS_TABLE, CLEANED_TABLE, FACT_TABLE, LINE_COLUMNS
from tallyhouse.scratch import materialize
from tallyhouse.session import run_in_parallel, get_load_session
from tallyhouse.sources.tables import read_prior_dimensions, read_staging, read_table
from tallyhouse.storage.layout import LAYOUTS
from tallyhouse.storage.warehouse import Warehouse


def _build_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned.build_cleaned(
        read_staging(get_load_session(spark), data_dir), in_place=True
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: TextDimension
) -> DataFrame:
    return refresh.load_dimension(
        Run.in_scratch(spark), dimension, _build_cleaned_lines(spark, data_dir)
    )


def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged lines with text trimmed and blanks converted to null, before deduplication."""
    return cleaned.standardize_text(read_staging(spark, data_dir)).select(
        "staging_id", *LINE_COLUMNS
    )


def build_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned layer: one row per distinct line, with its status and first data quality issue."""
    spark = get_load_session(spark)
    stored = refresh.load_cleaned(Run.in_scratch(spark), read_staging(spark, data_dir))
    return stored.drop(
        "cleaned_id", "cleaned_at", *LAYOUTS[CLEANED_TABLE].lookup_columns
    )


def build_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics layer: cleaned lines with monetary measures, calendar features and indicators."""
    spark = get_load_session(spark)
    run = Run.in_scratch(spark)
    stored = refresh.load_analytics(
        run, refresh.write_cleaned(run, read_staging(spark, data_dir))
    )
    return stored.drop(
        "analytics_id",
        "source_cleaned_id",
        "created_at",
        *LAYOUTS[ANALYTICS_TABLE].lookup_columns
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: one row per distinct invoice date."""
    return Warehouse.in_scratch(spark).replace(
        DATE_TABLE, dimensions.build_dim_date(read_staging(spark, data_dir))
    )


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per stock code, with its most frequent description."""
    return _load_dimension(spark, data_dir, PRODUCT_DIM)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with consecutive surrogate keys after the unknown member."""
    return _load_dimension(spark, data_dir, CUSTOMER_DIM)


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension, with consecutive surrogate keys after the unknown member."""
    return _load_dimension(spark, data_dir, COUNTRY_DIM)


def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the star schema, and return its fact rows joined to their product's stock code."""
    spark = get_load_session(spark)
    run = Run.in_scratch(spark)
    lines = analytics.build_analytics(
        refresh.write_cleaned(run, read_staging(spark, data_dir))
    )
    dims = refresh.load_dimensions(run, lines)
    internal_cols = [
        "sales_key",
        "source_analytics_id",
        "created_at",
        *LAYOUTS[FACT_TABLE].lookup_columns,
    ]
    stored = refresh.load_fact(run, lines, dims, clustered=True).drop(*internal_cols)
    insert_index = stored.columns.index("country_key") + 1
    joined = lookup(
        stored,
        dims[PRODUCT_DIM.table].select("product_key", "stock_code"),
        ["product_key"],
        bulky=True,
    )
    return joined.select(
        *stored.columns[:insert_index], "stock_code", *stored.columns[insert_index:]
    )


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the keys of incoming lines in the prior warehouse's dimensions, without loading anything."""
    lines = cleaned.standardize_text(read_table(spark, data_dir, "incoming_lines"))
    deduped = lines.drop("product_description", "imported_at").distinct()
    keyed = fact.lookup_keys(deduped, read_prior_dimensions(spark, data_dir))
    return conform_to_schema(
        keyed.select("*", *alias_columns(transaction_value="quantity * unit_price")),
        """staging_id bigint, invoice_no string, date_key int, product_key bigint, customer_key bigint,
        country_key bigint, quantity int, unit_price decimal(12,4), transaction_value decimal(28,4)""",
    )


def repair_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prior warehouse's facts with null and orphan keys remapped to the unknown member."""
    facts = read_table(spark, data_dir, "prior_facts")
    repaired = fact.repair_fact_keys(facts, read_prior_dimensions(spark, data_dir))
    stored = Warehouse.in_scratch(spark).replace(FACT_TABLE, repaired)
    return stored.select(
        "sales_key",
        PRODUCT_DIM.key,
        CUSTOMER_DIM.key,
        COUNTRY_DIM.key,
        "transaction_value",
        "keys_repaired",
    )


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prior warehouse's dimension members, write the result and return the remapped fact keys."""
    warehouse = Warehouse.in_scratch(spark)
    facts = read_table(spark, data_dir, "prior_facts")
    merged, dims = fact.merge_duplicate_members(
        facts, read_prior_dimensions(spark, data_dir)
    )
    run_in_parallel(spark, lambda table: warehouse.replace(table, dims[table]), dims)
    stored = warehouse.replace(FACT_TABLE, merged, built_against=list(dims))
    return stored.select(
        "sales_key",
        PRODUCT_DIM.key,
        CUSTOMER_DIM.key,
        COUNTRY_DIM.key,
        "transaction_value",
        "keys_merged",
    )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the prior product dimension, updating descriptions and inserting new products."""
    prior = read_table(spark, data_dir, "prior_products")
    incoming = materialize(PRODUCT_DIM.members(_build_cleaned_lines(spark, data_dir)))
    merged = materialize(dimensions.upsert_products(prior, incoming))
    write_upserted_dimension(Run.in_scratch(spark), PRODUCT_DIM, prior, merged)
    return merged


def upsert_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged customers into the prior customer dimension, continuing its key sequence."""
    prior = read_table(spark, data_dir, "prior_customers")
    merged = dimensions.upsert_customers(prior, read_staging(spark, data_dir))
    write_upserted_dimension(Run.in_scratch(spark), CUSTOMER_DIM, prior, merged)
    return merged
