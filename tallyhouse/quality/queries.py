"""Profile and validate the input tables in a data directory, building the layers each check needs."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import build_cleaned, build_cleaned_upper
from tallyhouse.layers.dimensions import Dimensions, build_dim_date, build_dimensions
from tallyhouse.layers.fact import build_fact_sales
from tallyhouse.plans.ingest import export_quality_report
from tallyhouse.plans.refresh import RUN_STEPS
from tallyhouse.quality import checks, completeness, gaps, profiling
from tallyhouse.schemas import ANALYTICS_TABLE, BUSINESS_COLUMNS, CLEANED_TABLE
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.sheets import normalize_column_names
from tallyhouse.sources.tables import read_staging, read_table
from tallyhouse.storage import audit
from tallyhouse.storage.warehouse import Warehouse

# Fact rows that match on all of these columns represent the same invoice line.
_FACT_CONTENT_COLUMNS = "invoice_no product_key quantity invoice_datetime unit_price customer_key country_key".split()


def _build_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_cleaned_upper(read_staging(spark, data_dir))


def _build_analytics_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_analytics(_build_cleaned_lines(spark, data_dir))


def _materialize_layers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse.in_scratch(spark)
    cleaned_df = warehouse.replace(CLEANED_TABLE, _build_cleaned_lines(spark, data_dir))
    return cleaned_df, warehouse.replace(ANALYTICS_TABLE, build_analytics(cleaned_df))


def _build_analytics_and_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dimensions]:
    cleaned_df = Warehouse.in_scratch(spark).replace(
        CLEANED_TABLE, _build_cleaned_lines(spark, data_dir)
    )
    return build_analytics(cleaned_df), build_dimensions(cleaned_df)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the 14-metric quality report for the staged lines."""
    return export_quality_report(
        read_staging(spark, data_dir), new_scratch_path(spark, "export")
    )


def staging_import_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the staged lines: row count, date range, blanks, exact duplicates and cancellations."""
    return profiling.staging_import_check(read_staging(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet column's data type and its count and percentage of missing values."""
    return profiling.missing_summary(
        normalize_column_names(read_table(spark, data_dir, "sheet_rows").drop("row_no"))
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and business columns of the staging table."""
    return profiling.table_shape(
        read_staging(spark, data_dir).select(*BUSINESS_COLUMNS)
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of staged lines that are exact duplicates."""
    return profiling.duplicate_summary(read_staging(spark, data_dir))


def numeric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and zero quantities and unit prices in the staged lines."""
    return profiling.numeric_anomalies(read_staging(spark, data_dir))


def cancellation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged lines and invoices whose invoice number starts with an uppercase C."""
    return profiling.cancellation_profile(read_staging(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest invoice timestamps in the staged lines."""
    return profiling.date_range(read_staging(spark, data_dir))


def distinct_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices, products, customers and countries before cleaning."""
    return profiling.distinct_summary(read_staging(spark, data_dir))


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or blank customer IDs and descriptions in the staged lines."""
    return profiling.blank_counts(read_staging(spark, data_dir))


def value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier facts whose booked value is not quantity times price."""
    return checks.value_mismatches(
        read_table(spark, data_dir, "prior_facts"), "sales_key"
    )


def date_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously loaded facts whose date key does not match their invoice date."""
    return checks.date_key_mismatches(read_table(spark, data_dir, "prior_facts"))


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log, newest first, flagging inconsistent row counts and volume changes."""
    return audit.audit_history(read_table(spark, data_dir, "etl_audit_log"))


def unfinished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in the audit log that started but did not log every step."""
    return audit.unfinished_runs(
        read_table(spark, data_dir, "etl_audit_log"), RUN_STEPS
    )


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned lines by transaction status."""
    return checks.status_counts(_build_cleaned_lines(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of cleaned lines by transaction status."""
    return checks.status_distribution(_build_cleaned_lines(spark, data_dir))


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned lines by their first data quality issue."""
    return checks.quality_flag_counts(_build_cleaned_lines(spark, data_dir))


def missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned lines without a customer ID."""
    return checks.missing_customers(_build_cleaned_lines(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 stock codes with the most conflicting descriptions."""
    return checks.description_conflicts(
        build_cleaned(read_staging(spark, data_dir), in_place=True)
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the cleaned and analytics layers."""
    return checks.layer_row_counts(*_materialize_layers(spark, data_dir))


def analytics_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the analytics layer's row counts, indicators, customer coverage and revenue totals."""
    return checks.analytics_layer_checks(*_materialize_layers(spark, data_dir))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics layer's completed, cancelled, adjustment and net totals."""
    return checks.revenue_totals(_build_analytics_lines(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all five monetary measures by transaction status."""
    return checks.revenue_by_status(_build_analytics_lines(spark, data_dir))


def indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analytics lines per status indicator and in total."""
    return checks.indicator_totals(_build_analytics_lines(spark, data_dir))


def customer_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analytics lines with and without a customer ID."""
    return checks.customer_flag_counts(_build_analytics_lines(spark, data_dir))


def first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest dates in the date dimension."""
    return checks.first_dates(build_dim_date(read_staging(spark, data_dir)))


def dimension_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dimension for uniqueness and completeness, and count lines with no matching key."""
    return checks.dimension_key_checks(
        *_build_analytics_and_dimensions(spark, data_dir)
    )


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each dimension's row and distinct member counts with the distinct values in the source lines."""
    return checks.dimension_counts(*_build_analytics_and_dimensions(spark, data_dir))


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines with no matching date, product, customer or country key."""
    return checks.missing_keys(*_build_analytics_and_dimensions(spark, data_dir))


def fact_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every analytics line produces a fact row."""
    analytics_df, dimensions = _build_analytics_and_dimensions(spark, data_dir)
    return checks.fact_row_count_check(
        analytics_df, build_fact_sales(analytics_df, dimensions)
    )


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and monetary totals between the analytics layer and the fact table."""
    analytics_df, dimensions = _build_analytics_and_dimensions(spark, data_dir)
    return checks.reconcile_revenue(
        analytics_df, build_fact_sales(analytics_df, dimensions)
    )


def sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date range without a completed sale, flagging those that fall on usual closing days."""
    return gaps.sales_gaps(_build_cleaned_lines(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice number ranges missing from the staged lines, and numbers that cannot be parsed."""
    return completeness.invoice_number_gaps(_build_cleaned_lines(spark, data_dir))


def revenue_after_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's net revenue as of three days after month end, and the change from late-arriving lines."""
    return completeness.revenue_after_close(read_staging(spark, data_dir))


def recover_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose missing customer ID can be inferred from other lines on the same invoice."""
    return gaps.recover_customer_ids(_build_cleaned_lines(spark, data_dir))


def lookalike_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members that differ from a more frequent one only in accents or invisible characters."""
    return gaps.lookalike_members(_build_cleaned_lines(spark, data_dir))
