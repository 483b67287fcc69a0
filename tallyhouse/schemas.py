"""Warehouse table names and schemas. Invoice timestamps are local times without a time zone."""

STAGING_TABLE = "staging_lines"
QUARANTINE_TABLE = "rejected_records"
CLEANED_TABLE = "cleaned_lines"
ANALYTICS_TABLE = "analytics_lines"
FACT_TABLE = "fact_sales"
AUDIT_TABLE = "etl_audit_log"
CHECKS_TABLE = "load_checks"

# Business attributes of an invoice line. Together they form the deduplication key.
BUSINESS_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# The business columns as named in the cleaned and downstream layers, and the string-typed subset.
LINE_COLUMNS = tuple(
    "product_description" if name == "description" else name
    for name in BUSINESS_COLUMNS
)
TEXT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "product_description",
    "customer_id",
    "country",
)

MEASURES = (
    "transaction_value",
    "completed_revenue",
    "cancelled_value",
    "adjustment_value",
    "net_revenue",
)
INDICATORS = (
    "is_completed",
    "is_cancelled",
    "is_adjustment",
    "is_review",
    "has_customer_id",
)

_MEASURE_FIELDS = ", ".join(f"{name} decimal(18,4)" for name in MEASURES)
_INDICATOR_FIELDS = ", ".join(f"{name} tinyint" for name in INDICATORS)
_CLASSIFICATION_FIELDS = "transaction_status string, data_quality_flag string"

BUSINESS_SCHEMA = """
    invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz,
    unit_price decimal(12,4), customer_id string, country string
"""

STAGING_SCHEMA = f"staging_id bigint, {BUSINESS_SCHEMA}, imported_at timestamp_ntz"

CLEANED_SCHEMA = f"""
    cleaned_id bigint, source_staging_id bigint, invoice_no string, stock_code string,
    product_description string, quantity int, invoice_date timestamp_ntz, unit_price decimal(12,4),
    customer_id string, country string, {_CLASSIFICATION_FIELDS}, cleaned_at timestamp
"""

ANALYTICS_SCHEMA = f"""
    analytics_id bigint, source_cleaned_id bigint, source_staging_id bigint, invoice_no string,
    stock_code string, product_description string, quantity int, invoice_date timestamp_ntz,
    invoice_date_only date, unit_price decimal(12,4), customer_id string, country string,
    {_CLASSIFICATION_FIELDS}, {_MEASURE_FIELDS}, sales_year smallint, sales_quarter tinyint, sales_month tinyint,
    sales_month_name string, sales_week tinyint, sales_day tinyint, sales_day_name string,
    sales_hour tinyint, is_weekend tinyint, {_INDICATOR_FIELDS}, created_at timestamp
"""

DIM_DATE_SCHEMA = """
    date_key int, full_date date, calendar_year smallint, calendar_quarter tinyint, calendar_month tinyint,
    month_name string, week_of_year tinyint, day_of_month tinyint, day_name string, day_of_week tinyint,
    is_weekend tinyint
"""

FACT_SCHEMA = f"""
    sales_key bigint, source_analytics_id bigint, source_staging_id bigint, date_key int, product_key bigint,
    customer_key bigint, country_key bigint, invoice_no string, invoice_datetime timestamp_ntz,
    sales_hour tinyint, quantity int, unit_price decimal(12,4), {_CLASSIFICATION_FIELDS}, {_MEASURE_FIELDS},
    {_INDICATOR_FIELDS}, created_at timestamp
"""

AUDIT_SCHEMA = """
    audit_id bigint, etl_step string, source_rows bigint, output_rows bigint, rows_removed bigint,
    executed_at timestamp_ntz
"""
