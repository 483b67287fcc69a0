"""The cleaned layer: deduplicated lines with standardized text, a transaction status and a data quality flag.

Duplicates are the only rows removed. Returns, corrections and lines with missing values are business events, so
they are flagged and retained.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import Expression, first_matching_label
from tallyhouse.functions.text import match_key, tidy
from tallyhouse.operators.dedup import deduplicate, deduplicate_in_place
from tallyhouse.operators.frames import conform_to_schema
from tallyhouse.schemas import CLEANED_SCHEMA, LINE_COLUMNS, TEXT_COLUMNS

# Transaction statuses and their conditions, in priority order. Lines that match no rule are marked for review.
STATUS_RULES = {
    "Cancelled": "left(invoice_no, 1) IN ('C', 'c')",
    "Adjustment": "quantity < 0",
    "Completed": "quantity > 0 AND unit_price > 0",
}
DEFAULT_STATUS = "Review"

# Data quality flags and their conditions, in priority order. Flagged lines still count toward revenue.
QUALITY_RULES = {
    "Missing Invoice Number": "isnull(invoice_no)",
    "Missing Stock Code": "isnull(stock_code)",
    "Missing Description": "isnull(product_description)",
    "Missing Customer ID": "isnull(customer_id)",
    "Missing Country": "isnull(country)",
    "Negative Unit Price": "unit_price < 0",
    "Zero Unit Price": "unit_price = 0",
    "Zero Quantity": "quantity = 0",
}
DEFAULT_QUALITY_FLAG = "Valid"


def standardize_text(staging: DataFrame, upper_case: bool = False) -> DataFrame:
    """Trim the text columns, convert blanks to null, and rename `description` to `product_description`."""
    normalize = match_key if upper_case else tidy
    renamed_df = staging.withColumnRenamed("description", "product_description")
    return renamed_df.withColumns({name: normalize(name) for name in TEXT_COLUMNS})


def classify_status(
    lines: DataFrame, rules: Mapping[str, Expression] = STATUS_RULES
) -> DataFrame:
    """Add `transaction_status` to standardized lines."""
    return lines.withColumn(
        "transaction_status", first_matching_label(rules, DEFAULT_STATUS)
    )


def flag_quality(
    lines: DataFrame, rules: Mapping[str, Expression] = QUALITY_RULES
) -> DataFrame:
    """Add `data_quality_flag` to standardized lines, set to the first matching quality rule."""
    return lines.withColumn(
        "data_quality_flag", first_matching_label(rules, DEFAULT_QUALITY_FLAG)
    )


def to_cleaned_rows(
    deduplicated_df: DataFrame, id_col: str = "staging_id"
) -> DataFrame:
    """Add status, quality flag, IDs and load time to deduplicated, standardized lines and apply the cleaned schema."""
    flagged_df = flag_quality(classify_status(deduplicated_df))
    with_metadata_df = flagged_df.withColumns(
        {"cleaned_id": F.col(id_col), "cleaned_at": F.current_timestamp()}
    )
    return conform_to_schema(
        with_metadata_df.withColumnRenamed("staging_id", "source_staging_id"),
        CLEANED_SCHEMA,
    )


def build_cleaned(
    staging: DataFrame, *, case_sensitive: bool = False, in_place: bool = False
) -> DataFrame:
    """Build the cleaned layer, keeping the duplicate with the lowest `staging_id` and its original casing.

    `staging_id` is already unique, so it is reused as `cleaned_id` and no global row numbering is needed.
    Use `in_place` when reading stored lines in full: it costs an extra pass but shuffles only candidate duplicates.
    """
    standardized_df = standardize_text(staging).select("staging_id", *LINE_COLUMNS)
    case_insensitive_cols = () if case_sensitive else TEXT_COLUMNS
    dedup_fn = deduplicate_in_place if in_place else deduplicate
    return to_cleaned_rows(
        dedup_fn(standardized_df, LINE_COLUMNS, "staging_id", case_insensitive_cols)
    )


def build_cleaned_upper(staging: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Build the same rows as `build_cleaned`, with text columns in uppercase.

    The original casing is not preserved, so Spark can deduplicate with a hash aggregate instead of a sort. Use this
    when the output has no text columns or shows them in uppercase.
    """
    standardized_df = standardize_text(staging, upper_case=True).select(
        "staging_id", *LINE_COLUMNS
    )
    dedup_fn = deduplicate_in_place if in_place else deduplicate
    return to_cleaned_rows(dedup_fn(standardized_df, LINE_COLUMNS, "staging_id"))
