"""Text normalization. Comparisons ignore case and leading or trailing spaces, but are accent-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def tidy(text: Column | str) -> Column:
    """Trim leading and trailing spaces (but no other whitespace) and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def match_key(text: Column | str) -> Column:
    """Normalize raw text for comparison: trim it, convert blanks to null and uppercase it."""
    return F.upper(tidy(text))


def fill_unknown(key: Column | str) -> Column:
    """Replace nulls in an uppercase key with `UNKNOWN`, so they group with existing `UNKNOWN` values."""
    return F.coalesce(key, F.lit(UNKNOWN))


def null_if_unknown(key: Column | str) -> Column:
    """Replace `UNKNOWN` with null in an uppercase key."""
    return F.nullif(key, F.lit(UNKNOWN))


def is_known(*keys: str) -> Column:
    """Check that none of the uppercase key columns is null or `UNKNOWN`."""
    return F.expr(
        " AND ".join(f"{key} IS NOT NULL AND {key} != '{UNKNOWN}'" for key in keys)
    )


def strip_invisible_chars(text: Column | str) -> Column:
    """Remove all Unicode whitespace, control and format characters."""
    return F.regexp_replace(text, r"[\p{Z}\p{Cc}\p{Cf}]", "")
