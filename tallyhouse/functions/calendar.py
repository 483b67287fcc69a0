"""Date and time helpers for timezone-naive timestamps. Results do not depend on the session time zone or locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "January February March April May June July August September October November December".split()

# Ordered to match Spark's `dayofweek`, which starts on Sunday.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()


def _lookup_name(names: list[str], position: Column) -> Column:
    return F.try_element_at(F.expr(f"array({', '.join(map(repr, names))})"), position)


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return _lookup_name(MONTH_NAMES, F.month(date_col))


def day_name(date_col: Column | str) -> Column:
    """Return the full English weekday name."""
    return _lookup_name(DAY_NAMES, F.dayofweek(date_col))


def weekend_flag(date_col: str) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days and null dates."""
    return F.expr(f"if(weekday({date_col}) >= 5, 1, 0)")


def date_key(date_col: str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_start(timestamp_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp_col), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, unaffected by daylight saving time transitions."""
    return (end - start).cast("bigint")


def to_utc_timestamp(timestamp_col: str) -> Column:
    """Interpret a timezone-naive timestamp as UTC, because watermarks require timezone-aware timestamps."""
    return F.expr(
        f"timestamp_seconds(CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(20,6)))"
    )
