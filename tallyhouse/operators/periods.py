"""Convert dated observations of a changing attribute into SCD Type 2 validity periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns


def build_validity_periods(
    df: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Return one row per `key_col` and sequence of dates with the same most frequent, non-null `value_col`.

    Each date takes its most frequent value; ties go to the lowest. A period has `valid_from`, `valid_to`
    (the next period's start, or null) and its number of `observed_dates`. Dates without rows do not end a period.
    Window partitions hold one row per date, so their size is bounded by the date range even for skewed keys.
    """
    daily_modes = (
        df.groupBy(key_col, *alias_columns(valid_from=date_col), value_col)
        .agg(*alias_columns(uses="count(*)"))
        .groupBy(key_col, "valid_from")
        .agg(
            *alias_columns(
                **{value_col: f"min(struct(-uses, {value_col})).{value_col}"}
            )
        )
    )
    date_window = Window.partitionBy(key_col).orderBy("valid_from")
    changes = daily_modes.withColumns(
        {
            "date_no": F.row_number().over(date_window),
            "all_dates": F.count("*").over(Window.partitionBy(key_col)),
            "value_before": F.lag(value_col).over(date_window),
        }
    ).filter(f"NOT {value_col} <=> value_before")
    next_date_no = F.coalesce(
        F.lead("date_no").over(date_window), F.col("all_dates") + 1
    )
    return changes.select(
        key_col,
        "valid_from",
        *alias_columns(valid_to=F.lead("valid_from").over(date_window)),
        value_col,
        *alias_columns(observed_dates=(next_date_no - F.col("date_no")).cast("int")),
    )
