"""As-of join: match each row to the nearest event with the same key, without generating all row-event pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.ordered import running, running_max, running_min
from tallyhouse.scratch import materialize


def asof_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    time_col: str,
    id_col: str,
    output_col: str,
    *,
    forward: bool = False,
    rows_are_few: bool = False,
) -> DataFrame:
    """Add a struct `output_col` holding the latest event with the same join key at or before each row's time.

    Both sides must have the columns `on`, `time_col` (non-null) and `id_col`. Ties on time are broken by the
    highest ID. With `forward`, the match is the earliest event at or after the row's time, and ties are broken
    by the lowest ID. Null keys never match, and unmatched rows get null.

    With `rows_are_few`, `df` is materialized first so that events with other keys can be filtered out at the scan.
    """
    if rows_are_few:
        df = materialize(df)
        events = prefilter_by_keys(events, df.select(*on))
    payload_cols = [
        column for column in events.columns if column not in (*on, time_col, id_col)
    ]
    candidates = events.dropna(subset=list(on)).select(
        *on,
        time_col,
        id_col,
        *alias_columns(
            _event=F.struct(time_col, id_col, *payload_cols), _is_row="false"
        ),
    )
    timeline = union_by_name([df.withColumn("_is_row", F.lit(True)), candidates])
    nearest_event = running_min("_event") if forward else running_max("_event")
    order_by = [F.desc(time_col) if forward else time_col, "_is_row", id_col]
    return (
        running(timeline, on, order_by, {output_col: nearest_event})
        .filter("_is_row")
        .drop("_is_row", "_event")
    )
