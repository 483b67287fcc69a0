"""Split historical data into consecutive batches (deliveries) for replay through the incremental and streaming jobs."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import to_utc_timestamp

MIN_DELIVERIES = 3
ROWS_PER_DELIVERY = 2_000_000_000


class Deliveries(NamedTuple):
    """The `total` number of deliveries and an expression for each row's 1-based delivery `number`."""

    total: int
    number: Column


def assign_deliveries(df: DataFrame, position: Column) -> Deliveries:
    """Bucket rows into equal-width ranges of a numeric `position`. The bucket count grows with the row count."""
    num_rows, min_position, max_position = df.agg(
        F.count("*"), F.min(position), F.max(position)
    ).first()
    num_deliveries = max(MIN_DELIVERIES, math.ceil(num_rows / ROWS_PER_DELIVERY))
    bucket = F.width_bucket(
        position, F.lit(min_position or 0), F.lit(max_position or 0), num_deliveries
    )
    return Deliveries(num_deliveries, F.least(bucket, F.lit(num_deliveries)))


def assign_deliveries_by_import_time(lines: DataFrame) -> Deliveries:
    """Assign staged lines to deliveries by consecutive, non-overlapping ranges of import time."""
    return assign_deliveries(lines, F.unix_seconds(to_utc_timestamp("imported_at")))


def split_by_import_time(lines: DataFrame) -> list[DataFrame]:
    """Split staged lines into one DataFrame per delivery, oldest first."""
    num_deliveries, delivery_number = assign_deliveries_by_import_time(lines)
    return [
        lines.filter(delivery_number == delivery)
        for delivery in range(1, num_deliveries + 1)
    ]
