"""Exercise large-scale code paths with small test inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import cooccurrence, itemsets, joins, skew
from tallyhouse.sources import archives, csv_records

SMALL_THRESHOLD_OVERRIDES = [
    (skew, "SMALLEST_HOT_GROUP", 20),
    (joins, "TILE_ROWS", 10),
    (cooccurrence, "WIDE_BASKET", 8),
    (cooccurrence, "MIN_SHARD_WORK", 50),
    (itemsets, "BLOCK_BYTES", 20_000),
    (csv_records, "LINES_PER_BLOCK", 3),
    (archives, "SMALLEST_TASK_BYTES", 100),
]


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session with auto-broadcast joins and partition coalescing disabled and size thresholds lowered.

    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    with pytest.MonkeyPatch.context() as patch:
        for module, name, value in SMALL_THRESHOLD_OVERRIDES:
            patch.setattr(module, name, value)
        yield session
