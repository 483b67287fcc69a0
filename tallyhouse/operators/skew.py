"""Detect hot keys and salt them to spread skewed data across tasks."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Groups up to this size cannot cause a straggler task, regardless of their share of the rows.
SMALLEST_HOT_GROUP = 10_000

# Number of sampled rows needed to estimate the size of the smallest hot group.
_ROWS_PER_ESTIMATE = 100


def _fingerprint(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or '0'})"


@dataclass(frozen=True)
class HotKeys:
    """Map the hash of each hot key to its number of salt buckets.

    Salting only affects partitioning. Misclassifying a key does not change the
    result, so hashes and estimated sizes are sufficient.
    """

    parts: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find keys with more than half the rows of an average shuffle partition (at most two keys per partition)."""
        max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
        sample_fraction = min(1.0, _ROWS_PER_ESTIMATE / SMALLEST_HOT_GROUP)
        key_counts = (
            rows.sample(sample_fraction, seed=0)
            .groupBy(*alias_columns(key=_fingerprint(keys)))
            .agg(*alias_columns(size="count(*)"))
        )
        threshold = F.greatest(
            key_counts.agg(F.sum("size")).scalar() / max_hot_keys,
            F.lit(SMALLEST_HOT_GROUP * sample_fraction),
        )
        skewed_keys = key_counts.select(
            "key", (F.col("size") / threshold).alias("overload")
        ).filter("overload > 1")
        return cls(
            {
                key_hash: math.ceil(2 * skew_factor)
                for key_hash, skew_factor in skewed_keys.collect()
            }
        )

    def __bool__(self) -> bool:
        return bool(self.parts)

    def holds(self, keys: Sequence[str]) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.parts)
        return F.expr(f"{_fingerprint(keys)} IN ({hash_literals})" if self else "false")

    @property
    def salt_columns(self) -> list[str]:
        """Additional join keys needed to join the outputs of `scatter` and `replicate`."""
        return [SALT_COLUMN] if self else []

    def scatter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt is derived from the input partition ID. Unlike a random number it is stable across
        task retries, and unlike a row hash it also spreads exact duplicates.
        """
        return (
            rows.withColumn(SALT_COLUMN, F.spark_partition_id() % self._parts_of(keys))
            if self
            else rows
        )

    def replicate(self, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        if not self:
            return table
        return table.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._parts_of(keys) - 1))
        )

    def _parts_of(self, keys: Sequence[str]) -> Column:
        map_entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.parts.items()
        )
        return F.when(
            self.holds(keys), F.expr(f"map({map_entries})[{_fingerprint(keys)}]")
        ).otherwise(1)
