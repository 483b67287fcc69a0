"""Spark session setup and helpers for sizing tasks and broadcasts."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Static settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Performance tuning for invoice lines. These settings do not affect results.
PARTITION_SIZE_SETTINGS = {
    # A line compresses to a few bytes, so even a few megabytes of input or shuffle data are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Deduplication keys are nearly all distinct, so most lookups miss Spark's small first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

# Some streaming queries keep state for every line, which would soon outgrow the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Defaults applied only when neither the cluster nor the caller has set a value.
FALLBACK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **PARTITION_SIZE_SETTINGS,
    **LARGE_STATE_SETTINGS,
}

# Maximum Parquet bytes per load task. Lines expand about 40x in memory while being sorted.
LOAD_SPLIT_BYTES = 8 << 20

# Maximum lines per task when aggregating by product or customer. A task holds only the groups and can spill them.
LONG_TASK_LINES = 16_000_000

# A broadcast table takes about five times its measured size in memory, and a join may hold several.
HEAP_PER_BROADCAST_BYTE = 32

_BYTE_UNITS = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; `settings` override them."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _filter_unset_settings(spark, FALLBACK_SETTINGS).items():
        spark.conf.set(name, value)
    return spark


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def derive_session(spark: SparkSession, fallbacks: Mapping[str, str]) -> SparkSession:
    """Return a new session with the settings of `spark`, using `fallbacks` for unset keys. `spark` is not modified."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (
        spark.conf.getAll | _filter_unset_settings(spark, fallbacks)
    ).items() - inherited_conf.items():
        session.conf.set(name, value)
    return session


def get_load_session(spark: SparkSession) -> SparkSession:
    """Return `spark`, or a derived session if needed, with input splits small enough to sort in memory."""
    split_size_key = "spark.sql.files.maxPartitionBytes"
    if _parse_bytes(spark.conf.get(split_size_key)) <= LOAD_SPLIT_BYTES:
        return spark
    session = derive_session(spark, PARTITION_SIZE_SETTINGS)
    session.conf.set(split_size_key, str(LOAD_SPLIT_BYTES))
    return session


def _parse_bytes(value: str, default_unit: str = "") -> int:
    amount, unit, suffix = re.fullmatch(
        r"(-?\d+)([kmgtp]?)(b?)", value.strip().lower()
    ).groups()
    return int(amount) * _BYTE_UNITS[unit if unit or suffix else default_unit]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    spark: SparkSession, work: float, least_each: int, most_each: int
) -> int:
    """Return the task count for `work`: the shuffle partition count, adjusted to the bounds on work per task."""
    preferred_count = min(get_shuffle_partitions(spark), math.ceil(work / least_each))
    return max(1, preferred_count, math.ceil(work / most_each))


def coalesce_for_aggregation(lines: DataFrame) -> DataFrame:
    """Coalesce stored `lines` for aggregation by product or customer, while keeping every core busy.

    A small partition sees most high-cardinality keys only once, so partial aggregation would barely reduce the shuffle.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.coalesce(max(num_cores, math.ceil(lines.count() / LONG_TASK_LINES)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative when broadcasts are disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def broadcast_capacity(spark: SparkSession) -> int:
    """Return the largest broadcast in bytes that fits driver and executor memory; negative when broadcasts are disabled."""
    threshold = broadcast_limit(spark)
    sc = spark.sparkContext
    roles = (
        ["driver"]
        if re.fullmatch(r"local(\[.*\])?", sc.master)
        else ["driver", "executor"]
    )
    heap_bytes = min(
        _parse_bytes(sc.getConf().get(f"spark.{role}.memory", "1g"), "m")
        for role in roles
    )
    return (
        threshold
        if threshold < 0
        else max(threshold, heap_bytes // HEAP_PER_BROADCAST_BYTE)
    )


def run_in_parallel[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so that small jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
