"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without that setting."""
    sc = spark.sparkContext
    active_checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or active_checkpoint_dir
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if not active_checkpoint_dir:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/tallyhouse-{label}-{uuid.uuid4().hex}"


def new_namespace() -> str:
    """Return a unique SQL namespace for a scratch warehouse, to avoid view name collisions."""
    return f"tallyhouse_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory and truncate its lineage.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates. In a loop they can grow
    to millions of digits and stall query planning, so an estimate that overflows a signed 64-bit integer is dropped.
    """
    spark = rows.sparkSession
    get_scratch_root(spark)
    checkpointed_df = rows.checkpoint()
    query_execution = checkpointed_df._jdf.queryExecution()
    if int(query_execution.analyzed().stats().sizeInBytes()) < 1 << 63:
        return checkpointed_df
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), checkpointed_df._jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)
