"""Repartition and unpack archive tables, which store one source file per row."""

import posixpath
import uuid
from collections.abc import Iterable
from functools import cache
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.storage.files import Folder

# Minimum Parquet bytes that justify a task, and the typical maximum size of a row group.
SMALLEST_TASK_BYTES = 96 << 10
ROW_GROUP_BYTES = 128 << 20


def repartition_if_small(archive_df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scanned archive across the cores, unless it is large enough to have a row group per core.

    A row group is read by a single task, and decoding its files costs far more than shuffling them.
    """
    num_cores = archive_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(archive_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = min(num_cores, size_bytes // SMALLEST_TASK_BYTES)
    return (
        archive_df.repartition(num_partitions, id_col)
        if num_partitions > 1 and size_bytes < num_cores * ROW_GROUP_BYTES
        else archive_df
    )


def unpack_files(
    archive_df: DataFrame, output_dir: str, relative_path: Column, content: str
) -> str:
    """Write each row's `content` to its own file in a new directory and return the directory URI.

    Executors write to a temporary file and rename it when complete, so failed or duplicate task attempts are safe.
    """
    target = Folder(archive_df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    target_uri = target.create()

    def write_partition(rows: Iterable[Row]) -> None:
        # Arrow uses the s3 scheme where Hadoop uses s3a.
        arrow_uri = quote(target_uri.replace("s3a://", "s3://", 1), safe=":/@")
        file_system, root = pyarrow.fs.FileSystem.from_uri(arrow_uri)
        ensure_dir = cache(file_system.create_dir)
        for name, data in rows:
            parent_dir = posixpath.dirname(f"{root}/{name}")
            temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
            ensure_dir(parent_dir)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(data)
            file_system.move(temp_path, f"{root}/{name}")

    archive_df.select(relative_path, F.col(content).cast("binary")).foreachPartition(
        write_partition
    )
    return target_uri


def file_name_from_id(id_col: str, extension: str) -> Column:
    """Build a file name from an archive's id column, which is unique, unlike the original file name."""
    return F.expr(f"concat({id_col}, '.{extension}')")


def file_id_from_name() -> Column:
    """Extract the id from a scanned file's name, as generated by `file_name_from_id`."""
    return F.expr("bigint(substring_index(_metadata.file_name, '.', 1))")


def file_id_from_path() -> Column:
    """Return a scanned file's full path as its id."""
    return F.expr("_metadata.file_path")
