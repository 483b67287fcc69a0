"""Backfill a streaming job by replaying historical data as a series of deliveries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import derive_session, get_shuffle_partitions
from tallyhouse.sources.archives import file_name_from_id, unpack_files
from tallyhouse.sources.deliveries import (
    Deliveries,
    assign_deliveries,
    assign_deliveries_by_import_time,
)
from tallyhouse.storage.files import Folder
from tallyhouse.streaming.sinks import run_available_now

# RocksDB reads each key before writing it just to maintain a row count metric, which replays do not need.
_NO_STATE_ROW_TRACKING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def _delivery_folder_name(deliveries: Deliveries) -> Column:
    """Return each row's delivery number, zero-padded so that folder names sort in delivery order."""
    return F.lpad(deliveries.number.cast("string"), len(str(deliveries.total)), "0")


class StreamReplay:
    """Queues deliveries and replays them into a landing folder in shared scratch space.

    Build the job to be replayed with this instance's `spark` session.
    """

    def __init__(self, spark: SparkSession):
        # Each partition commits state on every batch. Replay state is temporary, so size it for the current cluster.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        self.spark = derive_session(spark, _NO_STATE_ROW_TRACKING_SETTINGS)
        self.spark.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
        self._folder = Folder(spark, new_scratch_path(spark, "replay"))
        self.landing = self._folder.create("landing")

    def queue_lines(self, lines: DataFrame) -> None:
        """Split staged lines into deliveries that cover equal ranges of import time."""
        lines_with_delivery = lines.withColumn(
            "delivery", _delivery_folder_name(assign_deliveries_by_import_time(lines))
        )
        lines_with_delivery.write.parquet(
            f"{self._folder.uri}/waiting", partitionBy="delivery"
        )

    def queue_csv_files(self, files: DataFrame) -> None:
        """Split archived CSV files into deliveries that cover equal ranges of file ids."""
        path = F.concat_ws(
            "/",
            _delivery_folder_name(assign_deliveries(files, F.col("file_id"))),
            file_name_from_id("file_id", "csv"),
        )
        unpack_files(files, f"{self._folder.uri}/waiting", path, "file_text")

    def run(self, writers: Sequence[DataStreamWriter]) -> None:
        """Replay the deliveries oldest first. The streams stop after each one and resume from their checkpoints."""
        for delivery in self._folder.names("waiting"):
            self._folder.move(f"waiting/{delivery}", f"landing/{delivery}")
            run_available_now(writers)
