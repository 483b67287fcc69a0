"""Exactly-once streaming sinks for warehouse tables, and a helper to run them."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.scratch import materialize
from tallyhouse.storage.files import Folder
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.lines import event_time


def batch_label(batch_id: int) -> str:
    """Return the load label for a micro-batch. Spark retries a failed batch with the same id."""
    return f"batch {batch_id}"


def checkpoint_location(warehouse: Warehouse, table: str) -> str:
    """Return the stream's checkpoint path. It is stored with the table because neither is valid without the other."""
    return f"{warehouse.location}/{table}/_stream"


def out_of_order_table_name(table: str) -> str:
    """Return the name of the table for lines that arrived too far out of order to be included in `table`."""
    return f"{table}_overtaken"


def batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], None],
    update_mode: bool = False,
) -> DataStreamWriter:
    """Create a checkpointed `foreachBatch` writer for `table`. With `update_mode`, each batch holds the changed rows."""
    writer = df.writeStream.outputMode(
        "update" if update_mode else "append"
    ).foreachBatch(write_batch)
    return writer.option("checkpointLocation", checkpoint_location(warehouse, table))


def table_writer(
    df: DataFrame, warehouse: Warehouse, table: str, upsert_key: Sequence[str] = ()
) -> DataStreamWriter:
    """Create a writer that appends to a table or, with an `upsert_key`, upserts each batch's changed rows."""
    warehouse.create(table, df, upsert_key)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.has_load(table, batch_label(batch_id)):
            # The rows are already written, but the batch must still run so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            warehouse.append(table, batch_df, label=batch_label(batch_id))

    return batch_writer(df, warehouse, table, write_batch, bool(upsert_key))


def _get_late_event_watermark(warehouse: Warehouse, table: str, batch_id: int) -> int:
    """Return a batch's late-event cutoff in epoch microseconds: the watermark logged for the previous batch."""
    if not batch_id:
        return 0
    offset_entry = Folder(
        warehouse.spark, checkpoint_location(warehouse, table)
    ).read_text(f"offsets/{batch_id - 1}")
    return json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"] * 1000


def watermarked_writer(
    result_df: DataFrame,
    input_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    upsert_key: Sequence[str] = (),
) -> DataStreamWriter:
    """Like `table_writer`, but also save the rows of `input_df` that the watermark excludes from `result_df`.

    If a delivery arrives after much newer ones, Spark silently drops its lines. All input lines are therefore also
    passed through as a side output, and exactly those that were dropped go to `out_of_order_table_name(table)`.
    """
    warehouse.create(table, result_df, upsert_key)
    warehouse.create(out_of_order_table_name(table), input_df)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_out_of_order = F.col("_time") <= _get_late_event_watermark(
            warehouse, table, batch_id
        )
        label = batch_label(batch_id)
        output_df = materialize(batch_df.filter(F.isnull("_time") | is_out_of_order))
        if not (
            out_of_order_df := output_df.filter(is_out_of_order).select("_line.*")
        ).isEmpty():
            warehouse.append(
                out_of_order_table_name(table), out_of_order_df, label=label
            )
        warehouse.append(
            table,
            output_df.filter("_time IS NULL").select(*result_df.columns),
            label=label,
        )

    side_output_df = input_df.select(
        *alias_columns(_line="struct(*)", _time=F.unix_micros(event_time()))
    )
    return batch_writer(
        union_by_name([result_df, side_output_df]),
        warehouse,
        table,
        write_batch,
        bool(upsert_key),
    )


def run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    """Resume the streaming queries from their checkpoints, process all available data, then stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
