"""Readers, deduplication and late-data handling for the stream of invoice lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.calendar import to_utc_timestamp
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.session import LARGE_STATE_SETTINGS, derive_session

# A line imported more than this long after its invoice time is late.
MAX_DELAY_HOURS = 14 * 24

# Default streaming settings. Values set in the caller's session take precedence.
STREAM_SETTINGS = {
    **LARGE_STATE_SETTINGS,
    # No output waits for the watermark to advance, so state eviction can be deferred to the next delivery.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

EVENT_TIME_COLUMN = "event_time"

# The watermark starts at the Unix epoch and drops events at or before it, so clamp older timestamps to this value.
_MIN_EVENT_TIME = "TIMESTAMP_NTZ '1970-01-02 00:00:00'"


def create_landing_reader(spark: SparkSession) -> DataStreamReader:
    """Create a landing folder reader in a separate session, leaving the caller's settings unchanged.

    Each micro-batch reads all available files. A size limit would split deliveries by file age rather than
    import time, which could advance the watermark past the unprocessed files.
    """
    # By default, Spark launches one task per file just to list a batch's files.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    return derive_session(spark, STREAM_SETTINGS | listing_settings).readStream.option(
        "recursiveFileLookup", "true"
    )


def read_line_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Stream staged lines from the Parquet files that arrive under `landing`."""
    return create_landing_reader(spark).schema(STAGING_SCHEMA).parquet(landing)


def is_on_time() -> Column:
    """Return a predicate for lines that are dated and not late. It is evaluated per row, independent of batching."""
    return F.expr(
        f"(imported_at <= invoice_date + INTERVAL {MAX_DELAY_HOURS} HOURS) IS TRUE"
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming joins and `dropDuplicates` do no map-side aggregation before the shuffle, so without this a
    heavily duplicated line would overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def group_invoices_within_batches(sales: DataFrame) -> DataFrame:
    """Group each Arrow batch by customer, invoice and invoice time, collecting the distinct `stock_codes`.

    `customer_invoices` is the number of output rows for the same customer in that batch.
    """

    def group_invoices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                group_keys, use_threads=False
            )
            invoices = groups.aggregate([("stock_code", "distinct")]).rename_columns(
                [*group_keys, "stock_codes"]
            )
            customer_indices = (
                invoices["customer_id"]
                .combine_chunks()
                .dictionary_encode("encode")
                .indices.to_numpy()
            )
            yield from invoices.append_column(
                "customer_invoices", [np.bincount(customer_indices)[customer_indices]]
            ).to_batches()

    group_keys = ["customer_id", "invoice_no", "invoice_date"]
    schema = f"{sales.select(*group_keys).schema.toDDL()}, stock_codes array<string>, customer_invoices bigint"
    return sales.select(*group_keys, "stock_code").mapInArrow(group_invoices, schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate across the entire stream, without a watermark. State grows with the number of distinct rows."""
    return deduplicate_within_batches(df).dropDuplicates()


def event_time(time_column: str = "invoice_date") -> Column:
    """Return the UTC event time used for watermarking, clamped to `_MIN_EVENT_TIME`."""
    return to_utc_timestamp(f"greatest({time_column}, {_MIN_EVENT_TIME})")


def with_event_time(df: DataFrame, time_column: str = "invoice_date") -> DataFrame:
    """Add a watermarked `event_time` column so that state can be evicted once no on-time line could need it."""
    return df.withColumn(EVENT_TIME_COLUMN, event_time(time_column)).withWatermark(
        EVENT_TIME_COLUMN, f"{MAX_DELAY_HOURS + 1} hours"
    )


def deduplicate_within_watermark(df: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Deduplicate on-time rows and add `event_time`. Deliveries must arrive oldest first.

    With a watermark on invoice time alone, one mistyped year could advance it so far that Spark would drop
    valid lines as late. A query uses the minimum of its watermarks, so a second watermark on the import time
    of `raw_lines` caps the global watermark.
    """
    import_times = with_event_time(raw_lines, "imported_at").select(EVENT_TIME_COLUMN)
    watermark_only_df = import_times.filter(
        f"{EVENT_TIME_COLUMN} < TIMESTAMP '0001-01-01 00:00:00Z'"
    )
    return (
        with_event_time(deduplicate_within_batches(df))
        .unionByName(watermark_only_df, allowMissingColumns=True)
        .dropDuplicates()
    )
