"""Replay the input tables in a data folder through a streaming job and return its output table."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.expressions import alias_columns
from tallyhouse.operators.frames import union_by_name
from tallyhouse.schemas import QUARANTINE_TABLE, STAGING_TABLE
from tallyhouse.sources.archives import file_id_from_name
from tallyhouse.sources.tables import read_archive, read_staging, read_table
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import jobs
from tallyhouse.streaming.replay import StreamReplay


def _run_replay(
    lines: DataFrame,
    job: Callable[[Warehouse, str], Sequence[DataStreamWriter]],
    table: str,
) -> DataFrame:
    warehouse = Warehouse.in_scratch(lines.sparkSession)
    replay = StreamReplay(lines.sparkSession)
    replay.queue_lines(lines)
    replay.run(job(Warehouse(replay.spark, warehouse.location), replay.landing))
    return warehouse.read(table)


def _read_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incoming_lines")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive; return loaded and rejected row counts, units and latest invoice time per file."""
    warehouse = Warehouse.in_scratch(spark)
    replay = StreamReplay(spark)
    replay.queue_csv_files(read_archive(spark, data_dir, "csv_files"))
    replay.run(
        jobs.ingest_csv(
            Warehouse(replay.spark, warehouse.location),
            replay.landing,
            file_id_from_name(),
        )
    )
    if not warehouse.exists(STAGING_TABLE):
        schema = "file_id bigint, loaded_rows bigint, rejected_rows bigint, units bigint, latest_invoice timestamp_ntz"
        return spark.createDataFrame([], schema)
    aggregations = alias_columns(
        loaded_rows="count(staging_id)",
        rejected_rows="count(reason)",
        units="coalesce(sum(quantity), 0)",
        latest_invoice="max(invoice_date)",
    )
    return (
        union_by_name([warehouse.read(STAGING_TABLE), warehouse.read(QUARANTINE_TABLE)])
        .groupBy("file_id")
        .agg(*aggregations)
    )


def stream_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classified lines, deduplicated across all deliveries."""
    return _run_replay(
        _read_incoming(spark, data_dir), jobs.clean_lines, jobs.STREAMED_LINES_TABLE
    )


def stream_daily_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts, cancellation counts and net revenue per day and country for on-time lines."""
    return _run_replay(
        _read_incoming(spark, data_dir),
        jobs.track_daily_revenue,
        jobs.DAILY_REVENUE_TABLE,
    )


def stream_invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header per invoice, aggregated across all deliveries."""
    return _run_replay(
        _read_incoming(spark, data_dir), jobs.track_invoices, jobs.INVOICE_HEADERS_TABLE
    )


def stream_unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming stock codes that are missing from the prior product dimension."""
    job = partial(
        jobs.watch_unlisted_products,
        dim_product=read_table(spark, data_dir, "prior_products"),
    )
    return _run_replay(
        _read_incoming(spark, data_dir), job, jobs.UNLISTED_PRODUCTS_TABLE
    )


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged sales that were cancelled by the same customer within 24 hours."""
    return _run_replay(
        read_staging(spark, data_dir), jobs.alert_quick_cancellations, jobs.ALERTS_TABLE
    )
