"""Test streaming jobs with restarts, failures, late data and mistyped dates."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.quality.queries import date_range
from tallyhouse.schemas import STAGING_SCHEMA
from tallyhouse.session import FALLBACK_SETTINGS, LARGE_STATE_SETTINGS
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import jobs, queries
from tallyhouse.streaming.lines import read_line_stream
from tallyhouse.streaming.sinks import run_available_now, out_of_order_table_name
from tests.support import csv_files
from tests.support.compare import assert_same_rows
from tests.support.inputs import StagedLine, make_arrow_table, frame

NOON = datetime(2021, 5, 1, 12)


def line(day: float, imported_day: float, **fields) -> StagedLine:
    return StagedLine(
        0,
        invoice_date=NOON + timedelta(day),
        imported_at=NOON + timedelta(imported_day),
        **fields,
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    session = spark.newSession()
    for name, value in {
        **FALLBACK_SETTINGS,
        "spark.sql.shuffle.partitions": "2",
    }.items():
        session.conf.set(name, value)
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(landing):
    file_ids = count()

    def write_batch(*lines: StagedLine) -> None:
        pq.write_table(
            make_arrow_table(lines, STAGING_SCHEMA),
            temp_file := Path(landing, ".draft"),
        )
        temp_file.rename(f"{landing}/{next(file_ids)}.parquet")

    return write_batch


def test_batch_retry_is_idempotent_after_post_write_failure(
    warehouse, landing, deliver, monkeypatch
):
    writers = jobs.track_invoices(warehouse, landing)
    original_append = warehouse.append

    def append_and_crash(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("power cut")

    deliver(line(0, 1), line(0, 1, quantity=2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(warehouse, "append", append_and_crash)
        run_available_now(writers)
    deliver(line(0, 2), line(3, 4, quantity=4))
    run_available_now(writers)
    assert_same_rows(
        warehouse.read(jobs.INVOICE_HEADERS_TABLE),
        [("100", 3, 7, 14, NOON, NOON + timedelta(3))],
    )


def test_mistyped_year_does_not_make_valid_lines_late(warehouse, landing, deliver):
    writers = jobs.track_daily_revenue(warehouse, landing)
    late_line = line(0, 14.001, quantity=50)
    undated_line = line(0, 14)._replace(invoice_date=None)
    lines_at_cutoff = [line(0, 14), line(0, 14, quantity=2)]
    for lines in (
        [line(0, 1), line(3652, 1)],
        [line(13, 14)],
        [*lines_at_cutoff, late_line, undated_line],
    ):
        deliver(*lines)
        run_available_now(writers)
    daily_df = warehouse.read(jobs.DAILY_REVENUE_TABLE).select(
        "sales_date", "line_count", "net_revenue"
    )
    assert_same_rows(
        daily_df,
        [(date(2021, 5, 1), 2, 6), (date(2021, 5, 14), 1, 2), (date(2031, 5, 1), 1, 2)],
    )
    assert_same_rows(warehouse.read(jobs.LATE_LINES_TABLE), [late_line, undated_line])


def test_lines_at_or_before_unix_epoch_are_counted(warehouse, landing, deliver):
    timestamps = [datetime(1899, 12, 30), datetime(1970, 1, 1)]
    writers = jobs.track_daily_revenue(warehouse, landing)[:1]
    for ts in timestamps:
        deliver(StagedLine(0, invoice_date=ts, imported_at=ts))
        run_available_now(writers)
    daily_df = warehouse.read(jobs.DAILY_REVENUE_TABLE).select(
        "sales_date", "line_count"
    )
    assert_same_rows(daily_df, [(ts.date(), 1) for ts in timestamps])


def test_alerts_match_sale_arriving_after_cancellation_and_evict_old_state(
    warehouse, landing, deliver
):
    [writer] = jobs.alert_quick_cancellations(warehouse, landing)
    unrelated_sales = [line(1, 2, stock_code=code) for code in "xyz"]
    batches = [
        [
            line(1, 2, invoice_no="C1"),
            line(1.001, 2, invoice_no="C2"),
            *unrelated_sales,
        ],
        [
            line(0, 14),
            line(0, 14, quantity=5),
            line(60, 61),
            line(70, 71, invoice_no="C3"),
        ],
        [line(80, 81)],
    ]
    for lines in batches:
        deliver(*lines)
        stream = writer.trigger(availableNow=True).start()
        stream.awaitTermination()
    assert_same_rows(
        warehouse.read(jobs.ALERTS_TABLE),
        [("7", "A1", "100", NOON, "C1", NOON + timedelta(1))],
    )
    expected_state_rows = (
        2 + 2 * jobs.ALERT_SALT_BUCKETS
    )  # Two sales and one replicated cancellation
    assert (
        max(state.numRowsTotal for state in stream.lastProgress.stateOperators)
        == expected_state_rows
    )


@pytest.mark.parametrize("restarts", [True, False])
def test_out_of_order_lines_are_counted_or_quarantined(
    warehouse, landing, deliver, restarts
):
    writer = jobs.track_daily_revenue(warehouse, landing)[0]
    table = jobs.DAILY_REVENUE_TABLE
    watermark = NOON + timedelta(100, hours=-337)
    at_watermark, after_watermark = (
        StagedLine(0, invoice_date=ts, imported_at=ts)
        for ts in (watermark, watermark + timedelta(0, 0, 1))
    )
    stream = None if restarts else writer.start()
    for lines in (
        [line(100, 100)],
        [line(130, 130)],
        [line(0, 1), at_watermark, after_watermark],
    ):
        deliver(*lines)
        run_available_now([writer]) if restarts else stream.processAllAvailable()
    if stream:
        stream.stop()
    assert_same_rows(
        warehouse.read(out_of_order_table_name(table)), [line(0, 1), at_watermark]
    )
    assert_same_rows(warehouse.read(table).selectExpr("sum(line_count)"), [(3,)])


def test_alerts_quarantine_lines_behind_watermark(warehouse, landing, deliver):
    writers = jobs.alert_quick_cancellations(warehouse, landing)
    for day in (100, 101, 0):
        deliver(line(day, day), line(day, day, invoice_no="C1", stock_code="B2"))
        run_available_now(writers)
    out_of_order_df = warehouse.read(out_of_order_table_name(jobs.ALERTS_TABLE))
    assert_same_rows(
        out_of_order_df.select("invoice_no", "invoice_date"),
        [("100", NOON), ("C1", NOON)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_unlisted_product_is_removed_once_added_to_dimension(
    warehouse, landing, deliver, broadcast_limit
):
    def restart_with_dimension(*codes: str):
        dimension_df = frame(
            warehouse.spark, [(code,) for code in codes], "stock_code string"
        )
        run_available_now(
            jobs.watch_unlisted_products(warehouse, landing, dimension_df)
        )
        return warehouse.read(jobs.UNLISTED_PRODUCTS_TABLE).select(
            "stock_code", "line_count"
        )

    warehouse.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    deliver(
        StagedLine(1, stock_code="a"),
        StagedLine(2, stock_code="B"),
        StagedLine(3, stock_code="C"),
    )
    assert_same_rows(restart_with_dimension("A"), [("B", 1), ("C", 1)])
    deliver(
        StagedLine(4, stock_code="A"),
        StagedLine(5, stock_code="B"),
        StagedLine(3, stock_code="C"),
        StagedLine(6, stock_code="C"),
    )
    assert_same_rows(restart_with_dimension(" b"), [("A", 1), ("C", 2)])
    assert_same_rows(restart_with_dimension("B", "C"), [("A", 1)])


def test_streams_use_off_heap_state_store_unless_overridden(spark, landing):
    [(conf_key, provider)] = LARGE_STATE_SETTINGS.items()
    default_session = spark.newSession()
    default_session.conf.unset(conf_key)
    assert (
        read_line_stream(default_session, landing).sparkSession.conf.get(conf_key)
        == provider
    )
    assert (
        read_line_stream(spark, landing).sparkSession.conf.get(conf_key)
        == spark.conf.get(conf_key)
        != provider
    )


def test_queries_do_not_modify_session_config(spark, odd_tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    for query in (date_range, queries.stream_invoice_upsert):
        assert (
            query(session, odd_tables).collect()
            and session.conf.getAll == original_conf
        )


def test_stream_csv_ingest(spark, odd_tables):
    texts = csv_files.read_archived_csv_texts(odd_tables)
    expected = []
    for file_id, text in texts.items():
        loaded, rejected = csv_files.staged({file_id: text}), csv_files.rejected(
            {file_id: text}
        )
        units = sum(row[5] or 0 for row in loaded)
        latest = max(filter(None, (row[6] for row in loaded)), default=None)
        if loaded or rejected:
            expected.append((file_id, len(loaded), len(rejected), units, latest))
    assert_same_rows(queries.stream_csv_ingest(spark, odd_tables), expected)


def test_invoice_uses_one_state_row_unless_customer_has_many_invoices(
    warehouse, landing, deliver
):
    [writer] = jobs.alert_quick_cancellations(warehouse, landing)
    large_invoice_lines = [line(0, 1, stock_code=f"P{code}") for code in range(400)]
    small_invoice_lines = [
        line(0, 1, invoice_no=invoice, stock_code=code, customer_id="8")
        for invoice in "12345"
        for code in "AB"
    ]
    cancellation_keys = [("C1", "P7", "7"), ("C2", "B", "8"), ("C3", "B", "7")]
    cancellations = [
        line(1, 2, invoice_no=invoice, stock_code=code, customer_id=customer)
        for invoice, code, customer in cancellation_keys
    ]
    for lines in ([*large_invoice_lines, *small_invoice_lines], cancellations):
        deliver(*lines)
        stream = writer.trigger(availableNow=True).start()
        stream.awaitTermination()
    alerts_df = warehouse.read(jobs.ALERTS_TABLE).drop("sale_time", "cancel_time")
    assert_same_rows(
        alerts_df,
        [("7", "P7", "100", "C1"), *(("8", "B", invoice, "C2") for invoice in "12345")],
    )
    expected_state_rows = 1 + len(small_invoice_lines) + 3 * 2 * jobs.ALERT_SALT_BUCKETS
    assert (
        max(state.numRowsTotal for state in stream.lastProgress.stateOperators)
        == expected_state_rows
    )
