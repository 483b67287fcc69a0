"""Hand-computed test cases for missing invoices, late revenue, incomplete runs and duplicate dimension members."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.analysis.estimates import approx_invoice_quantiles
from tallyhouse.analysis.lines import build_sales_lines
from tallyhouse.layers.cleaned import build_cleaned, build_cleaned_upper
from tallyhouse.layers.dimensions import TEXT_DIMENSIONS
from tallyhouse.layers.fact import merge_duplicate_members
from tallyhouse.plans.refresh import RUN_STEPS, refresh_warehouse
from tallyhouse.quality.completeness import invoice_number_gaps, revenue_after_close
from tallyhouse.quality.gaps import recover_customer_ids, sales_gaps
from tallyhouse.sources.tables import INPUT_SCHEMAS, read_prior_dimensions, read_table
from tallyhouse.storage.audit import unfinished_runs
from tests.support.compare import assert_same_rows
from tests.support.inputs import StagedLine, frame


def may_date(day: int) -> datetime:
    return datetime(2021, 5, day)


def find_invoice_gaps(spark, *invoice_numbers: str | None):
    lines = [
        StagedLine(day, invoice_no, invoice_date=may_date(day))
        for day, invoice_no in enumerate(invoice_numbers, start=1)
    ]
    return invoice_number_gaps(build_cleaned(frame(spark, lines)))


def test_all_invoice_types_share_one_number_sequence(spark):
    expected = [
        (11, 13, 3, may_date(3), may_date(4), None),
        (15, 15, 1, may_date(4), may_date(5), None),
    ]
    assert_same_rows(
        find_invoice_gaps(spark, "8", " c9", "10", "14", "J16", None), expected
    )


def test_invoice_gaps_ignore_formatting_and_report_unparseable_numbers(spark):
    gaps_df = find_invoice_gaps(
        spark,
        "100",
        "101\t",
        "CR102",
        "103\r",
        "0" * 20 + "104",
        "105",
        "12/copy",
        "9" * 19,
    )
    unparseable = [
        (None, None, None, may_date(7), may_date(7), "12/COPY"),
        (None, None, None, may_date(8), may_date(8), "9" * 19),
    ]
    assert_same_rows(gaps_df, unparseable)


def test_sales_gaps_include_single_days_and_flag_regular_closures(spark):
    weekends_and_missing_wednesday = {8, 9, 15, 16, 5}
    lines = [
        StagedLine(day, invoice_date=may_date(day))
        for day in set(range(3, 22)) - weekends_and_missing_wednesday
    ]
    gaps_df = sales_gaps(
        build_cleaned(
            frame(spark, [*lines, StagedLine(99, "C1", invoice_date=may_date(5))])
        )
    )
    expected = [(5, 5, 1, False), (8, 9, 2, True), (15, 16, 2, True)]
    assert_same_rows(
        gaps_df.selectExpr("day(first_day)", "day(last_day)", "days", "usually_closed"),
        expected,
    )


def test_customer_id_recovery_treats_literal_unknown_as_missing(spark):
    invoices = {
        "1": ["7", None, "unknown"],
        "2": ["7", "8", None],
        "3": ["Unknown", None],
        None: ["7", None],
    }
    invoice_customers = [
        (invoice, customer)
        for invoice, customers in invoices.items()
        for customer in customers
    ]
    lines = [
        StagedLine(staging_id, invoice, customer_id=customer)
        for staging_id, (invoice, customer) in enumerate(invoice_customers)
    ]
    assert_same_rows(
        recover_customer_ids(build_cleaned(frame(spark, lines))),
        [(1, "1", "7"), (2, "1", "7")],
    )


def test_approx_quantiles_preserve_decimal_precision_for_large_orders(spark):
    large_order = StagedLine(1, quantity=123_456_789, unit_price=Decimal("98765.4321"))
    quantiles_df = approx_invoice_quantiles(
        build_sales_lines(build_cleaned_upper(frame(spark, [large_order])))
    )
    assert_same_rows(
        quantiles_df, [("NORLAND", 1, *[Decimal("12193263111263.5269")] * 3)]
    )


def test_line_redelivered_after_close_is_not_counted_as_late(spark):
    before_close = datetime(2021, 6, 3, 23, 59)
    after_close = datetime(2021, 6, 4)
    lines = [
        StagedLine(1, imported_at=datetime(2021, 9, 1)),
        StagedLine(2, imported_at=before_close),
        StagedLine(3, "C101", quantity=-5, imported_at=after_close),
    ]
    assert_same_rows(
        revenue_after_close(frame(spark, lines)),
        [(date(2021, 5, 1), 2, 1, -10, -8, after_close.date())],
    )


def test_audit_entries_belong_to_most_recently_started_run(spark):
    steps = [
        "report",
        "clean",
        "load",
        "report",
        "clean",
        "load",
        "load",
        None,
        "clean",
    ]
    audit_log = [
        (hour, step, 0, 0, 0, datetime(2021, 5, 1, hour))
        for hour, step in enumerate(steps)
    ]
    runs_df = unfinished_runs(
        frame(spark, audit_log, INPUT_SCHEMAS["etl_audit_log"]),
        [["clean"], ["load"], ["report"]],
    )
    assert_same_rows(
        runs_df.select("audit_id", "missing_steps"),
        [(4, ["report"]), (8, ["load", "report"])],
    )


def test_only_partial_refresh_is_reported_as_unfinished(
    spark, edge_lines, warehouse, tmp_path
):
    edge_lines.write.parquet(staging_path := str(tmp_path / "staging"))
    for last_stage in ("fact", "analytics"):
        refresh_warehouse(spark, staging_path, warehouse.location, until=last_stage)
    runs_df = unfinished_runs(warehouse.read("etl_audit_log"), RUN_STEPS)
    assert_same_rows(
        runs_df.select("audit_id", "missing_steps"), [(4, ["Create fact_sales"])]
    )


def test_merging_duplicate_members_drops_redundant_keys_without_orphaning_facts(
    spark, odd_tables
):
    def count_orphans(fact_df, dimensions) -> list[int]:
        return [
            fact_df.join(dimensions[dim.table], dim.key, "left_anti").count()
            for dim in TEXT_DIMENSIONS
        ]

    before = read_table(spark, odd_tables, "prior_facts"), read_prior_dimensions(
        spark, odd_tables
    )
    fact_df, dimensions = merge_duplicate_members(*before)
    assert_same_rows(
        dimensions["dim_country"],
        [(1, "Unknown"), (3, "NORLAND"), (7, "Côte Verte"), (9, None)],
    )
    assert count_orphans(fact_df, dimensions) == count_orphans(*before)
