"""Tests for warehouse full refresh, resume, incremental loads, table layout and data quality checks."""

import json
import re
import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.cli import main
from tallyhouse.layers.cleaned import to_cleaned_rows, build_cleaned, standardize_text
from tallyhouse.layers.dimensions import (
    CUSTOMER_DIM,
    DIMENSION_TABLES,
    PRODUCT_DIM,
    upsert_customers,
    upsert_products,
)
from tallyhouse.plans import incremental, layout, publish, queries, refresh, retraction
from tallyhouse.plans.run import CheckFailed, Run
from tallyhouse.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.inputs import (
    EDGE_CASE_CSV,
    StagedLine,
    make_edge_case_lines,
    frame,
    write_tables,
)
from tests.support.workbooks import HEADER, make_workbook

LAYER_TABLES = ("cleaned_lines", "analytics_lines", *DIMENSION_TABLES, "fact_sales")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Build a warehouse from the edge-case CSV through the CLI and return its path."""
    base_dir = tmp_path_factory.mktemp("original")
    (base_dir / "csv").mkdir()
    (base_dir / "csv" / "lines.csv").write_text(EDGE_CASE_CSV)
    options = ["--namespace", "worked", "--run-id", "first"]
    assert (
        main(
            ["load-csv", str(base_dir / "warehouse"), str(base_dir / "csv"), *options],
            spark,
        )
        == 0
    )
    assert main(["refresh", str(base_dir / "warehouse"), *options], spark) == 0
    return base_dir / "warehouse"


@pytest.fixture
def built(spark, original, tmp_path) -> Warehouse:
    """Return a copy of the built warehouse that a test can safely modify."""
    return Warehouse(spark, str(shutil.copytree(original, tmp_path / "copy")))


@pytest.fixture
def delivery(spark):
    """Return a batch with an existing line under a new ID, three copies of a new line, and a new line reusing an ID."""
    new_line = StagedLine(40, customer_id="05", imported_at=datetime(2021, 5, 4))
    later_duplicate = new_line._replace(
        staging_id=31, description="BLUE JUG", imported_at=datetime(2021, 5, 5)
    )
    resent_line = make_edge_case_lines()[3]._replace(staging_id=30)
    reused_id_line = StagedLine(1, quantity=3, customer_id="9")
    return frame(
        spark, [resent_line, new_line, new_line, later_duplicate, reused_id_line]
    )


def get_table_versions(warehouse: Warehouse) -> dict[str, int]:
    return {table: warehouse.version(table).number for table in warehouse.tables()}


def read_audit_log(warehouse: Warehouse) -> list[tuple]:
    return to_tuples(
        warehouse.read("etl_audit_log").orderBy("audit_id").drop("executed_at")
    )


def test_refresh_writes_audit_log_runs_checks_and_registers_tables(spark, built):
    assert read_audit_log(built) == [
        (1, refresh.CLEANED_STEP, 22, 18, 4),
        (2, refresh.ANALYTICS_STEP, 18, 18, 0),
        (3, refresh.STAR_STEP, 18, 17, 1),
    ]
    assert to_tuples(
        spark.sql(
            "SELECT count(*) FROM worked.fact_sales JOIN worked.dim_date USING (date_key)"
        )
    ) == [(17,)]
    warnings = built.read("load_checks").filter("NOT passed").collect()
    assert {row.check_name for row in warnings} == {
        "every key resolves",
        "every line became a fact",
    }
    assert {json.loads(row.findings).get("dimension") for row in warnings} == {
        "date",
        "product",
        None,
    }


def test_second_refresh_produces_same_data_and_appends_three_audit_rows(built):
    def snapshot_tables() -> list[list[tuple]]:
        return [
            to_tuples(built.read(table).drop("cleaned_at", "created_at"))
            for table in LAYER_TABLES
        ]

    before = snapshot_tables()
    audit_log = read_audit_log(built)
    refresh.run_stages(Run(built), built.read("staging_lines").repartition(3))
    for actual, expected in zip(snapshot_tables(), before, strict=True):
        assert_same_rows(actual, expected)
    assert read_audit_log(built) == audit_log + [
        (audit_id + 3, *entry) for audit_id, *entry in audit_log
    ]


def test_failed_fact_write_keeps_previous_star_schema_and_can_resume(
    spark, built, monkeypatch
):
    def build_failing_facts(*args, **options):
        return original_build_facts(*args, **options).withColumn(
            "quantity", F.raise_error(F.lit("power cut")).cast("int")
        )

    run = Run(built)
    staging_df = frame(spark, [StagedLine(1, customer_id="0")])
    original_build_facts = refresh.build_fact_sales
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="power cut"
    ):
        patch.setattr(refresh, "build_fact_sales", build_failing_facts)
        refresh.run_stages(run, staging_df)
    fact_df, dimensions = refresh.read_star(built)
    assert (
        fact_df.count(),
        dimensions["dim_customer"].count(),
        built.read("dim_customer").count(),
    ) == (17, 4, 2)

    versions_before = get_table_versions(built)
    refresh.run_stages(Run(Warehouse(spark, built.location), run.id), staging_df)
    assert [
        table
        for table in LAYER_TABLES
        if get_table_versions(built)[table] != versions_before[table]
    ] == ["fact_sales"]
    steps = [entry[1] for entry in read_audit_log(built)[3:]]
    assert steps == [refresh.CLEANED_STEP, refresh.ANALYTICS_STEP, refresh.STAR_STEP]


def test_restart_writes_missing_audit_row_for_committed_load(warehouse, edge_lines):
    run = Run(warehouse)
    warehouse.replace("cleaned_lines", build_cleaned(edge_lines), label=run.id)
    refresh.load_cleaned(run, edge_lines)
    assert get_table_versions(warehouse) == {"cleaned_lines": 1, "etl_audit_log": 1}


def test_cleaned_load_fails_on_remaining_duplicates(spark, built, monkeypatch, capsys):
    monkeypatch.setattr(
        refresh,
        "build_cleaned",
        lambda staging_df: to_cleaned_rows(standardize_text(staging_df)),
    )
    assert main(["refresh", built.location], spark) == 1
    assert "no duplicates remain" in capsys.readouterr().err
    assert built.read("cleaned_lines").count() == 18 and len(read_audit_log(built)) == 3


def test_analytics_load_fails_on_missing_row_and_wrong_value(built, monkeypatch):
    wrong_value = F.expr("CAST(transaction_value + 0.0001 AS decimal(18,4))")
    corrupted_df = (
        built.read("analytics_lines")
        .filter("analytics_id != 1")
        .withColumn("transaction_value", wrong_value)
    )
    monkeypatch.setattr(refresh, "build_analytics", lambda cleaned_df: corrupted_df)
    with pytest.raises(CheckFailed) as exc_info:
        refresh.load_analytics(Run(built), built.read("cleaned_lines"))
    assert "indicators are complete" in str(
        exc_info.value
    ) and "quantity times price" in str(exc_info.value)


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda df: df.filter("customer_id != '9'"), "are conserved"),
        (lambda df: df.union(df), "members are unique"),
    ],
)
def test_corrupted_dimension_blocks_fact_load(built, monkeypatch, spoil, message):
    _, dimensions = refresh.read_star(built)
    dimensions["dim_customer"] = spoil(dimensions["dim_customer"])
    monkeypatch.setattr(refresh, "dimensions_from", lambda counts: dimensions)
    run = Run(built)
    analytics_df = built.read("analytics_lines")
    with pytest.raises(CheckFailed, match=message):
        refresh.load_fact(run, analytics_df, refresh.load_dimensions(run, analytics_df))
    assert get_table_versions(built)["fact_sales"] == 1


def test_fact_load_rejects_join_fan_out_from_duplicate_dimension_members(built):
    _, dimensions = refresh.read_star(built)
    dimensions["dim_customer"] = dimensions["dim_customer"].union(
        dimensions["dim_customer"]
    )
    with pytest.raises(CheckFailed, match="are conserved"):
        refresh.load_fact(Run(built), built.read("analytics_lines"), dimensions)
    assert get_table_versions(built)["fact_sales"] == 1


def test_refresh_reports_length_violation_without_truncating(spark, warehouse):
    run, long_code = Run(warehouse), "x" * 31
    lines = [
        StagedLine(1, stock_code=long_code),
        StagedLine(2, stock_code="y" * 30),
        StagedLine(3, "C1", long_code.upper(), "Jug", -2),
    ]
    refresh.run_stages(run, frame(spark, lines))
    findings_df = refresh.read_load_findings(run)
    assert findings_df.filter("verdict = 'PASS'").count() == 13
    assert_same_rows(
        findings_df.filter("verdict != 'PASS'"),
        [
            ("length", "stock_code", 2, None, "FAIL"),
            ("revenue_by_status", "Completed", 2, 4, "INFO"),
            ("revenue_by_status", "Cancelled", 1, -4, "INFO"),
            ("description_conflicts", long_code.upper(), 2, None, "INFO"),
        ],
    )
    assert (
        warehouse.read("cleaned_lines").filter(F.col("stock_code") == long_code).count()
        == 1
    )


def test_republishing_overwrites_reports(built):
    first_summary = to_tuples(publish.publish_business_reports(built))
    assert_same_rows(publish.publish_business_reports(built), first_summary)
    assert {
        name: built.read(f"report_{name}").count() for name, _, _ in first_summary
    } == {name: n for name, n, _ in first_summary}


def test_merge_is_idempotent_within_and_across_runs(built, delivery):
    first_run = Run(built)
    for run in (first_run, first_run, Run(built)):
        incremental.merge_lines(run, delivery)
    inserted_df = built.read("cleaned_lines").filter("cleaned_id > 22")
    expected = [(23, 1, "Blue jug"), (24, 40, "Blue jug")]
    assert_same_rows(
        inserted_df.select("cleaned_id", "source_staging_id", "product_description"),
        expected,
    )
    assert read_audit_log(built)[3:] == [
        (4, incremental.MERGE_STEP, 5, 2, 3),
        (5, incremental.MERGE_STEP, 5, 0, 5),
    ]


def test_full_refresh_preserves_incrementally_loaded_lines(
    spark, built, delivery, tmp_path
):
    def read_cleaned_lines() -> list[tuple]:
        return to_tuples(built.read("cleaned_lines").drop("cleaned_id", "cleaned_at"))

    delivery.write.parquet(str(tmp_path / "delivery"))
    for _ in range(2):
        assert (
            main(
                [
                    "increment",
                    built.location,
                    str(tmp_path / "delivery"),
                    "--run-id",
                    "monday",
                ],
                spark,
            )
            == 0
        )
    assert_same_rows(
        built.read("staging_lines").select("staging_id"),
        [(staging_id,) for staging_id in range(1, 27)],
    )
    after_increment = read_cleaned_lines()
    assert main(["refresh", built.location, "--until", "cleaned"], spark) == 0
    assert len(after_increment) == 20
    assert_same_rows(read_cleaned_lines(), after_increment)


def test_stream_loads_lines_into_star_schema_exactly_once(
    spark, built, delivery, tmp_path
):
    for batch_name in ("first", "resent"):
        delivery.write.parquet(str(tmp_path / "landing" / batch_name))
        assert (
            main(["stream", built.location, str(tmp_path / "landing"), "star"], spark)
            == 0
        )
    fact_df, dimensions = refresh.read_star(built)
    inserted_df = fact_df.filter("date_key = 20210503").join(
        dimensions["dim_customer"], "customer_key"
    )
    assert_same_rows(
        inserted_df.select("customer_id", "quantity"), [("05", 1), ("9", 3)]
    )
    assert [entry[2:] for entry in read_audit_log(built)[3:]] == [(4, 2, 2), (4, 0, 4)]


def test_new_lines_prunes_partitions_to_incoming_months(spark, built, capsys):
    existing_df = built.read("cleaned_lines")
    december_line = make_edge_case_lines()[0]
    undated_line = make_edge_case_lines()[20]
    new_df = incremental.new_lines(
        existing_df,
        frame(spark, [december_line, undated_line, december_line._replace(quantity=7)]),
    )
    new_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*month_key.* IN \((0,201012|201012,0)\)",
        capsys.readouterr().out,
    )
    assert to_tuples(new_df.select("quantity")) == [(7,)]


def test_lookups_on_compacted_table_use_predicate_pushdown(built, capsys):
    expected = to_tuples(built.read("fact_sales"))
    fact_df = layout.compact_table(Run(built), "fact_sales")
    assert_same_rows(fact_df, expected)
    layout.probe_fact_layout(fact_df).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("PartitionFilters") == 3
    for column in (
        "invoice_no_upper",
        "date_key",
        "transaction_status",
        "customer_key",
        "product_key",
    ):
        assert f"EqualTo({column}," in plan


@pytest.mark.parametrize("table", ["cleaned_lines", "analytics_lines", "fact_sales"])
def test_refresh_partitions_every_layer_by_month(built, table):
    assert all("month_key=" in file for file in built.read(table).inputFiles())


@pytest.mark.parametrize(
    "query",
    [
        queries.merge_incoming_lines,
        queries.load_star_increment,
        queries.restate_changed_months,
    ],
)
def test_incremental_queries_prune_partitions_to_incoming_months(
    spark, tmp_path, capsys, monkeypatch, query
):
    def explain_new_lines(existing_df, incoming_df):
        new_df = original_new_lines(existing_df, incoming_df)
        new_df.explain("formatted")
        return new_df

    original_new_lines = incremental.new_lines
    monkeypatch.setattr(incremental, "new_lines", explain_new_lines)
    query(
        spark,
        write_tables(
            tmp_path,
            {
                "staging_lines": make_edge_case_lines(),
                "incoming_lines": make_edge_case_lines()[:2],
            },
        ),
    )
    plans = capsys.readouterr().out
    assert (
        len(re.findall(r"PartitionFilters: .*month_key.*201012", plans))
        == plans.count("Location: ")
        > 0
    )


def test_totals_reconcile_from_workbooks_to_reports(spark, tmp_path):
    rows = [
        [1, "A", 'Jug, "tall"', 2, 44319.5, 1.5, 7, "N"],
        ["C2", "A", " ", -1, 44350, 1.5, None, "N"],
    ]
    undated_row = [3, "B", "Mug", 4, None, 0.25, 8, "S"]
    fractional_row = [4, "B", "Mug", 0.5, 44350, 1, 8, "S"]
    workbook = make_workbook(
        dict(enumerate([HEADER, *rows, undated_row, fractional_row], start=1))
    )
    files = [
        (1, "a.xlsx", workbook),
        (2, "a.xlsx", workbook),
        (3, "cut.xlsx", workbook[:100]),
    ]
    expected = {
        **dict.fromkeys(
            ["workbook_rows", "staging_csv", "staging_lines"], (6, 2, 2, 5)
        ),
        **dict.fromkeys(
            ["cleaned_lines", "analytics_lines"], (3, 1, 1, Decimal("2.5"))
        ),
        "fact_sales": (2, None, None, Decimal("1.5")),
    }
    reports = {
        "sales_kpis": (1, 1.5),
        "monthly_growth": (2, 1.5),
        "country_performance": (1, 1.5),
    }
    reports |= {
        "top_products": (1, 3),
        "cancellation_rate": (1, 50),
        "top_customers": (2, 1.5),
    }
    expected |= {
        name: (row_count, None, None, Decimal(total))
        for name, (row_count, total) in reports.items()
    }
    totals_df = queries.workbooks_to_reports(
        spark, write_tables(tmp_path, {"workbook_files": files})
    )
    assert_same_rows(
        totals_df, [(name, *metrics) for name, metrics in expected.items()]
    )


def test_retraction_restores_duplicates_and_rewrites_only_affected_partitions(
    spark, warehouse, monkeypatch
):
    def make_line(
        staging_id: int, month: int | None, imported_at: datetime, **overrides
    ) -> StagedLine:
        return StagedLine(
            staging_id,
            invoice_date=month and datetime(2021, month, 1),
            imported_at=imported_at,
            **overrides,
        )

    good_ts = datetime(2021, 5, 31, 23, 59)
    bad_ts = datetime(2021, 6, 2, 23, 59)
    resent_ts = datetime(2021, 6, 3)
    lines = [
        make_line(1, 3, good_ts),
        make_line(20, 1, good_ts),
        make_line(3, 3, bad_ts),
        make_line(4, 4, bad_ts),
        make_line(5, 5, bad_ts),
        make_line(6, None, bad_ts),
    ]
    lines += [
        make_line(9, 5, resent_ts),
        make_line(8, 5, resent_ts, description=" BLUE JUG"),
        make_line(7, 5, bad_ts, customer_id="1"),
    ]
    refresh.run_stages(
        Run(warehouse), warehouse.replace("staging_lines", frame(spark, lines))
    )
    versions_before = get_table_versions(warehouse)
    files_before = set(warehouse.read("fact_sales").inputFiles())
    command = [
        "retract",
        warehouse.location,
        "2021-06-01",
        "2021-06-02",
        "--namespace",
        "retracted",
        "--run-id",
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(retraction, "build_fact_sales", lambda *args: 1 / 0)
        main([*command, "first"], spark)
    for run_id in ("first", "again"):
        assert main([*command, run_id], spark) == 0

    for table in ("cleaned_lines", "analytics_lines"):
        remaining_df = warehouse.read(table).select(
            "source_staging_id", "product_description"
        )
        assert_same_rows(
            remaining_df, [(1, "Blue jug"), (20, "Blue jug"), (8, "BLUE JUG")]
        )
    fact_df = spark.table("retracted.fact_sales")
    assert_same_rows(
        fact_df.select("sales_key", "customer_key"), [(1, 3), (20, 3), (21, 3)]
    )
    assert len(files_before & set(warehouse.read("fact_sales").inputFiles())) == 2
    assert all(
        get_table_versions(warehouse)[table] == versions_before[table]
        for table in DIMENSION_TABLES
    )
    assert [entry[2:] for entry in read_audit_log(warehouse)[3:]] == [
        (4, 1, 3),
        (0, 0, 0),
    ]
    assert (
        warehouse.read("staging_lines").count(),
        warehouse.next_row_id("cleaned_lines", "cleaned_id"),
    ) == (4, 22)


def test_monthly_totals_update_rewrites_only_partitions_with_new_lines(
    spark, warehouse, edge_lines
):
    run = Run(warehouse)
    files_before = set(
        incremental.write_monthly_totals(run, build_cleaned(edge_lines)).inputFiles()
    )
    new_df = build_cleaned(
        frame(spark, [StagedLine(1), StagedLine(2, invoice_date=datetime(2011, 3, 9))])
    )
    changes_df = (
        incremental.update_monthly_totals(run, new_df)
        .filter("action != 'unchanged'")
        .select("month_start", "action")
    )
    assert_same_rows(
        changes_df, [(date(2011, 3, 1), "restated"), (date(2021, 5, 1), "inserted")]
    )
    replaced_files = files_before - set(warehouse.read("monthly_totals").inputFiles())
    assert replaced_files and all(
        "month_start=2011-03-01" in file for file in replaced_files
    )
    assert (
        incremental.update_monthly_totals(run, new_df)
        .filter("action != 'unchanged'")
        .isEmpty()
    )


def test_upserts_are_idempotent(spark, edge_lines):
    existing_df = frame(
        spark,
        [(5, " 10a", "old")],
        "product_key bigint, stock_code string, product_description string",
    )
    incoming_df = PRODUCT_DIM.members(build_cleaned(edge_lines)).checkpoint()
    upserted_df = (
        upsert_products(existing_df, incoming_df)
        .select(*existing_df.columns)
        .checkpoint()
    )
    assert_same_rows(
        upsert_products(upserted_df, incoming_df).drop("prior_key"),
        upserted_df.withColumn("action", F.lit("unchanged")),
    )
    customers_df = upsert_customers(
        frame(spark, [], "customer_key bigint, customer_id string"), edge_lines
    )
    assert (
        upsert_customers(customers_df.drop("is_new"), edge_lines)
        .filter("is_new")
        .isEmpty()
    )


def test_upsert_rejects_changed_surrogate_keys(built):
    existing_df = built.read("dim_customer")
    rekeyed_df = existing_df.withColumn("customer_key", F.expr("5 - customer_key"))
    with pytest.raises(CheckFailed, match="existing keys are unchanged"):
        incremental.write_upserted_dimension(
            Run(built), CUSTOMER_DIM, existing_df, rekeyed_df
        )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["history"], "Create cleaned_lines"),
        (["loads"], "load_id=000000001"),
        (["changes"], "dim_country"),
        (["adjustments"], "Missing Customer"),
        (["tune", "demand"], "half_life_days"),
        (["describe", "fact_sales"], "decimal(18,4)"),
        (["preview", "dim_country"], "United Kingdom"),
    ],
)
def test_cli_commands_print_results(spark, built, capsys, command, shown):
    assert main([command[0], built.location, *command[1:]], spark) == 0
    assert shown in capsys.readouterr().out


def test_cli_reports_missing_table_without_traceback(spark, warehouse, capsys):
    assert main(["publish", warehouse.location], spark) == 1
    assert "no table fact_sales" in capsys.readouterr().err


def test_cli_lists_queries_and_saves_results(spark, odd_tables, tmp_path, capsys):
    main(["queries"])
    assert "monthly_growth" in capsys.readouterr().out
    main(["--output", str(tmp_path / "kpis"), "query", odd_tables, "sales_kpis"], spark)
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 1
