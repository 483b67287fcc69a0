"""Test that Spark chooses physical plans that scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import completed, read_sales_lines
from tallyhouse.catalog import discover_queries
from tallyhouse.layers.analytics import build_analytics
from tallyhouse.layers.cleaned import build_cleaned, build_cleaned_upper
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.sources import archives
from tallyhouse.sources.tables import read_archive, read_staging
from tests.support.inputs import frame

# Fully lazy queries: the returned plan contains all of their work.
LAZY_QUERIES = """
    sales_kpis monthly_growth cancellation_rate staging_import_check load_quality_trend analytics_layer_checks
    constraint_violations adjustment_note_groups sales_rollup customer_profile cohort_retention invoice_summary
    customer_revenue_bridge product_price_history like_for_like_growth infer_csv_schema
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_cleaning_and_enrichment_use_one_shuffle_with_partial_aggregation(
    spark, odd_tables, plan_of
):
    plan = plan_of(build_analytics(build_cleaned(read_staging(spark, odd_tables))))
    assert plan.count("Exchange") == 1 and plan.index("partial_min") > plan.index(
        "Exchange"
    )


def test_uppercase_cleaning_avoids_sort(spark, odd_tables, plan_of):
    assert "Sort" not in plan_of(build_cleaned_upper(read_staging(spark, odd_tables)))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, plan_of):
    plan = plan_of(
        discover_queries()["adjustment_lines"](spark, odd_tables), "formatted"
    )
    assert "LessThan(quantity,0)" in plan and "imported_at" not in plan


def test_duplicate_insensitive_queries_skip_deduplication(spark, odd_tables, plan_of):
    baskets_df = (
        completed(read_sales_lines(spark, odd_tables))
        .select("invoice_no", "stock_code")
        .distinct()
    )
    for df in (baskets_df, discover_queries()["cancellation_rate"](spark, odd_tables)):
        assert "description" not in plan_of(df, "formatted")


def test_prefilter_runs_before_deduplication_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(
        prefilter_by_keys(
            read_sales_lines(spark, odd_tables),
            frame(spark, [("P1",)], "stock_code string"),
        )
    )
    assert plan.index("LeftSemi") > plan.index("Exchange hashpartitioning")


def test_top_products_by_market_applies_group_limit_before_shuffle(
    spark, odd_tables, plan_of
):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(discover_queries()["top_products_by_market"](spark, odd_tables)),
    )


def count_non_empty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_library_session_splits_small_input_into_more_partitions(spark, data_root):
    assert count_non_empty_partitions(read_staging(spark, str(data_root / "sf0.1"))) > 2
    assert (
        count_non_empty_partitions(
            read_staging(spark.newSession(), str(data_root / "sf0.1"))
        )
        <= 2
    )


def test_only_small_archives_are_repartitioned(spark, data_root, plan_of, monkeypatch):
    assert (
        count_non_empty_partitions(
            read_archive(spark, str(data_root / "sf0.1"), "workbook_files")
        )
        > 1
    )
    monkeypatch.setattr(archives, "ROW_GROUP_BYTES", 1)
    assert "Exchange" not in plan_of(
        read_archive(spark, str(data_root / "sf0.1"), "workbook_files")
    )
