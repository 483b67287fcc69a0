"""Tests that a load's per-row shuffle and write costs do not grow with product, customer or task count."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallyhouse import session
from tallyhouse.operators import joins
from tallyhouse.plans import publish, refresh
from tallyhouse.plans.run import Run
from tallyhouse.storage.warehouse import Warehouse
from tests.support import inputs
from tests.support.compare import assert_same_rows


def make_distinct_lines_df(spark, num_lines: int):
    lines = [
        inputs.StagedLine(
            i, invoice_no=str(i), stock_code=f"P{i:03}", customer_id=f"{i:04}"
        )
        for i in range(num_lines)
    ]
    return inputs.frame(spark, lines)


def count_non_empty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.fixture
def two_cores(spark, monkeypatch):
    """Return a session that reads each file in a separate task, so tasks outnumber cores."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    return small_split_session


def test_coalesce_for_aggregation_preserves_rows_and_caps_partition_size(
    two_cores, monkeypatch
):
    df = two_cores.range(1_000, numPartitions=20)
    assert count_non_empty_partitions(session.coalesce_for_aggregation(df)) == 2
    monkeypatch.setattr(session, "LONG_TASK_LINES", 200)
    assert count_non_empty_partitions(session.coalesce_for_aggregation(df)) == 5
    assert_same_rows(session.coalesce_for_aggregation(df), df)


def test_files_with_few_rows_have_small_bloom_filters(spark, warehouse):
    cleaned_df = refresh.write_cleaned(
        Run(warehouse), make_distinct_lines_df(spark, 20)
    )
    assert (
        max(Path(urlparse(uri).path).stat().st_size for uri in cleaned_df.inputFiles())
        < 16_000
    )


def test_packed_dimension_broadcast_avoids_fact_shuffle(
    spark, warehouse, monkeypatch, capsys
):
    def explain_and_replace(warehouse, table, df, **options):
        if table == "fact_sales":
            df.explain()
        return original_replace(warehouse, table, df, **options)

    original_replace = Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", explain_and_replace)
    monkeypatch.setattr(joins, "broadcast_capacity", lambda _: 1_000)
    fact_df = refresh.write_star(warehouse, make_distinct_lines_df(spark, 100))
    assert not re.search(
        "Exchange rangepartitioning|SortMergeJoin", capsys.readouterr().out
    )
    expected = [(i, i + 2, i + 2) for i in range(100)]
    assert_same_rows(
        fact_df.select("source_staging_id", "product_key", "customer_key"), expected
    )


@pytest.mark.parametrize(
    ("how", "null_safe"), [("left", False), ("left", True), ("inner", False)]
)
def test_packed_broadcast_lookup_matches_equi_join(spark, monkeypatch, how, null_safe):
    lookup_rows = [(f"k{i}", i if i % 3 else None, f"v{i}") for i in range(70)] + [
        (None, -1, "null"),
        ("", -2, None),
    ]
    lookup_df = inputs.frame(
        spark, lookup_rows, "code string, number bigint, label string"
    )
    df = inputs.frame(
        spark,
        [(code,) for code in (None, "", "K1", "k1", *(f"k{i}" for i in range(90)))],
        "code string",
    )
    monkeypatch.setattr(joins, "broadcast_capacity", lambda _: 1_000)
    assert joins.fits_packed_broadcast(lookup_df) and not joins.fits_broadcast(
        lookup_df, bulky=True
    )
    joined_df = joins.lookup(df, lookup_df, ["code"], how, null_safe, bulky=True)
    assert_same_rows(
        joined_df, joins.equi_join(df, lookup_df, ["code"], how, null_safe)
    )


def test_reports_aggregate_facts_in_one_partition_per_core(
    two_cores, tmp_path, monkeypatch
):
    def spy_business_reports(fact_df, dimensions):
        partition_counts.append(count_non_empty_partitions(fact_df))
        return original_reports(fact_df, dimensions)

    partition_counts = []
    original_reports = publish.business_reports
    warehouse = Warehouse(two_cores, str(tmp_path))
    monkeypatch.setattr(publish, "business_reports", spy_business_reports)
    fact_df = refresh.write_star(
        warehouse, make_distinct_lines_df(two_cores, 60).repartition(6)
    )
    row_counts = dict(
        publish.publish_business_reports(warehouse)
        .select("report", "row_count")
        .collect()
    )
    assert count_non_empty_partitions(fact_df) == 6 and partition_counts == [2]
    assert row_counts == dict.fromkeys(publish.CONTROL_COLUMNS, 1) | {
        "top_products": 10,
        "top_customers": 10,
    }
