"""Test that results stay correct when an executor's shuffle files are lost partway through a read."""

import pytest
from pyspark.sql import DataFrame

from tallyhouse.operators.joins import lookup, tiled_join
from tallyhouse.operators.ordered import number_rows, running, running_sum
from tallyhouse.sources.csv_records import extract_archive_lines, split_records
from tallyhouse.sources.tables import read_staging, read_table
from tests.support.compare import assert_same_rows


def collect_with_shuffle_loss(df: DataFrame) -> list:
    """Collect even partitions, unregister all shuffle output to force recomputation, then collect odd partitions."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    num_partitions = rdd.getNumPartitions()
    rows_before_loss = sc.runJob(rdd, list, list(range(0, num_partitions, 2)))
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = sc.runJob(rdd, list, list(range(1, num_partitions, 2)))
    assert rows_before_loss and rows_after_loss
    return rows_before_loss + rows_after_loss


@pytest.mark.parametrize(
    "operator",
    [
        lambda lines, codes: lookup(lines, codes, ["stock_code"]),
        lambda lines, codes: tiled_join(lines, codes, ["stock_code"]),
        lambda lines, codes: number_rows(lines, "number", ["staging_id"]),
        lambda lines, codes: running(
            lines, ["stock_code"], ["staging_id"], {"units": running_sum("quantity")}
        ),
    ],
    ids=["lookup", "tiled_join", "number_rows", "running"],
)
def test_operators_are_deterministic_after_shuffle_loss(large, odd_tables, operator):
    lines = (
        read_staging(large, odd_tables)
        .select("staging_id", "stock_code", "quantity")
        .repartition("staging_id")
    )
    codes = lines.groupBy("stock_code").count()
    assert_same_rows(
        collect_with_shuffle_loss(operator(lines, codes)), operator(lines, codes)
    )


def test_csv_record_numbers_are_deterministic_after_shuffle_loss(large, odd_tables):
    records = split_records(
        extract_archive_lines(read_table(large, odd_tables, "csv_files"))
    )
    assert_same_rows(collect_with_shuffle_loss(records), records.select("*"))
