"""Test table publishing, appends, upserts and scratch storage locations."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize, new_scratch_path, get_scratch_root
from tallyhouse.storage import warehouse as storage
from tallyhouse.storage.warehouse import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.inputs import frame


@pytest.fixture
def stock(spark):
    return lambda *rows: frame(spark, rows, "code string, units bigint")


def list_parquet_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.location.removeprefix("file:")).rglob("*.parquet"))


def test_replace_retains_files_and_previous_versions_stay_readable(warehouse, stock):
    warehouse.replace("stock", stock(("a", 1)))
    files_before = list_parquet_files(warehouse)
    assert_same_rows(warehouse.replace("stock", stock(("b", 2))), [("b", 2)])
    assert files_before < list_parquet_files(warehouse)
    assert_same_rows(warehouse.read("stock", 1), [("a", 1)])


def test_failed_or_rejected_loads_are_not_visible_to_readers(warehouse, stock):
    def reject_load(written_df):
        assert written_df.count() == 1
        raise ValueError("refused")

    warehouse.replace("stock", stock(("a", 1)))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "stock",
            stock(("b", 2), ("c", 0)).withColumn("units", F.expr("4 div units")),
        )
    with pytest.raises(ValueError, match="refused"):
        warehouse.append("stock", stock(("d", 4)), verify=reject_load)
    assert_same_rows(warehouse.read("stock"), [("a", 1)])


def test_only_unreferenced_loads_are_eligible_for_expiry(warehouse, stock):
    oldest_df = warehouse.replace("stock", stock(("a", 1)))
    warehouse.replace("stock", stock(("a", 2)))
    warehouse.replace("orders", stock(("a", 2)), built_against=["stock"])
    warehouse.replace("stock", stock(("a", 3)))
    [unused] = [load for load in warehouse.stored_loads() if not load.in_use]
    assert unused.size_bytes > 0 and all(
        f"/stock/{unused.folder}/" in file for file in oldest_df.inputFiles()
    )


def test_labelled_append_is_idempotent(warehouse, stock):
    for label in ("monday", "tuesday", "monday"):
        warehouse.append("stock", stock((label, 1)), label=label)
    assert_same_rows(warehouse.read("stock"), [("monday", 1), ("tuesday", 1)])
    assert_same_rows(warehouse.read_loads("stock", "tuesday"), [("tuesday", 1)])


def test_next_row_id_continues_from_latest_non_empty_load(warehouse, stock):
    next_ids = [warehouse.next_row_id("stock", "units")]
    for version, rows in enumerate(
        [[], [("a", 4), ("b", 7)], [], [("c", 9)], []], start=1
    ):
        warehouse.append("stock", stock(*rows))
        assert warehouse.version("stock").number == version
        next_ids.append(warehouse.next_row_id("stock", "units"))
    assert next_ids == [1, 1, 8, 8, 10, 10]


def test_conflicting_append_fails_without_overwriting_concurrent_commit(
    warehouse, stock
):
    warehouse.replace("stock", stock(("a", 1)))
    with pytest.raises(FileExistsError):
        warehouse.append(
            "stock",
            stock(("slow", 1)),
            verify=lambda _: warehouse.append("stock", stock(("fast", 1))),
        )
    assert_same_rows(warehouse.read("stock"), [("a", 1), ("fast", 1)])


def test_schema_mismatch_and_missing_table_raise_errors(warehouse, stock):
    warehouse.replace("stock", stock(("a", 1)))
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("stock", stock(("b", 1)).withColumn("units", F.lit("many")))
    with pytest.raises(LookupError, match="no table"):
        warehouse.read("absent")


def test_upserts_return_latest_row_before_and_after_compaction(
    warehouse, stock, monkeypatch
):
    monkeypatch.setattr(storage, "UPSERTS_PER_COMPACTION", 2)
    warehouse.create("stock", stock(), upsert_key=["code"])
    assert warehouse.read("stock").isEmpty()
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]
    ):
        warehouse.append("stock", stock(*rows), label=str(batch_id))
    assert_same_rows(warehouse.read("stock"), [("a", 2), ("b", 4), ("c", 3)])
    assert len(warehouse.version("stock").folders) == 2 and warehouse.has_load(
        "stock", "0"
    )


def test_all_table_types_can_be_queried_in_sql(spark, warehouse, stock):
    warehouse.create("latest", stock(), upsert_key=["code"])
    warehouse.create("unused", stock())
    warehouse.replace(
        "by_code", stock(("a", 1), ("b", 1), (None, 1)), partition_by="code"
    )
    warehouse.replace_partitions("by_code", stock(("b", 2), ("c", 2)))
    for units in (1, 2):
        warehouse.append("latest", stock(("a", units)))
    warehouse.register("views")
    assert_same_rows(spark.table("views.latest"), [("a", 2)])
    assert_same_rows(
        spark.table("views.by_code"), [("a", 1), ("b", 2), ("c", 2), (None, 1)]
    )
    assert spark.table("views.unused").dtypes == stock().dtypes


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(fake_session)
