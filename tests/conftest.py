import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import build_session
from tallyhouse.storage.warehouse import Warehouse
from tests.support import inputs
from tests.support.scale import as_if_large

# This provider starts much faster than RocksDB. The streaming tests use the library's default state store.
HEAP_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.streaming.stateStore.providerClass": HEAP_STATE_STORE,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root folder of the sample tables at each scale. Dependent tests are skipped if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder of small synthetic tables with nulls, duplicates, hot keys and edge-case text."""
    return inputs.write_adversarial_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data folder of empty tables."""
    return inputs.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def large(spark: SparkSession) -> Iterator[SparkSession]:
    """A session that forces small inputs through the code paths for large and skewed data."""
    with as_if_large(spark) as session:
        yield session


@pytest.fixture(params=["spark", "large"])
def any_size(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the `spark` and `large` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def edge_lines(spark: SparkSession) -> DataFrame:
    return inputs.frame(spark, inputs.make_edge_case_lines())
