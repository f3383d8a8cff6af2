import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from stipend.session import BROADCAST_SETTING, build_session
from stipend.sources.warehouse import Warehouse
from tests import small_country
from tests.awkward import make_edge_case_tables
from tests.support import make_warehouse, write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC -Xms1g "
    "-XX:MetaspaceSize=400m -Djdk.lang.Process.launchMechanism=vfork"
)

# Every Hypothesis example runs Spark jobs, so limit the example count and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny jobs, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # Hadoop spawns a process for every local file, including checksums and _SUCCESS markers.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def country(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an isolated warehouse seeded with the `small_country` tables."""
    return make_warehouse(spark, tmp_path, **small_country.TABLES)


@pytest.fixture
def new_warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "new"))


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Make the library and Spark treat every table as too large to broadcast."""
    broadcast_thresholds = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in broadcast_thresholds.items():
        spark.conf.set(key, value)
    yield
    for key in broadcast_thresholds:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcasts", "shuffles"])
def at_any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with broadcast joins (small tables) and shuffle joins (large tables)."""
    if request.param == "shuffles":
        request.getfixturevalue("nothing_is_small")
