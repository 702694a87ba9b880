import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.building import Producer
from tidevault.operators.skew import SLICE_ROWS_SETTING
from tidevault.session import SHARED_FOLDER_SETTING, build_session
from tidevault.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tidevault tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Create a session with a tiny skew threshold, no auto-broadcast and a non-UTC time zone."""
    spark_conf = {
        SLICE_ROWS_SETTING: "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
    }
    session = spark.newSession()
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def run_ahead(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Yield a function that precomputes a test's selected cases in a thread pool.

    The test data is small enough to run several cases concurrently. The function returns futures
    keyed by the values of the named parameters, which are also passed to each task.
    """
    pool = ThreadPoolExecutor(6)

    def submit_cases(
        test: Callable, task: Callable, *param_names: str
    ) -> dict[tuple, Future]:
        items = [item for item in request.session.items if item.function is test]
        cases = [
            tuple(item.callspec.params[name] for name in param_names) for item in items
        ]
        return {case: pool.submit(task, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lakehouse(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, "acme", "test", str(tmp_path / "lakehouse"))


@pytest.fixture
def producer(spark: SparkSession, tmp_path: Path) -> Producer:
    return Producer(spark, tmp_path / "archive")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory, awkward_dir: str) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir, like=Path(awkward_dir))
    return str(data_dir)
