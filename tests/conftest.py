import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermill.session import start_session
from ordermill.sources.warehouse import Warehouse
from tests import shops
from tests.settings import settings

_OUTCOME_KEY = pytest.StashKey[Future]()


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run the parametrized cases of a test marked ``concurrent`` in a thread pool and report each separately.

    All cases share the first case's fixtures. Jobs on tiny inputs are dominated by single-threaded query planning,
    so this is several times faster.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        test_fn = pyfuncitem.obj
        fixtures = {
            name: pyfuncitem.funcargs[name]
            for name in inspect.signature(test_fn).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for case in (
                item for item in pyfuncitem.session.items if item.obj is test_fn
            ):
                case.stash[_OUTCOME_KEY] = pool.submit(
                    test_fn, **fixtures | case.callspec.params
                )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    test_conf = {
        "spark.sql.shuffle.partitions": "4",
        # A time zone with DST transitions exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
    }
    # The tests run thousands of tiny stages, which the JVM's optimizing JIT compiler only slows down.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    session = start_session("local[4]", test_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large inputs."""
    cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, cluster_conf):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(data_dir, "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(tmp_path_factory.mktemp("odd"), **shops.make_edge_case_tables())


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(tmp_path_factory.mktemp("small"), **shops.SMALL_SHOP)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write(tmp_path_factory.mktemp("empty"))
