import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pulselake.files import Folder
from pulselake.session import build_session
from pulselake.warehouse.catalog import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_inputs
from tests.stopping import FaultInjector


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests run in one with daylight saving.
        "spark.sql.session.timeZone": "America/St_Johns",
        # The same plans run on several inputs, so cache their generated code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_tables(seed=1), ()),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing, so that small inputs run across multiple tasks like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def stops() -> Iterator[FaultInjector]:
    injector = FaultInjector()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_new", injector.guarding(Folder.write_new))
        yield injector


@pytest.fixture(scope="session")
def running_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(spark, request, running_cases) -> Callable[[Callable], None]:
    """Run ``check(session, **parameters)`` for all selected cases of a test in a thread pool.

    Jobs on tiny inputs are mostly idle, so this speeds up tests over all jobs. Cases still pass or fail independently.
    """
    pool, futures = running_cases

    def run(check: Callable) -> None:
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(
                    check, spark.newSession(), **item.callspec.params
                )
        futures[request.node.nodeid].result()

    return run
