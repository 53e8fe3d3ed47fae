"""Shared fixtures for the Spark session, data directories and job runs."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import tables
from tests.runs import FinishedRun
from wardflow.session import CHECKPOINT_DIR_KEY, build_session
from wardflow.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # Short runs on tiny tables are faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose dates that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(tables.make_edge_case_tables(), []),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def started_runs(spark, request, tmp_path_factory):
    """Submit the runs declared by the module's selected tests to a thread pool and yield their futures, keyed by run."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {}
        for run_spec in (test.callspec.params["run"] for test in tests):
            run_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("run")))
            futures[run_spec] = pool.submit(
                run_spec.execute, request.getfixturevalue(run_spec.data), run_warehouse
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> FinishedRun:
    return started_runs[request.param].result()
