"""Shared fixtures for Spark sessions and input tables."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from commitloom.operators.slices import MAX_ROWS_SETTING, MIN_ROWS_SETTING
from commitloom.sources.schemas import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.building import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Use an unusual time zone, since results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sliced_spark(spark) -> SparkSession:
    """Return a session with tiny slices, so a few hundred rows exercise the large-scale code paths."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, 10)
    session.conf.set(MAX_ROWS_SETTING, 100)
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table_name: [] for table_name in SCHEMAS}
    )


@pytest.fixture(scope="module")
def run_ahead(request) -> Iterator[Callable]:
    """Run the jobs for a test's selected cases concurrently, since tiny Spark jobs are mostly idle."""
    pool = ThreadPoolExecutor(4)

    def submit_cases(test_func: Callable, run_case: Callable) -> dict:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        return {
            frozenset(case.values()): pool.submit(run_case, **case) for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
