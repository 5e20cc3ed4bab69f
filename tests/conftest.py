"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import odd_tables
from tickledger.operators.day_layout import SMALL_DAY_SETTING
from tickledger.session import build_session
from tickledger.sources.folders import Folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Hundreds of short queries overflow the default JVM code cache, and none benefits from full JIT optimisation.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        # Use a zone far from UTC with daylight saving to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        # Lower the threshold so that tables with only a few thousand rows can have a skewed day.
        SMALL_DAY_SETTING: "200",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the shared sample tables, which have no skewed days."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small edge-case tables and return their directory. One skewed day holds over a third of all ticks."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def started_queries(
    request, spark: SparkSession, sample_dir: str, odd_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the module's test queries concurrently, since a single small query leaves most cores idle."""
    data_dirs = {"sample_dir": sample_dir, "odd_dir": odd_dir}

    def run_query(test: pytest.Function) -> pa.Table:
        params = test.callspec.params
        return params["query"](
            spark.newSession(), data_dirs[params["data_dir"]]
        ).toArrow()

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {test.nodeid: pool.submit(run_query, test) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request, started_queries: dict[str, Future], query, data_dir: str
) -> pa.Table:
    """Return the result of running the test's `query` on `data_dir`."""
    return started_queries[request.node.nodeid].result()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))
