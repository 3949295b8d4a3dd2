"""Shared fixtures for the Spark session and sample data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stayline.operators import bounded
from stayline.queries.inputs import QueryInputs
from stayline.session import build_session
from stayline.sources.workspace import Workspace

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # Use a time zone with daylight saving time to expose any dependence on the session time zone. Failed tasks
    # are retried once, to mirror task retries on a cluster.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def each_data_dir(request: pytest.FixtureRequest, data_root: str) -> str:
    folder = f"{data_root}/{request.param}"
    if request.param == "odd" and not os.path.isdir(folder):
        pytest.skip("the optional tables with extra nulls and repeats are not there")
    return folder


@pytest.fixture(scope="session")
def data(spark: SparkSession, data_dir: str) -> QueryInputs:
    return QueryInputs(spark, data_dir)


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
