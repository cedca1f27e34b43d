import os
from pathlib import Path

import pytest

from ordersieve.session import build_session, overridden
from tests.feeds import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the JVM's optimizing compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Fault injection tests need stage retries and an up-to-date status tracker.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.liveUpdate.period": "0",
    }
    session = build_session("local[*,2]", 8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def all_partitions(spark):
    """Disable AQE partition coalescing so small datasets use all shuffle partitions, as large ones would."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    """Yield each dataset's directory. Edge-case data runs with auto-broadcast disabled and a time zone with DST."""
    spark_conf = {}
    if request.param == "awkward":
        spark_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    with overridden(spark, spark_conf):
        yield request.getfixturevalue(f"{request.param}_dir")
