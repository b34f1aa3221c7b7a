import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cupel.operators.sizing import SPLIT_ROWS_SETTING
from cupel.session import LOCAL_SETTINGS, build_session
from cupel.sinks.keyed import BUCKET_BYTES_SETTING
from cupel.sinks.warehouse import Warehouse
from cupel.streaming.update import CACHE_BYTES_SETTING
from tests.awkward_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        **LOCAL_SETTINGS,
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.driver.memory": "4g",
        # Running hundreds of queries overflows the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    return build_session("local[*,2]", settings)


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a non-UTC session that exercises large-scale code paths on small inputs.

    Broadcast joins are disabled, and a few rows trigger key salting, slicing and bucketing.
    """
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        SPLIT_ROWS_SETTING: "3",
        BUCKET_BYTES_SETTING: "6000",
        CACHE_BYTES_SETTING: "1",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark, "test")


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )
