from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from coppice.runtime import build_session
from tests.awkward_tables import write_edge_case_tables

# Endpoints defined in tests run in Python workers, which cannot import the tests.
cloudpickle.register_pickle_by_value(tests)

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession configured to expose environment-dependent bugs.

    The time zone is not UTC, and AQE partition coalescing is disabled so that even tiny tables span
    several partitions. The session starts in an empty directory so that Python workers cannot
    import this package, as on a cluster. The stage retry limit is raised for the recovery tests.
    """
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("coppice-tests", **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _data_dir_for_scale(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
