"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from kinmart.session import build_session
from tests import datasets
from tests.support import LARGE_DATA_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the default and the large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(tiny, tmp_path_factory) -> str:
    return datasets.write_messy_dataset(tiny, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory) -> str:
    return datasets.write_empty_dataset(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def edges(tiny, tmp_path_factory) -> str:
    return datasets.write_edge_case_dataset(tiny, tmp_path_factory.mktemp("edges"))
