import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from pitwall.session import shared_folder


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("pitwall-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder under the session's shared folder for one test."""
    base = shared_folder(spark).removeprefix("file:")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=base)


@pytest.fixture(scope="module")
def scratch_module(spark) -> str:
    """A new folder under the session's shared folder for one test module."""
    base = shared_folder(spark).removeprefix("file:")
    os.makedirs(base, exist_ok=True)
    return tempfile.mkdtemp(prefix="module-", dir=base)
