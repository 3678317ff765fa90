import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1; there is deliberately no default.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="featurepanel-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("featurepanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", shared)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest scale folder: fast enough for every job."""
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(DATA_DIR, "odd")
