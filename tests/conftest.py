import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.support import data_root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return str(data_root() / "odd")
