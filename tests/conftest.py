import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidemark.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("tidemark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def work(tmp_path) -> str:
    return str(tmp_path)
