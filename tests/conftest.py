import os

import pytest
from pyspark.sql import SparkSession

from playtally.session import build_session
from tests import odd_tables
from tests.support import LARGE_SCALE_CONF, override_spark_conf


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with override_spark_conf(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def crawl() -> str:
    """Return the path to a test dataset with 10,000 reviews."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write a small dataset with edge-case values and hot keys, and return its path."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())
