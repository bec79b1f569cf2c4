import os

import pytest

from lossrank.runtime import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import spark_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test in one with a UTC offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("lossrank-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir):
    target_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, target_dir)
    return str(target_dir)


@pytest.fixture
def like_a_cluster(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic query plans for large tables."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, settings):
        yield
