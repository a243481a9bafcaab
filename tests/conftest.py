import os

import pytest

from ratelake.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import connect


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir):
    return write_edge_case_tables(str(tmp_path_factory.mktemp("odd")), sample_dir)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request):
    """Run each query against both the sample tables and the small edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def db(data_dir):
    return connect(data_dir)
