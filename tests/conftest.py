import os

import pytest

from clipwise.session import build_session, configured
from clipwise.sources.schemas import SCHEMAS
from tests.tables import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The test data spans the start of DST in this zone, which exposes time-zone-dependent expressions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    """Dataset large enough for clustered searches to prune most cells and for model quality to be measurable."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins so that joins shuffle, as they would with large tables."""
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
