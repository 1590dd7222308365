import os
from pathlib import Path

import pytest

from riskloom.runtime import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.small_lender import make_small_workspace
from tests.support import Tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "riskloom-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Sample tables large enough for model training and statistical assertions."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Synthetic tables covering edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Tables(data_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark, tmp_path):
    """An empty workspace backed by small loan tables with a reduced schema."""
    return make_small_workspace(spark, tmp_path)
