import os
from pathlib import Path

import pytest

from strayflow.session import build_session
from tests.awkward import write_edge_case_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use an unusual UTC offset (+05:45) to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with edge-case and malformed rows added to each table."""
    return str(
        write_edge_case_folder(
            data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
        )
    )
