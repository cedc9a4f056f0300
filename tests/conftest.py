import os
import tempfile

import pytest

from eventide.session import build_session

DATA_ROOT = os.environ.get("TEST_DATA_DIR")


def data_dir(scale: str = "sf0.01") -> str:
    if not DATA_ROOT:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="eventide-tests-", dir="/tmp")
    session = build_session(
        master="local[4]", app_name="eventide-tests", shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": f"{work}/checkpoints",
            "spark.sql.warehouse.dir": f"{work}/warehouse",
            "spark.driver.memory": "6g",
        })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
