import os

import pytest

from tradelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tradelens-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
