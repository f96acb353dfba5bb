import os

import pytest

from spanlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "spanlens-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")
