import os

import pytest

from tastegrid.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session("local[4]", app_name="tastegrid-tests", shuffle_partitions=8,
                            checkpoint_dir=str(shared))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root):
    return f"{data_root}/sf0.001"
