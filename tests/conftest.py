import os

import pytest

from shelfwise.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The environment may name a shared checkpoint folder; tests only add one where none is set.
    yield local_session(cores=8, shuffle_partitions=8, app="shelfwise-tests",
                        checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
