import os

import pytest

from tarn.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The work area comes from spark.checkpoint.dir; a local session without
    # it gets a private folder (see tarn.session.checkpoint_root).
    return build_session("local[4]", app_name="tarn-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 dataset folders."""
    return os.environ["TEST_DATA_DIR"]
