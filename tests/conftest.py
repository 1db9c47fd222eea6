import os
import tempfile

import pytest

from targetflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, app_name="targetflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch():
    """A new folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
